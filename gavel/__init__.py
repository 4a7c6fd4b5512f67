"""gavel: reminder analytics for a multi-tenant auction house, on Spark.

The library answers three questions over the auction house's operational
tables, at any scale Spark can reach:

* payment  -- which pending invoices still carry a positive balance?
* pickup   -- which paid invoices still have a lot the buyer has not collected?
* registration -- which registered, eligible bidders have an auction that
  starts (live, hybrid) or begins to close (timed) one lead time from now?

Each answer is a lazy DataFrame plan.  The jobs in :mod:`gavel.plans` turn
the answers into an append-only outbox of messages, an audit trail, run
statistics and a keyed run state; :mod:`gavel.streaming` runs the same rules
on Structured Streaming.
"""

from gavel.codes import Codes, RunClock

__all__ = ["Codes", "RunClock"]
