"""Status codes and the run clock.

The operational database stores statuses as integer or text codes.  They
are parameters of every operator so that a tenant with other code values
can pass its own :class:`Codes`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

JOBS = ("payment", "pickup", "registration")


@dataclass(frozen=True)
class Codes:
    """Code values of the operational schema."""

    # users.user_status_id
    user_active: int = 1
    # users.flag values that bar a user from registration reminders
    user_blocked_flags: tuple[int, ...] = (1, 2)
    # invoice.invoice_status_id
    invoice_pending: int = 1
    invoice_paid: int = 2
    # auction.auction_status_id values of an open auction
    auction_open: tuple[int, ...] = (1, 2)
    # auction.auction_type: reminded by start, and reminded by first lot end
    start_types: tuple[str, ...] = ("L", "H")
    close_types: tuple[str, ...] = ("T",)
    # auction_lot_item.lot_status_id
    lot_in_auction: tuple[int, ...] = (1, 2, 3)
    lot_received: int = 4

    @property
    def reminder_types(self) -> tuple[str, ...]:
        return self.start_types + self.close_types


DEFAULT_CODES = Codes()


@dataclass(frozen=True)
class RunClock:
    """The clock of one reminder run.

    ``now`` is read once per run and never from the wall clock inside an
    operator.  ``last_run`` is the run before (UTC), ``interval_hours`` the
    script interval that both resolves a missing last run and picks the
    lead-time window's branch.
    """

    now: datetime
    last_run: datetime | None
    interval_hours: int | None = 24

    @property
    def resolved_last_run(self) -> datetime | None:
        """Stored last run, else now minus the interval when it is non-zero."""
        if self.last_run is not None:
            return self.last_run
        if self.interval_hours:
            return self.now - timedelta(hours=self.interval_hours)
        return None


# The run the bundled reports describe: a nightly run at noon on
# 2024-01-15 whose previous run was a day earlier, with a 24-hour interval.
REPORT_RUN = RunClock(
    now=datetime(2024, 1, 15, 12, 0, 0),
    last_run=datetime(2024, 1, 14, 12, 0, 0),
    interval_hours=24,
)
