"""Streaming registration dispatch.

Registrations arrive as a stream.  Each one for an auction that is due in
the run is joined to the due auctions and eligible users (prepared once for a
run at a fixed time, read anew for every batch of a continuous one),
classified, recorded in the audit trail and, when queued, appended to the
outbox.  The joins run per micro-batch inside the sink, where adaptive
execution applies.  The outbox sink drops keys it already holds, so a batch
replayed after a restart sends nothing twice, and together with the
checkpoint nothing is lost.  The result does not depend on how the stream
is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, REPORT_RUN, Codes, RunClock
from gavel.functions.columns import ts_literal
from gavel.operators.auctions import due
from gavel.operators.dispatch import classify, template_status
from gavel.operators.eligibility import eligible_users
from gavel.session import fresh_folder
from gavel.sinks.store import ReminderStore, audit_records, messages_of
from gavel.sources.tables import RAW_SCHEMAS, Tables
from gavel.streaming.sinks import BatchLog, run_until_caught_up, source_stream


def registrations_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return source_stream(spark, folder, "auction_bidder", RAW_SCHEMAS["auction_bidder"], files_per_batch)


def static_sides(t: Tables, clock: RunClock, codes: Codes = DEFAULT_CODES):
    """Due auctions, eligible users and template status of a run at ``clock``."""
    return (
        due(t, clock, codes).select("auction_id", "account_id", "anchor_ts", "sale_no"),
        eligible_users(t.users, codes).select(F.col("id").alias("user_id"), "username", "email"),
        template_status(t.account, t.email_template, ["registration"]),
    )


def prepared_sides(t: Tables, clock: RunClock, codes: Codes = DEFAULT_CODES):
    """The static sides, prepared once so no micro-batch recomputes them.

    Due auctions and template status are run-sized and checkpointed.
    Eligible users (id, name, email) are cached across micro-batches
    (memory, spilling to disk); a lost executor's blocks are rebuilt from
    their lineage.
    """
    d, users, status = static_sides(t, clock, codes)
    return d.checkpoint(), users.persist(StorageLevel.MEMORY_AND_DISK), status.checkpoint()


def classify_batch(regs: DataFrame, users: DataFrame, status: DataFrame, now) -> DataFrame:
    """Registration candidates of one batch (already joined to due auctions) with their outcome."""
    cands = regs.join(users, "user_id").select(
        F.lit("registration").alias("job"),
        "account_id",
        "user_id",
        F.lit(None).cast("bigint").alias("invoice_id"),
        "auction_id",
        "anchor_ts",
        "username",
        "email",
        F.col("sale_no").cast("string").alias("doc_no"),
    )
    return classify(cands, status).withColumn("run_ts", ts_literal(now))


class DispatchSink:
    """Per micro-batch: classify, then audit records (replay-safe log) and new outbox messages.

    The joins run here, on the batch as a regular DataFrame, where adaptive
    execution applies (it is off inside a streaming plan): registrations
    meet the few due auctions first, and what is left is small enough to be
    broadcast against the cached users instead of shuffling them.
    """

    def __init__(self, store: ReminderStore, sides: Callable[[], tuple]):
        """``sides`` gives the time of the run, its due auctions, users and template status for each batch."""
        self.store = store
        self.audit = BatchLog(store.path("audit_log"))
        self.sides = sides

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        now, due_auctions, users, status = self.sides()
        regs = batch.select("auction_id", "user_id").join(due_auctions, "auction_id")
        out = classify_batch(regs, users, status, now).persist()
        try:
            self.audit.write(audit_records(out), batch_id)
            self.store.append_outbox(messages_of(out))
        finally:
            out.unpersist()


def start_dispatch(stream: DataFrame, t: Tables, store: ReminderStore, checkpoint: str,
                   clock: RunClock | Callable[[], RunClock], codes: Codes = DEFAULT_CODES,
                   processing_time: str | None = None):
    """Run the dispatch into ``store`` (see :func:`run_until_caught_up` for the trigger).

    A fixed ``clock`` is for catching up on one run.  A function is asked
    for the clock of every batch, which then reads the tables as they are.
    """
    if callable(clock):

        def sides():
            current = clock()
            return current.now, *static_sides(t.refreshed(), current, codes)

        prepared = None
    else:
        prepared = prepared_sides(t, clock, codes)

        def sides():
            return clock.now, *prepared

    writer = stream.select("auction_id", "user_id").writeStream.foreachBatch(DispatchSink(store, sides))
    try:
        return run_until_caught_up(writer, checkpoint, processing_time)
    finally:
        if processing_time is None and prepared is not None:
            prepared[1].unpersist()


def dispatch_stream(spark: SparkSession, location: str, files_per_batch: int | None = None,
                    clock: RunClock = REPORT_RUN) -> DataFrame:
    """Registrations read as a stream and dispatched; the resulting outbox."""
    t = Tables.load(spark, location)
    root = fresh_folder(spark, "dispatch-stream")
    store = ReminderStore(spark, root)
    start_dispatch(registrations_stream(spark, location, files_per_batch), t, store, f"{root}/checkpoint", clock)
    return store.outbox().select("auction_id", "user_id", "account_id", "anchor_ts", "email", "template", "priority")


def _dispatch_stream_sql() -> str:
    from gavel.operators.dispatch import _outcomes_sql

    return _outcomes_sql() + """
SELECT DISTINCT auction_id, user_id, account_id, anchor_ts, email, template, 'low' AS priority
FROM classified WHERE job = 'registration' AND outcome = 'queued'
"""


DISPATCH_STREAM_SQL = _dispatch_stream_sql()
