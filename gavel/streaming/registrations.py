"""Registration reminders as a service: registrations wait until their auction is due.

Registrations arrive as a stream, often days before their auction's reminder,
and are filed as they come.  Each run looks at all that have arrived, so an
auction may still move.  It first works out which auctions are due and reads
only their registrations: batches are filed sorted by auction, and Parquet
skips the pages of others.  No state is kept per auction, so a popular one is
spread over as many tasks as its registrations need.

Runs that were missed are made up in one go.  A registration then gets the
message of the first run that would have found it, and the outbox lets through
only the first one (see :mod:`gavel.sinks.store`).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, Codes
from gavel.functions.columns import micros_between, shift_hours, ts_literal
from gavel.operators.auctions import _ANCHORS_SQL, HOUR_MICROS, due_ranges
from gavel.operators.dispatch import classify, template_status
from gavel.operators.eligibility import eligible_users
from gavel.plans.jobs import finish_runs
from gavel.session import fresh_folder
from gavel.sinks.store import ReminderStore
from gavel.sources.tables import RAW_SCHEMAS, Tables
from gavel.streaming.dispatch import registrations_stream
from gavel.streaming.sinks import BatchLog, run_until_caught_up


def waiting_room(store: ReminderStore) -> BatchLog:
    """Where a store keeps the registrations that have arrived."""
    return BatchLog(store.path("registrations"))


def file_registrations(stream: DataFrame, store: ReminderStore, checkpoint: str, processing_time: str | None = None):
    """File arriving registrations, each batch once, also across restarts."""
    room = waiting_room(store)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: room.write(batch.sortWithinPartitions("auction_id"), batch_id)
    )
    return run_until_caught_up(writer, checkpoint, processing_time)


def first_reminders(
    t: Tables,
    registrations: DataFrame,
    first_now: datetime,
    runs: int,
    step_hours: int = 1,
    interval_hours: int = 24,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Registrations that a series of runs finds due, with their outcome in the first run that does.

    A run sees registrations made at or before its time.  Repeated
    registrations count once, from the earliest one.
    """
    due = due_ranges(t, first_now, runs, step_hours, interval_hours, codes)
    wait = micros_between(ts_literal(first_now), "registered_on")
    first_seen = F.ceil(wait / F.lit(step_hours * HOUR_MICROS)).cast("int")
    found = (
        registrations.join(due, "auction_id")
        .withColumn("k", F.greatest("k_lo", first_seen))
        .filter(F.col("k") <= F.col("k_hi"))
        .groupBy("auction_id", "user_id", "account_id", "anchor_ts", "sale_no")
        .agg(F.min("k").alias("k"))
    )
    users = eligible_users(t.users, codes).select(F.col("id").alias("user_id"), "username", "email")
    candidates = found.join(users, "user_id").select(
        F.lit("registration").alias("job"),
        "account_id",
        "user_id",
        F.lit(None).cast("bigint").alias("invoice_id"),
        "auction_id",
        "anchor_ts",
        "username",
        "email",
        F.col("sale_no").cast("string").alias("doc_no"),
        shift_hours(ts_literal(first_now), F.col("k") * step_hours).alias("run_ts"),
    )
    return classify(candidates, template_status(t.account, t.email_template, ["registration"]))


def remind_registered(
    t: Tables,
    store: ReminderStore,
    until: datetime,
    step_hours: int = 1,
    interval_hours: int = 24,
    codes: Codes = DEFAULT_CODES,
) -> int:
    """Make all runs since the stored last one up to ``until``; returns their number.

    They are committed as one run, so a stop on the way is made good by the next call.
    """
    finish_runs(store)
    last = store.last_run("registration")
    if last is None:
        raise ValueError("the service needs a stored last run to start from")
    runs = (until - last) // timedelta(hours=step_hours)
    if runs > 0:
        first, now = last + timedelta(hours=step_hours), last + timedelta(hours=runs * step_hours)
        arrived = waiting_room(store).read(store.spark, RAW_SCHEMAS["auction_bidder"])
        outcomes = first_reminders(t, arrived, first, runs, step_hours, interval_hours, codes)
        attempt = store.write_audit(outcomes, None, now, ["registration"])
        store.send(attempt, ["registration"], now, interval_hours)
        finish_runs(store)
    return max(runs, 0)


SERVICE_START, SERVICE_END = datetime(2024, 1, 12), datetime(2024, 2, 1)


def registration_service(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    """Registrations served hour by hour from 2024-01-12 to 2024-02-01: who got a message, and in which run."""
    t = Tables.load(spark, location)
    root = fresh_folder(spark, "registration-service")
    store = ReminderStore(spark, root)
    store.seed_state(SERVICE_START - timedelta(hours=1), 24, ["registration"])
    file_registrations(registrations_stream(spark, location, files_per_batch), store, f"{root}/checkpoint")
    remind_registered(t, store, SERVICE_END)
    return store.outbox().select("auction_id", "user_id", "account_id", "anchor_ts", "email", "run_ts")


REGISTRATION_SERVICE_SQL = _ANCHORS_SQL + """
, runs AS (SELECT TIMESTAMP '2024-01-12 00:00:00' + k * INTERVAL 1 HOUR AS run_ts FROM range(481) r(k))
, due AS (
  SELECT r.run_ts, a.* FROM anchors a JOIN runs r ON a.anchor_ts BETWEEN
    CASE WHEN a.lead_hours > 24 THEN r.run_ts - INTERVAL 1 HOUR + a.lead_hours * INTERVAL 1 HOUR ELSE r.run_ts END
    AND r.run_ts + a.lead_hours * INTERVAL 1 HOUR
)
, off AS (
  SELECT account_id FROM email_template WHERE template = 'registration_reminder' AND disabled <> 0
)
SELECT d.auction_id, b.user_id, d.account_id, d.anchor_ts, u.email, MIN(d.run_ts) AS run_ts
FROM due d JOIN auction_bidder b ON b.auction_id = d.auction_id AND b.registered_on <= d.run_ts
JOIN users u ON u.id = b.user_id AND u.user_status_id = 1 AND u.flag NOT IN (1, 2)
WHERE u.email IS NOT NULL AND u.email NOT IN ('', '0') AND d.account_id NOT IN (SELECT account_id FROM off)
GROUP BY ALL
"""
