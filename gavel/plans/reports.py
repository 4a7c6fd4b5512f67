"""Reports that run the jobs and read back what they committed.

Each report takes a session and the folder of operational tables, runs the
jobs into a new :class:`~gavel.sinks.store.ReminderStore` under the shared
work folder (``spark.checkpoint.dir``) and returns a DataFrame over the
committed tables.  The store starts with the stored last run of
:data:`gavel.codes.REPORT_RUN` for every job unless said otherwise.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, JOBS, REPORT_RUN, Codes, RunClock
from gavel.functions.columns import shift_hours, ts_literal
from gavel.operators import auctions, dispatch, schedule
from gavel.operators.registration import eligible_registrations
from gavel.plans.jobs import OUTCOME_COLUMNS, run_all, run_job
from gavel.session import fresh_folder
from gavel.sinks.store import OUTBOX_SCHEMA, PRIORITY, ReminderStore, messages_of
from gavel.sources.tables import Tables

MESSAGE_COLUMNS = ["job", "template", "account_id", "user_id", "invoice_id", "auction_id", "email", "priority", "run_ts"]


def new_store(spark: SparkSession, label: str, clock: RunClock = REPORT_RUN) -> ReminderStore:
    store = ReminderStore(spark, fresh_folder(spark, label))
    store.seed_state(clock.last_run, clock.interval_hours, JOBS)
    return store


def _job_report(spark: SparkSession, location: str, job: str, clock: RunClock) -> DataFrame:
    t = Tables.load(spark, location)
    store = new_store(spark, f"{job}-reminders", clock)
    result = run_job(t, store, job, clock.now, clock.interval_hours)
    return result.outcomes.select(*OUTCOME_COLUMNS[job])


def payment_reminders(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    """The payment job at one run: every candidate's outcome (no rows when the gate refuses)."""
    return _job_report(spark, location, "payment", clock)


def pickup_reminders(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    """The pickup job at one run: every candidate's outcome (no rows when the gate refuses)."""
    return _job_report(spark, location, "pickup", clock)


def registration_reminders(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    """The registration job at one run: one outcome per registration of a due auction."""
    return _job_report(spark, location, "registration", clock)


def custom_registration_run(spark: SparkSession, location: str) -> DataFrame:
    """The registration job of a site with rules of its own, at noon on 2024-01-18.

    Lots close 72 hours and one minute for each lot number after the
    auction's start, sale numbers carry the account, approved bidders have
    their own template, and the last run comes from a scheduler that keeps
    New York winter time.
    """
    t = Tables.load(spark, location)
    store = ReminderStore(spark, fresh_folder(spark, "custom-registration"))
    store.take_over(datetime(2024, 1, 17, 7), schedule.SCHEDULER_ZONE, 24, ["registration"])
    closing = F.timestamp_add("MINUTE", F.col("lot.lot_num"), shift_hours("auction.start_date_gmt", 72))
    sale_number = F.concat(F.col("account_id").cast("string"), F.lit("-"), F.col("sale_no").cast("string"))
    result = run_job(
        t,
        store,
        "registration",
        datetime(2024, 1, 18, 12),
        24,
        anchors=auctions.anchors(t, lot_end=closing, sale_number=sale_number),
        template="registration_approved",
    )
    return result.outcomes.select(
        "auction_id", "account_id", "user_id", "anchor_ts", F.col("doc_no").alias("sale_number"), "template",
        "outcome", "run_ts",
    )


def all_reminders(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    """The nightly run of the three jobs: the messages they add to an empty outbox."""
    t = Tables.load(spark, location)
    store = new_store(spark, "all-reminders", clock)
    run_all(t, store, clock.now, clock.interval_hours)
    return store.outbox().select(*MESSAGE_COLUMNS)


def run_statistics(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    """The statistics row each job of the nightly run writes."""
    t = Tables.load(spark, location)
    store = new_store(spark, "run-statistics", clock)
    run_all(t, store, clock.now, clock.interval_hours)
    return store.stats()


def payment_commit_retry(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    """A payment run stopped between outbox and state, run again, then run once more.

    The retry finds its messages already in the outbox; the third run sees
    the advanced state and is refused by the frequency gate.
    """
    t = Tables.load(spark, location)
    store = new_store(spark, "payment-retry", clock)
    run_job(t, store, "payment", clock.now, clock.interval_hours, stop_after="outbox")
    run_job(t, store, "payment", clock.now, clock.interval_hours)
    run_job(t, store, "payment", clock.now, clock.interval_hours)
    return store.outbox().filter(F.col("job") == "payment").select(
        "invoice_id", "account_id", "user_id", "email", "run_ts"
    )


def enqueue_messages(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    """Messages appended for the queued candidates of the three jobs (gates ignored)
    to an outbox that already holds the payment messages of the same run."""
    t = Tables.load(spark, location)
    store = ReminderStore(spark, fresh_folder(spark, "enqueue"))
    out = dispatch.outcomes(t, clock).withColumn("run_ts", ts_literal(clock.now)).checkpoint()
    store.append_outbox(messages_of(out.filter(F.col("job") == "payment")))
    commit_id = store.append_outbox(messages_of(out))
    return store.appended(commit_id).select(*MESSAGE_COLUMNS)


def audit_trail(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    """One audit record per candidate of the three jobs at one run (gates ignored)."""
    t = Tables.load(spark, location)
    store = ReminderStore(spark, fresh_folder(spark, "audit"))
    out = dispatch.outcomes(t, clock).withColumn("run_ts", ts_literal(clock.now))
    store.write_audit(out, "all", clock.now)
    return store.audit("all", clock.now).select(
        "job", "run_ts", "account_id", "user_id", "username", "email", "doc_no", "invoice_id", "auction_id", "outcome"
    )


def run_orders(requests: DataFrame) -> DataFrame:
    """Outbox messages that order the runs of accepted requests, one per request."""
    own = {
        "message_key": F.sha2(F.concat_ws("|", F.lit("request"), "attempt_id"), 256),
        "template": F.lit("run_order"),
        "priority": F.lit(PRIORITY),
        "run_ts": F.col("new_last_run"),
        "key_day": F.to_date("new_last_run"),
    }
    kept = {c: F.col(c) for c in ("job", "account_id")}
    return requests.select(
        *[(own | kept).get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in OUTBOX_SCHEMA.fields if f.name != "commit_id"]
    )


def advance_state(spark: SparkSession, location: str) -> DataFrame:
    """The stored last run after each scheduler request.

    Requests that ran put their run order into the outbox, and only then
    replace their row of the state before.
    """
    t = Tables.load(spark, location)
    store = ReminderStore(spark, fresh_folder(spark, "advance-state"))
    before = schedule.with_last_run(t.reminder_attempt).select(
        "attempt_id", "job", "account_id", F.lit(False).alias("ran"), F.col("stored_last_run").alias("new_last_run")
    )
    state = store.keyed("attempt_state")
    state.upsert(before, ["attempt_id"])
    ran = schedule.advance_state(t.reminder_attempt, t.account).filter("ran").checkpoint()
    store.append_outbox(run_orders(ran))
    state.upsert(ran, ["attempt_id"])
    return state.read()


def registration_runs(
    t: Tables,
    store: ReminderStore,
    first_now: datetime,
    runs: int,
    step_hours: int = 1,
    interval_hours: int = 24,
    codes: Codes = DEFAULT_CODES,
) -> None:
    """Consecutive registration runs, each committed before the next starts.

    The anchors and the eligible registrations of every auction any of the
    runs can find due are prepared once and checkpointed; each run then
    only filters its own window and joins the few due auctions.
    """
    anchors = auctions.anchors(t, codes).checkpoint()
    span = auctions.due_auction_schedule(t, first_now, runs, step_hours, interval_hours, codes)
    registrations = eligible_registrations(t, span.select("auction_id").distinct(), codes).checkpoint()
    for k in range(runs):
        now = first_now + timedelta(hours=k * step_hours)
        run_job(t, store, "registration", now, interval_hours, codes, anchors=anchors, registrations=registrations)


def registration_hourly_day(spark: SparkSession, location: str) -> DataFrame:
    """Twenty-four hourly registration runs from 13:00 on 2024-01-15, the first one's
    last run being noon; the deduplicated outbox they build, with the first run that
    queued each message."""
    t = Tables.load(spark, location)
    start = RunClock(now=datetime(2024, 1, 15, 12, 0, 0), last_run=datetime(2024, 1, 15, 12, 0, 0), interval_hours=24)
    store = new_store(spark, "registration-day", start)
    registration_runs(t, store, datetime(2024, 1, 15, 13, 0, 0), 24)
    return store.outbox().select(
        "auction_id", "user_id", "anchor_ts", "account_id", F.col("run_ts").alias("first_run_ts")
    )


# DuckDB statements of the same results over the raw tables, at the default
# run: stored last run 2024-01-14 12:00:00 and now 2024-01-15 12:00:00 for
# every job, so the gate of a job passes when its main-account frequency is
# positive and at most 24 hours.
def _gate_sql(column: str) -> str:
    return f"""EXISTS (SELECT 1 FROM account WHERE is_main = 1 AND {column} > 0
           AND TIMESTAMP '2024-01-15 12:00:00' >= TIMESTAMP '2024-01-14 12:00:00' + {column} * INTERVAL 1 HOUR)"""


_OUT = dispatch._outcomes_sql()
_GATED = _OUT + f"""
, gated AS (
  SELECT * FROM classified
  WHERE (job = 'payment' AND {_gate_sql('payment_reminder_frequency')})
     OR (job = 'pickup' AND {_gate_sql('pickup_reminder_frequency')})
     OR job = 'registration'
)
, messages AS (
  SELECT job, template, account_id, user_id, invoice_id, auction_id, email, 'low' AS priority, run_ts
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY job, invoice_id, auction_id, user_id, anchor_ts) AS rn
        FROM gated WHERE outcome = 'queued') WHERE rn = 1
)
"""

PAYMENT_REMINDERS_SQL = _GATED + """
SELECT invoice_id, account_id, user_id, outcome, run_ts FROM gated WHERE job = 'payment'
"""
PICKUP_REMINDERS_SQL = _GATED + """
SELECT invoice_id, account_id, user_id, outcome, run_ts FROM gated WHERE job = 'pickup'
"""
REGISTRATION_REMINDERS_SQL = _GATED + """
SELECT auction_id, account_id, user_id, anchor_ts, outcome, run_ts FROM gated WHERE job = 'registration'
"""
ALL_REMINDERS_SQL = _GATED + """
SELECT * FROM messages
"""
PAYMENT_COMMIT_RETRY_SQL = _GATED + """
SELECT invoice_id, account_id, user_id, email, run_ts FROM messages WHERE job = 'payment'
"""
ENQUEUE_MESSAGES_SQL = _OUT + """
SELECT job, template, account_id, user_id, invoice_id, auction_id, email, 'low' AS priority, run_ts
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY job, invoice_id, auction_id, user_id, anchor_ts) AS rn
      FROM classified WHERE outcome = 'queued' AND job <> 'payment') WHERE rn = 1
"""
AUDIT_TRAIL_SQL = _OUT + """
SELECT job, run_ts, account_id, user_id, username, email, doc_no, invoice_id, auction_id,
       CASE WHEN outcome = 'queued' THEN 'created' ELSE outcome END AS outcome
FROM classified
"""
RUN_STATISTICS_SQL = _GATED + f"""
SELECT j.job, TIMESTAMP '2024-01-15 12:00:00' AS run_ts,
       CASE j.job WHEN 'payment' THEN {_gate_sql('payment_reminder_frequency')}
                  WHEN 'pickup' THEN {_gate_sql('pickup_reminder_frequency')} ELSE TRUE END AS ran,
       COUNT(g.job) AS candidates,
       COUNT(g.job) FILTER (WHERE g.outcome = 'queued') AS queued,
       COUNT(g.job) FILTER (WHERE g.outcome = 'missing_email') AS missing_email,
       COUNT(g.job) FILTER (WHERE g.outcome = 'template_disabled') AS template_disabled,
       CASE WHEN j.job = 'registration'
            THEN COUNT(DISTINCT g.auction_id) FILTER (WHERE g.outcome = 'queued') END AS auctions
FROM (VALUES ('payment'), ('pickup'), ('registration')) j(job) LEFT JOIN gated g ON g.job = j.job
GROUP BY j.job
"""

CUSTOM_REGISTRATION_RUN_SQL = """
WITH acc AS (
  SELECT p.account_id, p.reg_reminder_email AS lead_hours FROM auction_parameters p
  JOIN account a ON a.id = p.account_id AND a.active <> 0
), anchors AS (
  SELECT a.id AS auction_id, a.account_id, a.sale_no, acc.lead_hours,
         CASE WHEN a.auction_type = 'T' THEN
           CASE WHEN a.id IN (SELECT auction_id FROM auction_cache) THEN
             (SELECT MIN(a.start_date_gmt + INTERVAL 72 HOUR + l.lot_num * INTERVAL 1 MINUTE)
              FROM auction_lot_item l WHERE l.auction_id = a.id AND l.lot_status_id IN (1, 2, 3)) END
           ELSE a.start_date_gmt END AS anchor_ts
  FROM auction a JOIN acc ON acc.account_id = a.account_id
  WHERE a.auction_status_id IN (1, 2) AND a.auction_type IN ('L', 'H', 'T')
), due AS (
  SELECT * FROM anchors WHERE anchor_ts BETWEEN
    CASE WHEN lead_hours > 24 THEN TIMESTAMP '2024-01-17 12:00:00' + lead_hours * INTERVAL 1 HOUR
         ELSE TIMESTAMP '2024-01-18 12:00:00' END
    AND TIMESTAMP '2024-01-18 12:00:00' + lead_hours * INTERVAL 1 HOUR
), off AS (
  SELECT account_id FROM email_template WHERE template = 'registration_approved' AND disabled <> 0
)
SELECT d.auction_id, d.account_id, b.user_id, d.anchor_ts, d.account_id || '-' || d.sale_no AS sale_number,
       'registration_approved' AS template,
       CASE WHEN u.email IS NULL OR u.email IN ('', '0') THEN 'missing_email'
            WHEN d.account_id IN (SELECT account_id FROM off) THEN 'template_disabled' ELSE 'queued' END AS outcome,
       TIMESTAMP '2024-01-18 12:00:00' AS run_ts
FROM due d JOIN auction_bidder b ON b.auction_id = d.auction_id
JOIN users u ON u.id = b.user_id AND u.user_status_id = 1 AND u.flag NOT IN (1, 2)
"""

_HOURLY_ANCHORS = auctions._ANCHORS_SQL
REGISTRATION_HOURLY_DAY_SQL = _HOURLY_ANCHORS + """
, runs AS (SELECT TIMESTAMP '2024-01-15 13:00:00' + k * INTERVAL 1 HOUR AS run_ts FROM range(24) r(k))
, due AS (
  SELECT r.run_ts, a.* FROM anchors a JOIN runs r ON a.anchor_ts BETWEEN
    CASE WHEN a.lead_hours > 24 THEN r.run_ts - INTERVAL 1 HOUR + a.lead_hours * INTERVAL 1 HOUR ELSE r.run_ts END
    AND r.run_ts + a.lead_hours * INTERVAL 1 HOUR
)
, status AS (
  SELECT account_id, MAX(disabled) AS disabled FROM email_template
  WHERE template = 'registration_reminder' GROUP BY account_id
)
, queued AS (
  SELECT d.run_ts, d.auction_id, ab.user_id, d.anchor_ts, d.account_id
  FROM due d JOIN auction_bidder ab ON ab.auction_id = d.auction_id
  JOIN users u ON u.id = ab.user_id AND u.user_status_id = 1 AND u.flag IS NOT NULL AND u.flag NOT IN (1, 2)
  LEFT JOIN status s ON s.account_id = d.account_id
  WHERE u.email IS NOT NULL AND u.email <> '' AND u.email <> '0' AND COALESCE(s.disabled, 0) = 0
)
SELECT auction_id, user_id, anchor_ts, account_id, MIN(run_ts) AS first_run_ts
FROM queued GROUP BY auction_id, user_id, anchor_ts, account_id
"""
