"""Scheduler requests and run state: last run, frequency gate, throttle.

The scheduler delivers requests to run a job (``reminder_attempt``); a
request may be delivered again with the same content.  Each request carries
the run's clock (``requested_at``), the stored last run in the scheduler's
own zone and the script interval.

* :func:`resolve_last_run` -- the stored last run in GMT, else now minus
  the interval when it is non-zero, else the request cannot run;
* :func:`frequency_gate` -- payment and pickup also wait a full frequency
  (the main account's) after the stored last run;
* :func:`advance_state` -- the stored last run after each request;
* :func:`throttle` -- the same gate over a history, where each decision
  depends on the last *accepted* request of its key.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import reminder_name, shift_hours, to_gmt, truncate_to_second
from gavel.operators.ordered import following_value
from gavel.session import work_root

ATTEMPT_COLUMNS = [
    "attempt_id",
    "job",
    "account_id",
    "requested_at",
    "received_at",
    "last_run_local",
    "script_interval_hours",
]
SCHEDULER_ZONE = "-05:00"
FREQUENCY_COLUMN = {"payment": "payment_reminder_frequency", "pickup": "pickup_reminder_frequency"}


def main_account_settings(account: DataFrame) -> DataFrame:
    """The main account's frequencies: at most one row; two main accounts are an error.

    A global aggregate over the (tenant-sized) main rows, so the result is a
    single row by construction and safe to broadcast anywhere.
    """
    main = account.filter(F.col("is_main") == 1)
    one = main.agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("id").alias("account_id"),
        F.max("payment_reminder_frequency").alias("payment_frequency_hours"),
        F.max("pickup_reminder_frequency").alias("pickup_frequency_hours"),
    )
    # in the filter, so that the check runs whichever columns are read
    single = F.when(F.col("_n") > 1, F.raise_error(F.lit("more than one main account"))).otherwise(F.col("_n") > 0)
    return one.filter(single).select("account_id", "payment_frequency_hours", "pickup_frequency_hours")


def replace_by_key(base: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Keyed upsert: rows of ``updates`` replace rows of ``base`` with the same key whole.

    ``updates`` must be unique on ``key``.
    """
    return base.join(updates.select(*key), key, "left_anti").unionByName(updates)


def latest_delivery(attempts: DataFrame) -> DataFrame:
    """One row per attempt: its delivery with the greatest ``received_at``.

    Deliveries applied in arrival order, each replacing the earlier row of
    its attempt, leave exactly this.  ``max_by`` merges map-side, so a
    much-redelivered attempt never gathers in one task.
    """
    row = F.max_by(F.struct(*ATTEMPT_COLUMNS), "received_at")
    return attempts.groupBy("attempt_id").agg(row.alias("r")).select("r.*")


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt id (redeliveries carry the same content)."""
    return latest_delivery(attempts)


def to_gmt_report(attempts: DataFrame, zone: str = SCHEDULER_ZONE) -> DataFrame:
    """Stored last-run times converted from the scheduler's zone to GMT, whole seconds."""
    return (
        distinct_attempts(attempts)
        .filter(F.col("last_run_local").isNotNull())
        .select("attempt_id", "last_run_local", to_gmt("last_run_local", zone).alias("last_run_gmt"))
    )


def with_last_run(attempts: DataFrame, zone: str = SCHEDULER_ZONE) -> DataFrame:
    """Distinct attempts with ``now_ts``, ``stored_last_run`` (GMT), ``last_run`` and ``can_run``."""
    interval = F.col("script_interval_hours")
    return (
        distinct_attempts(attempts)
        .withColumn("now_ts", truncate_to_second("requested_at"))
        .withColumn("stored_last_run", to_gmt("last_run_local", zone))
        .withColumn(
            "last_run",
            F.coalesce(
                F.col("stored_last_run"),
                F.when(interval.isNotNull() & (interval != 0), shift_hours("now_ts", -interval)),
            ),
        )
        .withColumn("can_run", F.col("last_run").isNotNull())
    )


def resolve_last_run(attempts: DataFrame, zone: str = SCHEDULER_ZONE) -> DataFrame:
    """Per request: the last run its job would use (stored in GMT, else now minus the interval)."""
    return with_last_run(attempts, zone).select("attempt_id", "job", "account_id", "now_ts", "last_run", "can_run")


def main_frequency(account: DataFrame) -> DataFrame:
    """(job, frequency) rows of the main account, for payment and pickup."""
    s = main_account_settings(account)
    return s.select(
        F.explode(
            F.array(
                F.struct(F.lit("payment").alias("job"), F.col("payment_frequency_hours").alias("frequency")),
                F.struct(F.lit("pickup").alias("job"), F.col("pickup_frequency_hours").alias("frequency")),
            )
        ).alias("f")
    ).select("f.*")


def gated(attempts: DataFrame, account: DataFrame, zone: str = SCHEDULER_ZONE) -> DataFrame:
    """Payment and pickup requests with the gate's columns.

    ``frequency_undefined`` -- the main account's frequency is NULL or not
    above 0; ``timeout_not_expired`` -- a stored last run exists and now is
    before it plus the frequency; ``due`` -- neither, and a last run exists.
    The frequency side has two rows, so it is broadcast.
    """
    f = F.col("frequency")
    return (
        with_last_run(attempts, zone)
        .filter(F.col("job").isin(list(FREQUENCY_COLUMN)))
        .join(F.broadcast(main_frequency(account)), "job", "left")
        .withColumn("frequency_undefined", f.isNull() | (f <= 0))
        .withColumn(
            "timeout_not_expired",
            F.coalesce(
                F.col("stored_last_run").isNotNull() & (F.col("now_ts") < shift_hours("stored_last_run", f)),
                F.lit(False),
            ),
        )
        .withColumn("due", F.col("can_run") & ~F.col("frequency_undefined") & ~F.col("timeout_not_expired"))
    )


def frequency_gate(attempts: DataFrame, account: DataFrame, zone: str = SCHEDULER_ZONE) -> DataFrame:
    """Per payment or pickup request: whether the gate lets it run, with both refusal reasons."""
    return gated(attempts, account, zone).select(
        "attempt_id", "job", "account_id", "frequency_undefined", "timeout_not_expired", "due"
    )


def advance_state(attempts: DataFrame, account: DataFrame, zone: str = SCHEDULER_ZONE) -> DataFrame:
    """The stored last run after each request, judged on its own: now if it ran, else unchanged."""
    base = with_last_run(attempts, zone)
    gate = gated(attempts, account, zone).select("attempt_id", F.col("due").alias("_due"))
    ran = F.when(F.col("job").isin(list(FREQUENCY_COLUMN)), F.coalesce("_due", F.lit(False))).otherwise(
        F.col("can_run")
    )
    return (
        base.join(gate, "attempt_id", "left")
        .withColumn("ran", ran)
        .select(
            "attempt_id",
            "job",
            "account_id",
            "ran",
            F.when(F.col("ran"), F.col("now_ts")).otherwise(F.col("stored_last_run")).alias("new_last_run"),
        )
    )


def account_frequencies(account: DataFrame) -> DataFrame:
    """(job, account_id, frequency) for payment and pickup, from each account's own settings."""
    return account.select(
        F.col("id").alias("account_id"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(job).alias("job"), F.col(column).alias("frequency"))
                    for job, column in FREQUENCY_COLUMN.items()
                ]
            )
        ).alias("f"),
    ).select("f.job", "account_id", "f.frequency")


THROTTLE_SCHEMA = "attempt_id bigint, job string, account_id bigint, requested_at timestamp_ntz, accepted boolean"
_SUMMARY_SCHEMA = "job string, account_id bigint, pid int, attempt_id bigint, idx long, t long, free long"
_HOUR = 3_600_000_000


def _micros(series: pd.Series) -> np.ndarray:
    return series.to_numpy(dtype="datetime64[us]").astype(np.int64)


def _next_accepted(t: np.ndarray, f: int) -> np.ndarray:
    """For each request, the index of the first request a full frequency later."""
    return np.searchsorted(t, t + f * _HOUR, side="left")


def _summarise_segment(pdf: pd.DataFrame) -> pd.DataFrame:
    """How one key's segment (its rows in one range partition) maps an entry to an exit.

    A segment is entered with the key's last accepted time L from earlier
    segments (L is at most the segment's first time), and its first accepted
    request is the first at or after L + f.  That index lies between 0 and
    k, the first request a full frequency after the segment start, so only
    entries 0..k are listed, each with the earliest time at which a later
    segment may accept a request again.  Without a frequency there are none.
    """
    pdf = pdf.sort_values(["requested_at", "attempt_id"], kind="mergesort")
    f = pdf["frequency"].iloc[0]
    if pd.isna(f) or f <= 0:
        pdf = pdf.iloc[:0]
    t = _micros(pdf["requested_at"])
    m = len(t)
    nxt = _next_accepted(t, int(f)) if m else t
    last = t.copy()
    for i in range(m - 1, -1, -1):
        if nxt[i] < m:
            last[i] = last[nxt[i]]
    pdf = pdf.assign(idx=np.arange(m), t=t, free=last + (int(f) * _HOUR if m else 0))
    return pdf.loc[pdf["idx"] <= (nxt[0] if m else 0), ["job", "account_id", "pid", "attempt_id", "idx", "t", "free"]]


def _entries(summaries: DataFrame, partitions: int) -> DataFrame:
    """The entry that each segment's chain really takes; segments that accept nothing have no row.

    Every possible entry points to the first request of a later segment that
    its chain accepts.  The pointers are followed from a key's first request
    in steps that double, so a key over n segments takes about log2(n)
    rounds of joins, and none of them gathers a key.
    """
    key = ["job", "account_id"]
    asked = summaries.select(*key, F.col("free").alias("t"), "attempt_id", F.lit(None).cast("long").alias("found"))
    offered = summaries.select(*key, "t", "attempt_id", F.col("attempt_id").alias("found"))
    # a question comes before the requests of its own time
    both = asked.withColumn("kind", F.lit(0)).unionByName(offered.withColumn("kind", F.lit(1)))
    pointed = following_value(both, key, ["t", "kind", "attempt_id"], "found", "target", partitions)
    hops = pointed.where("kind = 0 AND target IS NOT NULL").select(F.col("attempt_id").alias("source"), "target").checkpoint()
    taken = summaries.where("idx = 0").groupBy(*key).agg(F.min_by("attempt_id", "pid").alias("source")).select("source")
    while True:
        further = taken.join(hops, "source").select(F.col("target").alias("source")).checkpoint()
        if further.isEmpty():
            break
        taken = taken.union(further)
        onward = hops.select(F.col("source").alias("target"), F.col("target").alias("end"))
        hops = hops.join(onward, "target").select("source", F.col("end").alias("target")).checkpoint()
    chosen = taken.withColumnRenamed("source", "attempt_id")
    return summaries.join(chosen, "attempt_id", "left_semi").select(*key, "pid", F.col("idx").alias("entry"))


def _mark_segment(pdf: pd.DataFrame) -> pd.DataFrame:
    """Accept the chain of one segment from its chosen entry."""
    pdf = pdf.sort_values(["requested_at", "attempt_id"], kind="mergesort")
    t = _micros(pdf["requested_at"])
    m = len(t)
    accepted = np.zeros(m, dtype=bool)
    entry = pdf["entry"].iloc[0]
    if pd.notna(entry):
        nxt = _next_accepted(t, int(pdf["frequency"].iloc[0]))
        i = int(entry)
        while i < m:
            accepted[i] = True
            i = nxt[i]
    return pd.DataFrame(
        {
            "attempt_id": pdf["attempt_id"].to_numpy(),
            "job": pdf["job"].to_numpy(),
            "account_id": pdf["account_id"].to_numpy(),
            "requested_at": pdf["requested_at"].to_numpy(),
            "accepted": accepted,
        }
    )


def _summarise_partition(batches):
    """Summaries of every segment of one range partition (no shuffle needed)."""
    frames = [batch for batch in batches if len(batch)]
    if frames:
        pdf = pd.concat(frames, ignore_index=True)
        for _, seg in pdf.groupby(["job", "account_id", "pid"], sort=False, dropna=False):
            yield _summarise_segment(seg)


def _mark_partition(batches):
    """Accepted flags of every segment of one range partition, entries attached."""
    frames = [batch for batch in batches if len(batch)]
    if frames:
        pdf = pd.concat(frames, ignore_index=True)
        for _, seg in pdf.groupby(["job", "account_id", "pid"], sort=False, dropna=False):
            yield _mark_segment(seg)


# Largest entry table (one row per key and partition) sent to every task.
ENTRY_BROADCAST_ROWS = 1_000_000


def throttle(attempts: DataFrame, account: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per (job, account), accept a request only a full frequency after the last accepted one."""
    reqs = distinct_attempts(attempts).filter(F.col("job").isin(list(FREQUENCY_COLUMN)))
    keyed = reqs.select("attempt_id", "job", "account_id", "requested_at").join(
        account_frequencies(account), ["job", "account_id"], "left"
    )
    return accepted_requests(keyed, partitions)


def accepted_requests(keyed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decide requests (``attempt_id``, ``job``, ``account_id``, ``requested_at``, ``frequency``) in time order.

    Each decision depends on the last *accepted* request, a recurrence that
    no window function expresses.  It is computed exactly from summaries of
    a key's segments:

    1. requests are range-partitioned and sorted by (job, account, time),
       which splits a busy key over several partitions, and checkpointed so
       the partitions stay fixed;
    2. each partition summarises its (key) segments in place: for every
       possible entry (only requests within one frequency of the segment
       start can be the first accepted one) when the next request may be
       accepted;
    3. the entries that chains really take are found by following pointers
       between segments in steps that double;
    4. each partition marks the chains from its segments' entries.  The
       entry table has at most one row per key and partition; it is broadcast
       (keeping the partitions in place) only when its counted size is
       within :data:`ENTRY_BROADCAST_ROWS`, and otherwise joined by a
       shuffle with each segment handled as its own group.

    No task holds more than one range partition of requests, also where
    thousands of requests fall within one frequency.  ``attempt_id`` is unique.
    """
    spark = keyed.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["job", "account_id", "requested_at", "attempt_id"]
    work_root(spark)
    placed = keyed.repartitionByRange(n, *order).withColumn("pid", F.spark_partition_id()).checkpoint()
    segment = ["job", "account_id", "pid"]
    summaries = placed.mapInPandas(_summarise_partition, _SUMMARY_SCHEMA).checkpoint()
    entries = _entries(summaries, n).checkpoint()
    if entries.count() <= ENTRY_BROADCAST_ROWS:
        return placed.join(F.broadcast(entries), segment, "left").mapInPandas(_mark_partition, THROTTLE_SCHEMA)
    return placed.join(entries, segment, "left").groupBy(*segment).applyInPandas(_mark_segment, THROTTLE_SCHEMA)


def reminder_name_report(email_template: DataFrame) -> DataFrame:
    """Each template's reminder name: first underscore-separated token, lower case."""
    return email_template.select("account_id", "template", reminder_name("template").alias("name"))


# The grouped pandas function travels to Python workers by value, so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLACE_BY_KEY_SQL = """
SELECT attempt_id, job, account_id, requested_at, received_at, last_run_local, script_interval_hours
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY attempt_id ORDER BY received_at DESC) AS rn
      FROM reminder_attempt) WHERE rn = 1
"""

TO_GMT_SQL = f"""
SELECT attempt_id, last_run_local,
       date_trunc('second', last_run_local + INTERVAL 5 HOUR) AS last_run_gmt
FROM ({REPLACE_BY_KEY_SQL}) WHERE last_run_local IS NOT NULL
"""

_RESOLVED = f"""
SELECT *, CASE WHEN stored_last_run IS NOT NULL THEN stored_last_run
               WHEN script_interval_hours IS NOT NULL AND script_interval_hours <> 0
               THEN now_ts - script_interval_hours * INTERVAL 1 HOUR END AS last_run
FROM (SELECT *, date_trunc('second', requested_at) AS now_ts,
             date_trunc('second', last_run_local + INTERVAL 5 HOUR) AS stored_last_run
      FROM ({REPLACE_BY_KEY_SQL}))
"""

RESOLVE_LAST_RUN_SQL = f"""
SELECT attempt_id, job, account_id, now_ts, last_run, last_run IS NOT NULL AS can_run FROM ({_RESOLVED})
"""

_GATED = f"""
SELECT r.*, f,
       (f IS NULL OR f <= 0) AS frequency_undefined,
       COALESCE(stored_last_run IS NOT NULL AND now_ts < stored_last_run + f * INTERVAL 1 HOUR, FALSE)
         AS timeout_not_expired
FROM ({_RESOLVED}) r
LEFT JOIN (SELECT 'payment' AS job, payment_reminder_frequency AS f FROM account WHERE is_main = 1
           UNION ALL
           SELECT 'pickup', pickup_reminder_frequency FROM account WHERE is_main = 1) m ON m.job = r.job
WHERE r.job IN ('payment', 'pickup')
"""

FREQUENCY_GATE_SQL = f"""
SELECT attempt_id, job, account_id, frequency_undefined, timeout_not_expired,
       last_run IS NOT NULL AND NOT frequency_undefined AND NOT timeout_not_expired AS due
FROM ({_GATED})
"""

ADVANCE_STATE_SQL = f"""
WITH g AS ({FREQUENCY_GATE_SQL}), r AS ({_RESOLVED})
SELECT r.attempt_id, r.job, r.account_id,
       CASE WHEN r.job IN ('payment', 'pickup') THEN COALESCE(g.due, FALSE) ELSE r.last_run IS NOT NULL END AS ran,
       CASE WHEN (CASE WHEN r.job IN ('payment', 'pickup') THEN COALESCE(g.due, FALSE)
                       ELSE r.last_run IS NOT NULL END) THEN r.now_ts ELSE r.stored_last_run END AS new_last_run
FROM r LEFT JOIN g ON g.attempt_id = r.attempt_id
"""

THROTTLE_SQL = f"""
WITH RECURSIVE req AS (
  SELECT d.attempt_id, d.job, d.account_id, d.requested_at,
         CASE d.job WHEN 'payment' THEN a.payment_reminder_frequency ELSE a.pickup_reminder_frequency END AS f,
         ROW_NUMBER() OVER (PARTITION BY d.job, d.account_id ORDER BY d.requested_at, d.attempt_id) AS rn
  FROM ({REPLACE_BY_KEY_SQL}) d LEFT JOIN account a ON a.id = d.account_id
  WHERE d.job IN ('payment', 'pickup')
), walk AS (
  SELECT job, account_id, rn, attempt_id, requested_at,
         COALESCE(f > 0, FALSE) AS accepted,
         CASE WHEN COALESCE(f > 0, FALSE) THEN requested_at END AS last_acc
  FROM req WHERE rn = 1
  UNION ALL
  SELECT r.job, r.account_id, r.rn, r.attempt_id, r.requested_at,
         COALESCE(r.f > 0 AND (w.last_acc IS NULL OR r.requested_at >= w.last_acc + r.f * INTERVAL 1 HOUR), FALSE),
         CASE WHEN COALESCE(r.f > 0 AND (w.last_acc IS NULL OR r.requested_at >= w.last_acc + r.f * INTERVAL 1 HOUR),
                            FALSE) THEN r.requested_at ELSE w.last_acc END
  FROM walk w JOIN req r ON r.job = w.job AND r.account_id = w.account_id AND r.rn = w.rn + 1
)
SELECT attempt_id, job, account_id, requested_at, accepted FROM walk
"""

REMINDER_NAME_SQL = """
SELECT account_id, template, lower(split_part(template, '_', 1)) AS name FROM email_template
"""

MAIN_ACCOUNT_SETTINGS_SQL = """
SELECT id AS account_id, payment_reminder_frequency AS payment_frequency_hours,
       pickup_reminder_frequency AS pickup_frequency_hours
FROM account WHERE is_main = 1
"""


def scheduler_delivery_lag(attempts: DataFrame, late_hours: int = 1) -> DataFrame:
    """Per job: requests, redeliveries, requests first delivered late, and the longest delay
    (whole seconds elapsed).

    A request is late when its first delivery came more than ``late_hours``
    after its clock; the scheduler intake and the throttle see such
    requests out of time order.
    """
    first = attempts.groupBy("attempt_id").agg(
        F.any_value("job").alias("job"),
        F.min("requested_at").alias("requested_at"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    delay = F.timestamp_diff("MICROSECOND", "requested_at", "first_received_at")
    return first.groupBy("job").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("redeliveries"),
        F.count_if(delay > F.lit(late_hours * 3_600_000_000)).alias("late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


SCHEDULER_DELIVERY_LAG_SQL = """
WITH first AS (
  SELECT attempt_id, ANY_VALUE(job) AS job, MIN(requested_at) AS requested_at,
         MIN(received_at) AS first_received_at, COUNT(*) AS deliveries
  FROM reminder_attempt GROUP BY attempt_id
)
SELECT job, COUNT(*) AS requests, SUM(deliveries) - COUNT(*) AS redeliveries,
       COUNT(*) FILTER (WHERE epoch_us(first_received_at) - epoch_us(requested_at) > 3600000000) AS late,
       CAST(FLOOR(MAX(epoch_us(first_received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT)
         AS max_delay_seconds
FROM first GROUP BY job
"""
