"""Streaming intake of scheduler requests: dedupe and throttle.

Requests arrive in the order they are received.  A request may be
delivered again, with the same content and the same or a later
``received_at``.

* :func:`attempt_dedupe_stream` keeps each request once, at its first
  delivery, and counts its deliveries -- a streaming aggregation per
  request id (no watermark: a redelivery is recognised however late).
* :func:`throttle_stream` decides, per job and account, whether a request
  runs: only a full frequency after the last accepted request.  The state is one
  timestamp per key and the requests that may still be overtaken by others
  received before them.  A redelivery is decided again and
  always refused (its time is not after the last accepted one plus the
  frequency), so it never moves the state; the log keeps the decision of
  each request's first delivery.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators.ordered import earlier_maximum
from gavel.operators.schedule import FREQUENCY_COLUMN, accepted_requests, account_frequencies
from gavel.session import fresh_folder, work_root
from gavel.sources.tables import RAW_SCHEMAS, Tables
from gavel.streaming.sinks import BatchLog, run_until_caught_up, source_stream

DEDUPE_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("first_received_at", T.TimestampNTZType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)
_KEY = ["job", "account_id"]
_REQUEST = ["attempt_id", "job", "account_id", "requested_at", "received_at"]
LAST_SCHEMA = "job string, account_id bigint, last_accepted timestamp_ntz, query_id string, batch_id bigint"
WAITING_SCHEMA = (
    "attempt_id bigint, job string, account_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, "
    "query_id string, batch_id bigint"
)
# How long a request waits for others that were received before it.
DISORDER = timedelta(hours=1)
# Requests of a micro-batch that one task decides.
_TASK_ROWS = 500_000


def attempts_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return source_stream(spark, folder, "reminder_attempt", RAW_SCHEMAS["reminder_attempt"], files_per_batch)


def dedupe_attempts(stream: DataFrame) -> DataFrame:
    """Running per-request aggregate: first delivery's content, first arrival and deliveries."""
    first = F.min_by(F.struct("job", "account_id", "requested_at"), "received_at")
    return stream.groupBy("attempt_id").agg(
        first.alias("f"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select("attempt_id", "f.job", "f.account_id", "f.requested_at", "first_received_at", "deliveries")


def dedupe_log_view(spark: SparkSession, log: BatchLog) -> DataFrame:
    """The row of each request with the most deliveries (the log holds updates per batch)."""
    rows = log.read(spark, DEDUPE_SCHEMA)
    latest = F.max_by(F.struct(*[c for c in DEDUPE_SCHEMA.fieldNames() if c != "batch_id"]), F.struct("deliveries", "batch_id"))
    return rows.groupBy("attempt_id").agg(latest.alias("r")).select("r.*")


def start_attempt_dedupe(stream: DataFrame, log: BatchLog, checkpoint: str, processing_time: str | None = None):
    """Run the dedupe into ``log`` (see :func:`run_until_caught_up` for the trigger)."""
    writer = dedupe_attempts(stream).writeStream.outputMode("update").foreachBatch(log.write)
    return run_until_caught_up(writer, checkpoint, processing_time)


def attempt_dedupe_stream(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    """Scheduler requests read as a stream; each kept once with its delivery count."""
    root = fresh_folder(spark, "attempt-dedupe")
    log = BatchLog(f"{root}/log")
    start_attempt_dedupe(attempts_stream(spark, location, files_per_batch), log, f"{root}/checkpoint")
    return dedupe_log_view(spark, log)


def decide(requests: DataFrame, last: DataFrame, account: DataFrame) -> DataFrame:
    """Decide requests in order of arrival, given each key's last accepted time.

    An accepted request is later than every request that arrived before it:
    the others came within a frequency of an accepted one.  So only requests
    with a clock ahead of all earlier arrivals can be accepted.  Among these, the
    order of arrival is the order of their clocks, in which the batch throttle
    decides them without gathering a key.
    """
    first = F.min_by(F.struct(*_REQUEST), "received_at").alias("r")
    requests = requests.groupBy("attempt_id").agg(first).select("r.*").checkpoint()
    tasks = 1 + requests.count() // _TASK_ROWS
    free = F.col("last_accepted").isNull() | (
        F.col("requested_at") >= F.col("last_accepted") + F.make_dt_interval(hours=F.col("frequency"))
    )
    able = (
        requests.join(account_frequencies(account).where("frequency > 0"), _KEY)
        .join(last.select(*_KEY, "last_accepted"), _KEY, "left")
        .where(free)
        .drop("last_accepted")
    )
    ahead = earlier_maximum(able, _KEY, ["received_at", "attempt_id"], "requested_at", "latest", tasks)
    ahead = ahead.where("latest IS NULL OR requested_at > latest").drop("received_at", "latest")
    accepted = accepted_requests(ahead, tasks).where("accepted").select("attempt_id", "accepted")
    return requests.join(accepted, "attempt_id", "left").select(*_REQUEST, F.coalesce("accepted", F.lit(False)).alias("accepted"))


class ThrottleLog(BatchLog):
    """Decisions of the stream under ``path``, with what the next micro-batch needs beside them.

    Requests are decided in the order of ``received_at``.  Each waits until one
    received ``disorder`` later has come, so files may come in any order within
    that time; a request that comes later still is decided when it comes.  Every
    micro-batch writes each key's last accepted time and the requests that
    wait, and reads those of the micro-batch before it.  A replayed
    micro-batch therefore decides the same.
    """

    def __init__(self, path: str, account: DataFrame | None = None, disorder: timedelta = DISORDER):
        super().__init__(path)
        self.account, self.disorder = account, disorder
        self.last, self.waiting = BatchLog(f"{self.path}-last"), BatchLog(f"{self.path}-waiting")

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        before = (F.col("query_id") == query) & (F.col("batch_id") == batch_id - 1)
        last = self.last.read(spark, LAST_SCHEMA).where(before).select(*_KEY, "last_accepted")
        held = self.waiting.read(spark, WAITING_SCHEMA).where(before).select(*_REQUEST)
        work_root(spark)
        known = held.unionByName(df.select(*_REQUEST)).checkpoint()
        newest = known.agg(F.max("received_at")).first()[0]
        # without any request there is nothing to decide, but the state goes on to the next micro-batch
        ripe = F.coalesce(F.col("received_at") <= F.lit(newest and str(newest - self.disorder)).cast("timestamp_ntz"), F.lit(False))
        decided = decide(known.where(ripe | F.col("received_at").isNull()), last, self.account).checkpoint()
        accepted = decided.where("accepted").select(*_KEY, F.col("requested_at").alias("last_accepted"))
        self.last.write(last.unionByName(accepted).groupBy(*_KEY).agg(F.max("last_accepted").alias("last_accepted")), batch_id)
        self.waiting.write(known.where(~ripe & F.col("received_at").isNotNull()), batch_id)
        super().write(decided, batch_id)

    def open_requests(self, spark: SparkSession) -> DataFrame:
        """Requests that still wait, decided as if no other came before them."""
        newest = self.waiting.read(spark, WAITING_SCHEMA).agg(F.max_by("query_id", "batch_id"), F.max("batch_id")).first()
        latest = (F.col("query_id") == newest[0]) & (F.col("batch_id") == newest[1])
        held, last = self.waiting.read(spark, WAITING_SCHEMA), self.last.read(spark, LAST_SCHEMA)
        return decide(held.where(latest), last.where(latest), self.account)


def throttled_requests(stream: DataFrame) -> DataFrame:
    """The requests that the throttle decides: payment and pickup."""
    return stream.filter(F.col("job").isin(list(FREQUENCY_COLUMN))).select(*_REQUEST)


def decision_view(spark: SparkSession, log: ThrottleLog) -> DataFrame:
    """Each request's decision at its first delivery (earliest arrival, then batch), waiting requests included."""
    schema = T.StructType(DECISION_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    rows = log.read(spark, schema).select(*schema.fieldNames())
    rows = rows.unionByName(log.open_requests(spark).withColumn("batch_id", F.lit(2**62)))
    first = F.min_by(
        F.struct("attempt_id", "job", "account_id", "requested_at", "accepted"),
        F.struct("received_at", "batch_id"),
    )
    return rows.groupBy("attempt_id").agg(first.alias("r")).select("r.*")


def start_throttle(stream: DataFrame, log: ThrottleLog, checkpoint: str, processing_time: str | None = None):
    """Run the throttle into ``log`` (see :func:`run_until_caught_up` for the trigger)."""
    writer = throttled_requests(stream).writeStream.outputMode("append").foreachBatch(log.write)
    return run_until_caught_up(writer, checkpoint, processing_time)


def throttle_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None, disorder: timedelta = DISORDER
) -> DataFrame:
    """Scheduler requests read as a stream and throttled per job and account."""
    root = fresh_folder(spark, "throttle-stream")
    log = ThrottleLog(f"{root}/log", Tables.load(spark, location).account, disorder)
    start_throttle(attempts_stream(spark, location, files_per_batch), log, f"{root}/checkpoint")
    return decision_view(spark, log)


ATTEMPT_DEDUPE_STREAM_SQL = """
SELECT attempt_id, arg_min(job, received_at) AS job, arg_min(account_id, received_at) AS account_id,
       arg_min(requested_at, received_at) AS requested_at, MIN(received_at) AS first_received_at,
       COUNT(*) AS deliveries
FROM reminder_attempt GROUP BY attempt_id
"""

THROTTLE_STREAM_SQL = """
WITH RECURSIVE first AS (
  SELECT attempt_id, arg_min(job, received_at) AS job, arg_min(account_id, received_at) AS account_id,
         arg_min(requested_at, received_at) AS requested_at, MIN(received_at) AS received_at
  FROM reminder_attempt GROUP BY attempt_id
), req AS (
  SELECT d.*, CASE d.job WHEN 'payment' THEN a.payment_reminder_frequency ELSE a.pickup_reminder_frequency END AS f,
         ROW_NUMBER() OVER (PARTITION BY d.job, d.account_id ORDER BY d.received_at, d.attempt_id) AS rn
  FROM first d LEFT JOIN account a ON a.id = d.account_id
  WHERE d.job IN ('payment', 'pickup')
), walk AS (
  SELECT job, account_id, rn, attempt_id, requested_at, COALESCE(f > 0, FALSE) AS accepted,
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
