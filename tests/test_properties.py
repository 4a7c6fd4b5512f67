"""Properties that hold between operators on the shipped tables."""

import shutil
import tempfile

from pyspark.sql import functions as F

from gavel.operators import dispatch, pickup, schedule
from gavel.sources.tables import Tables
from gavel.streaming import attempts as sa
from tests.oracle import diff, rows_of_spark


def test_semi_join_pickup_equals_distinct_lines(spark, odd):
    t = Tables.load(spark, odd)
    semi = {r.invoice_id for r in pickup.invoices_awaiting_pickup(t).collect()}
    full = {r.invoice_id for r in pickup.pickup_lines(t).select("invoice_id").distinct().collect()}
    assert semi == full and semi


def test_outcomes_partition_the_candidates(spark, odd):
    t = Tables.load(spark, odd)
    cands = dispatch.candidates(t).groupBy("job").count().collect()
    out = dispatch.classify_outcomes(t).groupBy("job").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("outcome").isin("missing_email", "template_disabled", "queued")).alias("known"),
    ).collect()
    assert {r.job: r["count"] for r in cands} == {r.job: r.n for r in out} == {r.job: r.known for r in out}


def test_stream_throttle_equals_batch_on_time_ordered_requests(spark, data_root):
    src = f"{data_root}/sf0.01"
    t = Tables.load(spark, src)
    # Requests that arrive in the order they were made: received_at = requested_at.
    ordered = t.reminder_attempt.withColumn("received_at", F.col("requested_at"))
    dest = tempfile.mkdtemp(prefix="gavel-ordered-")
    shutil.copy(f"{src}/account.parquet", dest)
    # Written by Spark, so the table is a directory of part files.
    spark.read.parquet(f"{src}/reminder_attempt.parquet").withColumn(
        "received_at", F.col("requested_at")
    ).write.parquet(f"{dest}/reminder_attempt.parquet")
    batch = schedule.throttle(ordered, t.account)
    stream = sa.throttle_stream(spark, dest)
    assert diff(rows_of_spark(stream), rows_of_spark(batch.select(*stream.columns))) == ""
