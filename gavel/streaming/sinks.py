"""Exactly-once batch sinks for streaming queries.

``foreachBatch`` hands every micro-batch to :class:`BatchLog`, which writes
it to its own partition in overwrite mode, named by the streaming query (which
keeps its id across restarts) and the batch.  A batch replayed after a failure
rewrites the same partition, so the log holds each batch once, and queries that
share a log keep out of each other's way; readers fold the log into the current
answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchLog:
    """An append-only, replay-safe log of micro-batch outputs under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        query = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        (
            df.withColumns({"query_id": F.lit(query), "batch_id": F.lit(batch_id).cast("bigint")})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("query_id", "batch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """The whole log; empty when no batch has written yet."""
        if not _is_dir(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def source_stream(spark: SparkSession, folder: str, table: str, schema, files_per_batch: int | None = None):
    """A file stream of one table's Parquet files.

    A table stored as a directory (``<folder>/<table>.parquet/part-*``)
    streams that directory; otherwise the stream takes the files of
    ``folder`` named ``<table>*.parquet`` (one file, or a table split into
    files as they arrive).  Files are taken oldest first;
    ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table_dir = f"{folder.rstrip('/')}/{table}.parquet"
    if _is_dir(spark, table_dir):
        return reader.option("pathGlobFilter", "*.parquet").parquet(table_dir)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def run_until_caught_up(writer, checkpoint: str, processing_time: str | None = None):
    """Start a streaming query on ``checkpoint``.

    By default it processes everything available, in batches, and stops
    (a backfill or a scheduled catch-up).  With ``processing_time`` (for
    example ``"1 minute"``) it keeps running with that trigger and the
    started query is returned for the caller to manage.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
    return query
