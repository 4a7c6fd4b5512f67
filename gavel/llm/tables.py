"""Intermediate results kept in the shared folder, where a lost executor can't take them along."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gavel.session import fresh_folder


# Python functions get their rows in batches of about so many bytes while a table is written.
BATCH_BYTES = 4 << 20
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python in small batches meanwhile.

    A batch is held several times over, by Spark and by Python.  Short rows fill none of this size; of
    whole texts, the usual number of rows makes tens of megabytes.
    """
    usual = spark.conf.get(_BATCH)
    spark.conf.set(_BATCH, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH, usual)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a Parquet table of its own below the shared folder and read back."""
    path = fresh_folder(df.sparkSession, label)
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
