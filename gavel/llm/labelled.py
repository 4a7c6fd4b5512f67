"""Labelled documents for training: a bounded sample, and the rows kept apart for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_rows(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id`` and ``label`` of up to ``per_class`` documents of each class, chosen by hash."""
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        (F.col("label").isin(0, 1)) & ~held_out()
    )
    order = F.xxhash64("doc_id")
    return (
        rows.where("label = 0")
        .orderBy(order, "doc_id")
        .limit(per_class)
        .union(rows.where("label = 1").orderBy(order, "doc_id").limit(per_class))
        .distinct()
    )
