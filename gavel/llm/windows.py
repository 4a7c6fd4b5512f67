"""Word windows as Spark columns: hashes of consecutive words, and their join with a smaller table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table of more windows is joined by a shuffle instead of being sent to every task.
BROADCAST_WINDOWS = 2_000_000


def window_hashes(tokens: Column, size: int) -> Column:
    """Hash of every run of ``size`` tokens; empty for fewer tokens."""
    at = F.sequence(F.lit(0), F.size(tokens) - size)
    hashed = F.transform(at, lambda i: F.xxhash64(*[F.get(tokens, i + j) for j in range(size)]))
    return F.when(F.size(tokens) >= size, hashed).otherwise(F.array().cast("array<bigint>"))


def joined(windows: DataFrame, known: DataFrame, on: str) -> DataFrame:
    """Inner join with ``known``, which is counted first and broadcast only if it is small."""
    small = known.count() <= BROADCAST_WINDOWS
    return windows.join(F.broadcast(known) if small else known, on)
