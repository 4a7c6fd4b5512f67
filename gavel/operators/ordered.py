"""Order-dependent columns computed without gathering a key in one task.

A window partitioned by a key sends all of that key's rows to one task,
and a window without a partition sends everything to one task.  These
helpers range-partition the rows instead (a distributed sort that splits
a heavy key over several partitions), fix the partitions with a
checkpoint, do the work inside each partition, and carry what crosses a
partition boundary through a table with one row per partition (or per key
and partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import work_root


def _placed(df: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )


def with_positions(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, ... in ``order``.

    Each row's position is its partition's offset plus its index inside the
    partition.  The offsets are one row per partition, so broadcasting them
    is bounded by the partition count.
    """
    fixed = _placed(df, order, partitions)
    part = F.col("_pid")
    indexed = fixed.withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(part, (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    return (
        indexed.join(F.broadcast(offsets), "_pid")
        .withColumn("pos", F.col("_offset") + F.col("_idx") + 1)
        .drop("_pid", "_idx", "_offset")
    )


def previous_value(
    df: DataFrame, key: list[str], order: list[str], value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in ``order`` (NULL for the first).

    Inside a partition this is a ``lag`` over the (key, partition) segment,
    which is at most one partition.  For a segment's first row, the value
    comes from the last row of the key's closest earlier segment: a table
    with one row per key and partition, where the carry is a ``lag`` over
    the key's segments.
    """
    fixed = _placed(df, key + order, partitions)
    seg = key + ["_pid"]
    inside = fixed.withColumn("_lag", F.lag(value).over(Window.partitionBy(*seg).orderBy(*order)))
    last = fixed.groupBy(*seg).agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    carry = last.select(
        *seg,
        F.last("_last", ignorenulls=True)
        .over(Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        inside.join(carry, seg)
        .withColumn(name, F.coalesce("_lag", "_carry"))
        .drop("_pid", "_lag", "_carry")
    )


def following_value(
    df: DataFrame, key: list[str], order: list[str], value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the first ``value`` that isn't NULL among the later rows of the same key in ``order``."""
    fixed = _placed(df, key + order, partitions)
    seg = key + ["_pid"]
    # read backwards, since a frame up to the end would be gone through again for every row
    later = Window.partitionBy(*seg).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    inside = fixed.withColumn("_next", F.last(value, ignorenulls=True).over(later))
    heads = fixed.where(F.col(value).isNotNull()).groupBy(*seg).agg(F.min_by(F.col(value), F.struct(*order)).alias("_head"))
    beyond = Window.partitionBy(*key).orderBy(F.desc("_pid")).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        fixed.select(*seg)
        .distinct()
        .join(heads, seg, "left")
        .select(*seg, F.last("_head", ignorenulls=True).over(beyond).alias("_carry"))
    )
    return inside.join(carry, seg).withColumn(name, F.coalesce("_next", "_carry")).drop("_pid", "_next", "_carry")


def earlier_maximum(
    df: DataFrame, key: list[str], order: list[str], value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the earlier rows of the same key in ``order`` (NULL for the first)."""
    fixed = _placed(df, key + order, partitions)
    seg = key + ["_pid"]
    before = Window.partitionBy(*seg).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = fixed.withColumn("_most", F.max(value).over(before))
    above = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    most = fixed.groupBy(*seg).agg(F.max(value).alias("_top"))
    carry = most.select(*seg, F.max("_top").over(above).alias("_carry"))
    return inside.join(carry, seg).withColumn(name, F.greatest("_most", "_carry")).drop("_pid", "_most", "_carry")
