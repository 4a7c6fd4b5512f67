"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.tables import written


def _both(links: DataFrame) -> DataFrame:
    """Every link from either side."""
    pair = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
    return links.select(pair.alias("link")).select("link.*")


def _flat(links: DataFrame) -> bool:
    """Whether every node is either a root or linked with a root alone."""
    seen = _both(links).groupBy("u").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("m"))
    return seen.where("m < u AND n > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to, ``root``, for every node that isn't a root.

    ``edges`` holds pairs ``a, b`` in any direction; repeats, loops and
    nulls are ignored.  It is read several times, so it should be a table.
    Large-star and small-star steps alternate until every node is linked with
    its root alone: each joins every node with the minimum of its neighbours,
    so no task gathers a node's neighbours, and the edge count never grows.

    Each step is written as a table.  Its size is known then, and few edges
    take few tasks and no shuffle for a join.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while not _flat(links):
        both = _both(links)
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        # a node and its neighbours all get the smallest of them; repeats go once, at the end of the step
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = written(small.where("u <> v").distinct(), "components")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
