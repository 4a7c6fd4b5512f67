"""Exact nearest neighbours of a set of query vectors among all vectors.

Queries and candidates are dealt into blocks, and every pair of blocks is one
tile of the distance matrix.  Inside a tile all vectors are rounded to int8,
so one matrix product gives every distance up to a known rounding error.
Only pairs that this error leaves in the running are computed again from the
original numbers.  The tiles' short sorted lists are merged at the end.
"""

from __future__ import annotations

import heapq
import sys
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 16_384
_STRIP = 256


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """int8 values, their scale, and each vector's distance from its rounded form."""
    scale = np.abs(vectors).max() / 127
    values = np.rint(vectors / scale).astype(np.int8)
    return values, scale, np.linalg.norm(vectors - values * scale, axis=1)


def _tile(k: int):
    def run(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(candidates) and len(queries):
            ids, x = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]).astype(np.float64)
            asked, q = queries["vec_id"].to_numpy(), np.stack(queries["vector"]).astype(np.float64)
            (xi, xs, xe), (qi, qs, qe) = _rounded(x), _rounded(q)
            # sums of int8 products are exact in either type
            exact = np.float32 if x.shape[1] < 1000 else np.float64
            xi, qi = xi.astype(exact), qi.astype(exact)
            xn = (xi.astype(np.float64) ** 2).sum(1) * xs**2
            for at in range(0, len(q), _STRIP):
                part = slice(at, at + _STRIP)
                qn = (qi[part].astype(np.float64) ** 2).sum(1) * qs**2
                near = np.sqrt(np.maximum(qn[:, None] + xn - 2 * qs * xs * (qi[part] @ xi.T), 0))
                slack = (qe[part, None] + xe) * (1 + 1e-9) + 1e-7 * (np.sqrt(xn) + np.sqrt(qn)[:, None])
                own = asked[part, None] == ids
                most = np.where(own, np.inf, near + slack)
                bound = np.partition(most, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for i, left in enumerate((near - slack <= bound[:, None]) & ~own):
                    found = np.flatnonzero(left)
                    score = np.sqrt(((x[found] - q[at + i]) ** 2).sum(1))
                    best = np.lexsort((ids[found], score))[:k]
                    rows.append((asked[at + i], score[best], ids[found][best]))
        return pd.DataFrame(rows, columns=["query_id", "scores", "ids"])

    return run


def _merge(k: int):
    def run(lists: pd.DataFrame) -> pd.DataFrame:
        ordered = heapq.merge(*(zip(s, i) for s, i in zip(lists["scores"], lists["ids"])))
        best = [(rank, vec, score) for rank, (score, vec) in enumerate(islice(ordered, k), 1)]
        out = pd.DataFrame(best, columns=["rank", "vec_id", "score"])
        out.insert(0, "query_id", lists["query_id"].iloc[0])
        return out

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance, without the query's own ``vec_id``.

    Both tables hold ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the distance in double
    precision; of equally near vectors the smaller ``vec_id`` comes first.

    Vectors that are null, empty, zero or hold a null or non-finite number
    take no part, nor do rows without a ``vec_id``.  Of rows that repeat a
    ``vec_id`` the smallest vector counts.  Vectors of different length are
    never compared.  Other columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        return (
            df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
            .where("vec_id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x <> 0)")
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
            .withColumn("dims", F.size("vector"))
        )

    candidates, asked = usable(vectors), usable(queries)
    spark = vectors.sparkSession
    # enough blocks to occupy the cluster, none of them larger than BLOCK
    columns = max(vectors.count() // BLOCK + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = queries.count() // BLOCK + 1

    def blocks(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        )

    tile = ["dims", "row", "column"]
    lists = (
        blocks(candidates, "column", columns, "row", rows)
        .groupBy(*tile)
        .cogroup(blocks(asked, "row", rows, "column", columns).groupBy(*tile))
        .applyInPandas(_tile(k), "query_id long, scores array<double>, ids array<long>")
    )
    return lists.groupBy("query_id").applyInPandas(_merge(k), "query_id long, rank int, vec_id long, score double")


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of ``embeddings``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
