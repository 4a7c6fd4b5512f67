"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Scores are inner products.  Anchors and rows meet in blocks, and every block
is searched as a threshold join.  Its rows are indexed by dimension, without
the last dimensions of a row where those alone can't reach the threshold.
Scores add up list by list, and a pair is dropped as soon as the rest of both
vectors can't make up what it lacks.  A search starts at a high threshold and
lowers it for those anchors that have found too little.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.tables import written

STEPS = 256
BLOCK = 16_384
# Anchors searched at once, and parts into which the dimensions are cut.
_STRIP, _PARTS = 128, 4
# A search starts where few vectors of random direction score, and goes on at half of that.
_FIRST, _LOWER = 4.0, 0.5
_PAIR = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
# Rounding of float sums, as a part of the largest score possible.
_SLACK = 1e-9


def _rest(x: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Norm of every vector from each cut on."""
    return np.stack([np.sqrt((x[:, at:] ** 2).sum(1)) for at in cuts], axis=1)


class Block:
    """Rows indexed by dimension."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.exact, self.x = ids, x, x.astype(np.float64)
        step = -(-x.shape[1] // _PARTS)
        self.cuts = [*range(0, x.shape[1], step), x.shape[1]]
        self.rest = _rest(self.x, self.cuts)

    def reaching(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and exact score of every pair that scores the anchor's ``least`` or more."""
        q = anchors.astype(np.float64)
        ahead = _rest(q, self.cuts)
        need = least - _SLACK * ahead[:, 0] * self.rest[:, 0].max()
        # a row stands in the lists up to the part from which on it can't reach any anchor by itself
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.where(ahead > 0, need[:, None] / ahead, np.where(need <= 0, -np.inf, np.inf)[:, None]).min(0)
        parts = (self.rest >= reach)[:, :-1].sum(1)
        order = np.argsort(-parts, kind="stable")
        order = order[parts[order] > 0]
        scores, parts = np.zeros((len(q), len(order))), parts[order]
        for k, (start, end) in enumerate(zip(self.cuts, self.cuts[1:])):
            listed = int((parts > k).sum())
            scores[:, :listed] += q[:, start:end] @ self.x[order[:listed], start:end].T
            done = np.minimum(parts, k + 1)
            alive = scores + ahead[:, done] * self.rest[order, done] >= need[:, None]
            left = alive.any(0)
            order, scores, parts, alive = order[left], scores[:, left], parts[left], alive[:, left]
        at, row = np.nonzero(alive)
        row = order[row]
        exact = np.concatenate(
            [
                (anchors[at[i : i + BLOCK]] * self.exact[row[i : i + BLOCK]]).sum(1)
                for i in range(0, max(len(at), 1), BLOCK)
            ]
        )
        enough = exact >= least[at]
        return at[enough], row[enough], exact[enough]


def _numbers(column: pd.Series) -> np.ndarray:
    return np.stack(column) if len(column) else np.empty((0, 1), dtype=np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, of equal ones those with the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _first_positives(k: int):
    """Per anchor, the ``k`` best rows of its own label within one block."""

    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        same = rows.groupby("label") if len(rows) else {}
        labels = set(rows["label"])
        for label, asking in anchors.groupby("label"):
            if label not in labels:
                continue
            near = same.get_group(label)
            block = Block(near["vec_id"].to_numpy(), _numbers(near["x"]))
            for at in range(0, len(asking), _STRIP):
                own, q = asking["vec_id"].to_numpy()[at : at + _STRIP], _numbers(asking["x"][at : at + _STRIP])
                most = np.sqrt((q.astype(float) ** 2).sum(1)) * block.rest[:, 0].max()
                open_, factor = np.arange(len(own)), _FIRST / np.sqrt(q.shape[1])
                while len(open_):
                    last = factor < 0.01
                    least = -2 * most[open_] - 1 if last else factor * most[open_]
                    anchor, row, scores = block.reaching(q[open_], least)
                    ids, left = block.ids[row], []
                    edges = np.searchsorted(anchor, np.arange(len(open_) + 1))
                    for i, (start, end) in enumerate(zip(edges, edges[1:])):
                        part = np.arange(start, end)
                        part = part[ids[part] != own[open_[i]]]
                        if len(part) < k and not last:
                            left.append(open_[i])
                            continue
                        part = part[_best(ids[part], scores[part], k)]
                        found += zip([own[open_[i]]] * len(part), ids[part], scores[part])
                    open_, factor = np.array(left, dtype=int), factor * _LOWER
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")

    return run


def _first_negatives(k: int, percent: int):
    """Per anchor and positive, the ``k`` best rows of other labels inside the positive's window, in one block."""

    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = Block(rows["vec_id"].to_numpy(), _numbers(rows["x"])) if len(rows) else None
        labels = rows["label"].to_numpy()
        for at in range(0, len(anchors) if block else 0, _STRIP):
            part = anchors.iloc[at : at + _STRIP]
            q, own = _numbers(part["x"]), part["label"].to_numpy()
            windows = [list(zip(*both)) for both in zip(part["positive_ids"], part["positive_scores"])]
            lowest = np.array([scores.min() for scores in part["positive_scores"]], dtype=np.float64)
            # windows of positives below zero are empty
            open_, share = np.arange(len(part)), (100 + percent) // 2
            while len(open_):
                last = share <= percent
                least = np.maximum(lowest[open_], 0) * (percent if last else share) / 100
                anchor, row, scores = block.reaching(q[open_], np.floor(least))
                other = labels[row] != own[open_[anchor]]
                anchor, row, scores = anchor[other], row[other], scores[other]
                edges, left = np.searchsorted(anchor, np.arange(len(open_) + 1)), []
                for i, (start, end) in enumerate(zip(edges, edges[1:])):
                    best = start + _best(block.ids[row[start:end]], scores[start:end], end - start)
                    score, hits, full = scores[best], [], True
                    for positive, top in windows[open_[i]]:
                        first = np.searchsorted(-score, -top)
                        inside = best[first : first + k]
                        inside = inside[100 * scores[inside] >= percent * top]
                        full &= len(inside) == k or last
                        own_id = part["vec_id"].iat[open_[i]]
                        hits += [(own_id, positive, top, block.ids[row[j]], scores[j]) for j in inside]
                    if full:
                        found += hits
                    else:
                        left.append(open_[i])
                open_, share = np.array(left, dtype=int), percent
        return pd.DataFrame(found, columns=_PAIR, dtype="int64")

    return run


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """Rows of other labels that score between ``percent`` of a positive's score and that score.

    Both tables hold ``vec_id``, ``label`` and ``embedding``, whose numbers
    are rounded down to whole 256ths and counted in them.  Scores are inner
    products with the anchor; higher ones come first, equal ones by smaller
    ``vec_id``.  An anchor's positives are the first rows of its label but
    itself.  Returns for each anchor and positive its first ``negatives``
    (all, if fewer): ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or label take no part, nor do vectors that are null,
    empty, hold a null or non-finite number, or are so long that an inner
    product could exceed 2**62.  Of rows that repeat a ``vec_id`` the one
    with the smallest vector and label counts.  Vectors of different length
    are never compared.  Other columns are ignored.
    """
    spark = rows.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        whole = F.transform("v", lambda c: F.floor(c * STEPS))
        return (
            df.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
            .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(v) > 0")
            .where(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
            .where(F.aggregate("v", F.lit(0.0), lambda total, c: total + c * c) < 2.0**62 / (2 * STEPS) ** 2)
            .groupBy("vec_id")
            .agg(F.min(F.struct(whole.alias("x"), "label")).alias("row"))
            .select("vec_id", "row.label", "row.x", F.size("row.x").alias("dims"))
        )

    # enough blocks to occupy the cluster, none of them larger than BLOCK
    across = max(rows.count() // BLOCK + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    down = anchors.count() // BLOCK + 1

    def blocks(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).groupBy("dims", "down", "across")

    def meet(asked: DataFrame, search, schema: str) -> DataFrame:
        return (
            blocks(candidates, "across", across, "down", down)
            .cogroup(blocks(asked, "down", down, "across", across))
            .applyInPandas(search, schema)
        )

    def first(df: DataFrame, k: int, keys: list[str], score: str, vec: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), vec)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    candidates, asked = usable(rows), usable(anchors)
    found = meet(asked, _first_positives(positives), "anchor_id long, positive_id long, positive_score long")
    known = written(first(found, positives, ["anchor_id"], "positive_score", "positive_id"), "positives")
    lists = known.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("own")
    )
    asked = asked.join(lists, "vec_id").select(
        *asked.columns,
        F.col("own.positive_id").alias("positive_ids"),
        F.col("own.positive_score").alias("positive_scores"),
    )
    found = meet(asked, _first_negatives(negatives, percent), ", ".join(f"{name} long" for name in _PAIR))
    return first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
