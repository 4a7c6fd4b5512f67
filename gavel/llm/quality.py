"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector.  Its meaning vector is the sum of
the index vectors of its neighbours over the whole corpus.  Words fall into
a fixed number of hash cells, so the table of vectors has the same size for
any corpus.  A document is the mean and the spread of its words' vectors; a
network with one hidden layer turns them into a probability, whose
temperature is set on documents that the network didn't learn from.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.labelled import held_out, training_rows
from gavel.llm.tables import written
from gavel.llm.text import mix

CELLS, DIMS = 1 << 14, 32
# The largest number of labelled documents of either class that training reads.
PER_CLASS = 4000
_NONZERO = 4
_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")
_INDEX = mix(np.arange(CELLS * _NONZERO, dtype=np.uint64)).reshape(CELLS, _NONZERO)
_PLACE = (_INDEX % np.uint64(DIMS)).astype(np.int64)
_SIGN = np.where(_INDEX >> np.uint64(63), 1.0, -1.0)


class _Cells(dict):
    """The cell of each word, remembered for a bounded number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = cell = zlib.crc32(word.encode("utf-8", "replace")) % CELLS
        return cell


def _tokens(text: str | None, cells: _Cells) -> np.ndarray:
    found = _TOKEN.findall(text or "")
    return np.fromiter(map(cells.__getitem__, found), np.int64, len(found))


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, cells = np.zeros(CELLS * DIMS), _Cells()
    for batch in batches:
        texts = [_tokens(t, cells) for t in batch["text"]]
        left = np.concatenate([np.empty(0, np.int64)] + [t[:-1] for t in texts])
        right = np.concatenate([np.empty(0, np.int64)] + [t[1:] for t in texts])
        for word, beside in ((left, right), (right, left)):
            for i in range(_NONZERO):
                total += np.bincount(word * DIMS + _PLACE[beside, i], _SIGN[beside, i], minlength=CELLS * DIMS)
    rows = total.reshape(CELLS, DIMS)
    used = np.flatnonzero(rows.any(axis=1))
    out = pd.DataFrame(rows[used], columns=[f"v{i}" for i in range(DIMS)])
    out.insert(0, "cell", used)
    yield out


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit-length vectors of all cells, summed over every text of ``docs``."""
    names = [f"v{i}" for i in range(DIMS)]
    sums = docs.select("text").mapInPandas(_contexts, "cell int, " + ", ".join(f"{n} double" for n in names))
    # a row for each cell, whatever the corpus
    rows = sums.groupBy("cell").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((CELLS, DIMS))
    vectors[rows["cell"]] = rows[names]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(vectors):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, cells = vectors.value, _Cells()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = table[_tokens(text, cells)]
                pooled = np.concatenate([found.mean(0), found.std(0)]) if len(found) else np.zeros(2 * DIMS)
                rows.append(pooled.tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": rows})

    return run


class Network:
    """64 inputs, 24 hidden units and a temperature-calibrated probability."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 1500):
        random = np.random.default_rng(7)
        self.share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        self.learnt = 0 < y.sum() < len(y)
        if not self.learnt:
            return
        self.mean, self.std = x.mean(0), x.std(0) + 1e-6
        x = (x - self.mean) / self.std
        check = np.arange(len(x)) % 5 == 4
        weights = [
            random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)),
            np.zeros(hidden),
            random.normal(0, hidden**-0.5, hidden),
            np.zeros(1),
        ]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        xt, yt = x[~check], y[~check]
        for step in range(1, steps + 1):
            at = random.integers(0, len(xt), 256)
            a, target = xt[at], yt[at]
            h = np.tanh(a @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) - target) / len(at)
            back = error[:, None] * weights[2] * (1 - h**2)
            for i, g in enumerate((a.T @ back, back.sum(0), h.T @ error, error.sum(keepdims=True))):
                g = g + 1e-4 * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g**2
                weights[i] -= 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        self.weights, self.temperature = weights, 1.0
        if check.any():
            z = self._logits(x[check])
            losses = {t: np.logaddexp(0, -(2 * y[check] - 1) * z / t).mean() for t in np.geomspace(0.25, 8, 60)}
            self.temperature = min(losses, key=losses.get)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(x @ a + b) @ c + d

    def chance(self, x: np.ndarray, shift: float = 0.0) -> np.ndarray:
        """Probability of label 1; ``shift`` moves the log odds from the sample's share to the corpus's."""
        if not self.learnt:
            return np.full(len(x), self.share)
        z = self._logits((x - self.mean) / self.std) / self.temperature + shift
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _scores(network: Network, shift: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["features"].tolist()).reshape(-1, 2 * DIMS)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": network.chance(x, shift)})

    return run


def quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row of ``docs``.

    The word vectors come from all texts; the network learns from labelled
    documents outside the held out fifth, at most :data:`PER_CLASS` of each
    class.  Null and empty texts are scored as texts without any word.
    Labels other than 0 and 1 are ignored; without labels all scores are
    equal.  Rows without a ``doc_id`` are left out, repeated rows are scored
    each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))
    pooled = written(docs.mapInPandas(_pooled(vectors), "doc_id long, features array<float>"), "pooled")
    sample = (
        pooled.join(F.broadcast(training_rows(labels, "quality", PER_CLASS)), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "label")
        .toPandas()
    )
    x = np.array(sample["features"].tolist()).reshape(-1, 2 * DIMS)
    y = sample["label"].to_numpy(np.float64)
    network = Network(x, y)
    good, bad = labels.where(~held_out()).agg(F.count_if(F.expr("quality = 1")), F.count_if(F.expr("quality = 0"))).first()
    shift = np.log(good / bad) - np.log(y.sum() / (len(y) - y.sum())) if network.learnt else 0.0
    return pooled.mapInPandas(_scores(network, float(shift)), "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learnt from ``labels``."""
    return quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
