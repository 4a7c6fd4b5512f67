"""Embeddings whitened along their main directions, from exact integer sums.

Numbers are counted in whole steps of 1/256.  For every dimension, and for the
sum of every two dimensions, the squares of the centred values are added up in
integers.  The variance of a sum is the variance of its two parts plus twice
their covariance, so differences of these variances give the whole covariance
matrix.  Integer sums don't depend on the order of the rows, so every run and
every cluster gets the same components.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import written

STEPS = 256
# Numbers that a task handles at once when it squares the sums of dimensions.
_AT_ONCE = 1 << 20
# Totals leave a task as high * _BASE + low, so that sums of any size stay exact.
_BASE = 1 << 62
_WHITENED = (
    "vec_id long, component int, n long, deviation long, distance double, whitened double, explained double, "
    "identity_error double"
)


@dataclass
class Whitening:
    """What is known of all vectors of one length."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Coordinates on the components; NaN on those along which nothing varies."""
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.axes / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> tuple[np.ndarray, pd.Series]:
        """Squared distance from the mean, and the same times n * n as an exact integer."""
        distance = ((x - np.array([s / self.n for s in self.sums])) ** 2).sum(1)
        # arithmetic modulo 2**64 is exact for every result that fits in a long
        sums = np.array([s % 2**64 for s in self.sums], dtype=np.uint64)
        exact = ((x.astype(np.uint64) * np.uint64(self.n) - sums) ** 2).sum(1).view(np.int64)
        fits = distance * float(self.n) ** 2 < 2**63 * (1 - 1e-9)
        return distance, pd.Series(exact, dtype="Int64").where(fits)


def _exact(values: np.ndarray, power: int) -> np.ndarray:
    """Column sums of ``values ** power`` as integers of any size."""
    most = max(abs(int(values.max())), abs(int(values.min())))
    if most**power * len(values) >= 2**63:
        values = values.astype(object)
    return (values**power).sum(0).astype(object)


def _column_sums(dims: int, x: np.ndarray) -> np.ndarray:
    return _exact(x, 1)


def _pair_squares(centres: dict[int, list[int]]):
    """Squares of every centred dimension ``i``, each followed by those of its sums with later dimensions."""

    def run(dims: int, x: np.ndarray) -> np.ndarray:
        centre = centres[dims]
        far = max(map(abs, centre)) + max(abs(int(x.max())), abs(int(x.min()))) >= 2**61
        y = x.astype(object if far else np.int64) - np.array(centre, dtype=object if far else np.int64)
        parts = []
        for i in range(dims):
            parts += [_exact(y[:, i : i + 1], 2), _exact(y[:, i : i + 1] + y[:, i + 1 :], 2)] if i + 1 < dims else [
                _exact(y[:, i:], 2)
            ]
        return np.concatenate(parts)

    return run


def _totals(vectors: DataFrame, measure) -> dict[int, list[int]]:
    """Sum of ``measure`` over all vectors, by vector length; as many numbers as it returns."""

    def run(batches):
        totals: dict = defaultdict(int)
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                step = max(1, _AT_ONCE // dims)
                for at in range(0, len(part), step):
                    totals[dims] = totals[dims] + measure(dims, np.stack(part["x"].iloc[at : at + step]))
        for dims, total in totals.items():
            high, low = zip(*(divmod(t, _BASE) for t in total))
            yield pd.DataFrame({"dims": dims, "place": range(len(total)), "high": map(str, high), "low": map(str, low)})

    parts = vectors.mapInPandas(run, "dims int, place int, high string, low string")
    rows = parts.groupBy("dims", "place").agg(
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    )
    found: dict = defaultdict(list)
    for r in rows.orderBy("dims", "place").collect():
        found[r.dims].append(int(r.high) * _BASE + int(r.low))
    return found


def _covariance(n: int, sums: list[int], centre: list[int], squares: list[int]) -> np.ndarray:
    """Covariance matrix from the squares of dimensions and of their sums."""
    dims, at = len(sums), iter(squares)
    spread = {}  # n * n times a variance, an integer
    for i in range(dims):
        for j in range(i, dims):
            total, middle = (sums[i], centre[i]) if i == j else (sums[i] + sums[j], centre[i] + centre[j])
            spread[i, j] = n * next(at) - (total - n * middle) ** 2
    matrix = np.empty((dims, dims))
    for i, j in spread:
        both = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = both / (2 * n * n)
    return matrix


def _fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of every vector length.  Only sums over all vectors reach the driver."""
    counts = {r.dims: r["count"] for r in vectors.groupBy("dims").count().collect()}
    sums = _totals(vectors, _column_sums)
    # whole numbers next to the means keep the squares small; what they are off is put right exactly
    centres = {dims: [round(s / counts[dims]) for s in sums[dims]] for dims in counts}
    squares = _totals(vectors, _pair_squares(centres))
    models = {}
    for dims, n in counts.items():
        matrix = _covariance(n, sums[dims], centres[dims], squares[dims])
        values, axes = np.linalg.eigh(matrix)
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(axes.shape[1])])
        varied = values > dims * np.finfo(float).eps * max(values[0], 0)
        trace = np.trace(matrix)
        models[dims] = Whitening(
            n, sums[dims], axes, np.where(varied, values, np.nan), np.maximum(values, 0) / (trace or np.nan)
        )
    return models


def _identity_errors(vectors: DataFrame, models: dict[int, Whitening], components: int) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, measured on them."""

    def run(batches):
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                yield pd.DataFrame({"dims": dims, "w": list(models[dims].project(np.stack(part["x"])))})

    whitened = vectors.mapInPandas(run, "dims int, w array<double>")
    pairs = [(i, j) for i in range(components) for j in range(i, components)]

    def error(i: int, j: int):
        a, b = F.get("w", F.lit(i)), F.get("w", F.lit(j))
        known = ~F.isnan(a) & ~F.isnan(b)
        return F.abs(F.covar_pop(F.when(known, a), F.when(known, b)) - int(i == j))

    errors = whitened.groupBy("dims").agg(F.array_max(F.array(*[error(i, j) for i, j in pairs])).alias("error"))
    return {r.dims: r.error for r in errors.collect()}


def whitened(rows: DataFrame, components: int = 4) -> DataFrame:
    """Every vector of ``rows`` on the ``components`` directions of largest variance, each scaled to variance 1.

    ``rows`` holds ``vec_id`` and ``embedding``, whose numbers are rounded
    down to whole 256ths and counted in them.  The fit covers all vectors,
    each distinct one once.  Returns for each vector and component (from 1,
    by falling variance; as many as dimensions at most): ``n``, the distinct
    vectors of the fit; ``deviation``, the squared distance from the mean
    times ``n * n`` as an exact integer, null where no long holds it;
    ``distance``, the same squared distance as a double; ``whitened``;
    ``explained``, the component's share of all variance; and
    ``identity_error``, the largest difference between the covariance of the
    whitened vectors and the identity.

    Vectors that are null, empty or hold a null or non-finite number are left
    out.  Vectors of different length are fitted apart.  Components along
    which the vectors don't vary have a null ``whitened``.  Repeated and null
    ids stay as they are; other columns are ignored.
    """
    usable = (
        rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
        .where(F.size("v") > 0)
        .where(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
        .select("vec_id", F.size("v").alias("dims"), F.transform("v", lambda c: F.floor(c * STEPS)).alias("x"))
    )
    distinct = written(usable.select("dims", "x").distinct(), "distinct-vectors")
    models = _fit(distinct, components)
    for dims, error in _identity_errors(distinct, models, components).items():
        models[dims].identity_error = error

    def run(batches):
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                model, x = models[dims], np.stack(part["x"])
                distance, deviation = model.deviation(x)
                width = len(model.variances)
                each = np.repeat(np.arange(len(x)), width)
                yield pd.DataFrame(
                    {
                        "vec_id": part["vec_id"].astype("Int64").array[each],
                        "component": np.tile(np.arange(1, width + 1), len(x)),
                        "n": model.n,
                        "deviation": deviation.array[each],
                        "distance": distance[each],
                        "whitened": model.project(x).ravel(),
                        "explained": np.tile(model.explained, len(x)),
                        "identity_error": model.identity_error,
                    }
                )

    return usable.mapInPandas(run, _WHITENED)


def whitened_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``embeddings`` table on its four main directions."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
