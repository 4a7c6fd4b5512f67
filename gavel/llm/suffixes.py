"""Passages that documents share, found with a sparse suffix array.

Of all suffixes of all documents only those stay that start at a minimiser:
the smallest hash of a 16-word run among the runs of a 50-word stretch.  The
choice depends on the words alone, so every stretch of 50 words that two
documents share has a suffix in both.

Suffixes whose first 16 words no other document has can't be part of a
passage and go before the sort.  The rest are sorted twice by all workers
together: read forwards, where a suffix and its neighbours share the longest
way to the right, and read backwards for the way to the left.  A suffix is
kept as one byte a word, up to where the next minimiser must stand, so a long
passage is covered by the overlapping matches of its suffixes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.tables import written
from gavel.llm.text import distinct, grams, words
from gavel.session import work_root

SEED = 16


def minimisers(values: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest value of some ``window`` consecutive ones."""
    n = len(values)
    if n < window:
        return np.empty(0, dtype=np.int64)
    low = np.uint64((1 << n.bit_length()) - 1)
    best, span = (values & ~low) | np.arange(n, dtype=np.uint64), 1
    while 2 * span <= window:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    rest = window - span
    best = np.minimum(best[: len(best) - rest], best[rest:])
    return distinct(best & low).astype(np.int64)


def _seeds(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seeds, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in batch["text"]:
                found = grams(words(text)[0], SEED)
                places.append(minimisers(found, length - SEED + 1))
                seeds.append(found[places[-1]])
            yield pd.DataFrame(
                {
                    "seed": np.concatenate(seeds).view(np.int64),
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(np.int64), [len(p) for p in places[1:]]),
                    "place": np.concatenate(places).astype(np.int32),
                }
            )

    return run


def _contexts(length: int):
    """The words after and before each chosen place as bytes: both ways hold the seed first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spots in zip(batch["doc_id"], batch["text"], batch["spots"]):
                codes = words(text)[0].astype(np.uint8)
                for spot in spots:
                    at = spot["place"]
                    after, before = codes[at : at + length], codes[max(0, at + SEED - length) : at + SEED][::-1]
                    rows.append((spot["seed"], doc, at, after.tobytes(), before.tobytes()))
            yield pd.DataFrame(rows, columns=["seed", "doc_id", "place", "after", "before"])

    return run


def _matrix(side: pd.Series, length: int) -> np.ndarray:
    joined = b"".join(s.ljust(length, b"\0") for s in side)
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, length)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each row of ``a`` with the same row of ``b``."""
    differ = np.concatenate([a != b, np.ones((len(a), 1), dtype=bool)], axis=1)
    return differ.argmax(axis=1)


def _lowest(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Of the rows that share a seed with the first one, the smallest document for each length in common with it."""
    common = _common(codes, codes[:1])
    docs = docs[: np.searchsorted(-common, -SEED, side="right")]
    lower = np.flatnonzero(docs < np.concatenate(([np.iinfo(np.int64).max], np.minimum.accumulate(docs)[:-1])))
    return lower[np.append(common[lower][1:] != common[lower][:-1], True)]


def _ends(length: int):
    """What other partitions need of this one: at either end the outermost row, the nearest of another document,
    and the smallest documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = pd.concat(list(batches), ignore_index=True)
        if len(part):
            codes, docs, last = _matrix(part["side"], length), part["doc_id"].to_numpy(), len(part) - 1
            other = [np.flatnonzero(docs != docs[i]) for i in (0, -1)]
            rows = {0, last, *other[0][:1], *other[1][-1:]}
            rows |= {*_lowest(codes, docs), *(last - _lowest(codes[::-1], docs[::-1]))}
            yield part.loc[sorted(rows), ["part", "doc_id", "side"]]

    return run


def _from_smaller(docs: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The longest start each row has in common with a row before it of a smaller document.

    ``shared`` is what each row has in common with the one right before it.
    """
    # rows whose documents grow, each with what it has in common with the one below it
    best, open_docs, open_shared = [], [], []
    for doc, common in zip(docs.tolist(), shared.tolist()):
        while open_docs and open_docs[-1] >= doc:
            open_docs.pop()
            common = min(common, open_shared.pop())
        best.append(common if open_docs else 0)
        open_docs.append(doc)
        open_shared.append(common)
    return np.array(best, dtype=np.int64)


def _neighbours(length: int, ends, forwards: bool):
    """Turn the sorted suffixes of one partition into word spans that other documents share."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        if not len(rows):
            return
        edge, here = ends.value, rows["part"].iloc[0]
        # only rows with the same seed matter
        low, high = (bytes(rows["side"].iloc[i])[:SEED] for i in (0, -1))
        before = edge[(edge["part"] < here) & (edge["seed"] == low)]
        after = edge[(edge["part"] > here) & (edge["seed"] == high)]
        all_rows = pd.concat([before, rows, after], ignore_index=True)
        codes, docs = _matrix(all_rows["side"], length), all_rows["doc_id"].to_numpy()
        shared = np.concatenate(([0], _common(codes[1:], codes[:-1]), [0]))
        # a run of suffixes of one document is compared with what stands before and after the run
        run_of = np.cumsum(np.concatenate(([True], docs[1:] != docs[:-1])))
        up = pd.Series(shared[:-1]).groupby(run_of).cummin().to_numpy()
        down = pd.Series(shared[1:][::-1]).groupby(run_of[::-1]).cummin().to_numpy()[::-1]
        own = slice(len(before), len(before) + len(rows))
        size = rows["side"].str.len().to_numpy()
        reach = np.minimum(np.maximum(np.maximum(up, down)[own], SEED), size)
        smaller = np.maximum(_from_smaller(docs, shared[:-1]), _from_smaller(docs[::-1], shared[:0:-1])[::-1])
        smaller = np.minimum(smaller[own], size)
        for spread, copied, keep in ((reach, False, slice(None)), (smaller, True, smaller >= SEED)):
            place = rows["place"].to_numpy()
            start, end = (place, place + spread) if forwards else (place + SEED - spread, place + SEED)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "start": start, "end": end, "copied": copied})[keep]

    return run


def shared_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every passage of ``length`` words or more that stands in more than one document.

    Returns ``doc_id``, ``first_word``, ``n_words`` (words counted from 0) and
    ``copied``.  Rows with ``copied`` false mark each document's shared
    passages.  Rows with ``copied`` true mark the parts of them that a
    document with a smaller ``doc_id`` has word for word; cutting those
    leaves one copy of everything.

    Words are compared without regard to the case of A-Z.  Null, empty and
    shorter texts share nothing; repeats within one document don't count, nor
    do rows that repeat a ``doc_id``.  Rows without a ``doc_id`` and other
    columns are ignored.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    seeds = docs.select("doc_id", "text").mapInPandas(_seeds(length), "seed long, doc_id long, place int")
    repeated = seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    # as a table of its own it lets the join split a seed that very many documents share
    repeated = written(repeated.select("seed"), "seeds")
    spots = (
        seeds.join(repeated, "seed")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("seed", "place")).alias("spots"))
    )
    suffixes = written(
        docs.join(spots, "doc_id").mapInPandas(
            _contexts(length + 1), "seed long, doc_id long, place int, after binary, before binary"
        ),
        "suffixes",
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = []
    for side in ("after", "before"):
        order = ["side", "doc_id", "place"]
        placed = (
            suffixes.select(F.col(side).alias("side"), "doc_id", "place")
            .repartitionByRange(n, *order)
            .sortWithinPartitions(*order)
            .withColumn("part", F.spark_partition_id())
            .checkpoint()
        )
        # a few short rows a partition, and never more than two for each length from the seed's up
        ends = placed.mapInPandas(_ends(length + 1), "part int, doc_id long, side binary").toPandas()
        ends["side"] = ends["side"].map(bytes)
        ends["seed"] = ends["side"].str[:SEED]
        ends = spark.sparkContext.broadcast(ends.sort_values("part", kind="stable", ignore_index=True))
        found.append(
            placed.mapInPandas(
                _neighbours(length + 1, ends, side == "after"), "doc_id long, start int, end int, copied boolean"
            )
        )
    by_doc = Window.partitionBy("doc_id", "copied").orderBy("start", "end")
    reached = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found[0]
        .union(found[1])
        .withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(by_doc))
        .groupBy("doc_id", "copied", "span")
        .agg(F.min("start").alias("first_word"), (F.max("end") - F.min("start")).alias("n_words"))
        .where(F.col("n_words") >= length)
        .select("doc_id", "first_word", "n_words", "copied")
    )


def _cut(text: str, spans) -> str:
    """The text without the words of the spans; the white space before a cut goes with it."""
    _, starts, ends = words(text)
    raw, kept, at = text.encode("utf-8", "replace"), [], 0
    for span in sorted(spans, key=lambda s: s["first_word"]):
        first, last = span["first_word"], min(span["first_word"] + span["n_words"], len(ends)) - 1
        if first <= last:
            kept.append(raw[at : ends[first - 1] if first else 0])
            at = ends[last]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "replace")


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            {"doc_id": batch["doc_id"], "cut": [_cut(t, s) for t, s in zip(batch["text"], batch["spans"])]}
        )


def without_copied_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with each shared passage left in the document of the smallest ``doc_id`` only.

    All columns and untouched rows stay as they are; ``n_chars``, where there
    is one, follows the new text.  A document of which no word remains goes.
    """
    spans = (
        shared_passages(docs, length)
        .where("copied")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans"))
    )
    cut = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .dropDuplicates(["doc_id"])
        .join(spans, "doc_id")
        .mapInPandas(_without, "doc_id long, cut string")
        .withColumnRenamed("doc_id", "_cut_id")
    )
    both = docs.join(cut, docs["doc_id"] == cut["_cut_id"], "left")
    columns = []
    for name in docs.columns:
        new = {"text": F.col("cut"), "n_chars": F.length("cut").cast(docs.schema[name].dataType)}.get(name)
        old = docs[name]
        columns.append(old if new is None else F.when(F.col("_cut_id").isNull(), old).otherwise(new).alias(name))
    return both.where(r"_cut_id IS NULL OR cut RLIKE '\\S'").select(*columns)


def shared_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents of the whole table share."""
    return shared_passages(spark.read.parquet(f"{folder}/documents.parquet"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
