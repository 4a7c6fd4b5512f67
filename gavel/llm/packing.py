"""Packing documents into training sequences of several permitted lengths.

Documents go longest first into the open sequence that they fill best.  If
none has room, a new one opens.  Every permitted length is filled on trial with
documents that no open sequence counts on yet, and the one that costs least for
each token then held is taken.  In the end every sequence shrinks to the smallest
permitted length that holds its contents.  The corpus is dealt at random into
parts that are packed on their own; with thousands of documents each, they
lose next to nothing against packing everything at once.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.encoder import Encoder, vocabulary

LENGTHS = (1024, 2048, 4096, 8192)
# Cost of a sequence in tokens: its own, and those of attention, which grows with the square.
_ATTENTION = 1 / 65_536


def _cost(length: int) -> float:
    return length * (1 + length * _ATTENTION)


class _Waiting:
    """Pieces still to be placed, by size, and which of them open sequences count on."""

    def __init__(self, sizes: np.ndarray, longest: int):
        self.free = np.bincount(sizes, minlength=longest + 1).tolist()
        self.promised = [0] * len(self.free)
        self.below = [max(0, size - 1) for size in range(len(self.free))]

    def largest(self, size: int) -> int:
        """The largest size up to this one of which a piece is free, or 0."""
        found = size
        while found and not self.free[found]:
            found = self.below[found]
        while size > found:
            self.below[size], size = found, self.below[size]
        return found

    def filling(self, room: int) -> tuple[list[tuple[int, int]], int]:
        """Free pieces for this room, longest first, as sizes and numbers, and the room left over."""
        pieces, size = [], self.largest(room)
        while size:
            n = min(self.free[size], room // size)
            pieces.append((size, n))
            room -= n * size
            size = self.largest(min(room, size - 1))
        return pieces, room

    def promise(self, pieces: list[tuple[int, int]]) -> None:
        for size, n in pieces:
            self.free[size] -= n
            self.promised[size] += n

    def take(self, size: int, promised: bool) -> None:
        """Remove a placed piece, from those promised or from the free ones as long as there are any."""
        first, second = (self.promised, self.free) if promised else (self.free, self.promised)
        (first if first[size] else second)[size] -= 1


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, dict[int, int]]:
    """The sequence of each piece, and the final length of each sequence.

    No piece may be longer than the largest permitted length.
    """
    lengths = tuple(sorted(lengths))
    place, room, used = np.empty(len(sizes), dtype=np.int64), [], []
    waiting = _Waiting(sizes, lengths[-1])
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, which = room.pop(at)
            waiting.take(size, promised=True)
        else:
            waiting.take(size, promised=False)
            trials = []
            for n in (n for n in lengths if n >= size):
                pieces, over = waiting.filling(n - size)
                final = min(m for m in lengths if m >= n - over)
                trials.append((_cost(final) / (n - over), n, pieces))
            _, free, pieces = min(trials)
            which = len(used)
            waiting.promise(pieces)
            used.append(0)
        place[i] = which
        used[which] += size
        if free > size:
            insort(room, (free - size, which))
    return place, {which: min(n for n in lengths if n >= total) for which, total in enumerate(used)}


def _measured(content: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder.kept(content)
        for batch in batches:
            _, lengths = encoder.encode_all(batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": lengths + 1})

    return run


def _packed(lengths: tuple[int, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = pd.concat(list(batches), ignore_index=True)
        if not len(docs):
            return
        docs = docs.sort_values(["doc_id", "n_tokens"], ignore_index=True)
        pieces = docs.loc[np.repeat(docs.index, -(-docs["n_tokens"] // max(lengths)))]
        start = pieces.groupby(level=0).cumcount() * max(lengths)
        size = np.minimum(pieces["n_tokens"] - start, max(lengths))
        place, final = best_fit(size.to_numpy(), lengths)
        rows = pd.DataFrame({"place": place, "doc_ids": pieces["doc_id"].to_numpy(), "starts": start.to_numpy(), "sizes": size.to_numpy()})
        out = rows.groupby("place").agg(list)
        out.insert(0, "capacity", [final[p] for p in out.index])
        out.insert(1, "used", out["sizes"].map(sum))
        out.insert(0, "part", int(docs["part"].iloc[0]))
        yield out.reset_index(names="sequence")[["part", "sequence", "capacity", "used", "doc_ids", "starts", "sizes"]]

    return run


def packed_sequences(
    docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, tokenizer: str | None = None, parts: int | None = None
) -> DataFrame:
    """Training sequences that together hold every token of ``docs`` once.

    Returns ``part`` and ``sequence`` (together the sequence's name), its
    ``capacity``, the tokens ``used``, and lists of equal length: ``doc_ids``,
    ``starts`` (first token of the piece in its document) and ``sizes``.  Each
    document counts with an end token, so null and empty texts take one.
    Documents longer than the largest permitted length are cut into pieces of
    that length.  Rows that repeat a ``doc_id`` are packed each; rows without
    one are left out.
    """
    n = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return (
        rows.mapInPandas(_measured(vocabulary(tokenizer)), "doc_id long, n_tokens long")
        .repartition(n, F.xxhash64("doc_id"))
        .withColumn("part", F.spark_partition_id())
        .mapInPandas(
            _packed(tuple(lengths)),
            "part int, sequence int, capacity int, used long, doc_ids array<long>, starts array<long>, sizes array<long>",
        )
    )


def packed_sequences_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1,024 to 8,192 tokens."""
    return packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
