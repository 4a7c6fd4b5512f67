"""Token ids of a corpus in wavelet matrices, one file for each shard.

A wavelet matrix keeps one bit plane for each bit of an id.  Every plane
orders the tokens by the bits before it, so counting ones up to a place (rank)
leads from plane to plane: a file answers which token stands at a place, how
often a token occurs and where, without being unpacked, and takes no more
bits than the largest id needs.
"""

from __future__ import annotations

import io
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.encoder import Encoder, vocabulary
from gavel.llm.tables import written
from gavel.session import fresh_folder

END = 0
SHARD_TOKENS = 4_000_000
_BLOCK = 64
# Planes are ordered so many tokens at a time, which stay in the processor's cache.
_STRETCH = 1 << 16


class WaveletMatrix:
    """``planes[k]`` holds bit ``levels - 1 - k`` of every token, in that plane's order."""

    def __init__(self, planes: np.ndarray, length: int):
        self.planes, self.length, self.levels = planes, length, len(planes)
        # ones before each block of 64 bytes, for rank
        ones = np.bitwise_count(planes).astype(np.int64)
        width = -(-planes.shape[1] // _BLOCK)
        padded = np.pad(ones, ((0, 0), (0, width * _BLOCK - planes.shape[1]))).reshape(self.levels, width, _BLOCK)
        self.before = np.pad(padded.sum(2).cumsum(1), ((0, 0), (1, 0)))
        self.zeros = length - self.before[:, -1]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
        tokens = tokens.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = np.zeros((levels, -(-len(tokens) // 8)), dtype=np.uint8)
        for k in range(levels):
            bits = (tokens & tokens.dtype.type(1 << (levels - 1 - k))) != 0
            planes[k] = np.packbits(bits)
            stretches = [(tokens[a : a + _STRETCH], bits[a : a + _STRETCH]) for a in range(0, len(tokens), _STRETCH)]
            zeros, ones = [t.compress(~b) for t, b in stretches], [t.compress(b) for t, b in stretches]
            tokens = np.concatenate([tokens[:0], *zeros, *ones])
        return cls(planes, len(tokens))

    def rank(self, level: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        block = place // (8 * _BLOCK)
        rest = np.unpackbits(self.planes[level, block * _BLOCK : place // 8 + 1])[: place - block * 8 * _BLOCK]
        return int(self.before[level, block]) + int(rest.sum())

    def select(self, level: int, bit: int, nth: int) -> int:
        """Where the ``nth`` (from 0) one or zero of a plane stands."""
        ends = np.minimum(np.arange(self.before.shape[1]) * 8 * _BLOCK, self.length)
        counts = self.before[level] if bit else ends - self.before[level]
        block = int(np.searchsorted(counts, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * _BLOCK : (block + 1) * _BLOCK])
        return block * 8 * _BLOCK + int(np.flatnonzero(bits == bit)[nth - counts[block]])

    def __getitem__(self, place: int) -> int:
        token = 0
        for k in range(self.levels):
            bit = self.planes[k, place >> 3] >> (7 - (place & 7)) & 1
            ones = self.rank(k, place)
            token, place = token << 1 | int(bit), int(self.zeros[k]) + ones if bit else place - ones
        return token

    def _range(self, token: int) -> tuple[int, int]:
        """Where the token's occurrences stand after the last plane."""
        low, high = 0, self.length if token >> self.levels == 0 else 0
        for k in range(self.levels):
            a, b = self.rank(k, low), self.rank(k, high)
            one = token >> (self.levels - 1 - k) & 1
            low, high = (int(self.zeros[k]) + a, int(self.zeros[k]) + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int) -> int:
        low, high = self._range(token)
        return high - low

    def occurrences(self, token: int) -> list[int]:
        """All places of the token in ascending order."""
        places = []
        for place in range(*self._range(token)):
            for k in reversed(range(self.levels)):
                one = token >> (self.levels - 1 - k) & 1
                place = self.select(k, one, place - int(self.zeros[k]) if one else place)
            places.append(place)
        return sorted(places)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        out = np.zeros(self.length, dtype=kind)
        for k in reversed(range(self.levels)):
            bits = np.unpackbits(self.planes[k], count=self.length).astype(bool)
            earlier, zero, one = np.empty_like(out), 0, int(self.zeros[k])
            out[one:] |= kind(1 << (self.levels - 1 - k))
            for a in range(0, self.length, _STRETCH):
                stretch = bits[a : a + _STRETCH]
                zeros, ones = np.flatnonzero(~stretch), np.flatnonzero(stretch)
                earlier[a + zeros] = out[zero : zero + len(zeros)]
                earlier[a + ones] = out[one : one + len(ones)]
                zero, one = zero + len(zeros), one + len(ones)
            out = earlier
        return out


def dump(doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """A shard's file: its documents, their token counts and the bit planes."""
    out = io.BytesIO()
    np.savez(out, doc_ids=doc_ids, lengths=lengths, planes=WaveletMatrix.of(tokens).planes)
    return out.getvalue()


def load(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, token counts and the wavelet matrix of a shard's file."""
    with np.load(io.BytesIO(content)) as parts:
        return parts["doc_ids"], parts["lengths"], WaveletMatrix(parts["planes"], int(parts["lengths"].sum()))


def _writer(folder: str, content: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        encoder, task = Encoder.kept(content), TaskContext.get()
        docs, counts, tokens, held, number = [], [], [], 0, 0

        def shard() -> pd.DataFrame:
            # each attempt has its own files; only those of finished tasks are listed
            path = f"{root}/tokens-{task.partitionId():06d}-{number:04d}-{task.taskAttemptId()}.npz"
            with store.open_output_stream(path, compression=None) as out:
                out.write(dump(np.concatenate(docs), np.concatenate(counts), np.concatenate(tokens)))
            return pd.DataFrame({"part": [task.partitionId()], "number": [number], "path": [path], "n": [held]})

        for batch in batches:
            ids, lengths = encoder.encode_all(batch["text"])
            docs.append(batch["doc_id"].to_numpy(dtype=np.int64))
            counts.append(lengths + 1)
            tokens.append(np.insert(ids, lengths.cumsum(), END))
            held += len(tokens[-1])
            if held >= SHARD_TOKENS:
                yield shard()
                docs, counts, tokens, held, number = [], [], [], 0, number + 1
        if held:
            yield shard()

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every text of ``docs`` and write the ids below ``folder`` in ascending ``doc_id`` order.

    Each document ends with the id 0; null and empty texts consist of it
    alone.  Rows that repeat a ``doc_id`` follow each other; rows without one
    are left out.  Returns ``path``, ``start`` (tokens in all files before)
    and ``n`` of the files, the only ones in ``folder`` that count.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    shards = written(
        rows.repartitionByRange(n, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(_writer(folder, vocabulary(tokenizer)), "part int, number int, path string, n long"),
        "shards",
    )
    # one row for each file
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), "n")


def _reader(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.itertuples(index=False):
                with store.open_input_stream(row.path, compression=None) as source:
                    doc_ids, lengths, matrix = load(source.read())
                tokens, ends = matrix.tokens().astype("<u4"), np.cumsum(lengths)
                sums = [zlib.crc32(tokens[e - n : e]) for e, n in zip(ends, lengths)]
                yield pd.DataFrame(
                    {"doc_id": doc_ids, "start": row.start + ends - lengths, "n_tokens": lengths, "ids_crc32": sums}
                )

    return run


def token_index(shards: DataFrame, folder: str) -> DataFrame:
    """Read every file back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document."""
    n = max(1, shards.count())
    return shards.repartition(n, "path").mapInPandas(
        _reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_index_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the whole ``documents`` table into files and list what they hold."""
    target = fresh_folder(spark, "tokens")
    return token_index(write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), target), target)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
