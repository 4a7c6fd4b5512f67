"""Similarity join: which documents share at least a given part of their word shingles.

A document's set holds its distinct runs of five words.  Two documents link
when their sets' Jaccard similarity is 0.8 or more; the result names every
document's connected component.

Two sets this similar must share a token among the first fifth of each,
whatever total order the tokens are put in.  One order finds the candidates
through a join on these prefix tokens; further, independent orders must
agree on a candidate before its sets are compared.  All orders put tokens
that many documents contain last, so that a common line seldom makes a
candidate.

Equal sets are one node throughout, whatever their number.  Before two texts
meet, sketches of a bit or more for each shingle give a lower bound of how much
the sets differ.

Pairs inside a component need no comparison.  So before all pairs that share a
token are listed, every node is compared with one likely partner, the closest
by its sketch, for some rounds.  Near copies find each other this way, and a
large group of them costs a few comparisons for each member, not their square.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.components import components
from gavel.llm.tables import written
from gavel.llm.text import mix, shingles

# A token in this part of the documents or more goes to the end of every order.
COMMON_SHARE = 1 / 4000
_BLOCK = 4_000_000
# Rounds of comparing each node with one partner, before all remaining pairs are.
ROUNDS = 1
_ORDERS = mix(np.arange(8, dtype=np.uint64))


def _node(tokens: np.ndarray) -> int:
    """A set's 64-bit name."""
    return int((mix(tokens ^ _ORDERS[1]).sum(dtype=np.uint64) ^ np.uint64(len(tokens))).view(np.int64))


def _prefix(tokens: np.ndarray, common: np.ndarray, percent: int, order: int) -> np.ndarray:
    """The tokens of which a set of the wanted similarity must share one, under one of the orders."""
    keep = len(tokens) - -(-len(tokens) * percent // 100) + 1
    rank = mix(tokens ^ _ORDERS[order]) >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        rank |= (common[at] == tokens).astype(np.uint64) << np.uint64(63)
    return tokens[np.argpartition(rank, keep - 1)[:keep]]


def _frequent(sets: list[np.ndarray]) -> pd.DataFrame:
    """Tokens common among these sets: what is common in the corpus is common in some block of it."""
    tokens = np.sort(np.concatenate(sets))
    first = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
    count = np.diff(first, append=len(tokens))
    often = count >= max(2, COMMON_SHARE * len(sets))
    return pd.DataFrame({"token": tokens[first[often]].view(np.int64), "docs": count[often]})


def _profiles(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            sets = [shingles(t, size) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "node": pd.array([_node(s) if len(s) else None for s in sets], dtype="Int64"),
                    "sketch": [_sketch(s) if len(s) else None for s in sets],
                    "firsts": [[_first(s, order) for order in _ORDERS] if len(s) else None for s in sets],
                }
            )
            held += [s for s in sets if len(s)]
            n += sum(map(len, sets))
            if n >= _BLOCK:
                yield _frequent(held)
                held, n = [], 0
        if held:
            yield _frequent(held)

    def aligned(batches):
        numbers = ["doc_id", "n_shingles", "node", "token", "docs"]
        for frame in run(batches):
            frame = frame.reindex(columns=[*numbers, "sketch", "firsts"]).astype(dict.fromkeys(numbers, "Int64"))
            lists = frame[["sketch", "firsts"]].astype(object)
            yield frame.assign(**lists.where(lists.notna(), None))

    return aligned


def _postings(size: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # a task sends a set once, however many copies it meets
        for batch in batches:
            tokens, nodes = [np.empty(0, np.uint64)], []
            for text in batch["text"]:
                found = shingles(text, size)
                node = _node(found) if len(found) else None
                if node is not None and node not in seen:
                    seen.add(node)
                    tokens.append(_prefix(found, common, percent, 0))
                    nodes.append(node)
            yield pd.DataFrame(
                {
                    "token": np.concatenate(tokens).view(np.int64),
                    "node": np.repeat(np.array(nodes, dtype=np.int64), [len(t) for t in tokens[1:]]),
                }
            )

    return run


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of sorted postings, each one once and only those whose token has several.

    The first and last posting of a partition stay in any case, since the
    partition next to it may have the token too.
    """
    token, node, kept = np.empty(0, np.int64), np.empty(0, np.int64), True
    for batch in batches:
        token = np.concatenate([token, batch["token"].to_numpy()])
        node = np.concatenate([node, batch["node"].to_numpy()])
        if not len(token):
            continue
        new = np.concatenate([[True], (token[1:] != token[:-1]) | (node[1:] != node[:-1])])
        token, node = token[new], node[new]
        same = token[1:] == token[:-1]
        keep = np.concatenate([[kept], same]) | np.concatenate([same, [False]])
        yield pd.DataFrame({"token": token[:-1][keep[:-1]], "node": node[:-1][keep[:-1]]})
        # the last posting waits for what follows it
        token, node, kept = token[-1:], node[-1:], bool(keep[-1])
    yield pd.DataFrame({"token": token, "node": node})


def _sketch(tokens: np.ndarray) -> list[int]:
    """The parity of the number of tokens in each cell, for a power of two of them, at least as many as tokens."""
    cells = 1 << max(9, len(tokens).bit_length())
    odd = np.bincount((mix(tokens) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).tolist()


def _first(tokens: np.ndarray, order: np.uint64) -> int:
    return int(tokens[mix(tokens ^ order).argmin()].view(np.int64))


def _apart() -> Column:
    """By how many tokens the sets of a pair differ at least: the cells in which their sketches do."""
    a, b = F.col("sketcha"), F.col("sketchb")

    def folded(sketch: Column, size: Column) -> Column:
        # sets that may be similar have sketches of the same length or twice as long
        halves = F.zip_with(F.slice(sketch, 1, size), F.slice(sketch, size + 1, size), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > size, halves).otherwise(sketch)

    size = F.least(F.size(a), F.size(b))
    cells = F.zip_with(folded(a, size), folded(b, size), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    short = sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(8))
    return F.when(F.size(a) + F.size(b) == 16, short).otherwise(F.aggregate(cells, F.lit(0), lambda n, x: n + x))


def _may_link(percent: int) -> Column:
    """Whether the sets of a pair may be similar."""
    n, m = F.col("na"), F.col("nb")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * _apart() <= (100 - percent) * (n + m))


def _of_node(size: int):
    """Keep the rows whose text has the set that the row names."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = (shingles(text, size) for text in batch["text"])
            right = [len(s) > 0 and _node(s) == node for s, node in zip(sets, batch["node"])]
            yield batch.loc[right, ["node", "text"]]

    return run


def _linked(size: int, percent: int, common: np.ndarray):
    """Keep the pairs whose texts are similar enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=64)
        def known(text: str):
            found = shingles(text, size)
            return found, [_prefix(found, common, percent, order) for order in (1, 2)]

        def similar(a: str, b: str) -> bool:
            (x, fx), (y, fy) = known(a), known(b)
            if not all(np.isin(p, q).any() for p, q in zip(fx, fy)):
                return False
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)

        for batch in batches:
            yield batch.loc[[similar(a, b) for a, b in zip(batch["texta"], batch["textb"])], ["a", "b"]]

    return run


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable through links, the
    row's own included.  A text of fewer than ``size`` words is one shingle.
    A null text, or one without words, has an empty set and links with
    nothing.  Rows that repeat a ``doc_id`` are compared by their own texts.
    Rows without a ``doc_id`` are left out; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    found = written(
        docs.mapInPandas(
            _profiles(size),
            "doc_id long, n_shingles long, node long, token long, docs long, sketch array<long>, firsts array<long>",
        ),
        "profiles",
    )
    profiles = found.where("doc_id IS NOT NULL").select("doc_id", "n_shingles", "node")
    least = profiles.count() * COMMON_SHARE
    # at most (shingles of an average document) / COMMON_SHARE tokens
    often = found.where("token IS NOT NULL").groupBy("token").agg(F.sum("docs").alias("n")).where(F.col("n") >= least)
    common = np.sort(np.array([r.token for r in often.collect()], dtype=np.int64).view(np.uint64))

    postings = docs.mapInPandas(_postings(size, percent, common), "token long, node long")
    # dealt by range, so that a token of very many documents is split over tasks
    dealt = postings.repartitionByRange("token", "node").sortWithinPartitions("token", "node")
    shared = written(dealt.mapInPandas(_repeated, "token long, node long"), "postings")

    nodes = profiles.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    # each set with the number of its prefix tokens that no other set has there
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    sets = written(
        found.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min_by(F.struct(F.col("n_shingles").alias("n"), "sketch", "firsts", "doc_id"), "doc_id").alias("set"))
        .select("node", "set.*")
        .join(shared.groupBy("node").agg(F.count(F.lit(1)).alias("known")), "node")
        .select("node", "doc_id", "n", "sketch", "firsts", (length - F.col("known")).alias("alone")),
        "sets",
    )

    def both(pairs: DataFrame, table: DataFrame, *names: str) -> DataFrame:
        for k in "ab":
            pairs = pairs.join(table.select(F.col("node").alias(k), *[F.col(c).alias(c + k) for c in names]), k)
        return pairs

    def links(pairs: DataFrame) -> DataFrame:
        # as a table its size is known, and if it is small the documents need no shuffle
        pairs = written(pairs, "pairs")
        asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        asked = written(asked.join(sets.select("node", "doc_id"), "node"), "asked")
        texts = docs.join(asked, "doc_id").mapInPandas(_of_node(size), "node long, text string")
        texts = written(texts.groupBy("node").agg(F.min("text").alias("text")), "texts")
        return written(both(pairs, texts, "text").mapInPandas(_linked(size, percent, common), "a long, b long"), "links")

    def closest(pairs: DataFrame) -> DataFrame:
        """One partner ``b`` for each ``a``."""
        likely = both(pairs.distinct(), sets, "sketch", "n").where(_may_link(percent))
        return likely.groupBy("a").agg(F.min_by("b", F.struct(_apart(), "b")).alias("b"))

    # near copies of one text link with that text more surely than with each other: it has the fewest tokens for itself
    model = F.min_by("node", F.struct("alone", "node")).alias("b")
    firsts = sets.select("node", "alone", F.posexplode("firsts").alias("order", "token"))
    partners = firsts.join(firsts.groupBy("order", "token").agg(model), ["order", "token"]).where("node <> b")
    partners = partners.select(F.col("node").alias("a"), "b")
    roots = components(links(closest(partners)))
    open_ = shared.join(sets.select("node", "alone"), "node")
    for _ in range(ROUNDS):
        rooted = open_.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        several = rooted.groupBy("token").agg(
            F.min("root").alias("x"), F.max("root").alias("y"), F.min_by("root", F.struct("alone", "node")).alias("own"), model
        )
        several = several.where("x < y").select("token", "own", "b")
        rooted = written(rooted.join(several, "token"), "open-postings")
        open_ = rooted.select("token", "node", "alone")
        found = links(closest(rooted.where("root <> own").select(F.col("node").alias("a"), "b")))
        if found.isEmpty():
            break
        roots = components(found.union(roots))
    rooted = open_.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # tokens of one passage mostly stand in the same sets, and one of them gives all the pairs
    several = (
        rooted.groupBy("token")
        .agg(
            F.min("root").alias("x"),
            F.max("root").alias("y"),
            F.count(F.lit(1)).alias("sets"),
            F.bit_xor(F.xxhash64("node")).alias("which"),
        )
        .where("x < y")
        .groupBy("x", "y", "sets", "which")
        .agg(F.min("token").alias("token"))
    )
    left = (
        rooted.join(several, "token", "left_semi")
        .select("token", "node", "root")
        .join(sets.select("node", "n", "sketch"), "node")
        .select("token", *[F.col(c).alias(f"{c}a") for c in ("node", "root", "n", "sketch")])
    )
    right = left.toDF("token", "nodeb", "rootb", "nb", "sketchb")
    apart = (F.col("nodea") < F.col("nodeb")) & (F.col("roota") != F.col("rootb"))
    rest = (
        left.join(right, (left["token"] == right["token"]) & apart & _may_link(percent))
        .select(F.col("nodea").alias("a"), F.col("nodeb").alias("b"))
        .distinct()
    )
    roots = components(links(rest).union(roots))
    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = named.groupBy("root").agg(F.min("first").alias("component"))
    return profiles.join(named.join(first, "root").select("node", "component"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def without_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group of similar documents; rows and columns stay as they are.

    Rows without a ``doc_id`` or without words stay, and so do all rows that
    repeat a ``doc_id`` that stays.
    """
    dropped = (
        similar_groups(docs, size, percent)
        .groupBy(F.col("doc_id").alias("_copy"))
        .agg(F.min("component_id").alias("_first"))
        .where("_first < _copy")
    )
    return docs.join(dropped, docs["doc_id"] == dropped["_copy"], "left_anti")


def similar_groups_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
