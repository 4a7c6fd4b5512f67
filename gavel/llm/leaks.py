"""Benchmark questions that stand in documents, also with other numbers, names or units.

Every text becomes a template: numbers, units after a number and capitalised
words inside a sentence turn into typed slots, all other words are
lower-cased.  Windows of a document's template are joined by hash with those
of the questions.  Where they match, the slots decide: a copied question
replaces each value by one other value throughout, so equal values stay equal
and different ones different.  A changed value that breaks this rule takes the
windows that hold it out of the count, and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import written
from gavel.llm.windows import joined, window_hashes

WINDOW = 8
# Units of measure and money that count as a slot after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr ms hz khz mhz ghz w kw v a pa bar kb mb gb tb"
    " percent degrees dollars euros pounds cents miles metres meters feet inches hours minutes seconds days weeks"
    " months years"
).split()
_NUMBER = r"\p{N}+(?:[.,:/]\p{N}+)*"
_TOKEN = rf"[@#]?\p{{L}}+|{_NUMBER}"


def _marked(text: Column) -> Column:
    """The text with ``@`` before names and ``#`` before units."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), "[@#]", " ")
    named = F.regexp_replace(plain, r"(?<=[\p{L}\p{N},;] )(\p{Lu}\p{Ll}+)", "@$1")
    return F.regexp_replace(named, rf"(?<=\p{{N}})( ?)({'|'.join(UNITS)})(?!\p{{L}})", "$1#$2")


def _templates(texts: DataFrame, key: str) -> DataFrame:
    """``key``, the tokens as they stand, and the same tokens with slots for values."""
    kind = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(_marked(F.col("text")), r"@\p{L}+", "@a"), r"#\p{L}+", "#a"), _NUMBER, "0"
    )
    return texts.select(
        F.col(key),
        F.regexp_extract_all(_marked(F.col("text")), F.lit(_TOKEN), F.lit(0)).alias("raw"),
        F.regexp_extract_all(F.lower(kind), F.lit(_TOKEN), F.lit(0)).alias("template"),
    )


def _is_slot(token: Column) -> Column:
    return token.isin("@a", "#a", "0")


def leaked_questions(docs: DataFrame, questions: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a question of which it holds the given part or more.

    Returns ``doc_id``, ``item_id``, ``coverage`` (part of the question's
    windows found, without those that hold a changed slot at odds with
    another) and ``changed_slots`` (slots whose value differs).  A question of fewer than
    eight words, or mostly made of slots, can't be told from other text and
    matches nothing.  Null and empty texts match nothing; rows without an id,
    repeated rows and other columns change nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = _templates(
        questions.select(F.col("item_id").cast("long").alias("item_id"), "text")
        .where("item_id IS NOT NULL AND text IS NOT NULL")
        .distinct(),
        "item_id",
    )
    fixed = F.filter(F.slice("template", F.col("item_at") + 1, WINDOW), lambda t: ~_is_slot(t))
    known = written(
        items.select("*", F.posexplode(window_hashes(F.col("template"), WINDOW)).alias("item_at", "window")).where(
            F.size(fixed) >= WINDOW // 2
        ),
        "questions",
    )
    windows = _templates(docs, "doc_id").select(
        "doc_id", F.posexplode(window_hashes(F.col("template"), WINDOW)).alias("doc_at", "window")
    )
    places = written(
        joined(windows, known.select("window", "item_id", "item_at"), "window")
        .groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("found")),
        "places",
    )
    # the texts are needed again only for documents with a match
    matched = docs.join(places.select("doc_id").distinct(), "doc_id", "left_semi").distinct()
    values = _templates(matched, "doc_id").select("doc_id", F.col("raw").alias("doc_raw"))
    asked = known.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("windows"), F.first("raw").alias("raw"), F.first("template").alias("template")
    )
    covered = F.array_distinct(
        F.flatten(F.transform("found", lambda at: F.sequence(at, at + F.lit(WINDOW - 1)))),
    )
    slots = F.transform(
        F.filter(covered, lambda i: _is_slot(F.get("template", i))),
        lambda i: F.struct(
            i.alias("at"), F.get("raw", i).alias("asked"), F.get("doc_raw", i + F.col("shift")).alias("given")
        ),
    )
    at_odds = F.filter(
        "slots",
        lambda s: (s["asked"] != s["given"])
        & F.exists("slots", lambda t: (t["asked"] == s["asked"]) != (t["given"] == s["given"])),
    )
    spoiled = F.flatten(F.transform(at_odds, lambda s: F.sequence(s["at"] - F.lit(WINDOW - 1), s["at"])))
    return (
        places.join(values, "doc_id")
        .join(asked, "item_id")
        .withColumn("slots", slots)
        .select(
            "doc_id",
            "item_id",
            "windows",
            F.size(F.filter("slots", lambda s: s["asked"] != s["given"])).alias("changed"),
            F.explode(F.array_except("found", spoiled)).alias("at"),
        )
        .groupBy("doc_id", "item_id")
        .agg(
            (F.count_distinct("at") / F.first("windows")).alias("coverage"),
            F.min("changed").alias("changed_slots"),
        )
        .where(F.col("coverage") >= coverage)
    )


def without_leaks(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a question; all other rows and columns stay."""
    leaked = leaked_questions(docs, questions).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")


def leaked_questions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in the whole ``documents`` table."""
    return leaked_questions(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
