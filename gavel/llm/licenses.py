"""Licence notices in documents, whole or with words changed, left out or added.

All runs of three words of every document are looked up among the runs of the
known notices.  Matches that follow each other in the document and in the
notice form a copy; inserted or missing words only move the later matches a
little.  Notices of different licences can differ in a single word, so the
words of a copy are read again before it gets a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.windows import joined, window_hashes

GRAM = 3
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that settle a licence wherever their words stand in a row, and the label each stands for.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Where a version number may stand.
_VERSION = r"\b(?:version (?:[^\d ]+ )?|v|license )"


def _version(number: int) -> str:
    """Pattern of a copy that names this version first, or with "or" or "and" after the first."""
    return rf"^(?:(?!{_VERSION}\d).)*{_VERSION}(?:\d+ (?:or|and) (?:version |v)?)*{number}\b"


_OTHER_GNU = r"^(?!.*\b(?:lesser|library|affero) general\b)"
_GPL = [("gpl-3", _OTHER_GNU + _version(3)), ("gpl", _OTHER_GNU)]
# Usual notices, of which a document may hold an altered copy.  The first pattern that the words of
# the copy match gives the label; a copy that matches none belongs to another licence.
NOTICES = [
    ("released under the mit license", [("mit", r"\bmit\b")]),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        [("mit", r"^(?!.*\b(?:font software|or organization)\b)")],
    ),
    ("licensed under the apache license version 2 0", [("apache-2", _version(2)), ("apache", r"\bapache\b")]),
    ("this work is licensed under the gnu general public license version 3", _GPL),
    ("under the terms of the gnu general public license as published by the free software foundation", _GPL),
    (
        "redistribution and use in source and binary forms with or without modification are permitted",
        [("bsd", "")],
    ),
    ("licensed under cc by nc 4 0", [("cc-by-nc", r"\bnc\b")]),
    (
        "licensed under a creative commons attribution sharealike 4 0 international license",
        [("cc-by-sa", r"^(?:(?! \d| non ?commercial).)* share ?alike\b(?! non ?commercial)")],
    ),
    ("all rights reserved", [("all-rights-reserved", "")]),
]
# A match moved by up to this part of the notice's words against the last one, or by up to
# MIN_DRIFT words, continues the same copy.  As many words are read after the copy's end.
DRIFT = 1 / 3
MIN_DRIFT = 5


def _drift(text: str) -> int:
    return max(MIN_DRIFT, int(len(text.split()) * DRIFT))


def license_notices(docs: DataFrame, coverage: float = 0.6) -> DataFrame:
    """Licences named by every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase of
    :data:`PHRASES` stands word for word), ``first_word`` and ``last_word``
    (the first and last of them, null without any), ``base_labels``,
    ``labels`` (also those of notices of which the given part or more is
    there, with the words that tell the licence from others) and ``score``,
    the largest part of any notice found.  A notice that names no known
    version gets the label without one, such as ``gpl``.  Words are runs of ASCII
    letters, digits and other non-ASCII characters, without regard to case.
    A null text counts as empty and has no labels.  Rows that repeat a
    ``doc_id`` share their findings; rows without one have none.
    """
    spark = docs.sparkSession
    words = docs.select(
        "doc_id", F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), F.lit(0)).alias("words")
    )
    texts = [(text, [(label, "")], True) for label, text in PHRASES] + [(*notice, False) for notice in NOTICES]
    known = spark.createDataFrame(
        [(i, base, text.split(), _drift(text), rules) for i, (text, rules, base) in enumerate(texts)],
        "notice int, base boolean, words array<string>, drift int, rules array<struct<label string, pattern string>>",
    )
    known = known.select(
        "notice",
        "base",
        "drift",
        "rules",
        (F.size("words") - (GRAM - 1)).alias("grams"),
        F.posexplode(window_hashes(F.col("words"), GRAM)).alias("j", "gram"),
    )
    grams = [row.gram for row in known.select("gram").distinct().collect()]
    reach = max(len(text.split()) + _drift(text) for text, _, _ in texts)
    places = F.filter(
        F.transform(window_hashes(F.col("words"), GRAM), lambda gram, i: F.when(gram.isin(grams), i)),
        lambda i: i.isNotNull(),
    )
    found = (
        words.withColumn("row", F.monotonically_increasing_id())
        .select(
            "doc_id",
            "row",
            F.explode(
                F.transform(places, lambda i: F.struct(i.alias("i"), F.slice("words", i + 1, reach).alias("near")))
            ).alias("hit"),
        )
        .select("doc_id", "row", "hit.*")
        .withColumn("gram", F.xxhash64(*[F.get("near", F.lit(k)) for k in range(GRAM)]))
    )
    in_order = Window.partitionBy("doc_id", "row", "notice").orderBy("i", "j")
    moved = F.abs(F.col("i") - F.col("j") - F.lag(F.col("i") - F.col("j")).over(in_order))
    follows = (F.col("j") > F.lag("j").over(in_order)) & (moved <= F.col("drift"))
    # every match brings the words up to the next one, the last match those up to the notice's end and some more
    own = F.when(F.lead("new").over(in_order) == 0, F.lead("i").over(in_order) - F.col("i")).otherwise(
        F.col("grams") - F.col("j") + F.col("drift") + (GRAM - 1)
    )
    copies = (
        joined(found, known, "gram")
        .withColumn("new", F.when(follows, 0).otherwise(1))
        .withColumn("copy", F.sum("new").over(in_order))
        .withColumn("own", F.slice("near", F.lit(1), own))
        .groupBy("doc_id", "row", "notice", "copy")
        .agg(
            F.first("base").alias("base"),
            F.first("rules").alias("rules"),
            (F.count(F.lit(1)) / F.first("grams")).alias("part"),
            F.min("i").alias("start"),
            (F.max("i") - F.min("i") + 1 == F.first("grams")).alias("close"),
            F.array_join(F.flatten(F.array_sort(F.collect_list(F.struct("i", "own")))["own"]), " ").alias("span"),
        )
        .withColumn("label", F.get(F.filter("rules", lambda r: F.regexp_like("span", r["pattern"])), F.lit(0))["label"])
    )
    settled = F.col("base") & (F.col("part") == 1) & F.col("close")
    per_doc = copies.groupBy("doc_id").agg(
        F.collect_set(F.when(settled, F.struct("notice", "start")))["start"].alias("places"),
        F.array_sort(F.collect_set(F.when(settled, F.col("label")))).alias("base_labels"),
        F.array_sort(
            F.collect_set(F.when(settled | (~F.col("base") & (F.col("part") >= coverage)), F.col("label")))
        ).alias("labels"),
        F.max("part").alias("score"),
    )
    return words.select("doc_id", F.size("words").cast("long").alias("n_words")).join(per_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.coalesce(F.array_join("base_labels", ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join("labels", ","), F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_notices_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in the whole ``documents`` table."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
