"""Credentials left in texts, found through an inverted index of trigrams.

Every rule is a regular expression.  Its fixed parts give the trigrams that a
text must hold for the expression to match, as a Boolean query.  The index
lists the texts of each such trigram; the lists are intersected, and only the
remaining texts are searched with the expression itself.  A rule without a
fixed part of three characters is run over every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op  # the standard library's own reading of a pattern
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of credential; ``group`` must have ``least`` characters, shorter matches don't count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    # runs below 16 characters don't count, so the expression passes over them
    Rule("hex", r"[0-9a-f]{16,}"),
]
# Published formats of keys and tokens.
MORE_RULES = [
    Rule("private-key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("aws-session", r"ASIA[A-Z0-9]{16}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"),
    Rule("bearer", r"(?i)bearer\x20+[A-Za-z0-9._~+/-]{20,}"),
    Rule("url-password", r"://[^\s/:@]+:[^\s/@]+@"),
]
RULES = BASE_RULES + MORE_RULES
# Strings that one fixed part may stand for, such as "api_key" and "apikey".
MOST_STRINGS = 64


def _strings(node) -> set[str] | None:
    """All strings, in lower case, that one item of a pattern matches; None if they are too many to list."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.AT:
        return {""}
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        options = [_sequence(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind is op.MAX_REPEAT and value[1] == 1:
        once = _sequence(value[2])
        return once and once | {""}
    return None


def _sequence(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Trigrams that every match of ``pattern`` holds, without regard to case.

    The query is met if in each part at least one option has all its trigrams.
    A pattern that prescribes no trigram gives an empty query.
    """
    parts = [{""}]
    for node in _parser.parse(pattern):
        again = node[0] is op.MAX_REPEAT and node[1][0] > 0  # what follows its first copy is open
        more = _sequence(node[1][2]) if again else _strings(node)
        if more and len(parts[-1]) * len(more) <= MOST_STRINGS:
            parts[-1] = {a + b for a in parts[-1] for b in more}
        else:
            parts.append(more or {""})
        if again:
            parts.append({""})
    query = []
    for strings in parts:
        # a string that contains another one of the same part asks for nothing new
        least = sorted(s for s in strings if not any(o != s and o in s for o in strings))
        if all(len(s) >= 3 for s in least):
            query.append([sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in least])
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row for each of the given trigrams and each text that holds it."""
    known = F.array(*map(F.lit, trigrams))
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(known, lambda t: F.contains(text, t)))
    return docs.select("doc_id", "version", F.explode(F.flatten(held)).alias("trigram"))


def _candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, ``version`` and the ``kinds`` whose trigram query the text meets."""
    asked = [
        (rule.kind, len(query), part, option, len(trigrams), trigram)
        for rule in rules
        for query in [trigram_query(rule.pattern)]
        for part, options in enumerate(query)
        for option, trigrams in enumerate(options)
        for trigram in trigrams
    ]
    queries = docs.sparkSession.createDataFrame(
        asked, "kind string, parts int, part int, option int, trigrams int, trigram string"
    )
    text = ["doc_id", "version"]
    # dealt by text once, which serves all the steps of the intersection
    postings = trigram_postings(docs, sorted({row[-1] for row in asked})).repartition(*text).distinct()
    return (
        postings.join(F.broadcast(queries), "trigram")
        .groupBy(*text, "kind", "parts", "part", "option", "trigrams")
        .count()
        .where("count = trigrams")
        .groupBy(*text, "kind", "parts")
        .agg(F.count_distinct("part").alias("met"))
        .where("met = parts")
        .groupBy(*text)
        .agg(F.collect_set("kind").alias("kinds"))
    )


_SPANS = "array<struct<start:int,place:int,kind:string,end:int>>"


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Where a rule matches, from the lengths of the matches and of what lies between them."""
    pattern = F.lit(rule.pattern)

    def located(found: Column) -> Column:
        values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
        steps = F.zip_with(
            F.zip_with(F.split(text, rule.pattern), found, lambda gap, match: F.struct(F.length(gap), F.length(match))),
            values,
            lambda lengths, value: F.struct(
                lengths["col1"].alias("gap"), lengths["col2"].alias("size"), F.length(value).alias("value")
            ),
        )

        def step(state: Column, match: Column) -> Column:
            start = state["at"] + match["gap"]
            span = F.struct(
                start.alias("start"),
                F.lit(place).alias("place"),
                F.lit(rule.kind).alias("kind"),
                (start + match["size"]).alias("end"),
            )
            spans = F.when(match["value"] >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"])
            return F.struct((start + match["size"]).alias("at"), spans.alias("spans"))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(F.slice(steps, 1, F.size(found)), begin, step, lambda state: state["spans"])

    none = F.array().cast(_SPANS)
    found = F.array(F.regexp_extract_all(text, pattern, F.lit(0)))
    return F.flatten(F.transform(found, lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none)))


def credential_spans(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: where each rule matches its text.

    A span has ``kind``, ``start`` and ``end``, counted in characters from 0,
    the end not included.  Matches of one rule don't overlap, those of
    different rules may.  Spans are sorted by start, then by the order of the
    rules.  A null or empty text has none.  Every row gives a row, also one
    without an id or with a repeated one; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    kinds = F.array().cast("array<string>")
    if indexed:
        found = _candidates(texts, indexed).withColumnsRenamed({"doc_id": "found_id", "version": "found_version"})
        same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
        texts, kinds = texts.join(found, same, "left"), F.coalesce("kinds", kinds)
    spans = [
        F.when(F.array_contains(kinds, rule.kind), _spans(F.col("text"), rule, i)).otherwise(F.array().cast(_SPANS))
        if rule in indexed
        else _spans(F.col("text"), rule, i)
        for i, rule in enumerate(rules)
    ]
    ordered = F.array_sort(F.flatten(F.array(*spans)))
    return texts.select(
        "doc_id", F.transform(ordered, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans")
    )


def credentials_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the whole ``documents`` table, counted by kind, with a digest of the base rules' spans."""
    found = credential_spans(spark.read.parquet(f"{folder}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(listed(of_kind(*[rule.kind for rule in BASE_RULES])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
