"""Credentials against Python's own regular expressions.  All of them are made up for these tests."""

import random
import re

import pytest

from gavel.llm.credentials import RULES, Rule, credential_spans, trigram_query

SCHEMA = "doc_id long, text string, version string, kinds int, found_id int"
PIECES = [
    "password", "PassWd", "secret", "Token", "api_key", "apikey", "=", ":", " = ", '"', "'", "  ", "\n", "é", "𝄞", "word ",
    "a1b2c3d4e5f6", "0123456789abcdef", "AKIA", "ABCDEFGHIJKLMNOP", "AKIA0000", "ASIA", "x/y+z=", "sk_live_", "ghp_" + "a1B2" * 9, "glpat-",
    "-----BEGIN RSA PRIVATE KEY-----", "xoxb-", "https://me:pw@host", "bearer ", 
    "eyJhbGci.eyJzdWIi.c2ln", "AIza" + "x" * 35,
]


def spans(text) -> list:
    found = []
    for place, rule in enumerate(RULES):
        for m in re.compile(rule.pattern, re.ASCII).finditer(text or ""):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), place, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def table(spark, texts: dict):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts.items()], SCHEMA)


def test_spans_equal_plain_search(spark):
    rng = random.Random(3)
    texts = {i: "".join(rng.choices(PIECES, k=rng.randrange(40))) for i in range(600)}
    texts |= {1000: None, 1001: "", 1002: "a" * 300_000, 1003: "key " * 50_000 + "token=0123456789ab", 1004: texts[5]}
    texts |= {1005: "token=password" + '" = longsecretvalue12'}  # the first match takes the second keyword away
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in credential_spans(table(spark, texts)).collect()}
    want = {i: spans(t) for i, t in texts.items()}
    assert got == want
    assert {kind for found in want.values() for kind, _, _ in found} == {r.kind for r in RULES}


def test_repeated_and_missing_ids_and_empty_tables(spark):
    key = "AKIA" + "A" * 16
    rows = [(1, key), (1, "nothing"), (1, key), (None, "see " + key), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), [s.start for s in r.spans]) for r in credential_spans(docs).collect())
    assert got == [("1", []), ("1", [0]), ("1", [0]), ("None", []), ("None", [4])]
    assert credential_spans(table(spark, {})).count() == 0
    assert credential_spans(docs, [Rule("digits", r"\d{4}")]).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("abcd", [[["abc", "bcd"]]]),
        (r"(?i)ABC\d+xyz", [[["abc"]], [["xyz"]]]),
        ("(abc|defg)+", [[["abc"], ["def", "efg"]]]),
        ("(abc|d.f)x", []),
        ("a_?bc", [[["_bc", "a_b"], ["abc"]]]),
        ("[ab]cd", [[["acd"], ["bcd"]]]),
        ("(abc)?", []),
        ("[0-9a-f]{16,}", []),
        ("x(abc){2,}d", [[["abc", "xab"]]]),
    ],
)
def test_trigrams_of_a_pattern(pattern, query):
    assert trigram_query(pattern) == query
