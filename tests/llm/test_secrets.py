"""Fixed patterns, the trained field and redaction. All credentials are made up for the test."""

import random

import pytest

from palimpsest.llm.secrets import Field, all_spans, examples, find_secrets, fixed_spans, redact_secrets

HEX = "0123456789abcdef" * 3
UNMARKED = "Zk3jX9qLm2Pv8Rt5Wn7Yb4Hc6Qa1"
PLAIN = "the quick brown fox jumps over the lazy dog while it rains in the hills"


@pytest.fixture(scope="module")
def field():
    rng = random.Random(3)
    return Field().fit([e for _ in range(600) for e in examples(PLAIN, rng)])


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('Token = "abcdefgh"', [(0, 0, 17)]),
        ("secret: short", []),
        ("api_key:'12345678 APIKEY=abc.def-ghi", [(0, 0, 17), (18, 0, 36)]),
        ("ſecret=abcdefgh", []),
        ("é AKIA" + "A" * 12 + " AKIA" + "B" * 11, [(2, 1, 18)]),
        (f"x{HEX}g {HEX[:31]}", [(1, 2, 49)]),
        (f"password={HEX}", [(0, 0, 57), (9, 2, 57)]),
        ("", []),
    ],
)
def test_fixed_patterns(text, spans):
    assert fixed_spans(text) == spans


def test_the_field_finds_unmarked_secrets_only(field):
    text = f"{PLAIN}\nauth: {UNMARKED} at 2026-01-02T10:00:00Z by user12@mail3.example.com see https://www.example12.com/a/b22"
    assert [text[a:b] for a, kind, b in all_spans(text, field) if kind == 3] == [UNMARKED]


def test_rows_of_any_kind(spark, field):
    rows = [(f"say {UNMARKED} password=abcdefgh now", 1, "k"), (None, 2, "k"), ("", None, None), (PLAIN, 3, "k"), (PLAIN, 3, "k")]
    docs = spark.createDataFrame(rows, "text string, doc_id long, found string")
    got = sorted(((r.doc_id, [tuple(s) for s in r.found]) for r in find_secrets(docs, field).collect()), key=str)
    assert got == sorted([(1, [("tagged", 4, 32), ("assign", 33, 50)]), (2, []), (None, []), (3, []), (3, [])], key=str)
    clean = redact_secrets(docs, field=field)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.where("doc_id = 1").collect()] == ["say [SECRET] [SECRET] now"]
    assert find_secrets(docs.limit(0)).count() == 0
