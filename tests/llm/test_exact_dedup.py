"""Copies against a dictionary of texts, and the plan: built-in functions alone."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from palimpsest.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub("[ \t\n\x0b\f\r]", "", text or "")].append((doc, text or ""))
    out = []
    for bare, own in groups.items():
        best = min(own, key=lambda r: (-len(r[1]), r[0] is None, r[0] or 0))
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(doc, best[0], len(own), doc == best[0], digest) for doc, _ in own]
    return sorted(out, key=str)


def invented(n):
    rng = random.Random(7)
    words = ["a", "b", "é", " ", "\n", " ", "\x1c", "\t\t", "漢"]
    return [(i - 20, "".join(rng.choices(words, k=rng.randint(0, 5)))) for i in range(n)]


@pytest.mark.parametrize("bits", [exact_dedup.MOST_BITS, 64])
def test_equals_a_dictionary_of_texts(spark, monkeypatch, bits):
    """With 64 bits the filter is full and lets every row through to the grouping."""
    monkeypatch.setattr(exact_dedup, "MOST_BITS", bits)
    rows = invented(600) + [(9000, None), (None, "only without an id"), (9001, "x y" * 50_000), (9002, "xy" * 50_000)]
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, kept int").repartition(4)
    assert sorted((tuple(r) for r in exact_dedup.find_copies(docs).collect()), key=str) == expected(rows)


def test_large_group_repeated_rows_and_no_rows(spark):
    rows = [(i, "the same") for i in range(3000)] + [(5000, "twice"), (5000, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_dedup.find_copies(docs).collect()
    assert {(r.keep_id, r.group_size) for r in got if r.doc_id < 3000} == {(0, 3000)}
    assert [r.doc_id for r in got if r.kept] == [0, 5000]
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_plan_has_built_in_functions_alone(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in range(50)], "doc_id long, text string")
    out = exact_dedup.find_copies(docs)
    plan = out._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
