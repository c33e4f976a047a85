"""Repeated byte strings against a table of all of them. All texts are made up for the test."""

import random
import tracemalloc

import numpy as np
import pytest

from palimpsest.llm import substring_dedup
from palimpsest.llm.substring_dedup import remove_repeats


def brute(rows, size=50):
    first = {}
    for i, t in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (t or "").encode()
        for k in range(len(data) - size + 1):
            first.setdefault(data[k : k + size], i)
    out = {}
    for i, t in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - size + 1) if i is not None else ():
            if first[data[k : k + size]] < i:
                gone[k : k + size] = True
        spans = int(gone[0]) + int((np.diff(gone.astype(int)) == 1).sum()) if len(data) else 0
        out[i] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, "u1")[~gone]))
    return out


def corpus():
    rng = random.Random(9)
    parts = ["".join(rng.choices("abcdé ", k=rng.choice([30, 49, 50, 51, 80, 400]))) for _ in range(30)]
    rows = [(1000 - 7 * i, "".join(rng.choice(parts) if rng.random() < 0.6 else "".join(rng.choices("xyzw\n", k=20)) for _ in range(rng.randint(0, 12)))) for i in range(120)]
    extra = ["", None, "a" * 300, "a" * 120, "ab" * 100, "ab" * 60, rows[0][1], "q" * 49, "q" * 49, "\0" * 70, "\0" * 60]
    return rows + list(enumerate(extra, 2000)) + [(None, rows[1][1])]


@pytest.mark.parametrize("bucket_bytes", [1 << 12, 1 << 30])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket_bytes)
    rows = corpus()
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, spans string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.data)) for r in remove_repeats(docs).collect()}
    assert got == brute(rows)


def test_few_strings_at_a_time_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "STRINGS", 100)
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", 500)
    test_removed_bytes_equal_brute_force(spark, monkeypatch, 1 << 30)


def test_a_bucket_is_compared_in_bounded_memory():
    from palimpsest.llm.grams import Block

    text = np.random.default_rng(2).integers(97, 123, 3_000_000).astype(np.uint8)
    s = substring_dedup.stretches(Block(0, text, np.array([0, len(text)])))
    data = text[substring_dedup._spread(s["at"], s["n"] + substring_dedup.SIZE - 1)]
    ids = np.repeat([1, 2], len(s["n"]))
    twice = [np.tile(s[k], 2) for k in ("at", "n", "lead")]
    data = np.tile(data, 2)
    tracemalloc.start()
    found, starts, ends = substring_dedup.repeated_spans(ids, *twice, data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found) == {2} and starts.min() == 0 and ends.max() == len(text)
    assert peak < 160e6


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_text_beyond_the_place_range_is_cut_with_overlap(monkeypatch):
    from palimpsest.llm.grams import Block

    data = np.random.default_rng(1).integers(97, 101, 5000).astype(np.uint8)
    whole = substring_dedup.stretches(Block(0, data, np.array([0, 5000])))
    monkeypatch.setattr(substring_dedup, "_PLACE_BITS", 10)
    parts = substring_dedup.stretches(Block(0, data, np.array([0, 5000])))
    assert whole["n"].sum() == parts["n"].sum() == 4951
