"""Near-duplicate components against a brute-force comparison of every pair. All texts are made up for the test."""

import random

import pytest

from palimpsest.llm.components import connected_components
from palimpsest.llm.shingle_join import near_duplicates


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    rows, i = [], 0
    common = " ".join(rng.choices(vocabulary, k=40))
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 12, 60, 200]))
        for _ in range(rng.choice([1, 2, 9])):
            edited = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.04]) else w for w in base]
            rows.append((i, (common + " " if rng.random() < 0.3 else "") + " ".join(edited)))
            i += 1
    return rows + [(i, ""), (i + 1, None), (i + 2, " \t\n"), (i + 3, "One"), (i + 4, "oNE "), (i + 5, "É a"), (i + 6, "é a")]


def test_components_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(t, "src", i) for i, t in rows], "text string, n_shingles string, doc_id long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute(rows)


def test_large_group_of_drifted_copies(spark):
    """Many copies of one text with a few changed or dropped words, of which some are too far from the rest."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(120):
        edits = set(rng.sample(range(150), rng.choice([0, 1, 2, 3, 4, 6])))
        rows.append((i, " ".join(f"x{rng.random()}" if k in edits else w for k, w in enumerate(base[: rng.choice([150, 148, 140, 128])]))))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)
    assert 1 < len({c for _, c in got.values()}) < 120


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (7, "a b")], schema)
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (7, 1, 1), (None, 1, None)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("edges", [[(5, 4), (4, 3), (3, 2), (2, 1), (9, 8)], [(i + 1, i) for i in range(40)], []])
def test_chains_reach_their_smallest_node(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert all(r.component == (8 if r.node in (8, 9) and len(edges) == 5 else min(x for e in edges for x in e)) for r in found)
    assert len(found) == len({x for e in edges for x in e})
