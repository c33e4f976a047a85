"""Hard negatives against all scores, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from palimpsest.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def expected(rows, anchors):
    """Every score of every anchor, sorted."""
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows}

    def score(a, b):
        return sum(x * y for x, y in zip(rows[a][1], rows[b][1]))

    out = set()
    for a in anchors:
        ranked = sorted((-score(a, b), b) for b in rows if b != a)
        for p, positive in [r for r in ranked if rows[r[1]][0] == rows[a][0]][:5]:
            fits = [(n, b) for n, b in ranked if rows[b][0] != rows[a][0] and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, rank, b, -p, -n) for rank, (n, b) in enumerate(fits[:3], 1)}
    return out


def invented(n, size=6, seed=3):
    """Clustered vectors, with whole components so that ties occur."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    data = np.round((centres[rng.integers(0, 5, n)] + rng.normal(size=(n, size)) / 3) * 4) / 4
    return [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(data)]


@pytest.mark.parametrize("limits", [{}, {"ROWS_A_TASK": 60, "ANCHORS_A_TASK": 7, "STRIP": 4, "LONGEST_STRIP": 16, "HELD": 64}])
def test_equals_all_scores(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = invented(500)
    odd = [
        (None, 1, [1.0] * 6, "x"), (1000, None, [1.0] * 6, "x"), (1010, 1, None, "x"), (1020, 1, [1.0, None] * 3, "x"),
        (1030, 1, [float("nan")] * 6, "x"), (1040, 1, [float("inf")] * 6, "x"), (1050, 1, [3e30] * 6, "x"),
    ]
    zero = [(1060, 1, [0.0] * 6), (1070, 2, [-5.0] * 6)]
    table = [(*r, "x") for r in rows + zero] + odd + [(*r, "x") for r in rows[:30]]
    got = hard_negatives.mine_negatives(spark.createDataFrame(table, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    want = expected(rows + zero, [r[0] for r in rows + zero if r[0] % 10 == 0])
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_lists_of_other_lengths_and_no_rows(spark):
    short = [(0, 1, [1.0, 1.0]), (1, 1, [2.0]), (2, 2, [1.0, 0.0, 9.0]), (3, 2, [])]
    docs = spark.createDataFrame([(*r, "") for r in short], SCHEMA)
    got = {tuple(r) for r in hard_negatives.mine_negatives(docs, F.col("vec_id") == 0).collect()}
    assert got == expected([(i, label, v + [0.0] * (3 - len(v))) for i, label, v in short], [0])
    assert hard_negatives.mine_negatives(docs.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine_negatives(docs, F.lit(False)).count() == 0


def test_bounds_hold_and_end_the_walk_early():
    """No score exceeds its bound, and a tight cluster leaves most of the list unread."""
    rng = np.random.default_rng(1)
    data = np.round(rng.normal(size=(5000, 8)) * 100)
    rows = hard_negatives.Vectors(np.arange(5000), np.ones(5000, int), data, np.linalg.norm(data, axis=1))
    members = np.round(data[:1] * 3 + rng.normal(size=(20, 8)))
    lengths = np.linalg.norm(members, axis=1)
    bounds = hard_negatives.upper_bounds(members, rows)
    scores = members @ data.T
    assert (scores <= bounds * lengths[:, None]).all()
    fifth = np.sort(scores, axis=1)[:, -5]
    assert (bounds * lengths[:, None] >= fifth[:, None]).mean() < 0.2
