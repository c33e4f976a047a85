"""Benchmark passages and perplexity on invented texts."""

import random
from itertools import combinations

import numpy as np

from palimpsest.llm.contamination import best_stretch, contaminated, seeds
from palimpsest.llm.kneser_ney import gram_counts, gram_probabilities, perplexities, quality_by_perplexity
from palimpsest.session import checkpoint_root


def test_passages_with_substituted_words(spark):
    checkpoint_root(spark)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    item, other = rng.choices(words, k=40), rng.choices(words, k=30)
    changed = [w if i % 9 else "changed" for i, w in enumerate(item)]
    around = [rng.choices(words, k=60) for _ in range(4)]
    texts = [around[0] + item + around[1], around[1] + changed, around[2], around[3] + item[:8], other]
    docs = spark.createDataFrame([(" ".join(t), i, 0) for i, t in enumerate(texts)] + [(None, 9, 0), ("", None, 0), (" ".join(item), 7, 0), (" ".join(item), 7, 0)], "text string, doc_id long, start int")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_equal, r.start, r.end) for r in contaminated(docs, bench).collect()}
    assert set(got) == {(0, 1), (1, 1), (4, 2), (7, 1)}
    assert got[0, 1] == (40, 60, 100) and got[4, 2] == (30, 0, 30)
    assert contaminated(docs.limit(0), bench).count() == 0 and contaminated(docs, bench.limit(0)).count() == 0


def test_stretch_with_most_equal_words():
    rng = np.random.default_rng(4)
    for _ in range(300):
        equal = rng.random(rng.integers(1, 30)) < rng.choice([0.5, 0.8, 0.9])
        every = [int(equal[a:b].sum()) for a, b in combinations(range(len(equal) + 1), 2) if equal[a:b].mean() >= 0.8]
        n, start, end = best_stretch(equal)
        assert n == max(every, default=0) == equal[start:end].sum() and (not n or equal[start] and equal[end - 1] and n >= 0.8 * (end - start))


def test_seed_wherever_a_fifth_is_changed():
    for changed in combinations(range(16), 3):
        item, text = np.arange(1, 17, dtype=np.uint64), np.arange(1, 17, dtype=np.uint64)
        text[list(changed)] += np.uint64(100)
        assert np.isin(seeds(text, np.array([0, 16]))[0], seeds(item, np.array([0, 16]))[0]).any(), changed


def test_short_items_with_substituted_words(spark):
    checkpoint_root(spark)
    items = [[f"w{n}x{i}" for i in range(size)] for n, size in enumerate((16, 20, 25))]
    changes = [{12}, {4, 9, 14, 19}, {4, 9, 14, 19, 24}]
    texts = [" ".join("changed" if i in c else w for i, w in enumerate(item)) for item, c in zip(items, changes, strict=True)]
    docs = spark.createDataFrame([(i, f"some words before {t} and after") for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_equal) for r in contaminated(docs, bench).collect()} == {(0, 0, 15), (1, 1, 16), (2, 2, 20)}


def test_probabilities_sum_to_one(spark):
    checkpoint_root(spark)
    counts = gram_counts(spark.createDataFrame([("abracadabra abra",), ("cad",), (None,)], "text string")).checkpoint()
    start = int.from_bytes(b"abr", "big") << 8
    p = gram_probabilities(spark.range(start, start + 256).selectExpr("id AS gram"), counts).collect()
    assert len(p) == 256 and abs(sum(r.p for r in p) - 1) < 1e-9 and max(p, key=lambda r: r.p).gram == start + ord("a")


def test_junk_goes_and_fluent_text_stays(spark):
    rng = random.Random(5)
    words = ["the", "rain", "falls", "on", "green", "hills", "and", "rivers", "run"]
    good = [(i, " ".join(rng.choices(words, k=40)), "en", 0) for i in range(40)]
    odd = [(100, "%%$ QX!! ZK## " * 20, "en", 0), (101, None, "en", 0), (102, "", None, 0), (103, good[0][1], None, 0), (None, good[0][1], "en", 0), (103, good[0][1], None, 0)]
    docs = spark.createDataFrame(good + odd, "doc_id long, text string, lang string, kept int")
    got = quality_by_perplexity(docs, spark.range(30).toDF("doc_id")).collect()
    assert len(got) == len(good) + len(odd)
    assert {r.doc_id for r in got if not r.kept} == {100, 101, 102}


def test_texts_are_scored_where_they_are_stored(spark):
    checkpoint_root(spark)
    docs = spark.createDataFrame([(i, f"rain falls on hill {i}", "en") for i in range(20)], "doc_id long, text string, lang string")
    scored = perplexities(docs, docs.select("text"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(owner#" in plan and "hashpartitioning(pack#" not in plan
    assert sorted(r.doc_id for r in scored.collect() if r.by_0 > 1 and r.by_1 > 1) == list(range(20))
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("buckets_")]


def test_limit_parts_stuttering_from_unseen_fluent_text(spark):
    rng = random.Random(8)
    parts = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "i", "or")]

    def sentence():
        return " ".join("".join(rng.choices(parts, k=rng.choice([1, 2, 3]))) for _ in range(12)).capitalize() + "."

    fluent = [(i, " ".join(sentence() for _ in range(12)), "en") for i in range(300)]
    # Made up: single words, each repeated many times.
    stutter = [(1000 + i, " ".join(w for _ in range(5) for w in [sentence().split()[0]] * 20), "en") for i in range(20)]
    got = quality_by_perplexity(spark.createDataFrame(fluent + stutter, "doc_id long, text string, lang string"), spark.range(150).toDF("doc_id")).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert {r.threshold for r in got} <= {r.perplexity for r in got if r.doc_id < 150}
    assert not any(i >= 1000 for i in kept) and len(kept & set(range(150, 300))) >= 140
