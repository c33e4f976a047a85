"""Marks of toxic texts, on texts made up for the test."""

import random

import numpy as np

from palimpsest.llm.toxicity import letter_model, toxic_words
from palimpsest.session import checkpoint_root


def _name(i: int) -> str:
    return "".join(chr(97 + i // 26**k % 26) for k in range(4))


def test_rare_marks_count_beside_many_frequent_words(spark):
    checkpoint_root(spark)
    # Made up: 30,000 words, each with its stems, fill toxic and clean texts alike; the one insult is in fewer toxic texts than they are.
    common, rng = [_name(i) for i in range(30_000)], random.Random(3)
    toxic = [(" ".join(rng.sample(rare := [*common, *["zzzinsult"] * (n < 16)], len(rare))), 1) for n in range(18)]
    clean = [(" ".join(common), 0)] * 30 + [("a calm text", 0)] * 30
    train = spark.createDataFrame(toxic + clean, "text string, toxic int").repartition(8)
    marked, base = toxic_words(train, np.zeros(27**4))
    assert "zzzinsult." in marked and not {f"{w}." for w in common} & marked.keys() and 0 < base < 1


def test_no_marks_without_toxic_texts(spark):
    checkpoint_root(spark)
    train = spark.createDataFrame([("a calm text", 0)], "text string, toxic int")
    assert toxic_words(train, letter_model(train))[0] == {}
    assert toxic_words(train.limit(0), letter_model(train))[0] == {}
