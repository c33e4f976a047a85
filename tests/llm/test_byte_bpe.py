"""Ids against the tiktoken library on invented texts, and the exact round trip."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from palimpsest.llm import byte_bpe

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def pieces():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def tokenizer(pieces):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})


def texts():
    rng = random.Random(1)
    signs = list("abcdeéßñ 1234'std \n\t\r\x0b\x1c\x1f\x85\xa0　᠎​漢字😀!?%$|Ωж\x00²Ⅷ")
    return ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(4000)] + ["", " a b", "a" * 30_000 + " " * 9000 + "b", "<|endoftext|>"]


def test_ids_equal_tiktoken(pieces, tokenizer):
    encoder = byte_bpe.Encoder(pieces, byte_bpe.sentencepiece_model(pieces))
    every = texts()
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(every)] == tokenizer.encode_ordinary_batch(every)


def test_round_trip_in_spark(spark, pieces, tokenizer):
    rows = [(t, i, "x") for i, t in enumerate(texts()[-40:])] + [(None, None, "x"), ("twice", 1000, "x"), ("twice", 1000, "x")]
    docs = spark.createDataFrame(rows, "text string, doc_id long, ids string").repartition(3)
    got = sorted((tuple(r) for r in byte_bpe.token_digests(docs, pieces).collect()), key=str)
    want = []
    for text, doc, _ in rows:
        ids = tokenizer.encode_ordinary(text or "")
        want.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)
    assert byte_bpe.token_digests(docs.limit(0), pieces).count() == 0
