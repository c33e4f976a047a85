"""Token groups and link counts against a plain version over single bytes, on invented texts."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from palimpsest.llm import token_alignment as ta


@pytest.fixture(scope="module")
def files():
    return ta.read_tokenizers()


def invented(n=300):
    rng = random.Random(5)
    signs = list("abcde éßñ 1234'std \n\t\x1c\x85\xa0　漢字😀!?Ωж\x00Ⅷ▁") + ["the ", " of", "  ", "<s>", "<|endoftext|>", "<0x41>"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(n)]


def plain(texts, files):
    """The figures of each text, found by cutting it at every byte where both tokenizers end a token."""
    first = tokenizers.Tokenizer.from_str(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_bytes, b_bytes = ta.ByteBPE(files[0]).pieces, ta.PieceBPE(files[1]).pieces
    found, held = [], Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        groups = []
        if text and b"".join(a_bytes[i] for i in a) == data == b"".join(b_bytes[i] for i in b):
            ends = []
            for ids, pieces in ((a, a_bytes), (b, b_bytes)):
                at, own = 0, []
                for i in ids:
                    at += len(pieces[i])
                    own.append(at)
                ends.append(own)
            start = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                groups.append(tuple([i for i, e in zip(ids, own) if start < e <= cut] for ids, own in zip((a, b), ends)))
                start = cut
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        held.update(set(links))
        found.append((groups, links))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    out = []
    for groups, links in found:
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        out.append(
            (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), written,
             sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))
        )
    return out


def test_equals_the_plain_version(spark, files):
    texts = invented() + [None, "", " ", "twice the same", "twice the same", "a" * 3000, " " * 12_000 + "b", "▁", "word " * 4000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in ta.align_tokens(docs, *files).collect()}
    want = plain([r[1] for r in rows], files)
    assert len(got) == len(rows)
    for (doc, text, _), figures in zip(rows, want):
        assert got[doc] == figures, (doc, text[:40] if text else text)


def test_digest_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    full = {r.doc_id: r.groups for r in ta.align_tokens(docs, *files).collect()}
    short = {r.doc_id: r.groups for r in ta.align_tokens(docs, *files, digest=True).collect()}
    assert short == {1: hashlib.sha256(full[1].encode()).hexdigest(), 2: ""}
    assert ta.align_tokens(docs.limit(0), *files).count() == 0


def test_stretch_without_common_boundaries_is_one_group():
    """Tokens of 4 bytes against tokens of 4 bytes shifted by one meet only at the end."""
    import numpy as np

    a_ends = np.array([1, *range(5, 4002, 4)])
    b_ends = np.array([2, *range(6, 4000, 4), 4001])
    last_a, last_b = ta.last_tokens(a_ends, b_ends)
    assert set(last_a) == set(last_b) == {len(b_ends) - 1}


def test_many_blocks_and_shared_counts(spark, files, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK", 200)
    monkeypatch.setattr(ta, "BLOCKS_A_TASK", 4)
    monkeypatch.setattr(ta, "MERGED", 50)
    texts = invented(120)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in ta.align_tokens(docs, *files).collect()}
    assert got == dict(enumerate(plain(texts, files)))
