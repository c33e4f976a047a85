"""Alignment of two tokenizers' tokens over the same texts, and how often each pair of tokens is linked.

Both tokenizers cut a text's bytes; where tokens of both end, the text falls
into groups. Each token points to its farthest-right overlapping token, and
doubling all pointers at once leads every token to the last one of its group.

Links are all pairs of a token of one side and one of the other in a group.
Their counts cover the whole corpus: tasks pack the distinct pairs of a block
of texts into byte arrays by shard, counts are summed per pair, and shards of
both meet again, so neither pairs nor counts are ever gathered in one place.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.grams import text_blocks
from palimpsest.session import work_path

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned at a time (or one text, if it is longer).
BLOCK = 4 << 20
#: The pairs of an id of the first tokenizer are counted in shard id % SHARDS.
SHARDS = 8
#: Blocks whose links of one shard meet the counts in one task.
BLOCKS_A_TASK = 64
#: Counts that a task puts together before it hands them on.
MERGED = 4 << 20
_LONG_SPACE = regex.compile(r"\s{10000}")
_GROUP, _TOKEN, _SIDE = (np.frombuffer(c, np.uint8)[0] for c in (b";", b",", b"|"))

#: What tasks store: a row for each text, and one for each block of texts and shard with its packed links.
STORED = pa.schema(
    [(name, pa.int64()) for name in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("shard", pa.int32()), ("block", pa.int64())]
    + [(name, pa.binary()) for name in ("pairs", "held", "docs", "times")]
)


class ByteBPE:
    """Ids and byte strings of a byte-level BPE tokenizer, given as the JSON text of its file."""

    def __init__(self, source: str):
        model = json.loads(source)
        vocabulary = model["model"]["vocab"]
        special = {token["content"] for token in model["added_tokens"]}
        # Bytes that are printable in Latin-1 stand for themselves, the others in order for U+0100 and on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(byte[c] for c in entry): i for entry, i in vocabulary.items() if entry not in special}
        self.pieces = sorted(ranks, key=ranks.get)
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.source = source

    @cached_property
    def plain(self) -> tokenizers.Tokenizer:
        """The same tokenizer in a slower library that copes with any text."""
        out = tokenizers.Tokenizer.from_str(self.source)
        out.encode_special_tokens = True
        return out

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; very long white space is beyond the faster library."""
        long = [len(t) >= 10_000 and _LONG_SPACE.search(t) is not None for t in texts]
        return [self.plain.encode(t, add_special_tokens=False).ids if x else self.fast.encode_ordinary(t) for t, x in zip(texts, long, strict=True)]


class PieceBPE:
    """Ids and byte strings of a serialised sentencepiece model with byte fallback, which adds a leading space itself."""

    def __init__(self, source: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=source)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces, strict=True)]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode([t[1:] for t in texts], num_threads=1)


class Side:
    """Tokens of many texts laid end to end: ids, text of each, and the byte at which each ends."""

    def __init__(self, ids: list[list[int]], lengths: np.ndarray):
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        self.docs = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        self.ends = np.cumsum(lengths[self.ids])
        self.sizes = sizes


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, the last token of the second side in its group.

    Both sides cut the same bytes. A token of the first side points to the
    token of the second that holds its last byte; one of the second points to
    the token of the first that holds its last byte, if that goes on beyond
    it, and else to itself. Pointers double until none moves.
    """
    n = len(a_ends)
    from_a = n + np.searchsorted(b_ends, a_ends)
    from_b = np.searchsorted(a_ends, b_ends)
    itself = np.arange(n, n + len(b_ends))
    to = np.concatenate([from_a, np.where(a_ends[from_b] > b_ends, from_b, itself)])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to[:n] - n, to[n:] - n
        to = further


def _digits(n: int) -> np.ndarray:
    """Row i: a place for a separator, then the digits of i, then zero bytes."""
    texts = np.array([b"," + str(i).encode() for i in range(n)])
    return texts.view(np.uint8).reshape(n, -1)


def _written(a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, digits: np.ndarray, n_docs: int) -> list[bytes]:
    """The groups of each text, as ``a1,a2|b1;a3|b2,b3``."""
    n = len(a.ids) + len(b.ids)
    groups = int(group_b[-1]) + 1 if len(group_b) else 0
    b_before = np.searchsorted(group_b, np.arange(groups))
    a_until = np.searchsorted(group_a, np.arange(groups), "right")
    at_a = np.arange(len(a.ids)) + b_before[group_a]
    at_b = np.arange(len(b.ids)) + a_until[group_b]
    out = np.empty((n, digits.shape[1]), np.uint8)
    out[at_a], out[at_b] = digits[a.ids], digits[b.ids]
    out[at_a[np.flatnonzero(np.diff(group_a, prepend=-1))], 0] = _GROUP
    out[at_b[np.flatnonzero(np.diff(group_b, prepend=-1))], 0] = _SIDE
    bounds = np.concatenate([[0], np.cumsum(np.count_nonzero(out, axis=1))])
    tokens = np.concatenate([[0], np.cumsum(a.sizes + b.sizes)])
    joined = out[out != 0].tobytes()
    return [joined[bounds[x] + 1 : bounds[y]] if x < y else b"" for x, y in zip(tokens[:-1], tokens[1:], strict=True)]


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    if not len(keys):
        return keys, values
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(values[order], first)


def _links(a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, doc_of_group: np.ndarray, ids_b: int, rows: int) -> tuple[np.ndarray, ...]:
    """Pair, text and number of links of every pair that a text holds, in order of pair and text.

    A pair is numbered by the shard of its first id, then that id, then the second.
    Equal ids of a group are put together before they are paired, so long
    stretches without a common boundary stay cheap.
    """
    shard, rest = a.ids % SHARDS, a.ids // SHARDS
    of_a, times_a = _sums(group_a.astype(np.int64) << 32 | (shard * rows + rest), np.ones(len(a.ids), np.int64))
    of_b, times_b = _sums(group_b.astype(np.int64) << 32 | b.ids, np.ones(len(b.ids), np.int64))
    groups = of_a >> 32
    first = np.searchsorted(of_b >> 32, np.arange(len(doc_of_group) + 1))
    partners = np.diff(first)[groups]
    left = np.repeat(np.arange(len(of_a)), partners)
    right = np.arange(len(left)) + np.repeat(first[groups] - (np.cumsum(partners) - partners), partners)
    low = (1 << 32) - 1
    pair = (of_a[left] & low) * ids_b + (of_b[right] & low)
    keys, times = _sums(pair.astype(np.uint64) << np.uint64(28) | doc_of_group[groups[left]].astype(np.uint64), times_a[left] * times_b[right])
    return (keys >> np.uint64(28)).astype(np.int64), (keys & np.uint64((1 << 28) - 1)).astype(np.uint32), times


class Aligner:
    """Aligns blocks of texts; made once per task."""

    def __init__(self, first: ByteBPE, second: PieceBPE):
        self.sides = first, second
        self.lengths = [np.array([len(p) for p in s.pieces], np.int64) for s in self.sides]
        self.digits = _digits(max(map(len, self.lengths)))
        self.ids_b, self.rows = len(second.pieces), -(-len(first.pieces) // SHARDS)

    def tokens(self, texts: list[str]) -> list[list[list[int]]]:
        """Ids of each text after a space, by both tokenizers; none where the bytes of either differ from it."""
        spaced = [" " + t for t in texts]
        out = [side(spaced) for side in self.sides]
        for i, text in enumerate(spaced):
            data = text.encode()
            if len(data) == 1 or any(b"".join([side.pieces[x] for x in ids[i]]) != data for side, ids in zip(self.sides, out, strict=True)):
                out[0][i] = out[1][i] = []
        return out

    def __call__(self, texts: list[str]) -> tuple[dict, tuple[np.ndarray, ...]]:
        """Figures of each text, and the links of all (see :func:`_links`)."""
        n = len(texts)
        a, b = (Side(ids, lengths) for ids, lengths in zip(self.tokens(texts), self.lengths, strict=True))
        last_a, last_b = last_tokens(a.ends, b.ends)
        ends = np.flatnonzero(last_b == np.arange(len(b.ids)))
        number = np.zeros(len(b.ids), np.int64)
        number[ends] = np.arange(len(ends))
        group_a, group_b = number[last_a], number[last_b]
        docs = b.docs[ends]
        links = np.bincount(group_a, minlength=len(ends)) * np.bincount(group_b, minlength=len(ends))
        per_doc = np.zeros(n, np.int64)
        np.add.at(per_doc, docs, links)
        figures = {
            "n_a": a.sizes, "n_b": b.sizes, "n_groups": np.bincount(docs, minlength=n), "n_links": per_doc,
            "groups": _written(a, b, group_a, group_b, self.digits, n),
        }
        return figures, _links(a, b, group_a, group_b, docs, self.ids_b, self.rows)


def _batch(n: int, **columns) -> pa.RecordBatch:
    """``n`` rows to store; columns that are not given are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in STORED], schema=STORED)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold the largest."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}")


def _packed_links(block: int, pairs: np.ndarray, docs: np.ndarray, times: np.ndarray, pairs_a_shard: int) -> pa.RecordBatch:
    """A row for each shard with links: its distinct pairs, how many texts hold each, which ones, and how often."""
    cuts = np.searchsorted(pairs, np.arange(SHARDS + 1) * pairs_a_shard)
    own = [(shard, slice(x, y)) for shard, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if x < y]
    distinct = [np.unique(pairs[at], return_counts=True) for _, at in own]
    return _batch(
        len(own), shard=[shard for shard, _ in own], block=[block] * len(own),
        pairs=[x.astype("<i8").tobytes() for x, _ in distinct], held=[x.astype("<i8").tobytes() for _, x in distinct],
        docs=[_packed(docs[at]) for _, at in own], times=[_packed(times[at]) for _, at in own],
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each pair, added up over many blocks."""
    pairs, held = [], []

    def merged() -> pa.RecordBatch:
        out = _sums(np.concatenate(pairs), np.concatenate(held))
        pairs.clear()
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["pair", "held"])

    for batch in batches:
        for some, counts in zip(batch.column("pairs"), batch.column("held"), strict=True):
            pairs.append(np.frombuffer(some.as_py(), "<i8"))
            held.append(np.frombuffer(counts.as_py(), "<i8"))
            if sum(map(len, pairs)) > MERGED:
                yield merged()
    if pairs:
        yield merged()


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: bytes, text: str = "text", digest: bool = False) -> DataFrame:
    """Groups of aligned tokens of each text, and how common its links are.

    ``byte_bpe`` is the JSON text of a byte-level BPE tokenizer (A),
    ``piece_bpe`` a serialised sentencepiece model (B). Returns one row for
    each row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``, or the SHA-256 of
    that with ``digest``), ``n_best`` (links whose pair is held by as many
    texts as any pair of its A id) and ``count_sum`` (over all links, the
    number of texts that hold the pair).

    Null and empty texts, and texts that either tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty ``groups``. Repeated
    rows count as texts of their own; null ids stay null; other columns are
    left out.
    """
    spark = docs.sparkSession

    def run(batches):
        aligner = Aligner(ByteBPE(byte_bpe), PieceBPE(piece_bpe))
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK):
                part = batch.slice(block.first, len(block.bounds) - 1)
                figures, links = aligner([t or "" for t in part.column("text").to_pylist()])
                if digest:
                    figures["groups"] = [hashlib.sha256(g).hexdigest() if g else "" for g in figures["groups"]]
                yield _batch(len(part), row=part.column("row"), doc_id=part.column("doc_id"), **figures)
                yield _packed_links(part.column("row")[0].as_py(), *links, aligner.rows * aligner.ids_b)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col(text).alias("text"))
    schema = spark.createDataFrame(STORED.empty_table()).schema
    folder = work_path(spark, "aligned-tokens")
    rows.mapInArrow(run, schema).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)

    links = stored.where("shard IS NOT NULL")
    shape = Aligner(ByteBPE(byte_bpe), PieceBPE(piece_bpe))
    spread = max(1, links.where("shard = 0").count() // BLOCKS_A_TASK)
    counts = links.select("pairs", "held").mapInArrow(_counted, "pair long, held long").groupBy("pair").agg(F.sum("held").alias("held"))
    counts = counts.withColumn("shard", F.expr(f"cast(pair div {shape.rows * shape.ids_b} AS int)"))
    counts = counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    links = links.select("shard", F.expr(f"cast(pmod(xxhash64(block), {spread}) AS int)").alias("part"), "block", "pairs", "held", "docs", "times")
    ids_b = shape.ids_b

    def scored(links: pa.Table, counts: pa.Table) -> pa.Table:
        """For each text with links of this shard, how many are the best of their first id, and the sum of their counts."""
        order = np.argsort(counts["pair"].to_numpy())
        pairs, held = counts["pair"].to_numpy()[order], counts["held"].to_numpy()[order]
        first = np.flatnonzero(np.diff(pairs // ids_b, prepend=-1))
        most = np.repeat(np.maximum.reduceat(held, first), np.diff(first, append=len(pairs))) if len(pairs) else held
        out = []
        for link in links.to_pylist():
            at = np.searchsorted(pairs, np.frombuffer(link["pairs"], "<i8"))
            each = np.frombuffer(link["held"], "<i8")
            n = int(each.sum())
            docs, times = _unpacked(link["docs"], n).astype(np.int64), _unpacked(link["times"], n).astype(np.int64)
            at = np.repeat(at, each)
            texts, numbers = np.unique(docs, return_inverse=True)
            best, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            np.add.at(best, numbers, times * (held[at] == most[at]))
            np.add.at(total, numbers, times * held[at])
            out.append(pa.table({"row": texts + link["block"], "n_best": best, "count_sum": total}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("row", "n_best", "count_sum")})

    parts = links.groupBy("shard", "part").cogroup(counts.groupBy("shard", "part")).applyInArrow(scored, "row long, n_best long, count_sum long")
    sums = parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    figures = stored.where("shard IS NULL").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    return figures.join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizers' files; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as first, open(os.path.join(folder, PIECE_FILE), "rb") as second:
        return first.read(), second.read()
