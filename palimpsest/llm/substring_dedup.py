"""Removal of byte strings that an earlier document holds too, with a sparse suffix array.

Of all suffixes, only those at content-defined places are kept: in every
string of ``size`` bytes, the place whose next ``GRAM`` bytes hash lowest.
Equal strings choose equal places, so a repeated string always has two such
suffixes with the same leading bytes. A suffix travels with the stretch of text
whose strings chose it. Splitters sampled from the corpus range-partition the
suffixes by their leading bytes; equal leading bytes never straddle a
boundary. Each bucket is sorted by multikey sorting, eight bytes at a time and
only among ties, which shows equal strings and the smallest document of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.grams import Block, mix, text_blocks
from palimpsest.llm.labelled import split_by_ids
from palimpsest.llm.memory import freeing, give_back
from palimpsest.session import work_path
from palimpsest.sources.tables import write_table

SIZE = 50
GRAM = 16
#: Bytes of text whose suffixes make one bucket, on average.
BUCKET_BYTES = 4 << 20
#: Bytes of text whose suffixes are chosen at a time, and strings of a bucket compared at a time: they bound a task's memory.
PIECE_BYTES = 1 << 19
STRINGS = 1 << 20
#: Documents read for the splitters, which decide balance only.
SAMPLE = 2000

_PLACE_BITS = 24
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _eight(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place, as numbers that sort like them."""
    return sliding_window_view(data, 8)[at].view(">u8").ravel().astype(np.uint64)


def stretches(block: Block, size: int = SIZE) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings that chose the same suffix.

    ``text``: which text of the block; ``at``: where the first string starts
    in the block; ``n``: how many strings; ``lead``: the suffix's distance.
    """
    n, most = len(block.data), (1 << _PLACE_BITS) - 1
    if n > most:  # one very long text: cut it into overlapping parts
        cuts = range(0, n - size + 1, most - size + 1)
        parts = [stretches(Block(0, block.data[c : c + most], np.array([0, len(block.data[c : c + most])])), size) | {"cut": c} for c in cuts]
        return {k: np.concatenate([p[k] + (p["cut"] if k == "at" else 0) for p in parts]) for k in ("text", "at", "n", "lead")}
    if n < size:
        return {k: np.zeros(0, np.int64) for k in ("text", "at", "n", "lead")}
    code, reach = _CODES[block.data], 1
    while reach < GRAM:
        code = code[:-reach] * np.uint64(0x9E3779B97F4A7C15 + 2 * reach) + code[reach:]
        reach *= 2
    code = mix(code) >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | np.arange(len(code), dtype=np.uint64)
    reach, span = 1, size - GRAM + 1
    while 2 * reach <= span:
        code = np.minimum(code[:-reach], code[reach:])
        reach *= 2
    if reach < span:
        code = np.minimum(code[: len(code) - (span - reach)], code[span - reach :])
    chosen = (code & np.uint64(most)).astype(np.int64)
    lengths = np.diff(block.bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(chosen)]
    inside = np.arange(len(chosen)) + size <= block.bounds[1:][text]
    starts = np.flatnonzero(inside & np.concatenate(([True], (np.diff(chosen) != 0) | ~inside[:-1])))
    ends = np.flatnonzero(inside & np.concatenate(((np.diff(chosen) != 0) | ~inside[1:], [True]))) + 1
    return {"text": text[starts], "at": starts, "n": ends - starts, "lead": chosen[starts] - starts}


def _all_stretches(block: Block, size: int) -> dict[str, np.ndarray]:
    """``stretches`` of a large block, a few texts at a time."""
    bounds, at, found = block.bounds, 0, []
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, "right")) - 1)
        part = stretches(Block(at, block.data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]), size)
        found.append(part | {"text": part["text"] + at, "at": part["at"] + bounds[at]})
        at = to
    return {k: np.concatenate([f[k] for f in found]) for k in ("text", "at", "n", "lead")}


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers for each i."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def _pack(ids: np.ndarray, places: np.ndarray, n: np.ndarray, lead: np.ndarray, data: np.ndarray) -> bytes:
    """Stretches as one compressed string; numbers go byte by byte, their high bytes being equal."""
    numbers = np.stack((np.diff(ids, prepend=0), places)).astype("<i8").view("u1").reshape(2, -1, 8).transpose(0, 2, 1)
    head = np.array([len(ids)], "<i8").tobytes()
    return zstandard.compress(head + numbers.tobytes() + n.astype("u1").tobytes() + lead.astype("u1").tobytes() + data.tobytes(), 9)


def _unpack(blob: bytes) -> tuple[np.ndarray, ...]:
    raw = zstandard.decompress(blob)
    k = int(np.frombuffer(raw, "<i8", 1)[0])
    numbers = np.frombuffer(raw, "u1", 16 * k, 8).reshape(2, 8, k).transpose(0, 2, 1)
    steps, places = np.ascontiguousarray(numbers).view("<i8")[..., 0]
    n, lead = (np.frombuffer(raw, "u1", k, 8 + (16 + i) * k).astype(np.int64) for i in (0, 1))
    return np.cumsum(steps), places, n, lead, np.frombuffer(raw, "u1", offset=8 + 18 * k)


def multikey_groups(group: np.ndarray, word, words: int) -> np.ndarray:
    """Refine groups of equal rows by one key word after the other, sorting only rows that are still tied.

    ``word(rows, j)`` gives key word ``j`` of some rows.
    """
    group = np.unique(group, return_inverse=True)[1]
    tied = np.flatnonzero(np.bincount(group)[group] > 1)
    top = len(group)
    for j in range(words):
        if not len(tied):
            break
        key, own = word(tied, j), group[tied]
        order = np.lexsort((key, own))
        new = np.concatenate(([True], (np.diff(key[order]) != 0) | (np.diff(own[order]) != 0)))
        run = np.cumsum(new) - 1
        group[tied[order]] = top + run
        top += run[-1] + 1
        tied = tied[order][np.bincount(run)[run] > 1]
    return group


def _least(values: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest value in its group and a row that stands for the group."""
    order = np.lexsort((values, group))
    first = np.concatenate(([True], np.diff(group[order]) != 0))
    head = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    out = np.empty(len(values), np.int64)
    out[order] = head
    return values[out], out


def repeated_spans(ids, places, n, lead, data, size: int = SIZE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of the spans of a bucket whose strings a smaller document holds."""
    lengths = n + size - 1
    at = np.cumsum(lengths) - lengths
    suffix = at + lead
    leading = multikey_groups(_eight(data, suffix), lambda rows, j: _eight(data, suffix[rows] + 8), 1)
    smallest, _ = _least(ids, leading)
    keep = np.flatnonzero(-_least(-ids, leading)[0] > smallest)
    if not len(keep):
        return ids[keep], places[keep], places[keep]
    # Equal strings have equal leading bytes, so groups of these are compared a few at a time.
    keep = keep[np.argsort(leading[keep], kind="stable")]
    groups = np.flatnonzero(np.diff(leading[keep], prepend=-1))
    before = (np.cumsum(n[keep]) - n[keep])[groups] // STRINGS
    cuts = groups[np.flatnonzero(np.diff(before, prepend=-1))]
    found = [_compare(*(x[rows] for x in (ids, places, n, lead, at, lengths, leading)), data, size) for rows in np.split(keep, cuts[1:])]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _compare(ids, places, n, lead, at, lengths, leading, data, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The repeated spans among stretches that hold all strings with their leading bytes."""
    # Stretches that are equal as a whole need their strings compared once.
    same = multikey_groups(leading * 256 * 256 + n * 256 + lead, lambda r, j: _eight(data, at[r] + np.minimum(8 * j, lengths[r] - 8)), -(-2 * size // 8))
    owner, head = _least(ids, same)
    heads = np.unique(head)
    first = _spread(at[heads], n[heads])
    ahead = np.repeat(lead[heads] + at[heads], n[heads]) - first
    strings = multikey_groups(np.repeat(leading[heads], n[heads]) * 256 + ahead, lambda r, j: _eight(data, first[r] + min(8 * j, size - 8)), -(-size // 8))
    earliest, _ = _least(np.repeat(owner[heads], n[heads]), strings)
    begin = np.cumsum(n[heads]) - n[heads]
    rows = np.repeat(np.arange(len(ids)), n)
    hit = earliest[_spread(begin[np.searchsorted(heads, head)], n)] < ids[rows]
    edge = np.concatenate(([True], np.diff(rows) != 0, [True]))
    starts = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate(([False], hit[:-1]))))
    ends = np.flatnonzero(hit & (edge[1:] | ~np.concatenate((hit[1:], [False]))))
    place = _spread(places, n)
    return ids[rows[starts]], place[starts], place[ends] + size


def _splitters(docs: DataFrame, buckets: int, size: int) -> np.ndarray:
    """Leading bytes that cut a sample's suffixes into equal parts."""
    share = min(1.0, SAMPLE / max(1, docs.count()))
    texts = docs.sample(share, seed=1).select("text").limit(2 * SAMPLE)

    def leads(batches):
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found = stretches(block, size)
                yield pa.RecordBatch.from_arrays([pa.array(_eight(block.data, found["at"] + found["lead"])[::7].view(np.int64) if len(found["at"]) else [], pa.int64())], ["lead"])

    sample = np.sort(np.asarray(texts.mapInArrow(leads, "lead long").toArrow().column(0), np.int64).view(np.uint64))
    return np.unique(sample[np.arange(1, buckets) * len(sample) // buckets]) if len(sample) else sample


def remove_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``data``, its bytes without repeats, ``n_bytes``, ``n_removed``, ``n_spans``.

    A byte goes if a string of ``size`` bytes over it also starts in a
    document with a smaller id. Null texts are empty. A row without an id keeps
    its bytes and takes none from others. Rows that share an id are taken to
    hold the same text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    used = docs.dropna()
    total = used.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    splitters = _splitters(used, 1 + total // BUCKET_BYTES, size)

    def deal(batches):
        for batch in batches:
            owners = np.asarray(batch.column(0), np.int64)
            for block in text_blocks(batch.column(1), 2 << 20):
                s = _all_stretches(block, size)
                if not len(s["at"]):
                    continue
                bucket = np.searchsorted(splitters, _eight(block.data, s["at"] + s["lead"]), "right")
                order = np.argsort(bucket, kind="stable")
                bucket, s = bucket[order], {k: v[order] for k, v in s.items()}
                cuts = np.flatnonzero(np.concatenate(([True], np.diff(bucket) != 0, [True])))
                blobs = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    text, at, n, lead = (s[k][a:b] for k in ("text", "at", "n", "lead"))
                    blobs.append(_pack(owners[block.first + text], at - block.bounds[text], n, lead, block.data[_spread(at, n + size - 1)]))
                yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), pa.array(blobs, pa.binary())], ["bucket", "blob"])

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack(b) for b in rows["blob"]]
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
        del parts
        found = repeated_spans(*columns, size)
        del columns
        give_back()
        return pd.DataFrame(dict(zip(("doc_id", "start", "end"), found, strict=True)))

    spans = used.mapInArrow(freeing(deal), "bucket long, blob binary").groupBy("bucket").applyInPandas(match, "doc_id long, start long, end long")
    spans = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    spans = write_table(spans, work_path(docs.sparkSession, "repeated-spans"))

    def cut(batches):
        for batch in batches:
            out = []
            lists = batch.column(2)
            for i, text in enumerate(batch.column(1).to_pylist()):
                data, spans = (text or "").encode(), []
                for span in lists[i].as_py() or ():
                    if spans and span["start"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], span["end"])
                    else:
                        spans.append([span["start"], span["end"]])
                kept = b"".join(data[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(a for a, _ in spans), len(data)], strict=True))
                out.append((kept, len(data), len(data) - len(kept), len(spans)))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

    names = ["doc_id", "text", "data", "n_bytes", "n_removed", "n_spans"]
    touched, whole = split_by_ids(docs, spans)
    rows = touched.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    rows = rows.mapInArrow(freeing(cut), "doc_id long, text string, data binary, n_bytes long, n_removed long, n_spans long")
    data, nothing = F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.lit(0).cast("long")
    whole = whole.select("doc_id", "text", data.alias("data"), F.octet_length(data).cast("long").alias("n_bytes"), nothing.alias("n_removed"), nothing.alias("n_spans"))
    return rows.unionByName(whole)

