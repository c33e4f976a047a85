"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a mask over a run of words: only words at the mask's ones are
hashed, so a substituted word at a zero does not hide a match. Several masks
with different gaps cover the likely places of substitutions. Seeds of
documents and of benchmark items are joined, and around each hit both texts
are compared word by word on the same alignment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm import bloom
from palimpsest.llm.grams import mix, text_blocks, words
from palimpsest.llm.memory import freeing

#: Six words of up to eleven; a one is a compared word. Together they hit every
#: 16, 20 or 25 words of which a fifth at most is changed, wherever the changes are.
MASKS = ("111111", "1111011", "11011011", "1101000111", "10110010011")
#: A match is a stretch with at least this share of equal words ...
PERCENT_EQUAL = 80
#: ... and this many equal words, or the same share of a shorter item.
MIN_EQUAL = 13
#: Words kept on each side of a hit for the comparison.
CONTEXT = 200
#: Bytes of text whose seeds are found at a time: every word begins several, so this bounds a task's memory.
PIECE_BYTES = 1 << 18

_STEP = np.uint64(0xD6E8FEB86659FD93)


def seeds(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes under every mask, and the word where each begins; no seed crosses two texts."""
    end = np.repeat(bounds[1:], np.diff(bounds))
    found, places = [], []
    for number, mask in enumerate(MASKS, 1):
        at = np.flatnonzero(np.arange(len(codes)) + len(mask) <= end)
        value = np.full(len(at), np.uint64(number))
        for offset in (i for i, one in enumerate(mask) if one == "1"):
            value = value * _STEP + codes[at + offset]
        found.append(mix(value))
        places.append(at)
    return np.concatenate(found), np.concatenate(places)


def _seeded(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """For ``id``, ``text``: stretches of words around seeds, the whole text for ``known`` None.

    ``codes`` are the stretch's words, ``start`` its place in the text and
    ``hits`` the seeds in it with their place in the text.
    """

    def stretches(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1), PIECE_BYTES):
                found = words(block)
                code, place = seeds(found.codes, found.bounds)
                if known is not None:
                    hit = bloom.may_hold(known, code)
                    code, place = code[hit], place[hit]
                order = np.argsort(place, kind="stable")
                code, place = code[order], place[order]
                text = np.searchsorted(found.bounds, place, "right") - 1
                cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(place) > CONTEXT)) + 1
                rows = []
                for a, b in zip([0, *cuts], [*cuts, len(place)], strict=True):
                    if a == b:
                        continue
                    first, last = found.bounds[text[a]], found.bounds[text[a] + 1]
                    start, stop = max(first, place[a] - CONTEXT), min(last, place[b - 1] + CONTEXT)
                    rows.append({
                        "id": batch.column(0)[block.first + int(text[a])].as_py(),
                        "start": int(start - first),
                        "codes": found.codes[start:stop].tobytes(),
                        "hits": [{"code": c, "place": p} for c, p in zip(code[a:b].view(np.int64).tolist(), (place[a:b] - first).tolist(), strict=True)],
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    hit = pa.struct([("code", pa.int64()), ("place", pa.int64())])
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("codes", pa.binary()), ("hits", pa.list_(hit))])
    return texts.mapInArrow(freeing(stretches), "id long, start long, codes binary, hits array<struct<code: long, place: long>>")


def best_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """Equal words, start and end of the stretch with the most equal words among those whose share reaches the limit."""
    count = np.concatenate(([0], np.cumsum(equal)))
    gain = 100 * count - PERCENT_EQUAL * np.arange(len(count))
    # The share is reached where the gain at the end is no lower than at the start; the first such start holds the most.
    starts = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    n = count - count[starts]
    end = int(np.argmax(n))
    start = int(starts[end])
    return int(n[end]), start + int(np.argmax(equal[start:end])) if end else start, end


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in ``docs`` (``doc_id``, ``text``): one row per document and item (``item_id``, ``text``).

    ``n_equal`` words of the document from word ``start`` to ``end`` agree
    with the item. A clean document has no row. Null or empty texts, rows
    without an id and items shorter than the shortest mask match nothing;
    repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").dropna()
    items = _seeded(items).select(F.col("id").alias("item_id"), F.col("start").alias("item_start"), F.col("codes").alias("item_codes"), "hits")
    item_seeds = items.select("item_id", "item_start", F.inline("hits").alias("code", "item_place"))
    known = bloom.build(item_seeds.select("code").distinct())

    rows = _seeded(docs.select(F.col("doc_id").cast("long"), "text").dropna(), known)
    rows = rows.withColumn("hits", F.array_distinct("hits")).checkpoint()
    aligned = rows.select("id", "start", F.inline("hits").alias("code", "place")).join(item_seeds, "code")
    aligned = aligned.select("id", "start", "item_id", "item_start", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    both = aligned.join(rows.select("id", "start", "codes"), ["id", "start"])
    both = both.join(items.select("item_id", "item_start", "item_codes"), ["item_id", "item_start"])

    def compare(batches):
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                x, y = np.frombuffer(r["codes"], np.uint64), np.frombuffer(r["item_codes"], np.uint64)
                # Word i of the document stretch stands against word i - move of the item stretch.
                move = r["shift"] + r["item_start"] - r["start"]
                a, b = max(0, move), min(len(x), len(y) + move)
                n, start, end = best_stretch(x[a:b] == y[a - move : b - move])
                if n >= min(MIN_EQUAL, -(-PERCENT_EQUAL * len(y) // 100)):
                    at = r["start"] + a
                    out.append({"doc_id": r["id"], "item_id": r["item_id"], "n_equal": n, "start": at + start, "end": at + end})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "item_id", "n_equal", "start", "end")])
    cols = ["id", "start", "codes", "item_id", "item_start", "item_codes", "shift"]
    found = both.select(*cols).mapInArrow(freeing(compare), "doc_id long, item_id long, n_equal long, start long, end long")
    best = F.max(F.struct("n_equal", (-F.col("start")).alias("s"), "end")).alias("m")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "m.n_equal", (-F.col("m.s")).alias("start"), "m.end")
