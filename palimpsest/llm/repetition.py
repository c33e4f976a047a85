"""Quality rules on repetition inside a text, found with a word suffix array.

All suffixes of a text's words are sorted by prefix doubling. The longest
common prefix of neighbours in that order gives, for each word, the longest
repeated run of words that begins there; these runs are the maximal repeated
substrings. Their spans are united, and a text fails if they cover too much
of it or if one of them is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.grams import Block, mix, text_blocks, words

MIN_WORDS = 20
#: Repeats shorter than this are ordinary phrases.
REPEAT_WORDS = 8
MAX_REPEATED_PERCENT = 30
#: Limits of the suffix-array rule: share of a text's word characters under repeats, and words of one repeat.
MAX_COVERED_PERCENT = 40
MAX_REPEAT = 100

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, covered_chars long, longest_repeat long"
)


def longest_repeats(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from it that occurs elsewhere in its text too.

    ``codes`` holds the words of several texts, text ``i`` from ``bounds[i]``
    to ``bounds[i + 1]``. Runs may overlap themselves.
    """
    n = len(codes)
    if n < 2:
        return np.zeros(n, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    first = mix(codes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order, every = np.argsort(first, kind="stable"), np.arange(n)

    def runs(changes):
        """Index of the first element of the run that each element is in."""
        return np.maximum.accumulate(np.where(np.concatenate(([True], changes)), np.arange(len(changes) + 1), 0))

    rank = np.empty(n, np.int64)
    rank[order] = runs(np.diff(first[order]) != 0)
    ranks, span = [rank], 1
    open_ = every[np.bincount(rank, minlength=n)[rank] > 1]
    while len(open_):
        after = open_ + span
        key = rank[open_] * (n + 1) + np.where(after < end[open_], rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        at, key = open_[by], key[by]
        group, run = runs(np.diff(rank[at]) != 0), runs(np.diff(key) != 0)
        new = rank.copy()
        new[at] = rank[at] + run - group
        rank = new
        ranks.append(rank)
        span *= 2
        open_ = np.sort(at[np.bincount(run, minlength=len(run))[run] > 1])
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = every
    same = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    a, b = suffixes[same], suffixes[same + 1]
    common = np.zeros(len(same), np.int64)
    for level in reversed(range(len(ranks))):
        x, y = a + common, b + common
        inside = (x < end[a]) & (y < end[b])
        equal = inside & (ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)])
        common += equal * (1 << level)
    best = np.zeros(n, np.int64)
    best[a] = common
    best[b] = np.maximum(best[b], common)
    return best


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _repeated_lines(block: Block) -> list[int]:
    out, data = [], block.data.tobytes()
    for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True):
        lines = [x for x in data[a:b].split(b"\n") if x and not x.isspace()]
        out.append(len(lines) - len(set(lines)))
    return out


def _measure(ids: pa.Array, block: Block) -> pa.RecordBatch:
    found = words(block, lower=False)
    n_words = np.diff(found.bounds)
    characters = (block.data & 0xC0) != 0x80
    best = longest_repeats(found.codes, found.bounds)
    starts = np.flatnonzero(best >= REPEAT_WORDS)
    size = len(best) + 1
    covered = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + best[starts], minlength=size))[:-1] > 0
    letters = np.diff(np.concatenate(([0], np.cumsum(characters)))[np.stack((found.starts, found.ends))], axis=0)[0]
    word_chars = _per_text(letters, found.bounds)
    repeat_words, covered_chars = _per_text(covered, found.bounds), _per_text(letters * covered, found.bounds)
    longest = np.array([best[a:b].max(initial=0) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)], np.int64)
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_PERCENT * n_words)
    kept = ~failed & (100 * covered_chars <= MAX_COVERED_PERCENT * word_chars) & (longest <= MAX_REPEAT)
    symbols = _per_text(_SYMBOLS[block.data], block.bounds)
    columns = [n_words, word_chars, symbols, _repeated_lines(block), repeat_words, failed, kept, covered_chars, longest]
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition figures of every row of ``docs`` (``doc_id``, ``text``), and whether it is kept.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or with too
    many words in repeated 8-word windows; ``kept`` also needs the limits on
    covered characters and on the longest repeat. Null and empty texts have
    zeros and fail. Rows repeat as given; a null ``doc_id`` stays null.
    """

    def measure(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield _measure(batch.column(0).slice(block.first, len(block.bounds) - 1), block)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, SCHEMA)
