"""Word hashes over Arrow text columns, computed with numpy inside Spark tasks.

Texts are read straight from Arrow's buffers in blocks of whole texts, so no
Python string is made per word and memory stays bounded by the block size
(or by one text, if a single text is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block(NamedTuple):
    """Consecutive texts of a column: row of the first, their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a block: a 64-bit hash each, their byte spans, and the word range of each text."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of whole texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
        yield Block(at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.full(n, np.uint64(base))
        if n:
            out[0] = 1
        return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {"up": _powers(_BASE, 1 << 16), "down": _powers(_BASE_INVERSE, 1 << 16)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache["up"]) < n:
        _cache.update(up=_powers(_BASE, n * 5 // 4), down=_powers(_BASE_INVERSE, n * 5 // 4))
    return _cache["up"], _cache["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hash bits evenly, so any subset of bits can order or shard."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(block: Block, lower: bool = True) -> Words:
    """White-space separated words of each text, ``A-Z`` lower-cased if asked."""
    data, bounds = block.data, block.bounds
    n = len(data)
    gap = np.ones(n + 1, bool)
    gap[:n] = WHITE_SPACE[data]
    begins = np.zeros(n + 1, bool)
    begins[bounds[:-1]] = True
    begins[n] = True
    before = np.concatenate(([True], gap[:-1])) | begins
    starts = np.flatnonzero(before[:n] & ~gap[:n])
    ends = np.flatnonzero(~gap[:n] & (gap[1:] | begins[1:])) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[data] if lower else data] * up[:n], out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(codes, starts, ends, np.searchsorted(starts, bounds))


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words of one text; a shorter text is one run of all its words."""
    if not len(codes):
        return codes
    if len(codes) < size:
        codes = np.concatenate((codes, np.zeros(size - len(codes), np.uint64)))
    n = len(codes) - size + 1
    out = codes[:n].copy()
    for j in range(1, size):
        out *= _WINDOW_BASE
        out += codes[j : j + n]
    return mix(out)
