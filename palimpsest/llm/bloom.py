"""A Bloom filter of fixed size, built by Spark, that tasks use to leave out most rows before a join.

It may be broadcast at any scale: its size is set by ``BITS`` and not by the
data. A full filter lets every row through, so it changes speed and not results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.grams import mix

#: 2**26 bits are 8 MB.
BITS = 26
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - BITS)
    codes = codes.view(np.uint64)
    return mix(codes) >> shift, mix(codes ^ _SECOND) >> shift


def build(codes: DataFrame) -> np.ndarray:
    """The filter of a one-column table of longs, as 64-bit words."""

    def slots(batches):
        import pyarrow as pa

        for batch in batches:
            both = np.concatenate(_slots(np.asarray(batch.column(0).drop_null(), np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(both.view(np.int64))], ["slot"])

    bit: Column = F.expr("shiftleft(1L, cast(slot % 64 AS int))")
    filled = codes.mapInArrow(slots, "slot long").groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = filled.toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[np.asarray(rows["word"], np.int64)] = np.asarray(rows["bits"], np.int64).view(np.uint64)
    return out


def may_hold(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Where ``codes`` may be in the filter; never false for one that is."""
    shift = np.uint64(64 - BITS)
    codes, low = codes.view(np.uint64), np.uint64(63)

    def at(slot):
        return (table[slot >> np.uint64(6)] >> (slot & low)) & np.uint64(1) == 1

    out = at(mix(codes) >> shift)
    hits = np.flatnonzero(out)
    out[hits] = at(mix(codes[hits] ^ _SECOND) >> shift)
    return out
