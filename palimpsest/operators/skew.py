"""Salting hot keys, so that no single key's rows gather in one task.

A key is *hot* when it holds at least ``share`` of all rows. There can be
at most ``1 / share`` hot keys, so their list has a proven size bound and is
safe to broadcast whatever the data volume. Rows of a hot key are spread
over ``buckets`` salt values; the matching one-row-per-key side is
replicated once per bucket for hot keys only. Keyed aggregates after a
salted join then shuffle on the key with map-side partial aggregation,
independent of adaptive-execution settings.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 1 / 2000
DEFAULT_BUCKETS = 64
# A key with fewer rows is no burden to one task, whatever its share.
LEAST_ROWS = 1000
SALT = "__salt"


def hot_keys(df: DataFrame, keys: list[str], share: float = DEFAULT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df``, and ``LEAST_ROWS`` (at most ``1/share`` keys)."""
    total = df.count()
    floor = max(LEAST_ROWS, math.ceil(total * share))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= floor).select(*keys).withColumn("__hot", F.lit(True))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    hot: DataFrame,
    spread_by: str,
    how: str = "left",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``big.join(small, keys, how)`` with the rows of hot keys spread over salts.

    ``small`` must hold at most one row per key. ``spread_by`` is a column
    of ``big`` that varies within a key (an action id, for instance). Only
    the hot keys are broadcast: ``small`` grows with the tables, and jobs that
    join in many steps would send it to the driver in each. Rows without a key
    meet nothing and are spread too.
    """
    marks = F.broadcast(hot)
    spread = reduce(or_, [F.col(k).isNull() for k in keys], F.coalesce("__hot", F.lit(False)))
    b = big.join(marks, keys, "left").withColumn(
        SALT, F.when(spread, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    ).drop("__hot")
    s = small.join(marks, keys, "left").withColumn(
        SALT,
        F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("__hot")
    return b.join(s.hint("merge"), keys + [SALT], how).drop(SALT)
