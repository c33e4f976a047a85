"""What comes before or after each row of its key, without gathering a hot key in one task.

A window over a key sorts all its rows in one task. Here the rows of hot
keys are first cut into ranges of the order column, and the window runs over
key and range. What a range's first or last row is missing comes from the
neighbouring range: one summary row per hot key and range, at most
``1 / skew.DEFAULT_SHARE * RANGES`` in all, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from palimpsest.operators import skew

RANGES = 64
RANGE = "__range"


def with_ranges(df: DataFrame, keys: list[str], order: str, hot: DataFrame | None = None) -> DataFrame:
    """``df`` with a range number: 0 for the rows of ordinary keys, from 1 in ``order`` for those of hot keys.

    Ranges of a hot key hold about as many rows each. ``order`` must be a
    number that no two rows of a key share; keys may be null.
    """
    hot = skew.hot_keys(df, keys) if hot is None else hot
    same = [F.col(f"h__{k}").eqNullSafe(F.col(k)) for k in keys]
    marks = F.broadcast(hot.select(*[F.col(k).alias(f"h__{k}") for k in keys]))
    cuts = F.percentile_approx(order, F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)]), 10_000)
    own = df.join(marks, same, "left_semi").groupBy(*keys).agg(cuts.alias("__cuts"))
    own = F.broadcast(own.select(*[F.col(k).alias(f"h__{k}") for k in keys], "__cuts"))
    number = F.when(F.col("__cuts").isNull(), 0).otherwise(1 + F.size(F.filter("__cuts", lambda c: c < F.col(order))))
    return df.join(own, same, "left").withColumn(RANGE, number).drop("__cuts", *[f"h__{k}" for k in keys])


def with_neighbour(df: DataFrame, keys: list[str], order: str, columns: list[str], name: str, after: bool = False) -> DataFrame:
    """``df`` (from :func:`with_ranges`) with ``name``: ``columns`` of the row before, or after, in its key.

    ``name`` is a struct, null where the key has no such row.
    """
    row = F.struct(*columns)
    near = df.withColumn(name, (F.lead if after else F.lag)(row).over(Window.partitionBy(*keys, RANGE).orderBy(order)))
    # What borders on the next range: the first row of the one after, or the last of the one before.
    border = (F.min_by if after else F.max_by)(row, F.col(order))
    return _with_borders(near, df, keys, name, border, (F.lead if after else F.lag)("__border").over(_by_range(keys)))


def with_last_before(df: DataFrame, keys: list[str], order: str, column: Column, name: str) -> DataFrame:
    """``df`` (from :func:`with_ranges`) with ``name``: the last non-null ``column`` among the earlier rows of its key."""
    valued = df.withColumn("__value", column)
    earlier = (Window.unboundedPreceding, -1)
    near = valued.withColumn(name, F.last("__value", True).over(Window.partitionBy(*keys, RANGE).orderBy(order).rowsBetween(*earlier)))
    border = F.max_by("__value", F.when(F.col("__value").isNotNull(), F.col(order)))
    return _with_borders(near, valued, keys, name, border, F.last("__border", True).over(_by_range(keys).rowsBetween(*earlier))).drop("__value")


def _by_range(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(RANGE)


def _with_borders(near: DataFrame, df: DataFrame, keys: list[str], name: str, border: Column, beyond: Column) -> DataFrame:
    """``near`` with ``name`` filled from other ranges of the same hot key where its own range has nothing."""
    borders = df.where(F.col(RANGE) > 0).groupBy(*keys, RANGE).agg(border.alias("__border"))
    borders = borders.select(*[F.col(k).alias(f"b__{k}") for k in keys], F.col(RANGE).alias("b__range"), beyond.alias("__beyond"))
    same = [F.col(f"b__{k}").eqNullSafe(F.col(k)) for k in keys] + [F.col("b__range") == F.col(RANGE)]
    joined = near.join(F.broadcast(borders), same, "left")
    return joined.withColumn(name, F.coalesce(name, "__beyond")).drop("__beyond", "b__range", *[f"b__{k}" for k in keys])
