"""Exact duplicates by two passes over text digests and a Bloom filter, in DataFrame functions alone.

The first pass sets a bit of the filter for each place that digests hit more
than once; the second tests every digest. A digest that misses a bit occurs
once, so its row passes straight through. Only the others are shuffled and
grouped, which settles the filter's false alarms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.operators.skew import DEFAULT_SHARE, LEAST_ROWS
from palimpsest.session import checkpoint_root

#: The filter has this many bits a row, and at least and at most so many in all.
#: The last makes 2**21 words of 64 bits, which bounds what is broadcast.
#: Beyond about 2**25 rows more rows pass for possible repeats: slower, with the same result.
BITS_A_ROW, LEAST_BITS, MOST_BITS = 32, 2**20, 2**27
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest(text: Column) -> Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def repeated_places(digests: DataFrame, bits: int) -> DataFrame:
    """The filter: a row (``word``, ``mask``) for each 64 places of which one or more are hit twice."""
    hits = digests.select(F.explode(F.array(*_places(bits))).alias("place")).groupBy("place").count().where("count > 1")
    bit = F.expr("shiftleft(1L, cast(place % 64 AS int))")
    return hits.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("mask"))


def _places(bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(i), "digest"), F.lit(bits)) for i in range(2)]


def find_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """For each row of ``docs``, which of its equal texts stays.

    Texts are equal when they differ in ASCII white space alone; null counts
    as empty. Of equal texts the longest original stays (code points), then
    the smallest ``doc_id``, a null id last. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space). A repeated row is a copy of the first, so one of them is kept;
    both then carry the same ids. Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(F.col(text)).alias("digest"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    total = rows.count()
    bits = min(MOST_BITS, max(LEAST_BITS, 2 ** math.ceil(math.log2(BITS_A_ROW * total + 1))))
    places = repeated_places(rows, bits).checkpoint()

    tested = rows
    for i, place in enumerate(_places(bits)):
        filled = F.broadcast(places.select(F.col("word").alias(f"word{i}"), F.col("mask").alias(f"mask{i}")))
        tested = tested.withColumn(f"place{i}", place).join(filled, F.expr(f"place{i} div 64 = word{i}"), "left")
    hit = F.expr(" AND ".join(f"coalesce(getbit(mask{i}, cast(place{i} % 64 AS int)) = 1, false)" for i in range(2)))
    tested = tested.select("doc_id", "digest", "chars", "row", hit.alias("maybe"))
    single = tested.where("NOT maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")

    # The greatest of (length, inverted id, inverted row) has the smallest id and row among the longest.
    maybe = tested.where("maybe")
    first = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row")))
    groups = maybe.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")).checkpoint()
    # Few groups can hold this share of all rows: those are broadcast, so that no task gets one whole.
    large = F.col("group_size") >= max(LEAST_ROWS, math.ceil(total * DEFAULT_SHARE))
    by_large = maybe.join(F.broadcast(groups.where(large)), "digest", "left")
    found = by_large.where("first IS NOT NULL")
    rest = by_large.where("first IS NULL").select(maybe.columns).join(groups.where(~large), "digest")
    settled = found.unionByName(rest).select(
        "doc_id", F.bitwise_not("first.id").alias("keep_id"), "group_size", (F.bitwise_not("first.row") == F.col("row")).alias("kept"), "digest"
    )
    return single.unionByName(settled).withColumnRenamed("digest", "text_sha256")
