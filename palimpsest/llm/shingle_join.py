"""Near-duplicate documents: an exact Jaccard join over word shingles.

A document is its set of distinct five-word shingles. Documents with equal
sets are compared as one. For any pair that reaches the similarity
threshold, and under *any* fixed order of the shingles, the leading parts
("prefixes") of the two sets share a shingle. Candidates are found by one
order and must also share prefix shingles under further, independent orders
before their whole sets are compared.

Within all documents holding one prefix shingle, pairs are not enumerated:
each document is compared with the smallest one, and only documents that this
leaves in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.llm.components import connected_components
from palimpsest.llm.grams import mix, text_blocks, windows, words
from palimpsest.llm.labelled import split_by_ids
from palimpsest.llm.memory import freeing
from palimpsest.session import work_path
from palimpsest.sources.tables import write_table

WORDS = 5
PERCENT = 80
#: A shingle held by one document in so many, somewhere, comes late in the first order.
COMMON_SHARE = 2048
#: Most shingles to put last. The order decides speed only: any order finds every pair.
COMMON_MOST = 100_000
#: Multipliers that define the further orders.
ORDERS = (np.uint64(0x9FB21C651E98DF25), np.uint64(0xA24BAED4963EE407))


def prefix_size(n: int, percent: int) -> int:
    """How many leading shingles of a set of ``n`` must meet those of any similar set."""
    return n - -(-percent * n // 100) + 1


def size_classes(percent: int) -> list[tuple[int, int]]:
    """Ranges, in percent, of the smaller set's size to the larger's that similar sets can have; the upper end is left out."""
    ends = [percent, *(e for e in (90, 98) if e > percent), 101]
    return list(zip(ends[:-1], ends[1:], strict=True))


def least_shared(n: Column, low: int, percent: int) -> Column:
    """How many prefix shingles a set of ``n`` shares at least with any similar set whose size is within ``low`` percent of its own.

    Similar sets of sizes n and m have percent (n + m) / (100 + percent) shingles
    in common, and all but percent max(n, m) / 100 of them lie in both prefixes.
    That is least at either end of the range of m.
    """
    t = percent / 100
    smaller, larger = (t * (1 + r) / (1 + t) - t * max(1, r) for r in (low / 100, 100 / low))
    return F.greatest(F.lit(1), F.ceil(n * min(smaller, larger) - 1e-6))


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for block in text_blocks(column):
        found = words(block)
        for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
            yield np.unique(windows(found.codes[a:b], size))


def common_shingles(docs: DataFrame, size: int = WORDS) -> np.ndarray:
    """Shingles held by at least one document in ``COMMON_SHARE``, counted over all documents, the rarest first.

    A shingle that common overall is that common in some batch, so batches
    report only those; their counts are then added up.
    """

    def count(batches):
        for batch in batches:
            held = np.concatenate([np.zeros(0, np.uint64), *_sets(batch.column(0), size)])
            codes, n = np.unique(held, return_counts=True)
            often = n >= max(3, len(batch) / COMMON_SHARE)
            yield pa.RecordBatch.from_arrays([pa.array(codes[often].view(np.int64)), pa.array(n[often])], ["code", "n"])

    counts = docs.select("text").mapInArrow(freeing(count), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "code").limit(COMMON_MOST).select("code").toArrow().column(0)
    return np.asarray(top, np.int64).view(np.uint64)[::-1]


def sketches(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets) and ``prefix`` of every document."""
    common = common_shingles(docs, size)
    by_code = np.argsort(common)
    codes = np.append(common[by_code], np.uint64(2**64 - 1))
    place = np.append(by_code, len(common))

    def sketch(batches):
        for batch in batches:
            counts, marks, prefixes = [], [], []
            for held in _sets(batch.column(1), size):
                counts.append(len(held))
                marks.append(xxhash.xxh3_128_digest(held.tobytes()))
                at = np.searchsorted(codes, held)
                late = codes[at] == held
                keep = prefix_size(len(held), percent) if len(held) else 0
                last = held[late][np.argsort(place[at[late]])]
                prefixes.append(np.concatenate((held[~late][:keep], last))[:keep].view(np.int64))
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, prefixes)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes]))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(marks, pa.binary()), lists],
                ["doc_id", "n_shingles", "same", "prefix"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(freeing(sketch), "doc_id long, n_shingles long, same binary, prefix array<long>")


def _verify(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets reach the threshold."""

    def first(held: np.ndarray, order: np.uint64) -> np.ndarray:
        keep = prefix_size(len(held), percent)
        return np.partition(mix(held * order), keep - 1)[:keep]

    def alike(x: np.ndarray, y: np.ndarray) -> bool:
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return False
        if not all(np.isin(first(x, order), first(y, order)).any() for order in ORDERS):
            return False
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= percent * (len(x) + len(y) - both)

    def compare(batches):
        for batch in batches:
            sets = zip(_sets(batch.column(2), size), _sets(batch.column(3), size), strict=True)
            yield batch.select([0, 1]).filter(pa.array([alike(x, y) for x, y in sets], pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    text = split_by_ids(docs, ids)[0]
    joined = pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(freeing(compare), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over pairs whose
    Jaccard similarity is at least ``percent``. A text of fewer than ``size``
    words is one shingle of all its words; an empty or null text has none and
    links with nothing. A row without ``doc_id`` gets a null component. Rows
    that repeat a ``doc_id`` come back as often as they are given.
    """
    spark = docs.sparkSession
    sketch = write_table(sketches(docs, size, percent), work_path(spark, "shingle-sketches"))
    used = sketch.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = used.groupBy("same").agg(F.min("doc_id").alias("b")).join(used.select("same", F.col("doc_id").alias("a")), "same").where("a > b").select("a", "b").distinct()

    # The first order puts common shingles last, so few documents share one here.
    holders = Window.partitionBy("code")
    held = used.select(F.struct(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n")).alias("a"), F.explode("prefix").alias("code"))
    held = held.select("code", "a", F.min("a").over(holders).alias("b"), F.max("a.id").over(holders).alias("last"))
    shared = write_table(held.where("b.id < last").select("code", "a", "b"), work_path(spark, "shared-shingles"))
    shared = shared.join(same, shared.a.id == same.a, "left_anti")

    codes = shared.groupBy("a.id").agg(F.collect_set("code").alias("codes"))

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs near in size whose prefixes share as many shingles as those of similar sets must."""
        pairs = pairs.where(f"a.id > b.id AND 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)").select("a", "b").distinct()
        pairs = pairs.join(codes.toDF("x", "of_a"), F.col("a.id") == F.col("x")).join(codes.toDF("y", "of_b"), F.col("b.id") == F.col("y"))
        common = f"({percent} * (a.n + b.n) + {99 + percent}) div {100 + percent}"
        least = F.expr(f"{common} - ({percent} * greatest(a.n, b.n) + 99) div 100 + 1")
        return pairs.where(F.size(F.array_intersect("of_a", "of_b")) >= least).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))

    tried = write_table(likely(shared), work_path(spark, "shingle-pairs"))
    links = write_table(_verify(tried, docs, size, percent).unionByName(same), work_path(spark, "shingle-links"))
    label = connected_components(links)

    # Documents of several components still meet in the shingles of `left`. Sets of nearly equal size must share
    # many of those, so all but the last few shared ones, put by how many documents hold them, are enough to meet in.
    settled = shared.join(label, shared.a.id == label.node, "left").select("code", "a", F.coalesce("component", "a.id").alias("c"))
    left = settled.select("*", F.min("c").over(holders).alias("c0"), F.max("c").over(holders).alias("c1"), F.count("*").over(holders).alias("k")).where("c0 < c1")
    own = Window.partitionBy("a")
    left = left.select("code", "a", "c", F.row_number().over(own.orderBy("k", "code")).alias("rank"), F.count("*").over(own).alias("codes"))
    left = write_table(left, work_path(spark, "open-shingles"))
    rest = []
    for low, high in size_classes(percent):
        some = left.where(F.col("rank") <= F.col("codes") - least_shared(F.col("a.n"), low, percent) + 1)
        met = some.select("code", "a", "c").join(some.select("code", F.col("a").alias("b"), F.col("c").alias("d")), "code")
        of_class = f"100 * least(a.n, b.n) >= {low} * greatest(a.n, b.n) AND 100 * least(a.n, b.n) < {high} * greatest(a.n, b.n)"
        rest.append(met.where(f"c <> d AND a.id > b.id AND {of_class}").select("a", "b"))
    rest = likely(reduce(DataFrame.unionByName, rest)).join(tried, ["a", "b"], "left_anti")
    rest = write_table(rest, work_path(spark, "shingle-pairs"))

    final = connected_components(links.unionByName(_verify(rest, docs, size, percent)))
    out = sketch.select("doc_id", "n_shingles").join(final, F.col("doc_id") == F.col("node"), "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
