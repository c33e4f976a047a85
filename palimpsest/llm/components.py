"""Connected components of an edge table, without gathering edges or labels anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node reachable from each node of ``edges`` (``a``, ``b``).

    Alternates the two contraction steps of large-star / small-star: every
    node hands its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows. The edge table only shrinks towards stars, and the
    loop ends when a round changes nothing. Nodes without an edge do not
    appear; nulls and self loops are dropped.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = _stored(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges, after = _stored(small.unionByName(down.select("a", F.col("m").alias("b"))).distinct())
        if after == state:
            break
        state = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = edges.checkpoint()
    mark = F.xxhash64("a", "b").cast("decimal(38,0)")
    return edges, tuple(edges.agg(F.count("*"), F.sum(mark)).first())
