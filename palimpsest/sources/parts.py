"""Tables stored in parts by a hash of their key, so that a refresh rewrites only the parts it changes.

Each write is a version with some of the parts, ``rows/v=<version>/part=<n>``,
and a list of them, ``written/v=<version>``. A reader takes each part from the
newest finished version that lists it. Nothing is removed, so a failed write
can be repeated and readers keep what they opened.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.streaming.sinks import batch_ids

#: Parts of a new table unless it is given another number. A table keeps the number it was made with.
PARTS = 64


def part_of(keys: Sequence[str], parts: int) -> Column:
    """The part that a row belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def write_parts(rows: DataFrame, path: str, keys: Sequence[str], only: DataFrame | None = None, parts: int = PARTS) -> None:
    """Write ``rows`` as the new content of the parts listed in ``only`` (a column ``part``), or of all parts.

    ``rows`` must hold every row of those parts and none of another. Large
    parts, such as one with a key that has very many rows, are written by
    several tasks.
    """
    spark = rows.sparkSession
    version = max([time.time_ns(), *(i + 1 for i in batch_ids(spark, f"{path}/rows", "v"))])
    only = spark.range(parts).select(F.col("id").cast("int").alias("part")) if only is None else only
    only.select("part").coalesce(1).write.parquet(f"{path}/written/v={version}")
    placed = rows.withColumn("part", part_of(keys, parts)).hint("rebalance", "part")
    placed.write.partitionBy("part").parquet(f"{path}/rows/v={version}")


def newest_versions(spark: SparkSession, path: str) -> dict[int, int]:
    """The version that holds the present rows of each part."""
    versions = batch_ids(spark, f"{path}/rows", "v")
    if not versions:
        return {}
    written = spark.read.option("basePath", f"{path}/written").parquet(*[f"{path}/written/v={v}" for v in versions])
    return dict(written.groupBy("part").agg(F.max("v")).collect())


def read_parts(spark: SparkSession, path: str, schema, only: Sequence[int] | None = None) -> DataFrame:
    """The table at ``path``, or only some of its parts."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    newest = newest_versions(spark, path)
    folders = [f"{path}/rows/v={newest[p]}/part={p}" for p in sorted(newest) if only is None or p in only]
    # A part that has lost all its rows has no folder.
    folders = [f for f in folders if fs.exists(fs_path(f))]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
