"""Per-batch folders: listing, latest version and reading back.

A keyed table that a stream keeps is stored as the rows each batch changed,
under ``batch=<id>``. Readers take the last row of each key over the starting
table. :func:`compact` folds finished batches into a table ``upto=<id>``, so
that readers open few folders however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from palimpsest.operators.reconcile import latest_rows


def batch_ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Ids of the ``<prefix>=<id>`` folders under ``path`` with a finished write."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Folder of the greatest version id (below ``before`` when given)."""
    ids = [i for i in batch_ids(spark, path, "v") if before is None or i < before]
    return f"{path}/v={ids[-1]}" if ids else None


def read_batches(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """All finished ``batch=<id>`` folders under ``path`` (ids below ``before``) as one table."""
    ids = [i for i in batch_ids(spark, path, "batch") if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch={i}" for i in ids])


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows that a batch changed; a retried batch replaces its own."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_current(spark: SparkSession, path: str, start: DataFrame, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The keyed table as of the last batch (or of the last one below ``before``): ``start`` with each key's last row."""

    def finished(prefix: str) -> list[int]:
        return [i for i in batch_ids(spark, path, prefix) if before is None or i < before]

    folded = finished("upto")[-1:]
    base = spark.read.schema(start.schema).parquet(f"{path}/upto={folded[0]}") if folded else start
    later = [i for i in finished("batch") if not folded or i > folded[0]]
    if not later:
        return base
    schema = T.StructType([*start.schema, T.StructField("batch", T.LongType())])
    changes = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/batch={i}" for i in later])
    last = latest_rows(changes, list(keys), ["batch"]).drop("batch")
    # Sort-merge joined: a stream reads this in every batch, and each broadcast would pass through the driver.
    return base.join(changes.select(*keys).hint("merge"), list(keys), "left_anti").unionByName(last)


def compact(spark: SparkSession, path: str, start: DataFrame, keys: Sequence[str]) -> None:
    """Fold all finished batches but the newest into one table.

    The newest may yet be retried, and then has to see the table before it.
    Nothing is removed; run this while no other compaction runs.
    """
    done = batch_ids(spark, path, "batch")[:-1]
    if done and done[-1] not in batch_ids(spark, path, "upto"):
        read_current(spark, path, start, keys, before=done[-1] + 1).write.mode("overwrite").parquet(f"{path}/upto={done[-1]}")
