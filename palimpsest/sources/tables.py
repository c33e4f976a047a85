"""Table access with declared schemas.

Nothing is inferred: every table is projected to the schema its object type
declares, so a storage type that drifts is cast back, and a live edit table
with nulls in its non-nullable columns fails the read instead of flowing on.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.spec import ObjectType
from palimpsest.streaming.sinks import batch_ids, latest_version


def scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, fail_on_null: bool = True) -> DataFrame:
    """Project ``df`` to exactly ``schema``: column order, names and types.

    Columns that the schema declares non-nullable raise an error on a null,
    inside the job, so no invalid row is passed on.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if fail_on_null and not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in non-nullable column {f.name}"))).otherwise(c)
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_live_edits(edits: DataFrame, spec: ObjectType) -> DataFrame:
    """The whole live edit table in its fixed declared schema."""
    return conform(edits, spec.live_schema())


def read_edits(spark: SparkSession, url: str, table: str, spec: ObjectType, predicates: Sequence[str], **props) -> DataFrame:
    """Read a whole live edit table from a JDBC database into its declared schema.

    ``predicates`` (one WHERE clause per partition, e.g. key ranges) split
    the read across tasks instead of fetching every row through one
    connection.
    """
    return read_live_edits(spark.read.jdbc(url, table, predicates=list(predicates), properties=props), spec)


def define_tables(spark: SparkSession, spec: ObjectType, namespace: str, location: str, buckets: int | None = None) -> list[str]:
    """Idempotently create the source table, both edit tables and both views.

    Tables are Parquet under ``location``; the live view (overlay) reads the
    source and live edits, the analytic view reads the source and durable
    edits with computed columns. With ``buckets``, all three tables are
    clustered by the key into that many buckets, so the key joins of both
    views read co-located buckets and need no shuffle. Returns the names
    that now exist.
    """
    from palimpsest.operators.reconcile import overlay_sql, reconcile_sql

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location.rstrip('/')}/{namespace}.db'")
    tables = {
        f"{spec.name}_base": spec.source_schema(),
        f"{spec.name}_write": spec.live_schema(),
        f"{spec.name}_app_changes": spec.durable_schema(),
    }
    for name, schema in tables.items():
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        keys = ", ".join(f"`{k}`" for k in spec.keys)
        clustered = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS " if buckets else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({ddl}) USING parquet {clustered}"
            f"LOCATION '{location.rstrip('/')}/{name}'"
        )

    def q(n: str) -> str:
        return f"`{namespace}`.`{n}`"

    spark.sql(
        f"CREATE OR REPLACE VIEW {q(spec.name + '_overlay')} AS "
        + overlay_sql(spec, q(spec.name + "_base"), q(spec.name + "_write"))
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {q(spec.name + '_gold')} AS "
        + reconcile_sql(spec, q(spec.name + "_base"), q(spec.name + "_app_changes"))
    )
    return sorted(t.name for t in spark.catalog.listTables(namespace))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and read that version back.

    Each write gets a folder of its own, so it can be repeated after a
    failure: readers take the newest finished version, one left half written
    is skipped, and nothing is removed.
    """
    spark = df.sparkSession
    version = max([time.time_ns(), *(i + 1 for i in batch_ids(spark, path, "v"))])
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{path}/v={version}")
    return spark.read.parquet(f"{path}/v={version}")


def write_buckets(df: DataFrame, path: str, column: str) -> DataFrame:
    """Store ``df`` in the new folder ``path``, dealt into buckets by ``column``, and read it back.

    Spark then groups and joins by that column where the rows lie, without shuffling them. It
    reads buckets only of tables that it knows by name, so the table has one until it is read.
    """
    spark = df.sparkSession
    name = f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(n, column).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of a table that ``write_table`` wrote, or None."""
    newest = latest_version(spark, path)
    return spark.read.parquet(newest) if newest else None


def write_once(spark: SparkSession, path: str, make: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
    """The finished table at ``path``, or else what ``make`` returns, written there."""
    stored = read_table(spark, path)
    return write_table(make(), path, partition_by) if stored is None else stored
