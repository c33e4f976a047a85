"""Reconciled views of employees and departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.operators import reconcile as rc
from palimpsest.sources.tables import read_live_edits, scan
from palimpsest.spec import DEPARTMENT, EMPLOYEE


def base(spark: SparkSession, root: str) -> DataFrame:
    """The employee source."""
    return scan(spark, root, "employee_base")


def live_edits(spark: SparkSession, root: str) -> DataFrame:
    """The live employee edits."""
    return scan(spark, root, "employee_write")


def durable_edits(spark: SparkSession, root: str) -> DataFrame:
    """The durable employee edits."""
    return scan(spark, root, "employee_app_changes")


def employee_mirror(spark: SparkSession, root: str) -> DataFrame:
    """The latest source row per employee."""
    return rc.mirror(base(spark, root), EMPLOYEE)


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Analytic view: every source row with the durable edits, plus edit-only objects."""
    return rc.reconcile(base(spark, root), durable_edits(spark, root), EMPLOYEE)


def reconcile_small_edits(spark: SparkSession, root: str) -> DataFrame:
    """The analytic view, passing unedited source rows through when the edits are few."""
    return rc.reconcile_split(base(spark, root), durable_edits(spark, root), EMPLOYEE)


def overlay(spark: SparkSession, root: str) -> DataFrame:
    """Live view: latest source row per key with the live edits, at once."""
    return rc.overlay(employee_mirror(spark, root), live_edits(spark, root), EMPLOYEE)


def provenance(spark: SparkSession, root: str) -> DataFrame:
    """Live employees with source values, overrides, flags and origin."""
    return rc.provenance(employee_mirror(spark, root), live_edits(spark, root), EMPLOYEE)


def resolve_properties(spark: SparkSession, root: str) -> DataFrame:
    """Resolved properties of every source/durable-edit pair, tombstones kept."""
    return rc.resolve_properties(base(spark, root), durable_edits(spark, root), EMPLOYEE)


def hide_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Source/durable-edit pairs without a tombstone, and which side each came from."""
    return rc.hide_tombstones(base(spark, root), durable_edits(spark, root), EMPLOYEE)


def with_computed(spark: SparkSession, root: str) -> DataFrame:
    """The computed high-risk flag of every analytic-view row."""
    return reconcile(spark, root).select("employee_id", "salary", "is_high_risk")


def classify_origin(spark: SparkSession, root: str) -> DataFrame:
    """The origin of each live employee."""
    return rc.classify_origin(employee_mirror(spark, root), live_edits(spark, root), EMPLOYEE)


def reconcile_with_policy(spark: SparkSession, root: str, policies: dict | None = None) -> DataFrame:
    """Edits win for salary, status and department_id; the source wins for the rest."""
    return rc.reconcile_with_policy(base(spark, root), durable_edits(spark, root), EMPLOYEE, policies)


def reconcile_patches(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile where a blank department link in a durable edit is an explicit unlink.

    The durable table has no patch column, so one is derived: a department_id
    override that is empty after trimming marks the link as set to null.
    """
    edits = durable_edits(spark, root)
    blank = F.regexp_replace(F.col("department_id"), r"^[ \t\n\r]+|[ \t\n\r]+$", "") == ""
    edits = edits.withColumn(
        "null_overrides",
        F.when(blank, F.array(F.lit("department_id"))).otherwise(F.array().cast("array<string>")),
    ).withColumn("department_id", F.when(blank, F.lit(None).cast("string")).otherwise(F.col("department_id")))
    return rc.reconcile_patches(base(spark, root), edits, EMPLOYEE)


def latest_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """The latest source row per employee."""
    return employee_mirror(spark, root)


def read_live_edits_table(spark: SparkSession, root: str) -> DataFrame:
    """The live edits in their declared schema."""
    return read_live_edits(live_edits(spark, root), EMPLOYEE)


def departments(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled departments with their origin, one row per visible key."""
    j = rc.join_pairs(
        scan(spark, root, "department"),
        scan(spark, root, "department_write"),
        ["department_id"],
        DEPARTMENT.stored,
        DEPARTMENT.stored + ["is_new", "is_deleted"],
    )
    return j.where(rc.not_tombstoned()).select("department_id", *[rc.resolved(p) for p in DEPARTMENT.stored], rc.origin())


def define_tables(spark: SparkSession, root: str, namespace: str | None = None, location: str | None = None) -> DataFrame:
    """Define the employee tables and views in the catalog, load them, and read the analytic view.

    The tables are created in a new namespace (``editable_<id>`` by
    default) under ``location`` (a new folder under the checkpoint root by
    default) and loaded from ``root``; the result is the analytic view read
    back through the catalog. Nothing that existed before is overwritten.
    """
    from palimpsest.session import work_path
    from palimpsest.sources.tables import define_tables as define

    location = location or work_path(spark, "catalog")
    namespace = namespace or "editable_" + location.rsplit("-", 1)[-1]
    define(spark, EMPLOYEE, namespace, location)
    for name in ("employee_base", "employee_write", "employee_app_changes"):
        cols = spark.table(f"`{namespace}`.`{name}`").columns
        scan(spark, root, name).select(*cols).write.insertInto(f"`{namespace}`.`{name}`")
    return spark.table(f"`{namespace}`.`employee_gold`")
