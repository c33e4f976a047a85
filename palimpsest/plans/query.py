"""Search, listing, lookup and counters over the live employee view."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.operators import query as q
from palimpsest.operators import reconcile as rc
from palimpsest.plans import links, views
from palimpsest.sources.tables import scan
from palimpsest.spec import EMPLOYEE

DEFAULT_TERMS = ("ember", "ÑU", "042", "_", "%")
DEFAULT_LOOKUP = ("emp-0000000042", "emp-0000000001", "EMP-0000000001", "emp-9999999999")


def search_objects(spark: SparkSession, root: str, term: str = " KA ") -> DataFrame:
    """Live employees matching a search term."""
    return q.search(views.overlay(spark, root), term)


def list_objects(spark: SparkSession, root: str, term: str = "", limit: int = 200) -> DataFrame:
    """A key-ordered page of live employees with provenance."""
    return q.list_objects(views.provenance(spark, root), term, limit)


def get_objects(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Lookup by key; by default some fixed keys plus every created key of the live edits."""
    live = views.live_edits(spark, root)
    if keys is None:
        fixed = spark.createDataFrame([(k,) for k in DEFAULT_LOOKUP], "employee_id string")
        keys = fixed.unionByName(live.where(F.col("employee_id").startswith("app-")).select("employee_id"))
    source = views.base(spark, root)
    if isinstance(keys, DataFrame):
        # Only the wanted rows of the source are reduced to the latest of each key.
        source = source.join(keys.select(F.col(keys.columns[0]).alias("employee_id")), "employee_id", "left_semi")
    return q.get_objects(rc.mirror(source, EMPLOYEE), live, keys)


def search_all_objects(spark: SparkSession, root: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Visible employees, departments and projects that contain any of several terms, taken literally."""
    searched = {
        "employee": (views.overlay(spark, root), ["employee_id", "first_name", "department"]),
        "department": (views.departments(spark, root), ["department_id", "department_name"]),
        "project": (scan(spark, root, "project"), ["project_id", "project_name"]),
    }
    found = [
        q.match_terms(objects, terms, columns).select(
            "term", F.lit(kind).alias("object_type"), F.col(columns[0]).alias("object_id"), F.col(columns[1]).alias("title")
        )
        for kind, (objects, columns) in searched.items()
    ]
    return reduce(DataFrame.unionByName, found)


def department_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, payroll, high-risk employees and project staffing of each visible department.

    A row without a department holds the employees whose department is null,
    missing or deleted, if there are any.
    """
    departments = views.departments(spark, root).select("department_id", "department_name")
    staffing = links.reconcile_links(spark, root).join(scan(spark, root, "project"), "project_id", "left_semi")
    out = q.group_summary(
        views.overlay(spark, root), departments, staffing, "department_id", "employee_id", "project_id", "salary", "salary > 200000.00"
    )
    return out.select(
        "department_id",
        "department_name",
        F.col("members").alias("employees"),
        F.col("total").cast("decimal(22,2)").alias("payroll"),
        F.col("high").alias("high_risk"),
        F.col("linked").alias("staffed"),
        F.col("partners").alias("projects"),
    )


def object_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Counters over every visible live employee."""
    return q.object_metrics(views.provenance(spark, root))
