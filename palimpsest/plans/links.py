"""Jobs over department links and employee-project links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.operators import actions as act
from palimpsest.operators import links as lk
from palimpsest.operators import reconcile as rc
from palimpsest.plans import views
from palimpsest.session import work_path
from palimpsest.sources.tables import read_table, scan, write_table
from palimpsest.spec import EMPLOYEE
from palimpsest.streaming.sinks import latest_version

UTC = dt.timezone.utc


def link_base(spark: SparkSession, root: str) -> DataFrame:
    """The employee-project link source."""
    return scan(spark, root, "assignment_base")


def link_edits(spark: SparkSession, root: str) -> DataFrame:
    """The link edit table."""
    return scan(spark, root, "assignment_write")


def projects(spark: SparkSession, root: str) -> DataFrame:
    """The project table."""
    return scan(spark, root, "project")


def visible_employees(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the live employee view."""
    return rc.visible_keys(views.employee_mirror(spark, root), views.live_edits(spark, root), EMPLOYEE)


def reconcile_links(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled employee-project links."""
    return lk.reconcile_links(link_base(spark, root), link_edits(spark, root))


def live_links(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled links whose both ends are visible."""
    return lk.live_links(reconcile_links(spark, root), visible_employees(spark, root), projects(spark, root))


def traverse_links(spark: SparkSession, root: str) -> DataFrame:
    """Live links with the employee name and the project name."""
    out = lk.traverse_links(reconcile_links(spark, root), views.overlay(spark, root), projects(spark, root), ["first_name"], ["project_name"])
    return out.select("employee_id", "first_name", "project_id", "project_name", "role")


def check_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Employees with more than one live project, read as one-to-one violations."""
    return lk.check_cardinality(reconcile_links(spark, root))


def check_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Link creations with the first end that is not visible."""
    return lk.check_endpoints(scan(spark, root, "assignment_actions"), visible_employees(spark, root), projects(spark, root))


def link_actions(spark: SparkSession, root: str, log: DataFrame | None = None) -> act.ActionResult:
    """Apply the link action log (or ``log``); returns link edits and outcomes."""
    log = scan(spark, root, "assignment_actions") if log is None else log
    return lk.apply_link_actions(log, link_base(spark, root), link_edits(spark, root), visible_employees(spark, root), projects(spark, root))


def apply_link_actions(spark: SparkSession, root: str) -> DataFrame:
    """The link edits after the logged link actions."""
    return link_actions(spark, root).edits


def link_action_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every distinct logged link action."""
    return link_actions(spark, root).outcomes.select("seq", "op", "employee_id", "project_id", "outcome")


def run_cascade(spark: SparkSession, root: str, out: str | None = None, editor: str = "cascade", at=dt.datetime(2026, 3, 3, tzinfo=UTC)) -> DataFrame:
    """Write the link edits with the live links of deleted employees tombstoned."""
    out = out or work_path(spark, "cascade-delete")
    deleted = views.live_edits(spark, root).where(F.col("is_deleted"))
    new = lk.cascade_delete(deleted, reconcile_links(spark, root), link_edits(spark, root), editor, at)
    return write_table(new, f"{out}/assignment_write")


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """The link edits after the cascade, read back."""
    return run_cascade(spark, root)


def departments_visible(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled departments."""
    return views.departments(spark, root)


def traverse_fk(spark: SparkSession, root: str) -> DataFrame:
    """Each visible employee with its department's columns, null when missing or deleted."""
    emp = views.overlay(spark, root).select("employee_id", "department_id")
    out = lk.traverse_fk(emp, views.departments(spark, root), "department_id", ["department_name", "cost_center"])
    return out.select("employee_id", "department_id", "department_name", "cost_center")


def dangling_fk_report(spark: SparkSession, root: str) -> DataFrame:
    """Visible employees whose department link is missing or deleted."""
    emp = views.overlay(spark, root).where(F.col("department_id").isNotNull()).select("employee_id", "department_id")
    known = scan(spark, root, "department").select("department_id", F.lit(True).alias("in_base"))
    dw = scan(spark, root, "department_write").select("department_id", F.col("is_deleted").alias("tomb"))
    j = emp.join(known, "department_id", "left").join(dw, "department_id", "left")
    reason = (
        F.when(F.col("in_base").isNull() & F.col("tomb").isNull(), F.lit("missing"))
        .when(F.coalesce(F.col("tomb"), F.lit(False)), F.lit("deleted"))
    )
    return j.select("employee_id", "department_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def fk_link_edits(spark: SparkSession, root: str) -> DataFrame:
    """The live edit table after the department-link sets and reverts of the log.

    A set is kept only when it names a visible department; other fields of
    the edit are not applied. A revert clears the override, so the source's
    link shows again.
    """
    v = act.validate(scan(spark, root, "employee_actions"))
    v = v.where(
        (F.col("valid") & (F.col("op") == "edit") & F.col("n_department_id").isNotNull())
        | (F.col("valid") & (F.col("op") == "revert") & (F.col("property") == "department_id"))
    )
    dep = views.departments(spark, root).select(F.col("department_id").alias("n_department_id"), F.lit(True).alias("dep_ok"))
    v = v.join(dep, "n_department_id", "left")
    v = v.withColumns(
        {
            "valid": F.col("valid") & ((F.col("op") == "revert") | F.coalesce(F.col("dep_ok"), F.lit(False))),
            "n_salary": F.lit(None).cast("decimal(12,2)"),
            "n_status": F.lit(None).cast("string"),
        }
    ).drop("dep_ok")
    v = write_table(v, f"{work_path(spark, 'fk-link')}/validated")
    return act.apply_validated(v, views.base(spark, root), views.live_edits(spark, root)).edits


def edit_fk_link(spark: SparkSession, root: str) -> DataFrame:
    """Department links per visible employee after the logged link sets and reverts."""
    out = work_path(spark, "fk-link")
    edits = write_table(fk_link_edits(spark, root), f"{out}/employee_write")
    prov = rc.provenance(views.employee_mirror(spark, root), edits, EMPLOYEE)
    return prov.select(
        "employee_id", "department_id", "source_department_id", F.col("department_id_override").isNotNull().alias("overridden")
    )


def apply_edit_batch(
    spark: SparkSession,
    root: str,
    start=dt.datetime(2026, 2, 10, tzinfo=UTC),
    end=dt.datetime(2026, 2, 10, 0, 10, tzinfo=UTC),
    out: str | None = None,
) -> DataFrame:
    """Apply the employee and link actions of [start, end) entirely or not at all.

    Both new edit tables are written only when every outcome is ok. The batch
    counts as applied once ``out/committed`` names the two tables, which is
    written last: a failure before that leaves the batch committed earlier,
    if any, and a rerun writes both tables again.
    """
    from palimpsest.plans import actions as action_plans

    out = out or work_path(spark, "edit-batch")

    def window(df):
        return df.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))

    emp = action_plans.apply_log(spark, root, log=window(scan(spark, root, "employee_actions")))
    lnk = link_actions(spark, root, log=window(scan(spark, root, "assignment_actions")))
    outcomes = emp.outcomes.select("seq", "outcome").withColumn("log", F.lit("employee")).unionByName(
        lnk.outcomes.select("seq", "outcome").withColumn("log", F.lit("assignment"))
    )
    summary = write_table(
        outcomes.agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_if(F.col("outcome") != "ok").cast("bigint").alias("failed"),
        ).select((F.col("failed") == 0).alias("accepted"), F.col("actions").cast("bigint"), "failed"),
        f"{out}/summary",
    )
    if summary.first()["accepted"]:
        for name, edits in (("employee_write", emp.edits), ("assignment_write", lnk.edits)):
            write_table(edits, f"{out}/{name}")
        names = [latest_version(spark, f"{out}/{name}") for name in ("employee_write", "assignment_write")]
        write_table(spark.createDataFrame([names], "employee_write string, assignment_write string"), f"{out}/committed")
    return summary


def committed_batch(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame] | None:
    """The employee and link edit tables of a committed batch, or None."""
    committed = read_table(spark, f"{out}/committed")
    if committed is None:
        return None
    employee_write, assignment_write = committed.first()
    return spark.read.parquet(employee_write), spark.read.parquet(assignment_write)
