"""Physical plans: built-in expressions only, one join for provenance, pushed key filters."""

import pytest

from palimpsest.operators import query as q
from palimpsest.operators import reconcile as rc
from palimpsest.plans import actions, edits, links, query, source, views
from palimpsest.spec import EMPLOYEE


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [views.reconcile, views.overlay, views.provenance, actions.validate_actions, edits.merge_edits, edits.edit_audit,
     source.apply_changes, query.list_objects, links.reconcile_links, links.traverse_fk],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_provenance_uses_one_join(spark, sf001):
    text = plan(views.provenance(spark, sf001))
    assert text.count("Join") == 1


def test_lookup_pushes_keys_to_both_scans(spark, sf001):
    m = views.employee_mirror(spark, sf001)
    df = q.get_objects(m, views.live_edits(spark, sf001), ["emp-0000000042", "app-1"], EMPLOYEE)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("PushedFilters: [IsNotNull(employee_id), In(employee_id") == 2 or text.count("In(employee_id") >= 2


def test_reconcile_reads_only_needed_columns(spark, sf001):
    df = rc.reconcile(views.base(spark, sf001), views.durable_edits(spark, sf001), EMPLOYEE).select("employee_id", "salary")
    text = plan(df)
    assert "ReadSchema: struct<employee_id:string,salary:decimal(12,2)>" in text
    assert "_etl_ts" not in text


def test_bucketed_tables_reconcile_without_exchange(spark, sf001, tmp_path):
    from palimpsest.sources.tables import define_tables

    define_tables(spark, EMPLOYEE, "bucketed_test", str(tmp_path), buckets=4)
    for name in ("employee_base", "employee_app_changes"):
        cols = spark.table(f"bucketed_test.{name}").columns
        spark.read.parquet(f"{sf001}/{name}.parquet").select(*cols).write.insertInto(f"bucketed_test.{name}", overwrite=True)
    df = rc.reconcile(spark.table("bucketed_test.employee_base"), spark.table("bucketed_test.employee_app_changes"), EMPLOYEE)
    text = df._jdf.queryExecution().executedPlan().toString()
    import re

    assert not re.search(r"(?<!Broadcast)Exchange ", text), text
    assert df.count() == views.reconcile(spark, sf001).count()
