"""A view stored in parts: a refresh rewrites only those with a changed key. All rows are made up."""

from pathlib import Path

from palimpsest.operators import reconcile as rc
from palimpsest.plans import edits, views
from palimpsest.sources import parts
from palimpsest.spec import EMPLOYEE


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_refresh_rewrites_only_parts_with_a_changed_key(spark, sf001, tmp_path):
    base, durable, path = views.base(spark, sf001), views.durable_edits(spark, sf001), str(tmp_path / "gold")
    view = rc.reconcile(base, durable, EMPLOYEE)
    parts.write_parts(view, path, ["employee_id"])
    assert rows(parts.read_parts(spark, path, view.schema)) == rows(view)
    before = parts.newest_versions(spark, path)

    raised = durable.limit(0).unionByName(durable.orderBy("employee_id").limit(3)).withColumn("is_deleted", ~durable.is_deleted)
    new = durable.join(raised, "employee_id", "left_anti").select(durable.columns).unionByName(raised)
    got = edits.refresh_view(path, view.schema, base, new, raised)
    assert rows(got) == rows(rc.reconcile(base, new, EMPLOYEE))
    after = parts.newest_versions(spark, path)
    touched = {r.part for r in raised.select(parts.part_of(["employee_id"], parts.PARTS).alias("part")).collect()}
    assert {p for p in after if after[p] != before[p]} == touched


def test_refresh_stores_its_steps_so_that_no_task_sorts_for_many_joins(spark, sf001, tmp_path, monkeypatch):
    base, durable, path = views.base(spark, sf001), views.durable_edits(spark, sf001), str(tmp_path / "gold")
    view = rc.reconcile(base, durable, EMPLOYEE)
    parts.write_parts(view, path, ["employee_id"])
    written, write = [], parts.write_parts
    monkeypatch.setattr(parts, "write_parts", lambda rows, *rest: (written.append(rows), write(rows, *rest)))
    edits.refresh_view(path, view.schema, base, durable, durable)
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert len(written) == 1 and plan.count("Join ") == 1


def test_part_that_loses_its_rows_and_unfinished_write(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k string, n int"
    assert parts.read_parts(spark, path, schema).count() == 0
    table = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema)
    parts.write_parts(table, path, ["k"], parts=3)
    only = table.where("k = 'a'").select(parts.part_of(["k"], 3).alias("part"))
    left = table.join(table.select("*", parts.part_of(["k"], 3).alias("part")).join(only, "part"), "k", "left_anti")
    parts.write_parts(table.limit(0), path, ["k"], only, 3)
    assert rows(parts.read_parts(spark, path, schema)) == rows(left)
    half = Path(path, f"rows/v={2**62}", "part=0")
    half.mkdir(parents=True)
    (half / "x.parquet").write_bytes(b"PAR1")
    assert rows(parts.read_parts(spark, path, schema)) == rows(left)
