"""Source jobs on small rows built here: rejection, idempotence, reruns."""

# Every name, address and value below is made up for the tests.

import datetime as dt
from decimal import Decimal


from palimpsest.operators import source as src
from palimpsest.spec import EMPLOYEE

COLS = "employee_id string, first_name string, department string, department_id string, hire_date date, salary decimal(12,2), status string, _etl_run_id string, _etl_ts timestamp"
T1, T2, T3 = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2), dt.datetime(2026, 2, 3)


def row(key, salary, run, ts, name="Ann"):
    return (key, name, "Ops", None, None, Decimal(salary), "active", run, ts)


def table(spark, rows):
    return spark.createDataFrame(rows, COLS)


def as_set(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refresh_applies_batches_in_order_and_rejects_repeated_keys(spark):
    base = table(spark, [row("e1", "1.00", "r0", T1), row("e1", "1.00", "r0", T1), row("e2", "2.00", "r0", T1)])
    refresh = table(
        spark,
        [
            row("e1", "10.00", "b1", T2),
            row("e3", "30.00", "b1", T2),
            row("e1", "11.00", "b2", T3),
            row("e2", "20.00", "b3", T2),
            row("e2", "21.00", "b3", T2),
            (None, "x", None, None, None, None, None, "b1", T2),
        ],
    )
    out = {r["employee_id"]: (r["salary"], r["_etl_run_id"]) for r in src.refresh_source(base, refresh, EMPLOYEE).collect()}
    assert out == {"e1": (Decimal("11.00"), "b2"), "e2": (Decimal("2.00"), "r0"), "e3": (Decimal("30.00"), "b1")}
    summary = {r["_etl_run_id"]: r for r in src.batch_summary(src.refresh_source(base, refresh), refresh, ["e1"]).collect()}
    assert summary["b3"]["applied"] is False and summary["b3"]["row_count"] == 0
    assert summary["b2"]["applied"] and summary["b2"]["bumped_rows"] == 1 and summary["b2"]["refreshed_at"] == T3
    assert summary["b1"]["row_count"] == 1 and summary["b1"]["bumped_rows"] == 0


def test_upsert_twice_is_the_same_and_a_repeated_key_changes_nothing(spark):
    base = table(spark, [row("e1", "1.00", "r0", T1), row("e1", "1.00", "r0", T1), row("e2", "2.00", "r0", T1)])
    batch = table(spark, [row("e1", "5.00", "b1", T2), row("E1", "6.00", "b1", T2)])
    once = src.upsert_source(base, batch)
    assert as_set(src.upsert_source(once, batch)) == as_set(once)
    assert sorted(r["employee_id"] for r in once.collect()) == ["E1", "e1", "e2"]
    bad = table(spark, [row("e2", "5.00", "b2", T2), row("e2", "6.00", "b2", T2)])
    assert as_set(src.upsert_source(base, bad)) == as_set(base)


def test_trickle_rerun_skips_landed_batches_and_refuses_null_keys(spark):
    base = table(spark, [row("e1", "1.00", "r0", T1)])
    refresh = table(spark, [row("e1", "1.00", "b1", T2), row("e1", "1.00", "b1", T2), (None, "x", None, None, None, None, None, "b1", T2)])
    first, refused = src.trickle_source(base, refresh)
    assert first.count() == 3 and refused.count() == 1
    second, _ = src.trickle_source(first, refresh)
    assert as_set(second) == as_set(first)


def test_stamp_replaces_stamps_and_keeps_every_row(spark):
    rows = table(spark, [row("e1", "1.00", "old", T1), (None, None, None, None, None, None, None, None, None)])
    stamped = src.stamp_run(rows, "run-9", T3)
    assert stamped.count() == 2
    assert {(r["_etl_run_id"], r["_etl_ts"]) for r in stamped.collect()} == {("run-9", T3)}


def test_run_summary_of_unknown_run_is_one_empty_row(spark):
    base = table(spark, [row("e1", "1.00", "r0", T1)])
    got = src.run_summary(base, "nope", ["e1"]).collect()
    assert [tuple(r) for r in got] == [(None, 0, None, None)]
    assert src.run_summary(base, "r0", ["e1"]).collect()[0]["bumped_rows"] == 1


def test_apply_changes_keeps_tombstones_and_ignores_arrival_order(spark):
    target = table(spark, [row("e1", "1.00", "r0", T1), row("e2", "2.00", "r0", T1)]).drop("_etl_run_id", "_etl_ts")
    cols = "employee_id string, first_name string, department string, department_id string, hire_date date, salary decimal(12,2), status string, change_type string, change_seq bigint, changed_at timestamp"
    feed = spark.createDataFrame(
        [
            ("e1", None, None, None, None, None, None, "delete", 5, T3),
            ("e1", "Ann", "Ops", None, None, Decimal("3.00"), "active", "update", 4, T2),
            ("e3", "Cy", "Ops", None, None, Decimal("9.00"), "active", "insert", 7, T2),
            ("e3", "Cy", "Ops", None, None, Decimal("9.00"), "active", "insert", 7, T2),
        ],
        cols,
    )
    got = {r["employee_id"]: r for r in src.apply_changes(target, feed).collect()}
    assert got["e1"]["is_deleted"] and got["e1"]["salary"] is None and got["e1"]["change_seq"] == 5
    assert not got["e2"]["is_deleted"] and got["e2"]["change_seq"] is None
    assert got["e3"]["salary"] == Decimal("9.00")
