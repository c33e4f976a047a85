"""Rules that are easy to get wrong, on small rows built here."""

# Every name, address and value below is made up for the tests.

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from palimpsest.operators import edits as ed
from palimpsest.operators import query as q
from palimpsest.operators import reconcile as rc
from palimpsest.sources.tables import define_tables, read_live_edits
from palimpsest.spec import EMPLOYEE, ObjectType, Property

BASE = "employee_id string, first_name string, department string, department_id string, hire_date date, salary decimal(12,2), status string, _etl_run_id string, _etl_ts timestamp"
LIVE = "employee_id string, first_name string, department string, department_id string, hire_date date, salary decimal(12,2), status string, is_new boolean, is_deleted boolean, editor string, updated_at timestamp"
DURABLE = "employee_id string, first_name string, department string, department_id string, hire_date date, salary decimal(12,2), status string, is_new boolean, is_deleted boolean, editor string, src_updated_at timestamp, synced_at timestamp"
T1, T2 = dt.datetime(2026, 2, 1, 10), dt.datetime(2026, 2, 2, 10)


def src_row(key, name, dept, salary=None, status="active", run="r1", ts=T1):
    return (key, name, dept, None, None, Decimal(salary) if salary else None, status, run, ts)


def live_row(key, salary=None, status=None, is_new=False, is_deleted=False, ts=T1, **props):
    return (key, props.get("first_name"), props.get("department"), props.get("department_id"), None,
            Decimal(salary) if salary is not None else None, status, is_new, is_deleted, "ed@example.test", ts)


def test_zero_and_empty_are_real_overrides_and_null_falls_back(spark):
    base = spark.createDataFrame([src_row("e1", "Ann", "Net", "10.00"), src_row("e2", "Bo", "Sec", "20.00")], BASE)
    edits = spark.createDataFrame([live_row("e1", salary="0.00", status=""), live_row("e2")], LIVE)
    got = {r["employee_id"]: (r["salary"], r["status"]) for r in rc.reconcile(base, edits, EMPLOYEE).collect()}
    assert got == {"e1": (Decimal("0.00"), ""), "e2": (Decimal("20.00"), "active")}


def test_tombstone_hides_every_source_copy_and_edit_only_rows_show(spark):
    base = spark.createDataFrame([src_row("e1", "Ann", "Net"), src_row("e1", "Ann", "Net", run="r2"), src_row("e2", "Bo", "Sec")], BASE)
    edits = spark.createDataFrame([live_row("e1", is_deleted=True), live_row("app-1", salary="5.00", is_new=True, first_name="Cy")], LIVE)
    got = sorted(r["employee_id"] for r in rc.reconcile(base, edits, EMPLOYEE).collect())
    assert got == ["app-1", "e2"]
    flags = sorted(tuple(r) for r in rc.hide_tombstones(base, edits, EMPLOYEE).collect())
    assert flags == [("app-1", False, True), ("e2", True, False)]


def test_high_risk_is_null_for_null_salary_and_false_at_the_bound(spark):
    base = spark.createDataFrame([src_row("a", "A", "D", "200000.00"), src_row("b", "B", "D"), src_row("c", "C", "D", "200000.01")], BASE)
    edits = spark.createDataFrame([], LIVE)
    got = {r["employee_id"]: r["is_high_risk"] for r in rc.reconcile(base, edits, EMPLOYEE).collect()}
    assert got == {"a": False, "b": None, "c": True}


def test_origin_stays_edited_after_full_revert(spark):
    base = spark.createDataFrame([src_row("e1", "Ann", "Net")], BASE)
    edits = spark.createDataFrame([live_row("e1")], LIVE)
    assert rc.classify_origin(base, edits, EMPLOYEE).collect()[0]["object_origin"] == "app-edited"


@pytest.mark.parametrize(
    "term, want",
    [
        ("", ["e1", "e2", "e3", "e4", "e5"]),
        ("  net\t", ["e1", "e2"]),
        ("N_T", ["e1", "e2"]),
        ("a%b", ["e3"]),
        ("\\", ["e4"]),
        ("100%", ["e5"]),
        ("é", ["e5"]),
        ("zzz", []),
    ],
)
def test_search_wildcards_backslash_and_case(spark, term, want):
    # Made-up names for the test, one with a backslash and one with an accent.
    rows = [("e1", "Ann", "Network"), ("e2", "Bo", "net ops"), ("e3", "axxb", None), ("e4", "back\\slash", "Ops"), ("e5", "Élodie 100%", "Ops")]
    df = spark.createDataFrame(rows, "employee_id string, first_name string, department string")
    assert sorted(r[0] for r in q.search(df, term).collect()) == want


def test_search_accent_is_not_removed(spark):
    df = spark.createDataFrame([("e1", "Elodie", "Ops"), ("e2", "Élodie", "Ops")], "employee_id string, first_name string, department string")
    assert [r[0] for r in q.search(df, "é").collect()] == ["e2"]


def test_merge_cases(spark):
    def durable(key, ts):
        return (key, None, None, None, None, Decimal("1.00"), None, False, False, "old", ts, dt.datetime(2026, 1, 1))

    stored = spark.createDataFrame(
        [durable("replace", T1), durable("untimed", None), durable("equal", T1), durable("older", T2), durable("stored_only", T1)], DURABLE
    )
    incoming = spark.createDataFrame(
        [live_row("insert", ts=T1), live_row("replace", ts=T2), live_row("untimed", ts=T1), live_row("equal", ts=T1), live_row("older", ts=T1)], LIVE
    )
    at = dt.datetime(2026, 3, 3)
    got = {r["employee_id"]: r for r in ed.merge_edits(stored, incoming, at).collect()}
    assert got["insert"]["synced_at"] == at and got["insert"]["src_updated_at"] == T1
    assert got["replace"]["salary"] is None and got["replace"]["src_updated_at"] == T2 and got["replace"]["synced_at"] == at
    assert got["untimed"]["salary"] is None and got["untimed"]["synced_at"] == at
    for key in ("equal", "older", "stored_only"):
        assert got[key]["salary"] == Decimal("1.00") and got[key]["synced_at"] == dt.datetime(2026, 1, 1)
    again = ed.merge_edits(ed.merge_edits(stored, incoming, at), incoming, dt.datetime(2026, 4, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.values()))
    empty = ed.merge_edits(stored, incoming.limit(0), at)
    assert sorted(map(tuple, empty.collect())) == sorted(map(tuple, stored.collect()))


def test_read_live_edits_fails_on_null_control_column(spark):
    bad = spark.createDataFrame([live_row("e1")], LIVE).withColumn("updated_at", F.lit(None).cast("timestamp"))
    with pytest.raises(Exception, match="null in non-nullable column updated_at"):
        read_live_edits(bad, EMPLOYEE).collect()
    assert read_live_edits(spark.createDataFrame([], LIVE), EMPLOYEE).count() == 0


def test_spec_rejects_malformed_types(spark):
    with pytest.raises(ValueError):
        ObjectType("x", keys=(), properties=(Property("a", "string"),))
    with pytest.raises(ValueError):
        Property("a", "interval")
    with pytest.raises(ValueError):
        ObjectType("x", keys=("id",), properties=(Property("a", "string"),), computed=(("c", " "),))
    bad = ObjectType("x", keys=("id",), properties=(Property("a", "string"),), computed=(("c", "nope > 1"),))
    with pytest.raises(ValueError):
        bad.check_expressions(spark)
    EMPLOYEE.check_expressions(spark)


def test_define_tables_is_idempotent(spark, tmp_path):
    first = define_tables(spark, EMPLOYEE, "editable_test", str(tmp_path))
    second = define_tables(spark, EMPLOYEE, "editable_test", str(tmp_path))
    assert first == second == ["employee_app_changes", "employee_base", "employee_gold", "employee_overlay", "employee_write"]
    assert spark.table("editable_test.employee_gold").columns == EMPLOYEE.view_columns()


def test_money_is_judged_before_rounding(spark):
    from palimpsest.functions.parse import money_text_ok, parse_money

    rows = [("9999999999.99000000000001", False, None), ("9999999999.99", True, "9999999999.99"), ("0.00499999999999", True, "0.00"), ("0.005", True, "0.01")]
    df = spark.createDataFrame([(t,) for t, _, _ in rows], "t string")
    got = {r.t: (r.ok, str(r.v) if r.ok else None) for r in df.select("t", money_text_ok(F.col("t")).alias("ok"), parse_money(F.col("t")).alias("v")).collect()}
    assert got == {t: (ok, v) for t, ok, v in rows}
