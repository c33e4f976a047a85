import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from palimpsest.operators import actions as act
from palimpsest.operators import reconcile as rc
from palimpsest.plans import actions as plans
from palimpsest.spec import EMPLOYEE
from tests import model

EDIT_COLS = EMPLOYEE.live_schema().fieldNames()
LOG_COLS = "seq bigint, ts timestamp, editor string, op string, employee_id string, first_name string, department string, hire_date string, salary string, status string, department_id string, property string"
BASE_COLS = EMPLOYEE.source_schema().simpleString()[len("struct<") : -1].replace(":", " ")
WRITE_COLS = EMPLOYEE.live_schema().simpleString()[len("struct<") : -1].replace(":", " ")


def rows(df):
    return [r.asDict() for r in df.collect()]


def model_run(spark, root, log=None):
    log = plans.action_log(spark, root) if log is None else log
    actions = rows(log)
    base = plans.views.base(spark, root)
    src = {r["employee_id"] for r in rows(base.select("employee_id"))}
    prior = {r["employee_id"]: r for r in rows(plans.views.live_edits(spark, root))}
    return model.apply(actions, src, prior)


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_apply_matches_one_at_a_time_model(spark, request, which):
    root = request.getfixturevalue(which)
    want_edits, want_out = model_run(spark, root)
    res = plans.apply_log(spark, root)
    got_out = {r["seq"]: r["outcome"] for r in rows(res.outcomes)}
    assert got_out == want_out
    got = {r["employee_id"]: r for r in rows(res.edits)}
    assert set(got) == set(want_edits)
    for k, w in want_edits.items():
        assert {c: got[k][c] for c in EDIT_COLS} == {c: w[c] for c in EDIT_COLS}, k


def test_odd_tables_match_model(spark, data_root):
    root = f"{data_root}/odd"
    want_edits, want_out = model_run(spark, root)
    res = plans.apply_log(spark, root)
    assert {r["seq"]: r["outcome"] for r in rows(res.outcomes)} == want_out
    got = {r["employee_id"]: r for r in rows(res.edits)}
    assert {k: {c: got[k][c] for c in EDIT_COLS} for k in got} == {k: {c: w[c] for c in EDIT_COLS} for k, w in want_edits.items()}


def test_validation_matches_model(spark, sf01):
    log = plans.action_log(spark, sf01)
    got = {r["seq"]: r for r in rows(act.validate_actions(log))}
    for a in rows(log):
        ok, pay = model.validate(a)
        g = got[a["seq"]]
        assert g["valid"] == ok, a
        assert (g["error"] is None) == ok
        if ok:
            for p in model.STORED:
                assert g[p] == pay.get(p), (a, p)
        else:
            assert all(g[p] is None for p in model.STORED)


def _ts(n):
    return dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=n)


def test_hand_worked_case(spark):
    # Made-up rows for the test: five source employees and fifteen actions.
    base = spark.createDataFrame(
        [
            ("emp-1", "Ann", "Network", None, dt.date(2020, 1, 1), Decimal("100000.00"), "active", "r1", _ts(0)),
            ("emp-2", "Bo", "Security", None, dt.date(2020, 1, 1), Decimal("200000.00"), "active", "r1", _ts(0)),
            ("emp-3", "Cy", "Finance", None, dt.date(2020, 1, 1), Decimal("91250.00"), "active", "r1", _ts(0)),
            ("emp-4", "Di", "Operations", None, dt.date(2020, 1, 1), Decimal("250000.00"), "on_leave", "r1", _ts(0)),
            ("emp-5", "Ed", "Engineering", None, dt.date(2020, 1, 1), None, "active", "r1", _ts(0)),
        ],
        BASE_COLS,
    )
    log = [
        (1, "edit", "emp-1", None, None, None, "150000.00", None, None),
        (2, "edit", "emp-3", None, None, None, "310500.00", None, None),
        (3, "revert", "emp-3", None, None, None, None, None, "salary"),
        (4, "edit", "emp-4", None, None, None, None, "terminated", None),
        (5, "delete", "emp-4", None, None, None, None, None, None),
        (6, "edit", "emp-4", None, None, None, "1.00", None, None),
        (7, "revert", "emp-4", None, None, None, None, None, "status"),
        (8, "create", "app-1", "Flo", "Finance", "2026-01-05", None, None, None),
        (9, "revert", "app-1", None, None, None, None, None, "salary"),
        (10, "edit", "app-1", None, None, None, "200000.01", None, None),
        (11, "revert", "emp-2", None, None, None, None, None, "salary"),
        (12, "edit", "emp-2", None, None, None, None, None, None),
        (13, "create", "app-2", "Gil", "Network", "2026-01-06", None, None, None),
        (14, "delete", "app-2", None, None, None, None, None, None),
        (15, "delete", "emp-9", None, None, None, None, None, None),
    ]
    actions = spark.createDataFrame(
        [(s, _ts(s), "ann@example.test", op, k, fn, dp, hd, sal, st, None, prop) for s, op, k, fn, dp, hd, sal, st, prop in log],
        LOG_COLS,
    )
    empty = spark.createDataFrame([], WRITE_COLS)
    res = act.apply_actions(actions, base, empty)
    outcomes = dict(res.outcomes.select("seq", "outcome").collect())
    assert [outcomes[i] for i in range(1, 16)] == [
        "ok", "ok", "ok", "ok", "ok", "not_found", "ok", "ok", "no_source", "ok", "no_edit", "invalid", "ok", "ok", "not_found",
    ]
    got = {r["employee_id"]: r for r in res.edits.collect()}
    assert sorted(got) == ["app-1", "app-2", "emp-1", "emp-3", "emp-4"]
    assert (got["app-1"]["salary"], got["app-1"]["status"], got["app-1"]["is_new"], got["app-1"]["is_deleted"]) == (
        Decimal("200000.01"), "active", True, False,
    )
    assert (got["app-2"]["salary"], got["app-2"]["is_new"], got["app-2"]["is_deleted"]) == (None, True, True)
    assert (got["emp-1"]["salary"], got["emp-1"]["status"]) == (Decimal("150000.00"), None)
    assert (got["emp-3"]["salary"], got["emp-3"]["is_deleted"]) == (None, False)
    assert (got["emp-4"]["status"], got["emp-4"]["is_deleted"], got["emp-4"]["updated_at"]) == (None, True, _ts(7).replace(tzinfo=None))

    # A source refresh shows through where no override masks it.
    refreshed = base.withColumn(
        "salary",
        F.when(F.col("employee_id") == "emp-1", F.lit(Decimal("105000.00")))
        .when(F.col("employee_id") == "emp-3", F.lit(Decimal("95000.00")))
        .otherwise(F.col("salary")),
    ).withColumn("department", F.when(F.col("employee_id") == "emp-2", F.lit("Network")).otherwise(F.col("department")))
    view = {r["employee_id"]: r for r in rc.reconcile(refreshed, res.edits, EMPLOYEE).collect()}
    assert sorted(view) == ["app-1", "emp-1", "emp-2", "emp-3", "emp-5"]
    assert view["emp-1"]["salary"] == Decimal("150000.00") and view["emp-1"]["department"] == "Network"
    assert view["emp-3"]["salary"] == Decimal("95000.00")
    assert view["app-1"]["is_high_risk"] is True and view["emp-5"]["is_high_risk"] is None
    prov = {r["employee_id"]: r["object_origin"] for r in rc.provenance(refreshed, res.edits, EMPLOYEE).collect()}
    assert prov == {"app-1": "app-created", "emp-1": "app-edited", "emp-2": "source", "emp-3": "app-edited", "emp-5": "source"}


def test_rounds_equal_one_run(spark, sf001):
    edits, outcomes, folders = plans.apply_rounds(spark, sf001)
    assert len(folders) > 1
    one = plans.apply_log(spark, sf001)
    assert sorted(map(tuple, edits.select(*EDIT_COLS).collect())) == sorted(map(tuple, one.edits.select(*EDIT_COLS).collect()))
    assert dict(outcomes.select("seq", "outcome").collect()) == dict(one.outcomes.select("seq", "outcome").collect())


def test_split_log_anywhere_gives_same_state(spark, sf001):
    log = plans.action_log(spark, sf001)
    base, prior = plans.views.base(spark, sf001), plans.views.live_edits(spark, sf001)
    whole = act.apply_actions(log, base, prior).edits
    cut = log.approxQuantile("seq", [0.37], 0.0)[0]
    first = act.apply_actions(log.where(F.col("seq") <= cut), base, prior).edits
    second = act.apply_actions(log.where(F.col("seq") > cut), base, first).edits
    assert sorted(map(tuple, second.select(*EDIT_COLS).collect())) == sorted(map(tuple, whole.select(*EDIT_COLS).collect()))


def test_rounds_resume_from_finished_rounds(spark, sf001, tmp_path):
    out = str(tmp_path / "rounds")
    edits, _, folders = plans.apply_rounds(spark, sf001, out)
    again, _, folders2 = plans.apply_rounds(spark, sf001, out)
    assert folders == folders2
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, edits.collect()))


def test_rounds_keep_every_table_without_a_job_for_each(spark, tmp_path):
    """Six weeks of made-up actions; on day 40 one comes late, with a smaller seq than those of day 39."""
    noon = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(n, "edit", n, "emp-1", str(n), None) for n in range(1, 39)]
    rows += [(50, "delete", 39, "emp-1", None, None), (45, "edit", 40, "emp-1", "7", None), (51, "revert", 40, "emp-2", None, "salary"), (52, "edit", 40, None, "1", None)]
    made = spark.createDataFrame(rows, "seq long, op string, day int, employee_id string, salary string, property string")
    made = made.withColumn("ts", F.lit(noon) + F.make_dt_interval("day")).withColumn("editor", F.lit("e")).drop("day")
    nothing = {c: F.lit(None).cast("string") for c in ("first_name", "department", "hire_date", "status", "department_id")}
    made.withColumns(nothing).write.parquet(str(tmp_path / "employee_actions.parquet"))
    spark.createDataFrame([("emp-1",)], "employee_id string").write.parquet(str(tmp_path / "employee_base.parquet"))
    prior = spark.createDataFrame([("emp-2", Decimal(5), False, False, "e", noon), ("emp-3", Decimal(6), False, False, "e", noon)], "employee_id string, salary decimal(12,2), is_new boolean, is_deleted boolean, editor string, updated_at timestamp")
    prior.withColumns({c: t for c, t in nothing.items() if c != "hire_date"} | {"hire_date": F.lit(None).cast("date")}).write.parquet(str(tmp_path / "employee_write.parquet"))

    out, tracker = str(tmp_path / "rounds"), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("rounds", "rounds")
    edits, outcomes, days = plans.apply_rounds(spark, str(tmp_path), out)
    assert len(tracker.getJobIdsForGroup("rounds")) < len(days) == 40
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    def table(df):
        return {r["employee_id"]: (r["salary"], r["is_deleted"]) for r in df.collect()}

    for n in (1, 20, 38):
        assert table(plans.edits_after_round(spark, out, days[n - 1])) == {"emp-1": (n, False), "emp-2": (5, False), "emp-3": (6, False)}
    assert table(plans.edits_after_round(spark, out, days[38])) == {"emp-1": (38, True), "emp-2": (5, False), "emp-3": (6, False)}
    assert table(edits) == {"emp-1": (38, True), "emp-2": (None, False), "emp-3": (6, False)}
    assert {r["seq"]: r["outcome"] for r in outcomes.where("seq > 38").collect()} == {50: "ok", 45: "not_found", 51: "ok", 52: "invalid"}


def test_edit_batch_is_all_or_nothing(spark, sf001, tmp_path):
    import datetime as dt

    from palimpsest.plans import links

    utc = dt.timezone.utc
    day = (dt.datetime(2026, 2, 10, tzinfo=utc), dt.datetime(2026, 2, 11, tzinfo=utc))
    row = links.apply_edit_batch(spark, sf001, *day, out=str(tmp_path / "day")).first()
    assert row["actions"] > 0 and row["failed"] > 0 and not row["accepted"]
    assert links.committed_batch(spark, str(tmp_path / "day")) is None
    empty = links.apply_edit_batch(
        spark, sf001, dt.datetime(2030, 1, 1, tzinfo=utc), dt.datetime(2030, 1, 2, tzinfo=utc), out=str(tmp_path / "empty")
    ).first()
    assert (empty["accepted"], empty["actions"], empty["failed"]) == (True, 0, 0)
    assert links.committed_batch(spark, str(tmp_path / "empty")) is not None
