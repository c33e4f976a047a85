"""Property tests on generated action logs over a small key space."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from palimpsest.operators import actions as act
from palimpsest.operators import edits as ed
from palimpsest.operators import reconcile as rc
from palimpsest.plans import views
from palimpsest.spec import EMPLOYEE
from tests import model

LOG = "seq bigint, ts timestamp, editor string, op string, employee_id string, first_name string, department string, hire_date string, salary string, status string, department_id string, property string"
BASE = "employee_id string, first_name string, department string, department_id string, hire_date date, salary decimal(12,2), status string, _etl_run_id string, _etl_ts timestamp"
LIVE = "employee_id string, first_name string, department string, department_id string, hire_date date, salary decimal(12,2), status string, is_new boolean, is_deleted boolean, editor string, updated_at timestamp"
T0 = dt.datetime(2026, 2, 1)
COLS = EMPLOYEE.live_schema().fieldNames()

# Made-up keys and payloads: two source keys, one prior edit row, two created keys and one unknown key.
keys = st.sampled_from(["s1", "s2", "w1", "app-1", "app-7", "zz", None])
action = st.fixed_dictionaries(
    {
        "op": st.sampled_from(["create", "edit", "revert", "delete", "Edit"]),
        "employee_id": keys,
        "first_name": st.sampled_from([None, "Ann", "  Bo\t", ""]),
        "department": st.sampled_from([None, "Ops", " "]),
        "hire_date": st.sampled_from([None, "2026-01-05", "2026-2-5", "2026-02-30"]),
        "salary": st.sampled_from([None, "0", "12.345", "-1", "1e3", "abc", "", "9999999999.99", "10000000000"]),
        "status": st.sampled_from([None, "active", "on_leave", "Active", ""]),
        "department_id": st.sampled_from([None, "dep-001", "  "]),
        "property": st.sampled_from([None, "salary", "status", "department_id", "name"]),
    }
)


def build(spark, acts, replay):
    rows = []
    for i, a in enumerate(acts, start=1):
        rows.append({"seq": i, "ts": T0 + dt.timedelta(minutes=i), "editor": f"u{i % 3}@example.test", **a})
    if replay and rows:
        rows.append(dict(rows[0]))
    order = ["seq", "ts", "editor", "op", "employee_id", "first_name", "department", "hire_date", "salary", "status", "department_id", "property"]
    return rows, spark.createDataFrame([tuple(r[c] for c in order) for r in rows], LOG)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(acts=st.lists(action, min_size=1, max_size=14), replay=st.booleans(), cut=st.integers(0, 14))
def test_apply_equals_model_and_any_split(spark, acts, replay, cut):
    base = spark.createDataFrame(
        [("s1", "Ann", "Net", None, None, Decimal("10.00"), "active", "r1", T0), ("s2", "Bo", "Sec", None, None, None, "active", "r1", T0)], BASE
    )
    prior_rows = [("w1", None, None, None, None, Decimal("5.00"), None, False, True, "x@example.test", T0)]
    prior = spark.createDataFrame(prior_rows, LIVE)
    rows, log = build(spark, acts, replay)
    want_edits, want_out = model.apply(rows, {"s1", "s2"}, {r[0]: dict(zip(COLS, r)) for r in prior_rows})
    res = act.apply_actions(log, base, prior, materialize=False)
    assert {r["seq"]: r["outcome"] for r in res.outcomes.collect()} == want_out
    got = {r["employee_id"]: tuple(r[c] for c in COLS) for r in res.edits.collect()}
    assert got == {k: tuple(v[c] for c in COLS) for k, v in want_edits.items()}
    first = act.apply_actions(log.where(f"seq <= {cut}"), base, prior, materialize=False).edits
    second = act.apply_actions(log.where(f"seq > {cut}"), base, first, materialize=False).edits
    assert sorted(map(tuple, second.select(*COLS).collect())) == sorted(got.values())


def test_purge_changes_no_view(spark, sf01):
    base, live, durable = views.base(spark, sf01), views.live_edits(spark, sf01), views.durable_edits(spark, sf01)
    mirror = rc.mirror(base, EMPLOYEE)
    kept = ed.purge_edits(live, durable)
    assert kept.count() < live.count()
    for view in (lambda e: rc.overlay(mirror, e, EMPLOYEE), lambda e: rc.reconcile(base, e, EMPLOYEE)):
        assert sorted(map(tuple, view(live).collect()), key=str) == sorted(map(tuple, view(kept).collect()), key=str)
