"""Link actions on generated logs over a few pairs equal the one-at-a-time model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from palimpsest.operators import links as lk
from tests import link_model

LOG = "seq bigint, ts timestamp, arrived_at timestamp, editor string, op string, employee_id string, project_id string, role string, start_date string, property string"
BASE = "employee_id string, project_id string, role string, start_date date, _etl_run_id string, _etl_ts timestamp"
EDITS = "employee_id string, project_id string, role string, start_date date, is_new boolean, is_deleted boolean, editor string, updated_at timestamp"
T0 = dt.datetime(2026, 2, 1)
COLS = ["employee_id", "project_id", "role", "start_date", "is_new", "is_deleted", "editor", "updated_at"]

# Made-up pairs: e1/e2 are visible employees, e9 is not; p1/p2 exist, p9 does not.
action = st.fixed_dictionaries(
    {
        "op": st.sampled_from(["create", "create", "delete", "edit", "revert", "relink"]),
        "employee_id": st.sampled_from(["e1", "e2", "e9"]),
        "project_id": st.sampled_from(["p1", "p2", "p9", None]),
        "role": st.sampled_from([None, "Lead", "  dev ", ""]),
        "start_date": st.sampled_from([None, "2026-01-05", "2026-13-01"]),
        "property": st.sampled_from([None, "role", "start_date", "status"]),
    }
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(acts=st.lists(action, min_size=1, max_size=14))
def test_link_actions_equal_model(spark, acts):
    base = spark.createDataFrame([("e1", "p1", "dev", None, "r1", T0)], BASE)
    prior_rows = [("e2", "p1", "ops", None, False, True, "x@example.test", T0)]
    prior = spark.createDataFrame(prior_rows, EDITS)
    emps = spark.createDataFrame([("e1",), ("e2",)], "employee_id string")
    projects = spark.createDataFrame([("p1",), ("p2",)], "project_id string")
    rows = [{"seq": i, "ts": T0 + dt.timedelta(minutes=i), "arrived_at": T0, "editor": f"u{i}@example.test", **a} for i, a in enumerate(acts, 1)]
    order = ["seq", "ts", "arrived_at", "editor", "op", "employee_id", "project_id", "role", "start_date", "property"]
    log = spark.createDataFrame([tuple(r[c] for c in order) for r in rows], LOG)
    want_edits, want_out = link_model.apply(rows, {("e1", "p1")}, {(r[0], r[1]): dict(zip(COLS, r)) for r in prior_rows}, {"e1", "e2"}, {"p1", "p2"})
    res = lk.apply_link_actions(log, base, prior, emps, projects)
    assert {r["seq"]: r["outcome"] for r in res.outcomes.collect()} == want_out
    got = {(r["employee_id"], r["project_id"]): tuple(r[c] for c in COLS) for r in res.edits.collect()}
    assert got == {k: tuple(v[c] for c in COLS) for k, v in want_edits.items()}
