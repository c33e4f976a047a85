import pytest

from palimpsest.plans import links
from tests import link_model

LINK_COLS = ["employee_id", "project_id", "role", "start_date", "is_new", "is_deleted", "editor", "updated_at"]


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_link_actions_match_one_at_a_time_model(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actions = rows(links.scan(spark, root, "assignment_actions"))
    base_pairs = {(r["employee_id"], r["project_id"]) for r in rows(links.link_base(spark, root))}
    prior = {(r["employee_id"], r["project_id"]): r for r in rows(links.link_edits(spark, root))}
    emps = {r["employee_id"] for r in rows(links.visible_employees(spark, root))}
    projects = {r["project_id"] for r in rows(links.projects(spark, root))}
    want_edits, want_out = link_model.apply(actions, base_pairs, prior, emps, projects)
    res = links.link_actions(spark, root)
    assert {r["seq"]: r["outcome"] for r in rows(res.outcomes)} == want_out
    got = {(r["employee_id"], r["project_id"]): {c: r[c] for c in LINK_COLS} for r in rows(res.edits)}
    assert got == {k: {c: v[c] for c in LINK_COLS} for k, v in want_edits.items()}
