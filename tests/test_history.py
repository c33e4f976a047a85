"""Order-dependent operators against one-row-at-a-time versions; all rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from palimpsest.operators import actions as act
from palimpsest.operators import links as lk
from palimpsest.operators import ordered, skew
from palimpsest.operators import source as src
from palimpsest.plans import actions as plans
from palimpsest.spec import EMPLOYEE
from tests import link_model, model

T0 = dt.datetime(2026, 2, 1)
FEED = (
    "employee_id string, first_name string, department string, department_id string, hire_date date, salary decimal(12,2), "
    "status string, change_type string, change_seq long, changed_at timestamp"
)


@pytest.fixture(params=[False, True], ids=["ordinary", "hot"])
def hot(request, monkeypatch):
    """Whether keys with ten rows already count as hot."""
    if request.param:
        monkeypatch.setattr(skew, "LEAST_ROWS", 10)
    return request.param


def changes(n=900):
    rng = random.Random(2)
    for seq in range(1, n + 1):
        key = rng.choice(["busy", "busy", "busy", "e1", "e2", f"e{seq}"])
        kind = rng.choice(["insert", "update", "update", "update", "delete"])
        row = (None,) * 6 if kind == "delete" else (rng.choice(["Ann", None]), None, None, None, Decimal(rng.choice(["1.00", "2.00"])), None)
        yield (key, *row, kind, seq, T0 + dt.timedelta(minutes=seq))


def versions(rows):
    """Apply changes one at a time in their order."""
    out, current = [], {}
    for key, *row, kind, seq, at in sorted(set(rows), key=lambda r: r[-2]):
        old = current.get(key)
        if kind != "delete" and old and old[1:7] == row:
            continue
        if old:
            old[9] = at
            del current[key]
        if kind != "delete":
            current[key] = [key, *row, seq, at, None]
            out.append(current[key])
    return sorted((tuple(r) for r in out), key=str)


def test_version_history(spark, hot):
    rows = list(changes())
    late = rows + rows[::7]
    random.Random(4).shuffle(late)
    got = src.version_history(spark.createDataFrame(late, FEED), EMPLOYEE)
    assert sorted((tuple(r) for r in got.collect()), key=str) == versions(rows)


def test_rows_of_a_hot_key_are_cut_into_ranges(spark, hot):
    rows = spark.createDataFrame([(None if i % 3 else "a", i) for i in range(1200)], "k string, seq long")
    near = ordered.with_neighbour(ordered.with_ranges(rows, ["k"], "seq"), ["k"], "seq", ["seq"], "next", after=True)
    near = ordered.with_neighbour(near, ["k"], "seq", ["seq"], "before").cache()
    by_key = defaultdict(list)
    for r in sorted(near.collect(), key=lambda r: r.seq):
        by_key[r.k].append(r)
    for own in by_key.values():
        assert [r.next.seq if r.next else None for r in own] == [r.seq for r in own[1:]] + [None]
        assert [r.before.seq if r.before else None for r in own] == [None] + [r.seq for r in own[:-1]]
    largest = near.groupBy("k", ordered.RANGE).count().agg(F.max("count")).first()[0]
    assert largest < 30 if hot else largest == 800


def tables(spark, root):
    """The tables of a folder as dictionaries."""
    def read(name):
        return [r.asDict() for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]

    source = {r["employee_id"] for r in read("employee_base")}
    return read("employee_actions"), source, {r["employee_id"]: r for r in read("employee_write")}, read("employee_app_changes")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restored_edits_equal_the_model(spark, data_root, folder, tmp_path):
    log, source, _, durable = tables(spark, f"{data_root}/{folder}")
    prior = {}
    for r in durable:
        r["updated_at"] = r.pop("src_updated_at") or r["synced_at"]
        del r["synced_at"]
        prior[r["employee_id"]] = r

    def held(a):
        key = a["employee_id"] if a["employee_id"] is not None or a["op"] != "create" else f"app-{a['seq']}"
        return key in prior and prior[key]["updated_at"] >= a["ts"]

    want, _ = model.apply([a for a in log if not held(a)], source, prior)
    for _ in range(2):  # a second run changes nothing
        got = plans.restore_live_edits(spark, f"{data_root}/{folder}", str(tmp_path))
        assert got.columns == [f.name for f in EMPLOYEE.live_schema()]
        assert {r["employee_id"]: r.asDict() for r in got.collect()} == want
        assert got.count() == len(want)


def overwritten(log, source, prior, within=dt.timedelta(days=1)):
    """Walk the accepted touches of each employee and property in order."""
    _, outcomes = model.apply(log, source, prior)
    touches = defaultdict(list)
    for seq, a in sorted({a["seq"]: a for a in log}.items()):
        if outcomes[seq] == "ok" and a["op"] in ("edit", "revert"):
            given = model.validate(a)[1]
            for p in ("salary", "status"):
                if p in given or (a["op"] == "revert" and a["property"] == p):
                    value = str(given[p]) if p in given else None
                    touches[a["employee_id"], p].append((seq, a["editor"], value, a["ts"]))
    for key, own in touches.items():
        for x, y in zip(own, own[1:]):
            if x[1] != y[1] and x[2] != y[2] and abs(y[3] - x[3]) <= within:
                yield (*key, *x[:3], *y[:3])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overwritten_edits_equal_a_walk_over_all(spark, data_root, folder, hot):
    log, source, prior, _ = tables(spark, f"{data_root}/{folder}")
    got = sorted(map(tuple, plans.overwritten_edits(spark, f"{data_root}/{folder}").collect()), key=str)
    want = sorted(overwritten(log, source, prior), key=str)
    assert got == want
    assert want


def test_ends_of_the_time_limit(spark):
    """An edit exactly a day later counts, one a microsecond later does not."""
    day = dt.timedelta(days=1)
    rows = [("e1", T0), ("e1", T0 + day), ("e1", T0 + 2 * day + dt.timedelta(microseconds=1))]
    decided = [(k, i, ts, f"u{i}", "edit", "ok", None, Decimal(i), None) for i, (k, ts) in enumerate(rows)]
    schema = "employee_id string, seq long, ts timestamp, editor string, op string, outcome string, property string, n_salary decimal(12,2), n_status string"
    got = act.overwritten_edits(spark.createDataFrame(decided, schema)).collect()
    assert [tuple(r) for r in got] == [("e1", "salary", 0, "u0", "0.00", 1, "u1", "1.00")]


def test_actions_of_one_dominant_pair_equal_the_model(spark, hot):
    rng = random.Random(8)
    rows = []
    for seq in range(1, 1501):
        pair = ("e1", "p1") if seq % 5 else (rng.choice(["e1", "e2", "e9"]), rng.choice(["p1", "p2", "p9"]))
        op = rng.choice(["create", "delete", "edit", "revert"]) if seq % 90 < 30 else "edit"
        rows.append((seq, T0 + dt.timedelta(minutes=seq), f"u{seq}", op, *pair, rng.choice([None, "dev", "ops"]), None, rng.choice(["role", "start_date"])))
    columns = ["seq", "ts", "editor", "op", "employee_id", "project_id", "role", "start_date", "property"]
    log = spark.createDataFrame(rows, "seq long, ts timestamp, editor string, op string, employee_id string, project_id string, role string, start_date string, property string")
    base = spark.createDataFrame([("e2", "p2", "dev", None, "r1", T0)], "employee_id string, project_id string, role string, start_date date, _etl_run_id string, _etl_ts timestamp")
    prior = spark.createDataFrame([], "employee_id string, project_id string, role string, start_date date, is_new boolean, is_deleted boolean, editor string, updated_at timestamp")
    employees, projects = spark.createDataFrame([("e1",), ("e2",)], "employee_id string"), spark.createDataFrame([("p1",), ("p2",)], "project_id string")
    got = lk.apply_link_actions(log, base, prior, employees, projects)
    edits, outcomes = link_model.apply([dict(zip(columns, r)) for r in rows], {("e2", "p2")}, {}, {"e1", "e2"}, {"p1", "p2"})
    assert {r.seq: r.outcome for r in got.outcomes.collect()} == outcomes
    assert {(r.employee_id, r.project_id): r.asDict() for r in got.edits.collect()} == edits


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_undone_edits_equal_the_model(spark, data_root, folder):
    log, source, prior, _ = tables(spark, f"{data_root}/{folder}")
    # The editor with the most actions in the period.
    start, end = (t.replace(tzinfo=None) for t in plans.UNDO_SPAN)
    busy = Counter(a["editor"] for a in log if a["editor"] and start <= a["ts"] < end).most_common(1)[0][0]
    actual, _ = model.apply(log, source, prior)
    wanted, _ = model.apply([a for a in log if not (a["editor"] == busy and start <= a["ts"] < end)], source, prior)
    want = {}
    for key, row in actual.items():
        right = {c: v for c, v in row.items() if c not in ("editor", "updated_at")}
        if key in wanted:
            right |= {c: wanted[key][c] for c in right}
        elif row["is_new"]:
            right["is_deleted"] = True
        else:
            right |= dict.fromkeys(model.STORED) | {"is_deleted": False}
        same = all(row[c] == v for c, v in right.items())
        want[key] = right | ({"editor": row["editor"], "updated_at": row["updated_at"]} if same else {"editor": "undo", "updated_at": plans.UNDO_TIME.replace(tzinfo=None)})
    got = {r["employee_id"]: r.asDict() for r in plans.undo_editor(spark, f"{data_root}/{folder}", busy).collect()}
    assert got == want
    assert any(r["editor"] == "undo" for r in got.values())
