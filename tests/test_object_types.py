"""The action engine on other object types than employees; all names and values are made up."""

import datetime as dt
import random

import pytest

from palimpsest.operators import actions as act
from palimpsest.operators.reconcile import reconcile
from palimpsest.plans.actions import apply_object_log
from palimpsest.spec import DEPARTMENT, PROJECT, ObjectType, Property
from tests import model

T0 = dt.datetime(2026, 2, 1)


def payload(a, spec):
    """(valid, payload) of an action on a type of texts and dates, whose first property a create must give."""
    op, key = a["op"], a[spec.keys[0]]
    if op not in act.OPS or (op != "create" and key is None) or (op == "create" and key is not None and not key.startswith("app-")):
        return False, {}
    if op == "revert":
        return a["property"] in spec.stored, {}
    out = {}
    if op in ("create", "edit"):
        for p in spec.properties:
            raw = a[p.name]
            if raw is not None:
                value = model.iso_date(raw) if p.dtype == "date" else model.strip(raw)
                if not value or (p.dtype == "string" and len(value) > 120):
                    return False, {}
                out[p.name] = value
        if not out or (op == "create" and spec.stored[0] not in out):
            return False, {}
    return True, out


def log(spec, n=400, seed=11):
    rng = random.Random(seed)
    texts = [None, None, "North", " South\t", "", "x" * 121, "é" * 120]
    dates = [None, None, "2026-02-03", "2026-2-3", "2026-02-30"]
    for seq in range(1, n + 1):
        op = rng.choice(["create", "edit", "edit", "revert", "delete", "relink", None])
        key = rng.choice([None, "app-7", "app-9"]) if op == "create" else rng.choice([None, "a", "b", "c", "gone", "app-7", f"app-{seq - 5}"])
        row = {"seq": seq, "ts": T0 + dt.timedelta(minutes=seq), "editor": rng.choice(["u1", None]), "op": op, spec.keys[0]: key}
        row |= {p.name: rng.choice(dates if p.dtype == "date" else texts) for p in spec.properties}
        yield row | {"property": rng.choice([*spec.stored, "other", None])}


@pytest.mark.parametrize("spec", [PROJECT, DEPARTMENT], ids=lambda s: s.name)
def test_engine_equals_one_action_at_a_time(spark, spec):
    (key,) = spec.keys
    rows = list(log(spec))
    schema = f"seq long, ts timestamp, editor string, op string, {key} string, " + ", ".join(f"{p} string" for p in spec.stored) + ", property string"
    actions = spark.createDataFrame([tuple(r.values()) for r in rows + rows[::9]], schema)
    source = spark.createDataFrame([("a",), ("b",), ("c",)], f"{key} string")
    result = apply_object_log(actions, source, spec)
    edits, outcomes = model.apply(rows, {"a", "b", "c"}, {}, lambda a: payload(a, spec), key, spec.stored, spec.stored)
    assert {r.seq: r.outcome for r in result.outcomes.collect()} == outcomes
    assert {r[key]: r.asDict() for r in result.edits.collect()} == edits
    assert set(outcomes.values()) == set(act.OUTCOMES)


def test_rules_follow_the_declared_types(spark):
    """A type with every kind of property, declared here alone."""
    spec = ObjectType(
        name="machine",
        keys=("machine_id",),
        properties=(
            Property("size", "int", "editable"),
            Property("ratio", "double", "editable"),
            Property("active", "boolean", "editable", default="true"),
            Property("grade", "string", "editable", choices=("low", "high")),
            Property("maker", "string", required=True, max_length=5),
        ),
        computed=(("is_large", "size > 10"),),
    )
    rows = [
        (1, "create", None, "12", "1.5", None, "high", "Acme", None),
        (2, "create", None, "12", None, None, "medium", "Acme", "grade must be low or high"),
        (3, "create", None, "twelve", None, None, None, "Acme", "size must be a value of type int"),
        (4, "create", None, None, None, None, None, "Acme Ltd", "maker must be 1-5 characters"),
        (5, "create", None, None, None, None, None, None, "maker must be 1-5 characters"),
        (6, "edit", "m1", None, None, "no", None, None, None),
        (7, "edit", "m1", None, None, "perhaps", None, None, "active must be a value of type boolean"),
        (8, "edit", "m1", None, None, None, None, "Other", "edit gives no editable property"),
    ]
    schema = "seq long, op string, machine_id string, size string, ratio string, active string, grade string, maker string, want string"
    actions = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp'2026-02-01' AS ts", "'u1' AS editor", "cast(null AS string) AS property")
    assert {r.seq: r.error for r in act.validate(actions.drop("want"), spec).collect()} == {r[0]: r[-1] for r in rows}
    source = spark.createDataFrame([("m1", 3, 0.5, True, "low", "Older")], "machine_id string, size int, ratio double, active boolean, grade string, maker string")
    objects = reconcile(source, apply_object_log(actions.drop("want"), source, spec).edits, spec)
    assert {tuple(r) for r in objects.collect()} == {("m1", 3, 0.5, False, "low", "Older", False), ("app-1", 12, 1.5, True, "high", "Acme", True)}


def test_declarations_that_cannot_hold():
    with pytest.raises(ValueError):
        Property("size", "int", choices=("1",))
    with pytest.raises(ValueError):
        Property("grade", "string", choices=("low",), default="high")
