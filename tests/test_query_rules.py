"""Term search and group figures with rows worked out by hand; all names are made up."""

from decimal import Decimal

from palimpsest.operators import query as q
from palimpsest.plans import query


def test_terms_are_literal_and_each_object_comes_once_for_each(spark):
    rows = [("k1", "100% Wool", "a\\b"), ("k2", "snake_case", "Émile"), ("k3", None, None), ("k_4", "plain", "k_4")]
    objects = spark.createDataFrame(rows, "id string, name string, note string")

    def hits(*terms):
        return sorted(tuple(r) for r in q.match_terms(objects, terms, ["id", "name", "note"]).select("term", "id").collect())

    assert hits("%") == [("%", "k1")]
    assert hits("_", "\\") == [("\\", "k1"), ("_", "k2"), ("_", "k_4")]
    assert hits("ÉMILE", "emile") == [("ÉMILE", "k2")]
    assert hits(" K1\t", "K1", "k1") == [("K1", "k1"), ("k1", "k1")]
    assert hits("  ") == [("", k) for k in ("k1", "k2", "k3", "k_4")]
    assert hits() == []
    nameless = q.match_terms(objects, ["", "x"], ["name", "note"]).where("id = 'k3'")
    assert [r.term for r in nameless.collect()] == [""]


def test_group_figures(spark):
    members = spark.createDataFrame(
        [("e1", "d1", Decimal(10)), ("e2", "d1", None), ("e3", "gone", Decimal(3)), ("e4", None, Decimal(30))], "e string, d string, pay decimal(12,2)"
    )
    groups = spark.createDataFrame([("d1", "Net"), ("d2", "Sec")], "d string, name string")
    edges = spark.createDataFrame([("e1", "p1"), ("e1", "p2"), ("e2", "p1"), ("e4", "p1"), ("nobody", "p9")], "e string, p string")
    out = q.group_summary(members, groups, edges, "d", "e", "p", "pay", "pay >= 10")
    assert sorted((tuple(r) for r in out.collect()), key=str) == [
        ("d1", "Net", 2, Decimal(10), 1, 2, 2),
        ("d2", "Sec", 0, Decimal(0), 0, 0, 0),
        (None, None, 2, Decimal(33), 1, 1, 1),
    ]


def test_summary_adds_up_to_the_metrics(spark, sf001):
    rows = query.department_summary(spark, sf001).collect()
    assert sum(r.employees for r in rows) == query.object_metrics(spark, sf001).first().visible
    assert any(r.department_id is None for r in rows)
