"""Search, listing, key lookup and counters over visible objects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.text import like_pattern, strip_term
from palimpsest.operators.reconcile import provenance
from palimpsest.operators.skew import hot_keys, salted_join
from palimpsest.spec import EMPLOYEE, ObjectType

SEARCH_COLUMNS = ("employee_id", "first_name", "department")


def search(objects: DataFrame, term: str, columns=SEARCH_COLUMNS) -> DataFrame:
    """Rows where the trimmed term occurs in any of ``columns``, ignoring case.

    An empty term matches all rows. ``%`` and ``_`` act as wildcards; every
    other character, backslash included, is literal.
    """
    pattern = like_pattern(term)
    if pattern == "%%":
        return objects
    hit = reduce(lambda a, b: a | b, [F.coalesce(F.col(c).ilike(pattern), F.lit(False)) for c in columns])
    return objects.where(hit)


def match_terms(objects: DataFrame, terms, columns) -> DataFrame:
    """``objects`` once for each term that any of ``columns`` contains, with that ``term``.

    Terms are trimmed and stand for themselves: ``%``, ``_`` and backslash
    are ordinary characters. Case is ignored, accents are not. Equal terms
    count once, and an empty one matches every object. Each row is read
    once and tested against all terms, so any number of them costs one pass
    and no join.
    """
    given = dict.fromkeys(map(strip_term, terms))
    if not given:
        return objects.withColumn("term", F.lit("")).limit(0)
    needles = F.array(*[F.struct(F.lit(t).alias("term"), F.lower(F.lit(t)).alias("lower")) for t in given])

    def found(values):
        return F.filter(needles, lambda t: (t["lower"] == "") | F.exists(values, lambda v: F.contains(v, t["lower"])))

    # The one-element transform holds the lower-cased values while all terms are tested.
    lowered = F.array(F.array(*[F.lower(F.col(c)) for c in columns]))
    hits = objects.withColumn("__hit", F.explode(F.transform(lowered, found)[0]))
    return hits.withColumn("term", F.col("__hit.term")).drop("__hit")


def list_objects(prov: DataFrame, term: str = "", limit: int = 200, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """A page of provenance rows: searched, ordered by key in byte order, first ``limit``."""
    return search(prov, term).orderBy(*spec.keys).limit(limit)


def get_objects(mirror_rows: DataFrame, live: DataFrame, keys, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Provenance rows for the given keys; unknown and deleted keys give none.

    ``keys`` is a list of values or a one-column DataFrame. Both inputs are
    narrowed by key before the join, so a list reaches the Parquet scans as
    a pushed ``In`` filter.
    """
    (key,) = spec.keys
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
        m = mirror_rows.join(wanted, key, "left_semi")
        e = live.join(wanted, key, "left_semi")
    else:
        values = sorted(set(keys))
        m = mirror_rows.where(F.col(key).isin(*values))
        e = live.where(F.col(key).isin(*values))
    return provenance(m, e, spec)


def object_metrics(prov: DataFrame, high_risk: str = "salary > 200000.00") -> DataFrame:
    """Visible, edited, created, synced and high-risk counts over all rows given."""
    agg = prov.agg(
        F.count(F.lit(1)).alias("visible"),
        F.count_if(F.col("object_origin") == "app-edited").alias("edited"),
        F.count_if(F.col("object_origin") == "app-created").alias("created"),
        F.count_if(F.coalesce(F.expr(high_risk), F.lit(False))).alias("high_risk"),
    )
    return agg.select(
        F.col("visible").cast("bigint"),
        F.col("edited").cast("bigint"),
        F.col("created").cast("bigint"),
        (F.col("visible") - F.col("created")).cast("bigint").alias("synced"),
        F.col("high_risk").cast("bigint"),
    )


def group_summary(members: DataFrame, groups: DataFrame, edges: DataFrame, group: str, key: str, partner: str, amount: str, high: str) -> DataFrame:
    """Members, amounts and edges of each group of ``groups``, and of the members without one.

    ``members`` has one row per ``key``, ``edges`` one per ``key`` and
    ``partner``. Distinct counts take two grouping steps, which combine
    before each shuffle, so a group with most of the members stays cheap.
    The rows of hot keys are spread where edges meet their members.
    Members whose ``group`` is null or not in ``groups`` are summed under null.
    """
    known = groups.select(group, F.lit(True).alias("__known"))
    own = members.select(key, group, amount).join(known, group, "left")
    own = own.select(key, F.when(F.col("__known"), F.col(group)).alias(group), amount)
    pairs = edges.select(key, partner)
    pairs = salted_join(pairs, own.select(key, group), [key], hot_keys(pairs, [key]), partner, "inner")
    out = own.groupBy(group).agg(F.count("*").alias("members"), F.sum(amount).alias("total"), F.count_if(F.expr(high)).alias("high"))
    for name, column in (("linked", key), ("partners", partner)):
        counted = pairs.select(group, column).distinct().groupBy(F.col(group).alias("__group")).agg(F.count("*").alias(name))
        out = out.join(counted, F.col(group).eqNullSafe(F.col("__group")), "left").drop("__group")
    return groups.join(out, group, "full_outer").fillna(0, ["members", "total", "high", "linked", "partners"])
