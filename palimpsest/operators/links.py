"""Links between object types.

A foreign-key link is an editable property (``department_id``) whose
target is another reconciled object type. A many-to-many link is an object
type keyed by the pair of foreign keys, with edge properties; it is
reconciled under the same rules, and an edge whose end is deleted or
missing is hidden on read without any change to the link edits.

Link actions differ from object actions in one way: a tombstoned pair can
be created again, so visibility is not one-way. The pair's state before an
action is fixed by the latest earlier *event*, a valid create whose ends
are visible (visible afterwards) or a valid delete (hidden afterwards):
in the visible state a create is a no-op, in the hidden state a delete is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.parse import iso_date_ok, parse_iso_date
from palimpsest.functions.text import strip_ws
from palimpsest.operators import ordered
from palimpsest.operators.actions import OPS, ActionResult, distinct_actions
from palimpsest.operators.reconcile import join_pairs, latest_rows, not_tombstoned, resolved
from palimpsest.session import checkpoint_root
from palimpsest.spec import ASSIGNMENT, LinkType


def link_source(base: DataFrame, link: LinkType = ASSIGNMENT) -> DataFrame:
    """One source row per pair: the latest run stamp wins."""
    return latest_rows(base, link.keys, ["_etl_ts", "_etl_run_id"])


def reconcile_links(base: DataFrame, edits: DataFrame, link: LinkType = ASSIGNMENT) -> DataFrame:
    """Links keyed by the pair: one source row per pair FULL OUTER link edits, tombstones hidden."""
    j = join_pairs(link_source(base, link), edits, link.keys, link.stored, link.stored + ["is_deleted"])
    return j.where(not_tombstoned()).select(*link.keys, *[resolved(p) for p in link.stored])


def live_links(links: DataFrame, left_keys: DataFrame, right_keys: DataFrame, link: LinkType = ASSIGNMENT) -> DataFrame:
    """Edges whose both ends are visible; the two probes are semi joins."""
    kept = links.join(left_keys.select(link.left_key), link.left_key, "left_semi")
    return kept.join(right_keys.select(link.right_key), link.right_key, "left_semi").select(*links.columns)


def traverse_links(links: DataFrame, left: DataFrame, right: DataFrame, left_cols, right_cols, link: LinkType = ASSIGNMENT) -> DataFrame:
    """Edges with columns of both ends; works the same from either side."""
    lft = left.select(link.left_key, *left_cols)
    rgt = right.select(link.right_key, *right_cols)
    return links.join(lft, link.left_key).join(rgt, link.right_key)


def traverse_fk(objects: DataFrame, targets: DataFrame, fk: str, target_cols) -> DataFrame:
    """Each object with its foreign-key target's columns; null when the target is missing or hidden.

    ``targets`` are the reconciled (tombstone-free) target objects keyed by
    ``fk``. Targets are a dimension: adaptive execution broadcasts them when
    their measured size is small, and falls back to a shuffle join otherwise.
    """
    return objects.join(targets.select(fk, *target_cols), fk, "left")


def check_cardinality(links: DataFrame, link: LinkType = ASSIGNMENT) -> DataFrame:
    """Left ends linked to two or more distinct right ends (one-to-one violations)."""
    agg = links.groupBy(link.left_key).agg(F.count_distinct(link.right_key).alias("links"))
    return agg.where(F.col("links") > 1).select(link.left_key, F.col("links").cast("bigint"))


def check_endpoints(actions: DataFrame, left_keys: DataFrame, right_keys: DataFrame, link: LinkType = ASSIGNMENT) -> DataFrame:
    """Link creations with the first missing end, judged on the given tables."""
    a = distinct_actions(actions.where(F.col("op") == "create")).select("seq", *link.keys)
    lk = left_keys.select(link.left_key, F.lit(True).alias("l__ok"))
    rk = right_keys.select(link.right_key, F.lit(True).alias("r__ok"))
    j = a.join(lk, link.left_key, "left").join(rk, link.right_key, "left")
    error = (
        F.when(F.col("l__ok").isNull(), F.lit("missing_" + link.left_key.removesuffix("_id")))
        .when(F.col("r__ok").isNull(), F.lit("missing_" + link.right_key.removesuffix("_id")))
    )
    return j.select("seq", *link.keys, error.alias("error"))


def cascade_delete(deleted_left: DataFrame, links: DataFrame, edits: DataFrame, editor: str, at, link: LinkType = ASSIGNMENT) -> DataFrame:
    """Tombstone every live edge whose left end is deleted, keeping overrides."""
    doomed = links.join(deleted_left.select(link.left_key), link.left_key, "left_semi").select(*link.keys)
    doomed = doomed.withColumn("__hit", F.lit(True))
    j = edits.join(doomed, link.keys, "full_outer")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    return j.select(
        *link.keys,
        *link.stored,
        F.coalesce(F.col("is_new"), F.lit(False)).alias("is_new"),
        (hit | F.coalesce(F.col("is_deleted"), F.lit(False))).alias("is_deleted"),
        F.when(hit, F.lit(editor)).otherwise(F.col("editor")).alias("editor"),
        F.when(hit, F.lit(at).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def validate_link_actions(actions: DataFrame, link: LinkType = ASSIGNMENT) -> DataFrame:
    """Distinct link actions with ``valid`` and normalised ``n_role``/``n_start_date``."""
    op = F.col("op")
    role_ok = F.col("role").isNull() | F.coalesce((F.length(strip_ws(F.col("role"))) >= 1) & (F.length(strip_ws(F.col("role"))) <= 120), F.lit(False))
    date_ok = F.col("start_date").isNull() | F.coalesce(iso_date_ok(F.col("start_date")), F.lit(False))
    keys_ok = F.col(link.left_key).isNotNull() & F.col(link.right_key).isNotNull()
    any_edit = F.col("role").isNotNull() | F.col("start_date").isNotNull()
    error = (
        F.when(~F.coalesce(op.isin(*OPS), F.lit(False)), F.lit("unknown op"))
        .when(~keys_ok, F.lit("both ends are needed"))
        .when(op.isin("create", "edit") & ~date_ok, F.lit("start_date must be a YYYY-MM-DD date"))
        .when(op.isin("create", "edit") & ~role_ok, F.lit("role must be 1-120 characters"))
        .when((op == "edit") & ~any_edit, F.lit("edit gives no property"))
        .when((op == "revert") & ~F.coalesce(F.col("property").isin(*link.stored), F.lit(False)), F.lit("revert names no property"))
    )
    valid = error.isNull()
    ce = valid & op.isin("create", "edit")
    return distinct_actions(actions).select(
        "seq",
        "ts",
        "editor",
        "op",
        *link.keys,
        F.when(valid, F.col("property")).alias("property"),
        valid.alias("valid"),
        error.alias("error"),
        F.when(ce, strip_ws(F.col("role"))).alias("n_role"),
        F.when(ce, parse_iso_date(F.col("start_date"))).alias("n_start_date"),
    )


def apply_link_actions(
    actions: DataFrame,
    base: DataFrame,
    edits: DataFrame,
    left_keys: DataFrame,
    right_keys: DataFrame,
    link: LinkType = ASSIGNMENT,
) -> ActionResult:
    """Apply link create, edit, revert and delete actions in seq order per pair.

    A link can be made again after it was removed, so what an action finds
    is set by the last create or delete before it. The actions of a pair
    with very many are cut into ranges of seq, each of which takes over the
    state that the earlier ones leave (:mod:`palimpsest.operators.ordered`).
    """
    keys = link.keys
    checkpoint_root(actions.sparkSession)
    v = ordered.with_ranges(validate_link_actions(actions, link).checkpoint(), keys, "seq")
    seq, op, valid = F.col("seq"), F.col("op"), F.col("valid")
    src_pairs = base.select(*keys).distinct().withColumn("in_base", F.lit(True))
    prior = edits.select(*keys, F.lit(True).alias("has_row0"), F.col("is_deleted").alias("is_deleted0"))
    ends = v.join(left_keys.select(link.left_key).distinct().withColumn("l__ok", F.lit(True)), link.left_key, "left")
    ends = ends.join(right_keys.select(link.right_key).distinct().withColumn("r__ok", F.lit(True)), link.right_key, "left")
    t = ends.join(src_pairs, keys, "left").join(prior, keys, "left")
    t = t.withColumns(
        {
            "ends_ok": F.coalesce(F.col("l__ok") & F.col("r__ok"), F.lit(False)),
            "in_base": F.coalesce("in_base", F.lit(False)),
            "has_row0": F.coalesce("has_row0", F.lit(False)),
            "init_vis": (F.coalesce("in_base", F.lit(False)) | F.coalesce("has_row0", F.lit(False)))
            & ~F.coalesce("is_deleted0", F.lit(False)),
        }
    )
    event = F.when(valid & (op == "create") & F.col("ends_ok"), F.lit(True)).when(valid & (op == "delete"), F.lit(False))
    t = ordered.with_last_before(t, keys, "seq", event, "vis").withColumn("vis", F.coalesce("vis", "init_vis"))
    vis = F.col("vis")
    accepted = valid & (
        ((op == "create") & ~vis & F.col("ends_ok")) | (op.isin("edit", "delete") & vis)
    )
    t = ordered.with_last_before(t, keys, "seq", F.when(accepted, F.lit(True)), "wrote")
    has_row = F.col("has_row0") | F.coalesce("wrote", F.lit(False))
    outcome = (
        F.when(~valid, F.lit("invalid"))
        .when(op == "create", F.when(vis, F.lit("conflict")).when(F.col("ends_ok"), F.lit("ok")).otherwise(F.lit("not_found")))
        .when(op.isin("edit", "delete"), F.when(vis, F.lit("ok")).otherwise(F.lit("not_found")))
        .when(has_row, F.lit("ok"))
        .otherwise(F.lit("no_edit"))
    )
    t = t.withColumn("outcome", outcome)
    outcomes = t.select("seq", "ts", "editor", "op", *keys, "outcome")

    ok = t.where(F.col("outcome") == "ok")
    aggs = []
    for p in link.stored:
        touched = (op == "create") | ((op == "edit") & F.col("n_" + p).isNotNull()) | ((op == "revert") & (F.col("property") == p))
        value = F.when(op == "revert", F.lit(None)).otherwise(F.col("n_" + p))
        aggs.append(F.max_by(F.struct(value.cast(link.properties[link.stored.index(p)].dtype).alias("v")), F.when(touched, seq)).alias("t_" + p))
    life = F.when(op.isin("create", "delete"), seq)
    aggs += [
        F.max_by(op == "delete", life).alias("life_deleted"),
        F.max_by(~F.col("in_base"), F.when(op == "create", seq)).alias("created_new"),
        F.max_by(F.struct(F.col("editor").alias("editor"), F.col("ts").alias("ts")), seq).alias("last"),
    ]
    changed = ok.groupBy(*keys).agg(*aggs)
    p_ = edits.select(*keys, *[F.col(c).alias("p__" + c) for c in link.stored + ["is_new", "is_deleted", "editor", "updated_at"]])
    m = p_.join(changed, keys, "full_outer")
    hit = F.col("last").isNotNull()
    lived = F.col("life_deleted").isNotNull()
    new_edits = m.select(
        *keys,
        *[F.when(F.col("t_" + p).isNotNull(), F.col("t_" + p)["v"]).otherwise(F.col("p__" + p)).alias(p) for p in link.stored],
        F.coalesce(F.col("created_new"), F.col("p__is_new"), F.lit(False)).alias("is_new"),
        F.when(lived, F.col("life_deleted")).otherwise(F.coalesce("p__is_deleted", F.lit(False))).alias("is_deleted"),
        F.when(hit, F.col("last.editor")).otherwise(F.col("p__editor")).alias("editor"),
        F.when(hit, F.col("last.ts")).otherwise(F.col("p__updated_at")).alias("updated_at"),
    )
    return ActionResult(edits=new_edits, outcomes=outcomes)
