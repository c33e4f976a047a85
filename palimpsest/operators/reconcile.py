"""Reconciling source rows with edits.

The rules: a tombstone hides the object; otherwise, per column, a non-null
edit value wins and null falls back to the source; objects that exist only
as edits are visible, so the match is a FULL OUTER join on the key. Zero,
false and the empty string are real edit values.

Both inputs are projected to the needed columns and prefixed before the
join, so edits derived from the source never give ambiguous references and
column pruning reaches both scans. The tombstone filter runs after the join:
filtering edits first would let a deleted object's source row show through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.spec import ObjectType

S, E = "s__", "e__"
# Join plan for a source side of raw rows, where one key may hold many rows.
RAW_SOURCE = "full_outer_split"


def _side(df: DataFrame, prefix: str, cols: list[str], marker: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols], F.lit(True).alias(prefix + marker))


def join_pairs(
    source: DataFrame,
    edits: DataFrame,
    keys: list[str],
    source_cols: list[str],
    edit_cols: list[str],
    how: str = "full_outer",
) -> DataFrame:
    """Match source rows and edit rows on ``keys`` (exact).

    The result has the keys under their own names, every requested column
    prefixed ``s__``/``e__``, and the markers ``s__present``/``e__present``.
    """
    s = _side(source, S, list(keys) + [c for c in source_cols if c not in keys], "present")
    e = _side(edits, E, list(keys) + [c for c in edit_cols if c not in keys], "present")
    cond = reduce(lambda a, b: a & b, [s[S + k] == e[E + k] for k in keys])
    if how == "full_outer_split":
        # FULL OUTER as (source LEFT edits) + (edits without a source row):
        # adaptive execution can split a skewed source partition of a left
        # join, which it never does for a full outer join, and the edit-only
        # side probes distinct source keys, where a hot key is one row.
        matched = s.join(e, cond, "left")
        src_keys = source.select(*[F.col(k).alias("k__" + k) for k in keys]).distinct()
        only_cond = reduce(lambda a, b: a & b, [e[E + k] == src_keys["k__" + k] for k in keys])
        only = e.join(src_keys, only_cond, "left_anti")
        j = matched.unionByName(only, allowMissingColumns=True)
    else:
        j = s.join(e, cond, how)
    key_cols = [F.coalesce(F.col(S + k), F.col(E + k)).alias(k) for k in keys]
    return j.select(*key_cols, "*")


def not_tombstoned() -> Column:
    """No edit row, or an edit row that is not a tombstone."""
    return ~F.coalesce(F.col(E + "is_deleted"), F.lit(False))


def resolved(prop: str, policy: str = "edit_wins") -> Column:
    """A stored property resolved by its precedence policy."""
    if policy == "source_wins":
        return F.coalesce(F.col(S + prop), F.col(E + prop)).alias(prop)
    return F.coalesce(F.col(E + prop), F.col(S + prop)).alias(prop)


def origin() -> Column:
    """app-created when is_new, app-edited when any edit row exists, else source."""
    return (
        F.when(F.coalesce(F.col(E + "is_new"), F.lit(False)), F.lit("app-created"))
        .when(F.col(E + "present"), F.lit("app-edited"))
        .otherwise(F.lit("source"))
        .alias("object_origin")
    )


def with_computed(objects: DataFrame, spec: ObjectType) -> DataFrame:
    """Add the computed properties, evaluated on resolved values."""
    if not spec.computed:
        return objects
    return objects.withColumns({name: F.expr(sql) for name, sql in spec.computed})


def resolve_properties(source: DataFrame, edits: DataFrame, spec: ObjectType) -> DataFrame:
    """Per pair, the edit value when not null, else the source value; tombstones kept."""
    j = join_pairs(source, edits, list(spec.keys), spec.stored, spec.stored, RAW_SOURCE)
    return j.select(*spec.keys, *[resolved(p) for p in spec.stored])


def hide_tombstones(source: DataFrame, edits: DataFrame, spec: ObjectType) -> DataFrame:
    """Pairs without a tombstone, with which side each came from."""
    j = join_pairs(source, edits, list(spec.keys), [], ["is_deleted"], RAW_SOURCE)
    return j.where(not_tombstoned()).select(
        *spec.keys,
        F.coalesce(F.col(S + "present"), F.lit(False)).alias("in_source"),
        F.coalesce(F.col(E + "present"), F.lit(False)).alias("has_edit"),
    )


def reconcile(source: DataFrame, edits: DataFrame, spec: ObjectType, computed: bool = True, unique_source: bool = False) -> DataFrame:
    """The analytic view: source FULL OUTER edits, tombstones hidden, edits win.

    Each source row gives its own object row, so repeated source keys give
    repeated objects; call :func:`latest_rows` first for one row per key.
    Raw source rows may pile up under one key, so the match is planned as a
    left join plus edit-only rows (see :func:`join_pairs`); with
    ``unique_source`` (one row per key, as in the mirror) it is one full
    outer join.
    """
    how = "full_outer" if unique_source else RAW_SOURCE
    j = join_pairs(source, edits, list(spec.keys), spec.stored, spec.stored + ["is_deleted"], how)
    out = j.where(not_tombstoned()).select(*spec.keys, *[resolved(p) for p in spec.stored])
    return with_computed(out, spec) if computed else out


def reconcile_split(source: DataFrame, edits: DataFrame, spec: ObjectType, computed: bool = True) -> DataFrame:
    """The analytic view with untouched source rows passed straight through.

    Only the source rows of edited keys are reconciled. The rows equal
    :func:`reconcile`; the price is a second scan of the source. Spark picks
    the joins with the edit keys from measured sizes.
    """
    keys = list(spec.keys)
    edited = edits.select(*keys).distinct()
    untouched = source.join(edited, keys, "left_anti").select(*keys, *spec.stored)
    touched = source.join(edited, keys, "left_semi")
    out = untouched.unionByName(reconcile(touched, edits, spec, computed=False))
    return with_computed(out, spec) if computed else out


def reconcile_with_policy(source: DataFrame, edits: DataFrame, spec: ObjectType, policies: dict | None = None) -> DataFrame:
    """Reconcile with per-property precedence.

    ``edit_wins`` takes the edit when not null; ``source_wins`` takes the
    source and uses the edit only where the source value is null or there is
    no source row. ``policies`` overrides the spec's policy per property.
    """
    policies = policies or {}
    j = join_pairs(source, edits, list(spec.keys), spec.stored, spec.stored + ["is_deleted"], RAW_SOURCE)
    cols = [resolved(p.name, policies.get(p.name, p.policy)) for p in spec.properties]
    return with_computed(j.where(not_tombstoned()).select(*spec.keys, *cols), spec)


def reconcile_patches(source: DataFrame, edits: DataFrame, spec: ObjectType, patch_col: str = "null_overrides") -> DataFrame:
    """Reconcile where an edit row may set properties explicitly to null.

    ``patch_col`` is an ``array<string>`` of property names the edit row sets
    to null on purpose; for those the object shows null instead of falling
    back to the source, which also unlinks a foreign-key property. Edits
    without the column reconcile as usual.
    """
    if patch_col not in edits.columns:
        return reconcile(source, edits, spec)
    j = join_pairs(source, edits, list(spec.keys), spec.stored, spec.stored + ["is_deleted", patch_col], RAW_SOURCE)
    nulls = F.coalesce(F.col(E + patch_col), F.array().cast("array<string>"))
    cols = [
        F.when(F.array_contains(nulls, p), F.lit(None).cast(spec.prop(p).dtype))
        .otherwise(F.coalesce(F.col(E + p), F.col(S + p)))
        .alias(p)
        for p in spec.stored
    ]
    return with_computed(j.where(not_tombstoned()).select(*spec.keys, *cols), spec)


def latest_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest ``order`` tuple, nulls counting as least.

    Expressed as ``max_by`` over a struct, so the reduction is a partial
    (map-side) aggregate and a hot key is combined before the shuffle.
    Exact repeats collapse; rows tied on ``order`` are ranked by their
    remaining columns, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    ranking = order + [c for c in rest if c not in order]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in ranking]))
    agg = df.groupBy(*keys).agg(best.alias("__row"))
    return agg.select(*keys, *[F.col("__row")[c].alias(c) for c in rest]).select(*df.columns)


def mirror(source: DataFrame, spec: ObjectType) -> DataFrame:
    """The latest source row per key, as the live views read it."""
    return latest_rows(source, list(spec.keys), ["_etl_ts", "_etl_run_id"])


def overlay(mirror_rows: DataFrame, live_edits: DataFrame, spec: ObjectType) -> DataFrame:
    """The live view: mirror FULL OUTER live edits, tombstones hidden, no computed columns."""
    return reconcile(mirror_rows, live_edits, spec, computed=False, unique_source=True)


def provenance(mirror_rows: DataFrame, live_edits: DataFrame, spec: ObjectType) -> DataFrame:
    """Effective values with source values, overrides, flags and origin.

    One join projects both sides, in place of the view plus two lookups.
    """
    j = join_pairs(
        mirror_rows, live_edits, list(spec.keys), spec.stored, spec.stored + ["is_new", "is_deleted", "editor", "updated_at"]
    )
    per_prop = []
    for p in spec.editable:
        per_prop += [F.col(S + p).alias(f"source_{p}"), F.col(E + p).alias(f"{p}_override")]
    return j.where(not_tombstoned()).select(
        *spec.keys,
        *[resolved(p) for p in spec.stored],
        *per_prop,
        F.coalesce(F.col(E + "is_new"), F.lit(False)).alias("is_new"),
        F.coalesce(F.col(E + "is_deleted"), F.lit(False)).alias("is_deleted"),
        F.col(E + "editor").alias("editor"),
        F.col(E + "updated_at").alias("updated_at"),
        origin(),
    )


def classify_origin(mirror_rows: DataFrame, live_edits: DataFrame, spec: ObjectType) -> DataFrame:
    """Each visible key with its origin: app-created, app-edited or source."""
    j = join_pairs(mirror_rows, live_edits, list(spec.keys), [], ["is_new", "is_deleted"])
    return j.where(not_tombstoned()).select(*spec.keys, origin())


def visible_keys(mirror_rows: DataFrame, live_edits: DataFrame, spec: ObjectType) -> DataFrame:
    """Keys of the live view, one row each."""
    j = join_pairs(mirror_rows, live_edits, list(spec.keys), [], ["is_deleted"])
    return j.where(not_tombstoned()).select(*spec.keys)


# SQL text of both views, for catalog views over stored tables -----------------


def reconcile_sql(spec: ObjectType, source: str, edits: str) -> str:
    """Spark SQL text of the analytic view over two named tables."""
    keys = " AND ".join(f"s.`{k}` = e.`{k}`" for k in spec.keys)
    key_cols = ", ".join(f"coalesce(s.`{k}`, e.`{k}`) AS `{k}`" for k in spec.keys)
    props = ", ".join(f"coalesce(e.`{p}`, s.`{p}`) AS `{p}`" for p in spec.stored)
    inner = f"SELECT {key_cols}, {props} FROM {source} s FULL OUTER JOIN {edits} e ON {keys} WHERE NOT coalesce(e.is_deleted, false)"
    comp = "".join(f", {sql} AS `{name}`" for name, sql in spec.computed)
    return f"SELECT *{comp} FROM ({inner})"


def overlay_sql(spec: ObjectType, source: str, edits: str) -> str:
    """Spark SQL text of the live view over two named tables."""
    keys = ", ".join(f"`{k}`" for k in spec.keys)
    rest = [c for c in spec.stored + ["_etl_run_id", "_etl_ts"]]
    row = ", ".join(f"`{c}`" for c in rest)
    latest = (
        f"(SELECT {keys}, r.* FROM (SELECT {keys}, max_by(struct({row}), struct(_etl_ts, _etl_run_id)) AS r "
        f"FROM {source} GROUP BY {keys}))"
    )
    keys_on = " AND ".join(f"s.`{k}` = e.`{k}`" for k in spec.keys)
    key_cols = ", ".join(f"coalesce(s.`{k}`, e.`{k}`) AS `{k}`" for k in spec.keys)
    props = ", ".join(f"coalesce(e.`{p}`, s.`{p}`) AS `{p}`" for p in spec.stored)
    return f"SELECT {key_cols}, {props} FROM {latest} s FULL OUTER JOIN {edits} e ON {keys_on} WHERE NOT coalesce(e.is_deleted, false)"
