"""Operators over the live and durable edit tables.

The durable table is a lagged copy of the live one. The copy is a
newer-wins merge that replaces a stored row whole, nulls included, so
reverts and tombstones carry over; equal timestamps do not update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.text import as_text
from palimpsest.operators.reconcile import E as E_
from palimpsest.operators.reconcile import S as S_
from palimpsest.operators.reconcile import join_pairs, reconcile
from palimpsest.spec import EMPLOYEE, ObjectType, spark_type

CONTROL = ["is_new", "is_deleted", "editor"]


def latest_versions(rows: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """One live row per key: the latest ``updated_at``; ties broken by the row itself."""
    cols = [c for c in rows.columns if c not in spec.keys]
    order = F.struct(F.col("updated_at"), *[F.col(c) for c in cols if c != "updated_at"])
    best = rows.groupBy(*spec.keys).agg(F.max_by(F.struct(*cols), order).alias("r"))
    return best.select(*spec.keys, *[F.col("r")[c].alias(c) for c in cols]).select(*rows.columns)


def merge_edits(durable: DataFrame, incoming: DataFrame, synced_at, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Newer-wins merge of live rows into the durable table.

    Incoming-only keys are inserted. A stored row is replaced whole only when
    its ``src_updated_at`` is null or strictly earlier than the incoming
    ``updated_at``; then ``src_updated_at = updated_at`` and ``synced_at`` is
    stamped. Everything else stays, ``synced_at`` included, so merging the
    same input again changes nothing.
    """
    keys = list(spec.keys)
    payload = spec.stored + CONTROL
    inc = latest_versions(incoming.select(*keys, *payload, "updated_at"), spec)
    j = join_pairs(durable, inc, keys, payload + ["src_updated_at", "synced_at"], payload + ["updated_at"])
    take = F.col("e__present") & (
        F.col("s__present").isNull() | F.col("s__src_updated_at").isNull() | (F.col("s__src_updated_at") < F.col("e__updated_at"))
    )
    take = F.coalesce(take, F.lit(False))
    cols = [F.when(take, F.col("e__" + c)).otherwise(F.col("s__" + c)).alias(c) for c in payload]
    return j.select(
        *keys,
        *cols,
        F.when(take, F.col("e__updated_at")).otherwise(F.col("s__src_updated_at")).alias("src_updated_at"),
        F.when(take, F.lit(synced_at).cast("timestamp")).otherwise(F.col("s__synced_at")).alias("synced_at"),
    )


def merged_keys(durable: DataFrame, incoming: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Keys whose durable row a merge of ``incoming`` would insert or replace."""
    return pending_sync(incoming, durable, spec).select(*spec.keys)


def sync_status(durable: DataFrame) -> DataFrame:
    """Size and freshness of a durable edit table: rows, latest source update, latest sync."""
    return durable.agg(
        F.count(F.lit(1)).alias("write_rows"),
        F.max("src_updated_at").alias("latest_source_update"),
        F.max("synced_at").alias("latest_bridge_sync"),
    )


def pending_sync(live: DataFrame, durable: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Live rows the next merge would write, with why and by how much."""
    keys = list(spec.keys)
    d = durable.select(*keys, F.col("src_updated_at"), F.lit(True).alias("d__in"))
    j = live.select(*keys, "updated_at").join(d, keys, "left")
    reason = (
        F.when(F.col("d__in").isNull(), F.lit("new"))
        .when(F.col("src_updated_at").isNull(), F.lit("untimed"))
        .when(F.col("src_updated_at") < F.col("updated_at"), F.lit("newer"))
    )
    lag = F.when(reason == "newer", F.unix_micros("updated_at") - F.unix_micros("src_updated_at"))
    return (
        j.select(*keys, reason.alias("reason"), "updated_at", "src_updated_at", lag.alias("lag_us"))
        .where(F.col("reason").isNotNull())
    )


def purge_edits(live: DataFrame, durable: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Drop live rows that are merged already and override nothing.

    A purged row is not created, not a tombstone, has every stored property
    null, and its durable copy carries the same timestamp. Removing it leaves
    the analytic view as it is, and the live view too unless the source has
    no row of that key: an object shown only by its empty edit disappears.
    """
    keys = list(spec.keys)
    empty = ~F.col("is_new") & ~F.col("is_deleted")
    for p in spec.stored:
        empty = empty & F.col(p).isNull()
    candidates = live.where(empty).select(*keys, "updated_at")
    merged = candidates.join(durable.select(*keys, F.col("src_updated_at").alias("updated_at")), keys + ["updated_at"], "left_semi")
    return live.join(merged.select(*keys), keys, "left_anti").select(*live.columns)


def empty_like(df: DataFrame) -> DataFrame:
    """An empty table with the schema of ``df``."""
    return df.limit(0)


def orphaned_edits(base: DataFrame, durable: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Durable edits that are not creations and whose source key is gone."""
    keys = list(spec.keys)
    overrides = sum((F.col(p).isNotNull().cast("int") for p in spec.stored), F.lit(0))
    orphans = durable.where(~F.col("is_new")).join(base.select(*keys), keys, "left_anti")
    return orphans.select(*keys, "is_deleted", "editor", "src_updated_at", overrides.cast("int").alias("overrides"))


def edit_audit(before: DataFrame, after: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """One row per key and column whose value differs between two durable states."""
    keys = list(spec.keys)
    cols = spec.stored + ["is_new", "is_deleted"]
    j = join_pairs(before, after, keys, cols, cols + ["editor", "src_updated_at"])

    def dtype(c):
        return spark_type(spec.prop(c).dtype) if c in spec.stored else spark_type("boolean")

    changes = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("property"),
                    as_text(F.col("s__" + c), dtype(c)).alias("before_value"),
                    as_text(F.col("e__" + c), dtype(c)).alias("after_value"),
                    (~F.col("s__" + c).eqNullSafe(F.col("e__" + c))).alias("changed"),
                )
                for c in cols
            ]
        )
    )
    x = j.select(*keys, F.col("e__editor").alias("editor"), F.col("e__src_updated_at").alias("changed_at"), changes.alias("x"))
    return x.where("x.changed").select(*keys, "x.property", "x.before_value", "x.after_value", "editor", "changed_at")


def view_drift(mirror_rows: DataFrame, live: DataFrame, durable: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Keys whose live view differs from the analytic view, and in which properties."""
    keys = list(spec.keys)
    lv = reconcile(mirror_rows, live, spec, computed=False, unique_source=True)
    an = reconcile(mirror_rows, durable, spec, computed=False, unique_source=True)
    j = join_pairs(lv, an, keys, spec.stored, spec.stored)
    both = F.col("s__present").isNotNull() & F.col("e__present").isNotNull()
    names = F.array(*[F.when(both & ~F.col("s__" + p).eqNullSafe(F.col("e__" + p)), F.lit(p)) for p in spec.stored])
    differing = F.filter(names, lambda x: x.isNotNull())
    out = j.select(
        *keys,
        F.col("s__present").isNotNull().alias("in_live"),
        F.col("e__present").isNotNull().alias("in_analytic"),
        differing.alias("differing"),
    )
    return out.where(~(F.col("in_live") & F.col("in_analytic")) | (F.size("differing") > 0))


def redundant_overrides(mirror_rows: DataFrame, live: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Non-null overrides of editable properties that equal the current source value.

    Such an override hides no source value today, but it would mask a later
    refresh of that property; the report lists them for review or revert.
    """
    keys = list(spec.keys)
    j = join_pairs(mirror_rows, live, keys, spec.editable, spec.editable + ["is_deleted", "editor", "updated_at"], how="inner")
    per_prop = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("property"),
                    as_text(F.col(E_ + p), spark_type(spec.prop(p).dtype)).alias("value"),
                    (F.col(E_ + p).isNotNull() & (F.col(E_ + p) == F.col(S_ + p))).alias("same"),
                )
                for p in spec.editable
            ]
        )
    )
    x = j.where(~F.col(E_ + "is_deleted")).select(*keys, F.col(E_ + "editor").alias("editor"), F.col(E_ + "updated_at").alias("updated_at"), per_prop.alias("x"))
    return x.where("x.same").select(*keys, "x.property", "x.value", "editor", "updated_at")
