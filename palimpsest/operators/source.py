"""Source-side operators: ingest, keyed refresh, change rows and reports.

Refreshes and change rows never touch the edit tables. A keyed refresh
replaces every source row of a matched key by the batch row, whole; the
multi-batch form finds, per key, the row of the last accepted batch with a
single ``max_by`` aggregate, which equals applying the batches one by one
because a batch's acceptance depends only on the batch itself.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.text import as_text
from palimpsest.operators import ordered
from palimpsest.operators.reconcile import latest_rows
from palimpsest.session import checkpoint_root
from palimpsest.spec import EMPLOYEE, ObjectType

RUN, TS = "_etl_run_id", "_etl_ts"


def stamp_run(df: DataFrame, run_id: str, ts) -> DataFrame:
    """Stamp every row with a run id and a load time, replacing any stamp."""
    cols = [c for c in df.columns if c not in (RUN, TS)]
    return df.select(*cols, F.lit(run_id).cast("string").alias(RUN), F.lit(ts).cast("timestamp").alias(TS))


def append_source(base: DataFrame, batch: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Append rows with a key, without comparing keys."""
    (key,) = spec.keys
    return base.unionByName(batch.where(F.col(key).isNotNull()).select(*base.columns))


def rejected_batches(refresh: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Run ids of batches that hold some non-null key more than once."""
    (key,) = spec.keys
    dup = refresh.where(F.col(key).isNotNull()).groupBy(RUN, key).agg(F.count(F.lit(1)).alias("n"))
    return dup.where(F.col("n") > 1).select(RUN).distinct()


def refresh_source(base: DataFrame, refresh: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Upsert every batch of ``refresh`` in (_etl_ts, _etl_run_id) order.

    Rows with a null key are left out; a batch with a repeated key is
    rejected whole. Matched keys give way to the row of the last batch that
    holds them; unmatched keys are inserted; nothing else is removed.
    """
    (key,) = spec.keys
    rows = refresh.where(F.col(key).isNotNull()).select(*base.columns)
    accepted = rows.join(rejected_batches(refresh, spec), RUN, "left_anti").select(*base.columns)
    winners = latest_rows(accepted, [key], [TS, RUN])
    kept = base.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners)


def upsert_source(base: DataFrame, batch: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Upsert one batch: replace matched keys whole, insert new keys, keep the rest.

    A batch holding a key twice is rejected and the source stays as it is.
    """
    (key,) = spec.keys
    rows = batch.where(F.col(key).isNotNull()).select(*base.columns)
    if rows.groupBy(key).count().where(F.col("count") > 1).limit(1).count() > 0:
        return base
    return base.join(rows.select(key), key, "left_anti").unionByName(rows)


def batch_summary(source: DataFrame, refresh: DataFrame, watched_keys, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Per refresh batch: applied, its rows in ``source``, watched rows, earliest stamp."""
    (key,) = spec.keys
    batches = refresh.select(RUN).distinct()
    rejected = rejected_batches(refresh, spec).withColumn("rejected", F.lit(True))
    per_run = source.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col(key).isin(*watched_keys), 1).otherwise(0)).cast("bigint").alias("bumped_rows"),
        F.min(TS).alias("refreshed_at"),
    )
    out = batches.join(rejected, RUN, "left").join(per_run, RUN, "left")
    return out.select(
        RUN,
        (~F.coalesce(F.col("rejected"), F.lit(False))).alias("applied"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("bumped_rows"), F.lit(0)).cast("bigint").alias("bumped_rows"),
        F.col("refreshed_at"),
    )


def trickle_rows(base: DataFrame, refresh: DataFrame, spec: ObjectType = EMPLOYEE) -> tuple[DataFrame, DataFrame]:
    """The rows to append to the source, with no key check, and the refused ones (null keys).

    A batch whose run id already occurs in the source has landed and gives
    no rows, so a rerun appends nothing.
    """
    (key,) = spec.keys
    landed = base.select(RUN).where(F.col(RUN).isNotNull()).distinct()
    fresh = refresh.join(landed, RUN, "left_anti").select(*base.columns)
    return fresh.where(F.col(key).isNotNull()), fresh.where(F.col(key).isNull())


def trickle_source(base: DataFrame, refresh: DataFrame, spec: ObjectType = EMPLOYEE) -> tuple[DataFrame, DataFrame]:
    """The source with the rows of ``trickle_rows`` appended, and the refused rows."""
    fresh, refused = trickle_rows(base, refresh, spec)
    return base.unionByName(fresh), refused


def run_summary(base: DataFrame, run_id: str | None, watched_keys, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """One row for one ingest run; a global aggregate, so an unknown run gives 0 rows counted."""
    (key,) = spec.keys
    rows = base.where(F.col(RUN) == F.lit(run_id))
    return rows.agg(
        F.max(RUN).alias(RUN),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col(key).isin(*watched_keys), 1).otherwise(0)).cast("bigint").alias("bumped_rows"),
        F.min(TS).alias("refreshed_at"),
    )


def run_rows(base: DataFrame, run_id: str, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """The source rows one ingest run wrote, ordered by key."""
    return base.where(F.col(RUN) == F.lit(run_id)).orderBy(*spec.keys)


def run_by_size(base: DataFrame, largest: bool) -> str | None:
    """The non-null run id with the most (or fewest) rows; ties go to the least id."""
    counts = base.where(F.col(RUN).isNotNull()).groupBy(RUN).count()
    order = F.desc("count") if largest else F.asc("count")
    first = counts.orderBy(order, F.asc(RUN)).select(RUN).first()
    return first[0] if first else None


def earliest_batch(refresh: DataFrame) -> str | None:
    """The run id of the refresh batch with the least stamp (ties: least id)."""
    first = refresh.select(RUN, TS).distinct().orderBy(F.asc_nulls_last(TS), F.asc(RUN)).first()
    return first[0] if first else None


def duplicate_source_keys(base: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Keys found in two or more source rows, with their distinct versions and runs."""
    (key,) = spec.keys
    agg = base.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in base.columns])).alias("versions"),
        F.sort_array(F.collect_set(RUN)).alias("run_ids"),
    )
    return agg.where(F.col("copies") > 1)


def apply_changes(target: DataFrame, changes: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Apply change rows by ``change_seq`` per key, whatever their arrival order.

    The greatest change_seq decides: insert and update give its values, a
    delete keeps the key as a tombstone with null properties. Replays are
    identical rows and collapse in the ``max_by``. Keys without changes keep
    their target values with a null change_seq.
    """
    (key,) = spec.keys
    props = spec.stored
    last = changes.groupBy(key).agg(
        F.max_by(F.struct(*props, "change_type", "change_seq"), F.col("change_seq")).alias("c")
    )
    t = target.select(key, *[F.col(p).alias("t__" + p) for p in props])
    j = t.join(last, key, "full_outer")
    has = F.col("c").isNotNull()
    deleted = has & (F.col("c.change_type") == "delete")
    cols = [
        F.when(deleted, F.lit(None).cast(spec.prop(p).dtype)).when(has, F.col("c")[p]).otherwise(F.col("t__" + p)).alias(p)
        for p in props
    ]
    return j.select(key, *cols, F.col("c.change_seq").alias("change_seq"), deleted.alias("is_deleted"))


def version_history(changes: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Every version of each key with the time it was valid, from change rows in any order.

    Changes count once each, in ``change_seq`` order. An insert or update
    starts a version unless it repeats the current one; the next version or a
    delete ends it. As a change that repeats its version has the same values,
    the change before a row is all it needs to be compared with, so hot keys
    can be cut into ranges (:mod:`palimpsest.operators.ordered`).
    ``valid_to`` is null for the current version.
    """
    (key,) = spec.keys
    checkpoint_root(changes.sparkSession)
    gone = (F.col("change_type") == "delete").alias("gone")
    once = changes.select(key, *spec.stored, gone, "change_seq", "changed_at").distinct().checkpoint()
    rows = ordered.with_ranges(once, [key], "change_seq")
    rows = ordered.with_neighbour(rows, [key], "change_seq", ["gone", *spec.stored], "before")
    absent = F.coalesce(F.col("before.gone"), F.lit(True))
    same = reduce(and_, [F.col(p).eqNullSafe(F.col("before")[p]) for p in spec.stored])
    events = rows.where(F.when(F.col("gone"), ~absent).otherwise(absent | ~same)).drop("before")
    events = ordered.with_neighbour(events, [key], "change_seq", ["changed_at"], "next", after=True)
    return events.where("NOT gone").select(
        key, *spec.stored, "change_seq", F.col("changed_at").alias("valid_from"), F.col("next.changed_at").alias("valid_to")
    )


def change_feed(before: DataFrame, after: DataFrame, spec: ObjectType = EMPLOYEE, report=("salary", "status")) -> DataFrame:
    """Keys whose row differs between two one-row-per-key snapshots.

    Comparison is null-safe over the stored properties, ignoring stamps.
    ``change_type`` is insert, update or delete; ``<p>_before``/``<p>_after``
    are given for each property in ``report``.
    """
    (key,) = spec.keys
    b = before.select(key, F.lit(True).alias("b__in"), *[F.col(p).alias("b__" + p) for p in spec.stored])
    a = after.select(key, F.lit(True).alias("a__in"), *[F.col(p).alias("a__" + p) for p in spec.stored])
    j = b.join(a, key, "full_outer")
    same = F.lit(True)
    for p in spec.stored:
        same = same & F.col("b__" + p).eqNullSafe(F.col("a__" + p))
    kind = F.when(F.col("b__in").isNull(), F.lit("insert")).when(F.col("a__in").isNull(), F.lit("delete")).otherwise(F.lit("update"))
    cols = []
    for p in report:
        cols += [F.col("b__" + p).alias(f"{p}_before"), F.col("a__" + p).alias(f"{p}_after")]
    differs = F.col("b__in").isNull() | F.col("a__in").isNull() | ~same
    return j.where(differs).select(key, kind.alias("change_type"), *cols)


def masked_changes(feed: DataFrame, durable: DataFrame, spec: ObjectType = EMPLOYEE, report=("salary", "status")) -> DataFrame:
    """Source updates hidden from users by a durable override or a tombstone."""
    (key,) = spec.keys
    upd = feed.where(F.col("change_type") == "update")
    d = durable.select(key, "is_deleted", *[F.col(p).alias("o__" + p) for p in report])
    j = upd.join(d, key)
    per_prop = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("property"),
                    (~F.col(f"{p}_before").eqNullSafe(F.col(f"{p}_after"))).alias("changed"),
                    as_text(F.col(f"{p}_after"), _dtype(spec, p)).alias("source_after"),
                    as_text(F.col("o__" + p), _dtype(spec, p)).alias("shown"),
                    F.col("o__" + p).isNotNull().alias("overridden"),
                )
                for p in report
            ]
        )
    )
    x = j.select(key, "is_deleted", per_prop.alias("x"))
    masked = F.col("x.changed") & (F.col("is_deleted") | F.col("x.overridden"))
    return x.where(masked).select(key, "x.property", "x.source_after", "x.shown", "is_deleted")


def _dtype(spec: ObjectType, p: str):
    from palimpsest.spec import spark_type

    return spark_type(spec.prop(p).dtype)
