"""Validating and applying create, edit, revert and delete actions.

Actions are rows of a log: ``seq`` (unique action id that orders actions),
``ts``, ``editor``, ``op``, the key columns, raw payload text per stored
property, and ``property`` for reverts. Applying them never writes the
source; it yields a new live edit table and one outcome per action.

Ordered semantics without a loop or a per-key window
----------------------------------------------------
Whether an action is accepted depends on earlier actions of its key. There
is no undelete, so every state flag of a key only ever turns on, and each
action's outcome follows from three per-key scalars:

* ``c``: the least seq of a valid create. A key is *born* before action i
  when it is in the source or has a prior edit row, or when ``c < seq_i``.
* ``d``: the least seq of a valid delete made while born. The key is *dead*
  before i when its prior edit row is a tombstone or ``d < seq_i``.
* ``e``: the least seq of a valid edit or delete made while born. The key
  *has an edit row* before i when it had one, was created, or ``e < seq_i``.

All three are ``min`` aggregates, so they combine map-side and a hot key
never gathers in one task; the actions meet them through equi-joins in which
the rows of hot keys are salted over many tasks (:mod:`skew`).
The final state per key takes, per property, the value of the last accepted
action that touched it: ``max_by(struct(value), when(touched, seq))`` keeps
a revert's null apart from "not touched", which ``last(..., ignorenulls)``
would lose.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palimpsest.functions.text import as_text
from palimpsest.operators import ordered, skew
from palimpsest.operators.payload import read_payload
from palimpsest.session import checkpoint_root
from palimpsest.spec import EMPLOYEE, ObjectType, Property, spark_type

OPS = ("create", "edit", "revert", "delete")
OUTCOMES = ("ok", "invalid", "not_found", "no_edit", "no_source", "conflict")


@dataclass
class ActionResult:
    """The new live edit table and one outcome row per distinct action."""

    edits: DataFrame
    outcomes: DataFrame


def distinct_actions(actions: DataFrame) -> DataFrame:
    """One row per seq.

    Replayed rows are identical copies of the first, so a plain ``distinct``
    removes them; unlike ``dropDuplicates(["seq"])`` it needs no ``first``
    buffers over string columns and runs as a partial hash aggregate.
    """
    return actions.distinct()


def validate(actions: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Distinct actions with ``valid``, ``error``, the target ``key`` and the
    normalised payload as ``n_<property>`` (all null when invalid).

    Rules come from the declared properties; the first failure wins: a known
    op; a target key for edit, revert and delete, and a supplied create key
    inside the created-key namespace; payloads that read as their property
    (:func:`palimpsest.operators.payload.read_payload`), required ones given
    on create; an edit giving at least one editable property; a revert naming
    one. Only creates may give properties that are not editable.

    Payloads are read in a projection of their own, so each regular
    expression and cast runs once per row rather than once per rule.
    """
    (key,) = spec.keys
    # Upstream-owned properties come first, then the editable ones in their own order.
    props = [p for p in spec.properties if p.kind != "editable"] + [spec.prop(name) for name in spec.editable]
    logged = distinct_actions(actions)
    missing = [p for p in spec.stored if p not in logged.columns]
    logged = logged.withColumns({p: F.lit(None).cast("string") for p in missing})
    read = {p.name: read_payload(p, F.col(p.name)) for p in props}
    a = logged.select(
        "*",
        *[F.coalesce(r.ok, F.lit(False)).alias(f"__ok_{name}") for name, r in read.items()],
        *[r.value.alias(f"__value_{name}") for name, r in read.items()],
    )
    op = F.col("op")
    is_create, is_edit, is_revert = op == "create", op == "edit", op == "revert"
    prefix_ok = F.col(key).isNull() | F.col(key).startswith(spec.key_prefix)
    error = (
        F.when(~F.coalesce(op.isin(*OPS), F.lit(False)), F.lit("unknown op"))
        .when(~is_create & F.col(key).isNull(), F.lit("missing target key"))
        .when(is_create & ~prefix_ok, F.lit(f"created key must start with {spec.key_prefix}"))
    )
    for p in props:
        given_by = is_create | is_edit if p.kind == "editable" else is_create
        absent = F.col(p.name).isNull() & (~is_create if p.required else F.lit(True))
        error = error.when(given_by & ~absent & ~F.col(f"__ok_{p.name}"), F.lit(f"{p.name} {read[p.name].rule}"))
    any_edit = reduce(or_, [F.col(p).isNotNull() for p in spec.editable], F.lit(False))
    error = error.when(is_edit & ~any_edit, F.lit("edit gives no editable property"))
    names_one = F.coalesce(F.col("property").isin(*spec.editable), F.lit(False))
    error = error.when(is_revert & ~names_one, F.lit("revert names no editable property"))

    checked = a.withColumn("error", error)
    valid = F.col("error").isNull()

    def normal(p: Property) -> Column:
        value = F.col(f"__value_{p.name}")
        if p.default is not None:
            value = F.when(is_create, F.coalesce(value, F.lit(p.default).cast(p.dtype))).otherwise(value)
        return F.when(valid & (is_create | is_edit if p.kind == "editable" else is_create), value).alias(f"n_{p.name}")

    target = F.when(is_create, F.coalesce(F.col(key), F.concat(F.lit(spec.key_prefix), F.col("seq").cast("string")))).otherwise(
        F.col(key)
    )
    return checked.select(
        "seq",
        "ts",
        "editor",
        "op",
        F.col(key).alias("logged_key"),
        target.alias(key),
        F.when(valid, F.col("property")).alias("property"),
        valid.alias("valid"),
        "error",
        *[normal(p) for p in spec.properties],
    )


def validate_actions(actions: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """The public view of :func:`validate`: seq, valid, error and payload."""
    v = validate(actions, spec)
    return v.select("seq", "valid", "error", *[F.col("n_" + p).alias(p) for p in spec.stored])


def _key_flags(source: DataFrame, prior: DataFrame, spec: ObjectType) -> tuple[DataFrame, DataFrame]:
    keys = list(spec.keys)
    src = source.select(*keys).where(F.col(keys[0]).isNotNull()).distinct().withColumn("in_source", F.lit(True))
    row = prior.select(
        *keys,
        F.lit(True).alias("has_row0"),
        F.col("is_new").alias("is_new0"),
        F.col("is_deleted").alias("is_deleted0"),
    )
    return src, row


def decide(
    v: DataFrame, source: DataFrame, prior: DataFrame, spec: ObjectType = EMPLOYEE, hot: DataFrame | None = None, order: str = "seq"
) -> DataFrame:
    """Validated actions with their ``outcome``, payload kept.

    ``source`` supplies source keys, ``prior`` is the live edit table the
    actions start from. ``hot`` lists the keys to salt (from
    :func:`skew.hot_keys`); it is found from ``v`` when not given. The actions
    of a key are applied by the column ``order``, which no two of them share.
    """
    keys = list(spec.keys)
    seq, op, valid = F.col(order), F.col("op"), F.col("valid")
    src, row = _key_flags(source, prior, spec)

    # c: first valid create per key, with the key's initial flags.
    per_key = v.groupBy(*keys).agg(F.min(F.when(valid & (op == "create"), seq)).alias("c"))
    per_key = per_key.join(src.hint("merge"), keys, "left").join(row.hint("merge"), keys, "left")
    per_key = per_key.select(
        *keys,
        "c",
        F.coalesce("in_source", F.lit(False)).alias("in_source"),
        F.coalesce("has_row0", F.lit(False)).alias("has_row0"),
        F.coalesce("is_new0", F.lit(False)).alias("is_new0"),
        F.coalesce("is_deleted0", F.lit(False)).alias("is_deleted0"),
    ).withColumn("init_born", F.col("in_source") | F.col("has_row0"))

    def born(c_col: Column = F.col("c")) -> Column:
        return F.col("init_born") | F.coalesce(c_col < seq, F.lit(False))

    # d, e: first delete / edit-or-delete made while born.
    hot = skew.hot_keys(v.select(*keys), keys) if hot is None else hot
    touching = skew.salted_join(
        v.where(valid & op.isin("edit", "delete")).select(*keys, order, "op"), per_key.select(*keys, "c", "init_born"), keys, hot, order, "inner"
    )
    de = (
        touching.where(born())
        .groupBy(*keys)
        .agg(F.min(F.when(op == "delete", seq)).alias("d"), F.min(seq).alias("e"))
    )
    per_key = per_key.join(de.hint("merge"), keys, "left")

    t = skew.salted_join(v, per_key, keys, hot, order, "left")

    def before(c: str) -> Column:
        return F.coalesce(F.col(c) < seq, F.lit(False))

    is_born = born()
    dead = F.col("is_deleted0") | before("d")
    is_new_at = F.col("is_new0") | (~F.col("init_born") & before("c"))
    has_row_at = F.col("has_row0") | is_new_at | before("e")
    outcome = (
        F.when(~valid, F.lit("invalid"))
        .when(op == "create", F.when(~F.col("init_born") & (seq == F.col("c")), F.lit("ok")).otherwise(F.lit("conflict")))
        .when(op.isin("edit", "delete"), F.when(is_born & ~dead, F.lit("ok")).otherwise(F.lit("not_found")))
        .when(~has_row_at, F.lit("no_edit"))
        .when(is_new_at, F.lit("no_source"))
        .otherwise(F.lit("ok"))
    )
    payload = ["property"] + ["n_" + p for p in spec.stored]
    return t.select("seq", "ts", "editor", "op", *keys, "logged_key", outcome.alias("outcome"), *payload)


def _changes(decided: DataFrame, by: list[str], spec: ObjectType) -> DataFrame:
    """What the accepted actions of each group ``by`` change.

    Per property, ``t_<property>`` holds the value of the last one that touched it, or is null.
    """
    seq, op = F.col("seq"), F.col("op")
    ok = decided.where(F.col("outcome") == "ok")
    aggs = []
    for p in spec.stored:
        if p in spec.editable:
            touched = (op == "create") | ((op == "edit") & F.col("n_" + p).isNotNull()) | ((op == "revert") & (F.col("property") == p))
            value = F.when(op == "revert", F.lit(None)).otherwise(F.col("n_" + p))
        else:
            touched = op == "create"
            value = F.col("n_" + p)
        aggs.append(F.max_by(F.struct(value.cast(spec.prop(p).dtype).alias("v")), F.when(touched, seq)).alias("t_" + p))
    aggs += [
        F.bool_or(op == "create").alias("created"),
        F.bool_or(op == "delete").alias("deleted"),
        F.max_by(F.struct(F.col("editor").alias("editor"), F.col("ts").alias("ts")), seq).alias("last"),
    ]
    return ok.groupBy(*by).agg(*aggs)


def state_after(decided: DataFrame, prior: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """The edit table after the accepted actions of ``decided``; untouched rows stay."""
    keys = list(spec.keys)
    changed = _changes(decided, keys, spec)

    p_ = prior.select(*keys, *[F.col(c).alias("p__" + c) for c in spec.stored + ["is_new", "is_deleted", "editor", "updated_at"]])
    m = p_.join(changed, keys, "full_outer")
    hit = F.col("last").isNotNull()
    cols = [F.when(F.col("t_" + p).isNotNull(), F.col("t_" + p)["v"]).otherwise(F.col("p__" + p)).alias(p) for p in spec.stored]
    edits = m.select(
        *keys,
        *cols,
        (F.coalesce(F.col("p__is_new"), F.lit(False)) | F.coalesce(F.col("created"), F.lit(False))).alias("is_new"),
        (F.coalesce(F.col("p__is_deleted"), F.lit(False)) | F.coalesce(F.col("deleted"), F.lit(False))).alias("is_deleted"),
        F.when(hit, F.col("last")["editor"]).otherwise(F.col("p__editor")).alias("editor"),
        F.when(hit, F.col("last")["ts"]).otherwise(F.col("p__updated_at")).alias("updated_at"),
    )
    return edits


def by_day(v: DataFrame) -> DataFrame:
    """Validated actions with ``turn``, which puts them by UTC day, and by ``seq`` within a day."""
    return v.withColumn("turn", F.unix_date(utc_day(F.col("ts"))) * F.lit(Decimal(2**64)) + F.col("seq"))


def edit_versions(decided: DataFrame, prior: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Every version of the edit rows when accepted actions are applied in daily rounds, each on the table that the last one left.

    A version holds from the round ``since`` (null: from the start, as in
    ``prior``) to the one before ``until`` (null: to the end), so
    :func:`edits_after` finds the whole table of any round, and a round adds
    only the rows that it changes. A key has one row for each round at most,
    however many actions it has.
    """
    keys = list(spec.keys)
    changed = _changes(decided.withColumn("since", utc_day(F.col("ts"))), [*keys, "since"], spec)
    start = prior.select(
        *keys,
        F.lit(None).cast("date").alias("since"),
        *[F.struct(F.col(p).cast(spec.prop(p).dtype).alias("v")).alias("t_" + p) for p in spec.stored],
        F.col("is_new").alias("created"),
        F.col("is_deleted").alias("deleted"),
        F.struct("editor", F.col("updated_at").alias("ts")).alias("last"),
    )
    rounds = Window.partitionBy(*keys).orderBy(F.col("since").asc_nulls_first())
    so_far = rounds.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return start.unionByName(changed).select(
        *keys,
        *[F.last("t_" + p, ignorenulls=True).over(so_far)["v"].alias(p) for p in spec.stored],
        F.coalesce(F.bool_or("created").over(so_far), F.lit(False)).alias("is_new"),
        F.coalesce(F.bool_or("deleted").over(so_far), F.lit(False)).alias("is_deleted"),
        F.col("last.editor").alias("editor"),
        F.col("last.ts").alias("updated_at"),
        "since",
        F.lead("since").over(rounds).alias("until"),
    )


def edits_after(versions: DataFrame, day: date | None = None) -> DataFrame:
    """The edit table after the round of ``day``, or after the last one, from :func:`edit_versions`."""
    held = F.col("until").isNull()
    if day is not None:
        held = (held | (F.col("until") > F.lit(day))) & (F.col("since").isNull() | (F.col("since") <= F.lit(day)))
    return versions.where(held).drop("since", "until")


def apply_validated(v: DataFrame, source: DataFrame, prior: DataFrame, spec: ObjectType = EMPLOYEE, hot: DataFrame | None = None) -> ActionResult:
    """Apply validated actions (from :func:`validate`) in seq order per key.

    Returns the new edit table and the outcome of every action. ``hot`` is
    as in :func:`decide`.
    """
    decided = decide(v, source, prior, spec, hot)
    outcomes = decided.select("seq", "ts", "editor", "op", *spec.keys, "logged_key", "outcome")
    return ActionResult(edits=state_after(decided, prior, spec), outcomes=outcomes)


def apply_actions(
    actions: DataFrame,
    source: DataFrame,
    prior: DataFrame,
    spec: ObjectType = EMPLOYEE,
    ops: tuple[str, ...] | None = None,
    materialize: bool = True,
) -> ActionResult:
    """Validate and apply an action log; ``ops`` keeps only actions whose op is listed.

    The validated log feeds three branches of the plan (the per-key
    aggregates and the final join). With ``materialize`` it is written once
    to the session's checkpoint folder, which also cuts its lineage, instead
    of being de-duplicated and validated three times.
    """
    if ops is not None:
        actions = actions.where(F.col("op").isin(*ops))
    v = validate(actions, spec)
    if materialize:
        checkpoint_root(actions.sparkSession)
        v = v.checkpoint(eager=True)
    return apply_validated(v, source, prior, spec)


def restore_edits(durable: DataFrame, actions: DataFrame, source: DataFrame, spec: ObjectType = EMPLOYEE) -> ActionResult:
    """Rebuild a lost live edit table from its durable copy and the action log.

    Durable rows hold every action up to their ``src_updated_at``
    (``synced_at`` where that is null), so each key replays only its later
    actions on top; keys without a durable row replay them all. The result
    depends on nothing else, so restoring again gives the same table.
    """
    keys = list(spec.keys)
    prior = durable.select(
        *keys, *spec.stored, "is_new", "is_deleted", "editor", F.coalesce("src_updated_at", "synced_at").alias("updated_at")
    )
    checkpoint_root(actions.sparkSession)
    v = validate(actions, spec).checkpoint()
    hot = skew.hot_keys(v.select(*keys), keys)
    held = prior.select(*keys, F.col("updated_at").alias("held_until"))
    later = skew.salted_join(v, held, keys, hot, "seq").where("held_until IS NULL OR held_until < ts").drop("held_until")
    return apply_validated(later, source, prior, spec, hot)


def undo_edits(actions: DataFrame, source: DataFrame, prior: DataFrame, undone: Column, at, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """The live edit table after ``actions``, corrected as if those that ``undone`` selects had not been made.

    Only keys that such an action names can differ, so only their actions are
    applied a second time. No edit row is removed: an object that would not
    exist becomes a tombstone, and an edit row that would not exist loses its
    overrides. Corrected rows are stamped with the editor ``undo`` and ``at``,
    so that a later merge carries them on; all others stay whole.
    """
    keys = list(spec.keys)
    values = [*spec.stored, "is_new", "is_deleted"]
    checkpoint_root(actions.sparkSession)
    v = validate(actions, spec).withColumn("undone", F.coalesce(undone, F.lit(False))).checkpoint()
    named = v.where("undone").select(*keys).distinct()
    others = v.where("NOT undone").join(named, keys, "left_semi")
    actual = apply_validated(v, source, prior, spec).edits
    wanted = apply_validated(others, source, prior.join(named, keys, "left_semi"), spec).edits
    wanted = wanted.select(*keys, F.lit(True).alias("w__in"), *[F.col(c).alias(f"w__{c}") for c in values])

    # Keys that nobody's undone action names keep their row; the others take the wanted one.
    j = actual.join(named.withColumn("named", F.lit(True)), keys, "left").join(wanted, keys, "left")
    there, gone = F.col("w__in").isNotNull(), F.col("named") & F.col("w__in").isNull()
    right = {p: F.when(there, F.col(f"w__{p}")).when(gone & ~F.col("is_new"), F.lit(None)).otherwise(F.col(p)) for p in spec.stored}
    right["is_new"] = F.when(there, F.col("w__is_new")).otherwise(F.col("is_new"))
    right["is_deleted"] = F.when(there, F.col("w__is_deleted")).when(gone, F.col("is_new")).otherwise(F.col("is_deleted"))
    corrected = j.withColumns({f"r__{c}": right[c] for c in values})
    changed = ~reduce(and_, [F.col(c).eqNullSafe(F.col(f"r__{c}")) for c in values])
    return corrected.select(
        *keys,
        *[F.col(f"r__{c}").alias(c) for c in values],
        F.when(changed, F.lit("undo")).otherwise(F.col("editor")).alias("editor"),
        F.when(changed, F.lit(at).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def overwritten_edits(decided: DataFrame, within: str = "INTERVAL 1 DAY", properties=("salary", "status"), spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Edits that another editor replaced by a different value soon after.

    ``decided`` are actions with their outcome and payload (:func:`decide`).
    A touch is an accepted edit that gives a property or a revert that names
    it; each is compared with the next touch of the same key and property,
    at most ``within`` away. Values are text, null for a revert. The rows of
    hot keys are cut into ranges (:mod:`palimpsest.operators.ordered`).
    """
    keys = [*spec.keys, "property"]
    op = F.col("op")
    touches = [
        F.struct(
            F.lit(p).alias("property"),
            F.when(op == "edit", as_text(F.col(f"n_{p}"), spark_type(spec.prop(p).dtype))).alias("value"),
            F.coalesce(F.when(op == "edit", F.col(f"n_{p}").isNotNull()).when(op == "revert", F.col("property") == p), F.lit(False)).alias("touched"),
        )
        for p in properties
    ]
    checkpoint_root(decided.sparkSession)
    rows = decided.where("outcome = 'ok'").select(*spec.keys, "seq", "ts", "editor", F.explode(F.array(*touches)).alias("t")).where("t.touched")
    rows = rows.select(*spec.keys, "t.property", "t.value", "seq", "ts", "editor").checkpoint()
    near = ordered.with_neighbour(ordered.with_ranges(rows, keys, "seq"), keys, "seq", ["seq", "ts", "editor", "value"], "next", after=True)
    replaced = ~F.col("editor").eqNullSafe(F.col("next.editor")) & ~F.col("value").eqNullSafe(F.col("next.value"))
    soon = F.expr(f"next.ts BETWEEN ts - {within} AND ts + {within}")
    following = [F.col(f"next.{c}").alias(f"next_{c}") for c in ("seq", "editor", "value")]
    return near.where(F.col("next").isNotNull() & replaced & soon).select(*keys, "seq", "editor", "value", *following)


def no_edits(spark: SparkSession, spec: ObjectType) -> DataFrame:
    """The live edit table of a type that nobody has edited yet."""
    return spark.createDataFrame([], spec.live_schema())


def create_objects(actions: DataFrame, source: DataFrame, prior: DataFrame, spec: ObjectType = EMPLOYEE) -> ActionResult:
    """Insert created objects under fresh or supplied namespaced keys; never the source."""
    return apply_actions(actions, source, prior, spec, ops=("create",))


def edit_objects(actions: DataFrame, source: DataFrame, prior: DataFrame, spec: ObjectType = EMPLOYEE) -> ActionResult:
    """Sparse upserts of editable properties on visible objects."""
    return apply_actions(actions, source, prior, spec, ops=("edit",))


def revert_property(actions: DataFrame, source: DataFrame, prior: DataFrame, spec: ObjectType = EMPLOYEE) -> ActionResult:
    """Clear one override per action so the current source value shows again."""
    return apply_actions(actions, source, prior, spec, ops=("revert",))


def delete_objects(actions: DataFrame, source: DataFrame, prior: DataFrame, spec: ObjectType = EMPLOYEE) -> ActionResult:
    """Tombstone visible objects, keeping their overrides."""
    return apply_actions(actions, source, prior, spec, ops=("delete",))


def check_targets(actions: DataFrame, visible: DataFrame, spec: ObjectType = EMPLOYEE) -> DataFrame:
    """Edit and delete actions, each with whether its key is a visible object.

    The probe reads the given state, not the effect of earlier actions.
    """
    keys = list(spec.keys)
    a = distinct_actions(actions.where(F.col("op").isin("edit", "delete"))).select("seq", *keys)
    vis = visible.select(*keys).withColumn("found", F.lit(True))
    return a.join(vis, keys, "left").select("seq", *keys, F.coalesce("found", F.lit(False)).alias("found"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def editor_activity(outcomes: DataFrame) -> DataFrame:
    """Actions per editor, UTC day and outcome; a null editor is its own group."""
    return outcomes.groupBy(F.col("editor"), utc_day(F.col("ts")).alias("day"), F.col("outcome")).agg(
        F.count(F.lit(1)).alias("actions")
    )


def approx_edit_reach(actions: DataFrame, key: str = "employee_id", rsd: float = 0.01) -> DataFrame:
    """Per UTC day, HyperLogLog estimates of distinct targets and editors."""
    return actions.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("objects"),
        F.approx_count_distinct("editor", rsd).cast("double").alias("editors"),
    )
