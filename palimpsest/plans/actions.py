"""Jobs over the employee action log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.operators import actions as act
from palimpsest.operators import reconcile as rc
from palimpsest.plans import views
from palimpsest.session import work_path
from palimpsest.sources.tables import read_table, scan, write_once, write_table
from palimpsest.spec import EMPLOYEE, ObjectType

UTC = dt.timezone.utc
UNDO_SPAN = (dt.datetime(2026, 2, 9, tzinfo=UTC), dt.datetime(2026, 2, 16, tzinfo=UTC))
UNDO_TIME = dt.datetime(2026, 3, 3, tzinfo=UTC)


def action_log(spark: SparkSession, root: str) -> DataFrame:
    """The employee action log."""
    return scan(spark, root, "employee_actions")


def apply_log(spark: SparkSession, root: str, ops=None, log: DataFrame | None = None) -> act.ActionResult:
    """Apply the employee action log (or ``log``) to the live edits; returns edits and outcomes."""
    log = action_log(spark, root) if log is None else log
    return act.apply_actions(log, views.base(spark, root), views.live_edits(spark, root), EMPLOYEE, ops)


def validate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct action with its validity, first failed rule and normalised payload."""
    return act.validate_actions(action_log(spark, root))


def apply_actions(spark: SparkSession, root: str) -> DataFrame:
    """The new live edit table after every logged action, in seq order."""
    return apply_log(spark, root).edits


def apply_object_log(log: DataFrame, source: DataFrame, spec: ObjectType, prior: DataFrame | None = None, out: str | None = None) -> act.ActionResult:
    """Apply an action log to objects of any declared type and store the result.

    ``log`` has the key and payload columns of ``spec`` as text. ``prior`` is
    the live edit table so far (none by default). The new edit table and the
    outcome of every action are written under ``out`` as ``edits`` and
    ``outcomes`` and read back; the source is only read.
    """
    spark = log.sparkSession
    out = out or work_path(spark, f"{spec.name}-actions")
    prior = act.no_edits(spark, spec) if prior is None else prior
    v = write_table(act.validate(log, spec), f"{out}/validated")
    decided = write_table(act.decide(v, source, prior, spec), f"{out}/outcomes")
    return act.ActionResult(edits=write_table(act.state_after(decided, prior, spec), f"{out}/edits"), outcomes=decided)


def restore_live_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the live edit table from the durable edits and later actions, write it and read it back."""
    edits = act.restore_edits(views.durable_edits(spark, root), action_log(spark, root), views.base(spark, root)).edits
    return write_table(edits, f"{out or work_path(spark, 'restored-edits')}/employee_write")


def undo_editor(spark: SparkSession, root: str, editor: str = "u00002@staff.test", span=UNDO_SPAN, at: dt.datetime = UNDO_TIME, out: str | None = None) -> DataFrame:
    """The live edits with everything undone that one editor did in a period, written and read back."""
    theirs = (F.col("editor") == editor) & (F.col("ts") >= F.lit(span[0])) & (F.col("ts") < F.lit(span[1]))
    edits = act.undo_edits(action_log(spark, root), views.base(spark, root), views.live_edits(spark, root), theirs, at)
    return write_table(edits, f"{out or work_path(spark, 'undone-edits')}/employee_write")


def overwritten_edits(spark: SparkSession, root: str, within: str = "INTERVAL 1 DAY") -> DataFrame:
    """Salary and status edits that another editor replaced by a different value within a time."""
    v = write_table(act.validate(action_log(spark, root)), f"{work_path(spark, 'overwritten-edits')}/validated")
    return act.overwritten_edits(act.decide(v, views.base(spark, root), views.live_edits(spark, root)), within)


def action_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every distinct logged action, with its resolved target key."""
    return apply_log(spark, root).outcomes.select("seq", "op", "logged_key", "employee_id", "outcome")


def create_objects(spark: SparkSession, root: str) -> DataFrame:
    """The live edits after the logged create actions."""
    return act.create_objects(action_log(spark, root), views.base(spark, root), views.live_edits(spark, root)).edits


def edit_objects(spark: SparkSession, root: str) -> DataFrame:
    """The live edits after the logged edit actions."""
    return act.edit_objects(action_log(spark, root), views.base(spark, root), views.live_edits(spark, root)).edits


def revert_property(spark: SparkSession, root: str) -> DataFrame:
    """The live edits after the logged revert actions."""
    return act.revert_property(action_log(spark, root), views.base(spark, root), views.live_edits(spark, root)).edits


def delete_objects(spark: SparkSession, root: str) -> DataFrame:
    """The live edits after the logged delete actions."""
    return act.delete_objects(action_log(spark, root), views.base(spark, root), views.live_edits(spark, root)).edits


def check_targets(spark: SparkSession, root: str) -> DataFrame:
    """Edit and delete actions with whether their target is visible now."""
    visible = rc.visible_keys(views.employee_mirror(spark, root), views.live_edits(spark, root), views.EMPLOYEE)
    return act.check_targets(action_log(spark, root), visible)


def objects_as_of(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 2, 16, tzinfo=UTC)) -> DataFrame:
    """The analytic view rebuilt from the actions strictly before ``as_of``."""
    log = action_log(spark, root).where(F.col("ts") < F.lit(as_of))
    edits = write_table(apply_log(spark, root, log=log).edits, f"{work_path(spark, 'edits-as-of')}/employee_write")
    return rc.reconcile(views.base(spark, root), edits, EMPLOYEE)


def editor_activity(spark: SparkSession, root: str) -> DataFrame:
    """Actions per editor, UTC day and outcome."""
    return act.editor_activity(apply_log(spark, root).outcomes)


def approx_edit_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated daily distinct targets and editors of the action log."""
    return act.approx_edit_reach(action_log(spark, root))


def apply_rounds(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Apply the log in UTC-day rounds, each from the previous round's table.

    Keys do not depend on each other, so all rounds of a key are worked off
    together and the time does not grow with the number of days. The outcome of
    every action and the edit table of every round (:func:`edits_after_round`)
    are written under ``out``. Run again with the same ``out`` after a failure,
    it reuses the tables that were finished. Returns the last edit table, all
    outcomes and the days.
    """
    out = out or work_path(spark, "action-rounds")
    prior = views.live_edits(spark, root)
    log = write_once(spark, f"{out}/validated", lambda: act.by_day(act.validate(action_log(spark, root), EMPLOYEE)))
    decided = write_once(spark, f"{out}/outcomes", lambda: act.decide(log, views.base(spark, root), prior, EMPLOYEE, order="turn"))
    versions = write_once(spark, f"{out}/edits", lambda: act.edit_versions(decided, prior, EMPLOYEE))
    days = decided.select(act.utc_day(F.col("ts")).alias("day")).distinct().orderBy("day").collect()
    outcomes = decided.select("seq", "ts", "editor", "op", "employee_id", "logged_key", "outcome")
    return act.edits_after(versions), outcomes, [r["day"].isoformat() for r in days]


def edits_after_round(spark: SparkSession, out: str, day: str) -> DataFrame:
    """The whole edit table that the round of ``day`` left, from what :func:`apply_rounds` wrote under ``out``."""
    return act.edits_after(read_table(spark, f"{out}/edits"), dt.date.fromisoformat(day))


def apply_action_rounds(spark: SparkSession, root: str) -> DataFrame:
    """The live edits after applying the log in daily rounds."""
    return apply_rounds(spark, root)[0]
