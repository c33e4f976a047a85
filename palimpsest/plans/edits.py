"""Jobs over the live and durable employee edit tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from palimpsest.operators import edits as ed
from palimpsest.operators import reconcile as rc
from palimpsest.operators import source as src
from palimpsest.plans import source as source_plans
from palimpsest.plans import views
from palimpsest.session import work_path
from palimpsest.sources import parts
from palimpsest.sources.tables import read_live_edits, write_table
from palimpsest.spec import EMPLOYEE

UTC = dt.timezone.utc
BRIDGE_TIME = dt.datetime(2026, 3, 3, tzinfo=UTC)


def merge_edits(spark: SparkSession, root: str, synced_at=BRIDGE_TIME) -> DataFrame:
    """The durable edits after a newer-wins merge of the live edits."""
    return ed.merge_edits(views.durable_edits(spark, root), views.live_edits(spark, root), synced_at)


def sync_status(spark: SparkSession, root: str) -> DataFrame:
    """Size and freshness of the durable edits."""
    return ed.sync_status(views.durable_edits(spark, root))


def pending_edit_sync(spark: SparkSession, root: str) -> DataFrame:
    """Live edits the next bridge run would write, and why."""
    return ed.pending_sync(views.live_edits(spark, root), views.durable_edits(spark, root))


def orphaned_edits(spark: SparkSession, root: str) -> DataFrame:
    """Durable non-created edits whose source key is gone."""
    return ed.orphaned_edits(views.base(spark, root), views.durable_edits(spark, root))


def edit_audit(spark: SparkSession, root: str, synced_at=BRIDGE_TIME) -> DataFrame:
    """Per key and column, what the next bridge merge changes in the durable edits."""
    before = views.durable_edits(spark, root)
    return ed.edit_audit(before, merge_edits(spark, root, synced_at))


def overlay_gold_drift(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose live view differs from the analytic view."""
    return ed.view_drift(views.employee_mirror(spark, root), views.live_edits(spark, root), views.durable_edits(spark, root))


def run_bridge(spark: SparkSession, root: str, out: str | None = None, synced_at=BRIDGE_TIME) -> DataFrame:
    """Copy live edits into the durable table under the newer-wins rule.

    The live table is read in its declared schema; an empty live table
    skips the write and keeps the durable table as it is.
    """
    out = out or work_path(spark, "edit-bridge")
    live = read_live_edits(views.live_edits(spark, root), EMPLOYEE)
    durable = views.durable_edits(spark, root)
    if live.isEmpty():
        return durable
    return write_table(ed.merge_edits(durable, live, synced_at), f"{out}/employee_app_changes")


def edit_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the bridge merge and report the durable table's sync status."""
    return ed.sync_status(run_bridge(spark, root))


def run_purge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the live edits without merged rows that override nothing."""
    out = out or work_path(spark, "purge-edits")
    kept = ed.purge_edits(views.live_edits(spark, root), views.durable_edits(spark, root))
    return write_table(kept, f"{out}/employee_write")


def purge_edits(spark: SparkSession, root: str) -> DataFrame:
    """The live edits after the purge, read back."""
    return run_purge(spark, root)


def run_drop_all(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write empty live and durable edit tables, keeping their schemas."""
    out = out or work_path(spark, "drop-edits")
    live = write_table(ed.empty_like(views.live_edits(spark, root)), f"{out}/employee_write")
    durable = write_table(ed.empty_like(views.durable_edits(spark, root)), f"{out}/employee_app_changes")
    return live, durable


def drop_all_edits(spark: SparkSession, root: str) -> DataFrame:
    """Empty both edit tables and return the analytic view, now the source itself."""
    _, durable = run_drop_all(spark, root)
    return rc.reconcile(views.base(spark, root), durable, EMPLOYEE)


def materialize(objects: DataFrame, path: str, columns=None, keys=("employee_id",)) -> DataFrame:
    """Write the chosen columns of a view to ``path``; the key is always kept.

    The new rows replace those written there before for every later
    ``read_table``.
    """
    cols = list(keys) + [c for c in (columns or objects.columns) if c not in keys]
    return write_table(objects.select(*cols), path)


def materialize_objects(spark: SparkSession, root: str, columns=None, path: str | None = None) -> DataFrame:
    """Write the analytic view to ``path`` (by default a new folder) and read it back."""
    view = views.reconcile(spark, root)
    return materialize(view, path or f"{work_path(spark, 'materialized')}/employee_gold", columns)


def refresh_view(path: str, schema, new_source: DataFrame, new_durable: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Recompute a materialized analytic view only for ``changed_keys``.

    The view at ``path`` is stored by :func:`parts.write_parts`. Parts
    without a changed key are neither read nor written. In the others, rows
    of other keys are carried over, and the changed keys are reconciled again
    from inputs narrowed to them by semi joins. The narrowed inputs and the
    new rows are stored on the way, so that no task sorts for all joins at once.
    """
    spark = new_source.sparkSession
    (key,) = EMPLOYEE.keys
    changed = changed_keys.select(key).distinct()
    number = len(parts.newest_versions(spark, path))
    touched = [r.part for r in changed.select(parts.part_of([key], number).alias("part")).distinct().collect()]
    if touched:
        out = work_path(spark, "refreshed-keys")
        source = write_table(new_source.select(key, *EMPLOYEE.stored).join(changed, key, "left_semi"), f"{out}/source")
        durable = write_table(new_durable.join(changed, key, "left_semi"), f"{out}/durable")
        fresh = write_table(rc.reconcile(source, durable, EMPLOYEE), f"{out}/fresh")
        carried = parts.read_parts(spark, path, schema, touched).join(changed, key, "left_anti")
        only = spark.createDataFrame([(p,) for p in touched], "part int")
        parts.write_parts(carried.unionByName(fresh.select(*carried.columns)), path, [key], only, number)
    return parts.read_parts(spark, path, schema)


def refresh_materialized(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a materialized view after the refresh batches and the bridge merge, for changed keys only."""
    out = work_path(spark, "materialized-refresh")
    view = views.reconcile(spark, root)
    parts.write_parts(view, f"{out}/employee_gold", EMPLOYEE.keys)
    refresh = source_plans.refresh_batches(spark, root)
    new_source = write_table(source_plans.refreshed_source(spark, root), f"{out}/employee_base")
    durable, live = views.durable_edits(spark, root), views.live_edits(spark, root)
    applied = refresh.join(src.rejected_batches(refresh), src.RUN, "left_anti").where("employee_id is not null")
    changed = write_table(applied.select("employee_id").unionByName(ed.merged_keys(durable, live)).distinct(), f"{out}/changed")
    new_durable = write_table(ed.merge_edits(durable, live, BRIDGE_TIME), f"{out}/employee_app_changes")
    return refresh_view(f"{out}/employee_gold", view.schema, new_source, new_durable, changed)


def redundant_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Live overrides equal to the latest source value, which change nothing today."""
    return ed.redundant_overrides(views.employee_mirror(spark, root), views.live_edits(spark, root))
