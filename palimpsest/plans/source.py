"""Jobs that ingest, refresh and report on the employee source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from palimpsest.operators import reconcile as rc
from palimpsest.operators import source as src
from palimpsest.plans import views
from palimpsest.session import work_path
from palimpsest.sources.tables import scan, write_table
from palimpsest.spec import EMPLOYEE

UTC = dt.timezone.utc
WATCHED = ("emp-0000000042",)


def refresh_batches(spark: SparkSession, root: str) -> DataFrame:
    """The incoming refresh batches."""
    return scan(spark, root, "employee_refresh")


def stamp_run(spark: SparkSession, root: str, run_id: str = "run-0001", run_ts=dt.datetime(2026, 3, 1, tzinfo=UTC)) -> DataFrame:
    """The refresh rows stamped with one run id and load time."""
    return src.stamp_run(refresh_batches(spark, root), run_id, run_ts)


def _one_batch(spark: SparkSession, root: str, run_id: str | None) -> DataFrame:
    refresh = refresh_batches(spark, root)
    run_id = run_id or src.earliest_batch(refresh)
    return refresh.where(refresh[src.RUN] == run_id)


def upsert_source(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The source after a keyed upsert of one refresh batch (the earliest by default)."""
    return src.upsert_source(views.base(spark, root), _one_batch(spark, root, run_id))


def append_source(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The source with one refresh batch appended (the earliest by default)."""
    return src.append_source(views.base(spark, root), _one_batch(spark, root, run_id))


def run_summary(spark: SparkSession, root: str, run_id: str | None = None, watched_keys=WATCHED) -> DataFrame:
    """A summary of one ingest run (the largest by default)."""
    base = views.base(spark, root)
    run_id = run_id or src.run_by_size(base, largest=True)
    return src.run_summary(base, run_id, list(watched_keys))


def run_rows(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The rows of one ingest run (the smallest by default)."""
    base = views.base(spark, root)
    run_id = run_id or src.run_by_size(base, largest=False)
    return src.run_rows(base, run_id)


def duplicate_source_keys(spark: SparkSession, root: str) -> DataFrame:
    """Source keys found in more than one row."""
    return src.duplicate_source_keys(views.base(spark, root))


def refreshed_source(spark: SparkSession, root: str) -> DataFrame:
    """The source after every refresh batch, rejected ones skipped (lazy)."""
    return src.refresh_source(views.base(spark, root), refresh_batches(spark, root))


def run_refresh_job(spark: SparkSession, root: str, out: str | None = None, watched_keys=WATCHED) -> tuple[DataFrame, DataFrame]:
    """Write the refreshed source under ``out`` and summarise each batch against it.

    Refresh rows without a key are kept aside in ``out/refused``.
    """
    out = out or work_path(spark, "source-refresh")
    refresh = refresh_batches(spark, root)
    write_table(refresh.where("employee_id IS NULL"), f"{out}/refused")
    new_base = write_table(refreshed_source(spark, root), f"{out}/employee_base")
    return new_base, src.batch_summary(new_base, refresh, list(watched_keys))


def source_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply every refresh batch as a keyed upsert and summarise each batch."""
    return run_refresh_job(spark, root)[1]


def run_trickle_job(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Append the refresh batches to the source without key checks.

    Only the new rows are written, to ``out/appended``, and those without a
    key to ``out/refused``. Returns the whole source and the refused rows.
    """
    out = out or work_path(spark, "source-trickle")
    base = views.base(spark, root)
    fresh, refused = src.trickle_rows(base, refresh_batches(spark, root))
    refused = write_table(refused, f"{out}/refused")
    return base.unionByName(write_table(fresh, f"{out}/appended")), refused


def source_trickle_job(spark: SparkSession, root: str) -> DataFrame:
    """Append every refresh batch without key checks and return the new source."""
    return run_trickle_job(spark, root)[0]


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-order upstream change rows applied by sequence, deletes kept as tombstones."""
    return src.apply_changes(views.employee_mirror(spark, root), scan(spark, root, "employee_feed"))


def source_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Before-and-after rows of keys that the refresh batches change."""
    before = views.employee_mirror(spark, root)
    after = rc.mirror(refreshed_source(spark, root), EMPLOYEE)
    return src.change_feed(before, after)


def masked_source_changes(spark: SparkSession, root: str) -> DataFrame:
    """Source updates hidden by a durable override or tombstone."""
    return src.masked_changes(source_change_feed(spark, root), views.durable_edits(spark, root))


def source_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each employee in the upstream changes, with the time it was valid."""
    return src.version_history(scan(spark, root, "employee_feed"))
