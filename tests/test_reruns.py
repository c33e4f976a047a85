"""Jobs that write tables can be run again after a failure, and readers see the newest finished rows."""

import datetime as dt
from pathlib import Path

from palimpsest.plans import actions, edits, links, source
from palimpsest.sources.tables import read_table, write_table


def leave_half_written(table: Path):
    """What a write that stopped midway leaves: a part file that is no Parquet, and no success marker."""
    half = table / f"v={2**62}"
    half.mkdir(parents=True)
    (half / "part-00000.parquet").write_bytes(b"PAR1")


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_newest_finished_version_is_read(spark, tmp_path):
    path = str(tmp_path / "t")
    assert read_table(spark, path) is None
    leave_half_written(tmp_path / "t")
    assert read_table(spark, path) is None
    for n in (3, 2):
        assert write_table(spark.range(n), path).count() == n
        assert read_table(spark, path).count() == n


def test_materializing_again_replaces_the_rows(spark, tmp_path):
    path = str(tmp_path / "gold")
    for keys in (["e1", "e2"], ["e3"]):
        rows = spark.createDataFrame([(k, "Ann") for k in keys], "employee_id string, first_name string")
        assert ids(edits.materialize(rows, path, ["first_name"])) == keys
        assert ids(read_table(spark, path)) == keys


def test_rounds_resume_after_a_half_written_round(spark, sf001, tmp_path):
    whole, _, folders = actions.apply_rounds(spark, sf001, str(tmp_path / "whole"))
    first = Path(folders[0]).name
    leave_half_written(tmp_path / "again" / "validated")
    leave_half_written(tmp_path / "again" / first / "outcomes")
    leave_half_written(tmp_path / "again" / first / "edits")
    leave_half_written(tmp_path / "again" / "outcomes")
    leave_half_written(tmp_path / "again" / "edits")
    again, outcomes, _ = actions.apply_rounds(spark, sf001, str(tmp_path / "again"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert outcomes.count() == outcomes.select("seq").distinct().count() > 0


def test_accepted_edit_batch_can_be_applied_again(spark, sf001, tmp_path):
    log = actions.apply_log(spark, sf001).outcomes.where("op = 'edit' AND outcome = 'ok'")
    start = log.orderBy("seq").first()["ts"].replace(tzinfo=dt.timezone.utc)
    span = (start, start + dt.timedelta(microseconds=1))
    out = str(tmp_path / "batch")
    for _ in range(2):
        row = links.apply_edit_batch(spark, sf001, *span, out=out).first()
        assert row["accepted"] and row["actions"] > 0
    employee_write, assignment_write = links.committed_batch(spark, out)
    assert employee_write.where(employee_write.updated_at == start).count() > 0
    assert assignment_write.count() == links.link_edits(spark, sf001).count()


def test_refresh_keeps_rows_without_a_key_aside(spark, sf001, tmp_path):
    out = str(tmp_path / "refresh")
    base, _ = source.run_refresh_job(spark, sf001, out)
    missing = source.refresh_batches(spark, sf001).where("employee_id IS NULL").count()
    assert read_table(spark, f"{out}/refused").count() == missing
    assert base.where("employee_id IS NULL").count() == 0


def test_trickle_writes_only_new_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "trickle")
    before = source.views.base(spark, sf001).count()
    for _ in range(2):
        base, _ = source.run_trickle_job(spark, sf001, out)
        assert base.count() == before + read_table(spark, f"{out}/appended").count()
