"""Streams equal their batch forms across splits, a restart and a replayed file."""

import pyarrow.parquet as pq
from palimpsest.operators import skew
from palimpsest.plans import views
from palimpsest.spec import EMPLOYEE
from palimpsest.streaming import sinks

DRAIN = {"availableNow": True}


def split_by_arrival(path, order_col, folder, parts):
    """Write a table as ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(path).sort_by(order_col)
    n = table.num_rows
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = folder / f"part-{i:04d}.parquet"
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def stage(tmp_path, name, path, order_col, parts):
    """Split a table into files kept aside, to be moved into the stream folder in steps."""
    aside = split_by_arrival(path, order_col, tmp_path / f"{name}-aside", parts)
    live = tmp_path / f"{name}-in"
    live.mkdir()
    return aside, live


def release(paths, live):
    for p in paths:
        (live / p.name).write_bytes(p.read_bytes())


def forget_last_commit(checkpoint):
    """Leave a stream as if it had stopped after writing its last batch and before noting that."""
    last = max((checkpoint / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)


def sorted_rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_state_so_far_is_not_broadcast(spark, tmp_path):
    start = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), (None, 1)], "k string, v int")
    sinks.write_changes(spark.createDataFrame([("a", 2), ("c", 2)], start.schema), str(tmp_path), 0)
    sinks.write_changes(spark.createDataFrame([("a", 3)], start.schema), str(tmp_path), 1)
    now = sinks.read_current(spark, str(tmp_path), start, ["k"])
    assert sorted_rows(now, ["k", "v"]) == [("a", 3), ("b", 1), ("b", 1), ("c", 2), (None, 1)]
    hot = spark.createDataFrame([("b", True)], "k string, __hot boolean")
    joined = skew.salted_join(start, now.distinct().withColumnRenamed("v", "w"), ["k"], hot, "v")
    assert sorted_rows(joined, ["k", "v", "w"]) == [("a", 1, 3), ("b", 1, 1), ("b", 1, 1), (None, 1, None)]
    for df in (now, joined.drop("v")):
        assert "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()
