"""Hard negatives for contrastive training: rows of another label that score close to an anchor's own positives.

Anchors are clustered by direction. For each cluster, a task sorts its share
of all rows once by an upper bound of their score with any member: the row's
length times the cosine of its angle to the cluster's axis, less the widest
angle of a member. All members walk that list in strips and stop where the
bound falls below what they still need, so what they skip cannot matter and
results are exact. Shares of rows and blocks of anchors are bounded and meet
in tasks of their own; only each anchor's best few rows leave a task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.session import checkpoint_root

#: Anchors that clusters are fitted on, and how many clusters. Both change speed and not results.
SAMPLE, CLUSTERS = 4096, 32
#: Rows and anchors that meet in one task.
ROWS_A_TASK, ANCHORS_A_TASK = 1 << 16, 1 << 14
#: Rows of a list that are scored at a time: at first and at most; and scores that are held at a time.
STRIP, LONGEST_STRIP, HELD = 256, 4096, 1 << 21
#: Inner products up to this size are exact in double precision.
EXACT = 2.0**53
#: Scores kept for each anchor: all those from ``low`` to ``high``, under the name ``key``.
WANTED = "array<struct<key: long, low: double, high: double>>"


class Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    data: np.ndarray
    lengths: np.ndarray


def scaled(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A matrix of ``floor(256 * x)``; shorter rows end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(256 * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def _width(table: pa.Table) -> int:
    return pc.max(pc.list_value_length(table["embedding"])).as_py()


def _vectors(table: pa.Table, width: int) -> Vectors:
    """The table's rows, once for each id: of rows that share one, the least by label and components."""
    ids = table["vec_id"].to_numpy()
    if len(np.unique(ids)) < len(ids):
        rows = table.select(["vec_id", "label", "embedding"]).to_pylist()
        order = sorted(range(len(rows)), key=lambda i: tuple(rows[i].values()))
        table = table.take(sorted({rows[i]["vec_id"]: i for i in reversed(order)}.values()))
        ids = table["vec_id"].to_numpy()
    data = scaled(table["embedding"])
    data = np.pad(data, ((0, 0), (0, width - data.shape[1])))
    return Vectors(ids, table["label"].to_numpy(), data, np.linalg.norm(data, axis=1))


def fit_axes(data: np.ndarray, clusters: int = CLUSTERS, rounds: int = 8) -> np.ndarray:
    """Axes of direction clusters, by spherical k-means from evenly spaced rows."""
    unit = data / np.maximum(np.linalg.norm(data, axis=1, keepdims=True), 1e-300)
    axes = unit[np.linspace(0, len(unit) - 1, min(clusters, len(unit)), dtype=int)]
    for _ in range(rounds if len(unit) else 0):
        own = (unit @ axes.T).argmax(axis=1)
        sums = np.zeros_like(axes)
        np.add.at(sums, own, unit)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        axes = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), axes)
    return axes


def upper_bounds(members: np.ndarray, rows: Vectors) -> np.ndarray:
    """For each row, the most that its score with any member can be, for each unit of the member's length."""
    unit = members / np.maximum(np.linalg.norm(members, axis=1, keepdims=True), 1e-300)
    axis = unit.sum(axis=0)
    axis /= max(np.linalg.norm(axis), 1e-300)
    widest = np.arccos(np.clip(unit @ axis, -1, 1)).max()
    angle = np.arccos(np.clip(rows.data @ axis / np.maximum(rows.lengths, 1e-300), -1, 1))
    # The small addition covers what arccos loses near 1.
    return rows.lengths * (np.cos(np.maximum(angle - widest, 0)) + 1e-6)


def best_in_list(anchors: Vectors, rows: Vectors, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each wish: its number, the row's id and the score.

    Wish ``i`` belongs to anchor ``owner[i]`` and takes scores from ``low[i]``
    to ``high[i]`` of other rows with the same label, or with another one.
    The anchors are one cluster and share one sorted list.
    """
    bounds = upper_bounds(anchors.data, rows)
    order = np.argsort(-bounds, kind="stable")
    wish, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    need, at, strip = low.copy(), 0, STRIP
    while at < len(order):
        open_ = np.flatnonzero(bounds[order[at]] * anchors.lengths[owner] >= need)
        if not len(open_):
            break
        part = order[at : at + min(strip, max(16, HELD // len(open_)))]
        members, row = np.unique(owner[open_], return_inverse=True)
        products = anchors.data[members] @ rows.data[part].T
        fits = (anchors.labels[members][:, None] == rows.labels[part]) == same
        products[~fits | (anchors.ids[members][:, None] == rows.ids[part])] = -np.inf
        own = products[row]
        hit, column = np.nonzero((own >= need[open_][:, None]) & (own <= high[open_][:, None]))
        wish = np.concatenate([wish, open_[hit]])
        ids = np.concatenate([ids, rows.ids[part[column]]])
        scores = np.concatenate([scores, own[hit, column]])
        by = np.lexsort((ids, -scores, wish))
        wish, ids, scores = wish[by], ids[by], scores[by]
        rank = np.arange(len(wish)) - np.searchsorted(wish, wish)
        need[wish[rank == k - 1]] = scores[rank == k - 1]
        wish, ids, scores = wish[rank < k], ids[rank < k], scores[rank < k]
        at, strip = at + len(part), min(2 * strip, LONGEST_STRIP)
    return wish, ids, scores


def _blocks(sizes: dict[int, int]) -> list[tuple[int, int]]:
    """For each cluster its first block and how many it is spread over, so that none exceeds ANCHORS_A_TASK."""
    out, block, held = [], 0, 0
    for cluster in range(max(sizes, default=-1) + 1):
        n = sizes.get(cluster, 0)
        if held + n > ANCHORS_A_TASK and held:
            block, held = block + 1, 0
        spread = max(1, -(-n // ANCHORS_A_TASK))
        out.append((block, spread))
        block, held = (block + spread, 0) if spread > 1 else (block, held + n)
    return out


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows for each key that anchors want: ``anchor_id``, ``key``, ``rank``, ``vec_id`` and ``score``."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(anchors):
            width = max(map(_width, (rows, anchors)))
            found = _vectors(rows, width)
            for cluster in np.unique(anchors["cluster"].to_numpy()):
                own = anchors.filter(pc.equal(anchors["cluster"], int(cluster)))
                members, wanted = _vectors(own, width), own["wanted"].combine_chunks()
                wishes = wanted.flatten()
                owner = np.repeat(np.arange(len(own)), wanted.value_lengths().to_numpy())
                key, low, high = (wishes.field(name).to_numpy() for name in ("key", "low", "high"))
                wish, ids, scores = best_in_list(members, found, owner, low, high, k, same)
                out.append(pa.table({"anchor_id": members.ids[owner[wish]], "key": key[wish], "vec_id": ids, "score": scores.astype(np.int64)}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "key", "vec_id", "score")})

    rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    anchors = anchors.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    best = rows.groupBy("part", "block").cogroup(anchors.groupBy("part", "block")).applyInArrow(search, "anchor_id long, key long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)


def _sound(vectors: DataFrame) -> DataFrame:
    """Rows without nulls whose components are finite and whose scores are exact."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.lit(256.0) * x, F.lit(2.0)) + F.lit(1.0))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL")
    return rows.where(F.col("embedding").isNotNull() & finite & (length < EXACT / 4))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; scores are inner
    products of ``floor(256 * x)``. An anchor's positives are its
    ``positives`` best other rows of its label. For each, the ``negatives``
    best rows of other labels follow whose score is ``least`` to ``most``
    percent of the positive's; ties go to the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null in any of these columns or a component that is null or
    not finite take no part, nor do vectors longer than about 370,000, whose
    scores would not be exact. Shorter lists count as ending in zeros. Of
    rows that share an id one takes part. An anchor without positives, or
    without negatives in that range, gives no row.
    """
    checkpoint_root(vectors.sparkSession)
    rows = _sound(vectors)
    least_row = F.min(F.struct("label", "embedding")).alias("row")
    anchors = _sound(vectors.where(is_anchor)).groupBy("vec_id").agg(least_row).select("vec_id", "row.*")
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    axes = fit_axes(scaled(sample["embedding"]))

    def assigned(batches):
        for batch in batches:
            data = scaled(batch.column("embedding"))[:, : axes.shape[1]]
            cluster = (data @ axes[:, : data.shape[1]].T).argmax(axis=1) if len(axes) else np.zeros(len(data), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster, pa.int32())], [*batch.schema.names, "cluster"])

    kind = dict(rows.dtypes)["embedding"]
    anchors = anchors.mapInArrow(assigned, f"vec_id long, label long, embedding {kind}, cluster int").checkpoint()
    layout = _blocks({r[0]: r[1] for r in anchors.groupBy("cluster").count().collect()}) or [(0, 1)]
    first, spread = (F.array(*[F.lit(b[i]) for b in layout])[F.col("cluster")] for i in (0, 1))
    anchors = anchors.withColumn("block", (first + F.pmod(F.xxhash64("vec_id"), spread)).cast("int"))
    blocks = max(first + spread for first, spread in layout)
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_A_TASK))

    everything = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(-EXACT).alias("low"), F.lit(EXACT).alias("high")))
    own = _best(rows, anchors.withColumn("wanted", everything.cast(WANTED)), blocks, parts, positives, True)
    own = own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low, high = F.expr(f"(positive_score * {least} + 99) div 100"), F.expr(f"positive_score * {most} div 100")
    wish = F.struct(F.col("positive_id").alias("key"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    wanted = own.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(wish).cast(WANTED).alias("wanted"))
    other = _best(rows, anchors.join(wanted, "vec_id"), blocks, parts, negatives, False)
    other = other.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return other.join(own, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
