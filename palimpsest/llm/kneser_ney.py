"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model's units are UTF-8 bytes. Its counts stay in tables sharded by
n-gram; documents are scored by joining the n-grams they hold with those
tables, order by order. Documents are grouped into packs first, so that an
n-gram is looked up once per pack and not once per occurrence. Packs are stored
in buckets, and the probabilities come to them: no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.grams import Block, text_blocks
from palimpsest.llm.labelled import only_ids
from palimpsest.llm.memory import freeing, give_back
from palimpsest.session import checkpoint_root, work_path
from palimpsest.sources.tables import write_buckets

ORDER = 4
PACK_BYTES = 16 << 20
#: A document is kept up to this quantile of the perplexity of trusted documents of its language.
QUANTILE = 0.99
#: Trusted text is split by its content into halves, so that each is judged by a model that has not seen it.
HALF = "pmod(xxhash64(text), 2)"


def byte_grams(block: Block, order: int = ORDER) -> np.ndarray:
    """Code of the n-gram that ends at each byte; texts are preceded by line feeds."""
    n = len(block.data)
    text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
    place = np.arange(n) - block.bounds[text]
    code = block.data.astype(np.int64)
    for back in range(1, order):
        earlier = np.full(n, 10, np.int64)
        earlier[back:] = np.where(place[back:] >= back, block.data[: n - back], 10) if n > back else earlier[back:]
        code |= earlier << (8 * back)
    return code


def gram_counts(texts: DataFrame, order: int = ORDER, by: tuple[str, ...] = ()) -> DataFrame:
    """``gram``, ``n`` over the ``text`` column, summed per batch before the shuffle; with ``("half",)``, for either half."""

    def count(batches):
        for batch in batches:
            for half in (0, 1):
                column = batch.column(0).filter(pc.equal(batch.column(1), half))
                parts = [np.unique(byte_grams(b, order), return_counts=True) for b in text_blocks(column)]
                if parts:
                    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                    n = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), half, np.int32)), pa.array(grams), pa.array(n)], ["half", "gram", "n"])

    counted = texts.select("text", F.expr(HALF).alias("half")).mapInArrow(freeing(count), "half int, gram long, n long")
    return counted.groupBy(*by, "gram").agg(F.sum("n").alias("n"))


def gram_probabilities(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram``, ``p``: interpolated modified Kneser-Ney probability of each wanted n-gram's last byte.

    The highest order uses counts, lower ones the number of different bytes
    seen before the n-gram. Discounts follow from the numbers of n-grams seen
    once to four times. The lowest order falls back to equal bytes.
    """
    tables = {order: counts}
    for m in range(order - 1, 0, -1):
        mask = (1 << (8 * m)) - 1
        tables[m] = tables[m + 1].groupBy(F.col("gram").bitwiseAND(mask).alias("gram")).agg(F.count("*").alias("n")).checkpoint()
    out = wanted.withColumn("p", F.lit(1 / 256))
    for m in range(1, order + 1):
        table = tables[m]
        n1, n2, n3, n4 = (x or 0 for x in table.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first())
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        d1, d2, d3 = (min(k, max(0.05, k - (k + 1) * y * b / a)) if a else 0.5 * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        cut = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        held = F.shiftright("gram", 8).alias("context")
        contexts = table.groupBy(held).agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("spare"))
        mask = F.lit((1 << (8 * m)) - 1)
        out = out.withColumn("part", F.col("gram").bitwiseAND(mask)).withColumn("context", F.shiftright("part", 8))
        out = out.join(table.select(F.col("gram").alias("part"), (F.col("n") - cut).alias("over")), "part", "left").join(contexts, "context", "left")
        p = F.coalesce(F.col("over") / F.col("total"), F.lit(0.0)) + F.coalesce("spare", F.lit(1.0)) * F.col("p")
        out = out.select("gram", p.alias("p"))
    return out


def _packs(docs: DataFrame, order: int) -> DataFrame:
    """Blocks of documents as compressed bytes, with the distinct n-grams of each."""

    def pack(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1), PACK_BYTES):
                n = len(block.bounds) - 1
                ids, langs, halves = (batch.column(i).slice(block.first, n) for i in (0, 2, 3))
                part = block.data.tobytes()
                held = np.unique(np.concatenate([np.unique(byte_grams(b, order)) for b in _blocks(part, block.bounds)]))
                name = xxhash.xxh3_64_intdigest(part + repr(ids.to_pylist()).encode()) - 2**63
                yield pa.RecordBatch.from_pylist(
                    [{"pack": name, "ids": ids.to_pylist(), "langs": langs.to_pylist(), "halves": halves.to_pylist(), "bounds": block.bounds.tolist(), "data": zstandard.compress(part, 6), "grams": held.tolist()}],
                    schema,
                )

    longs = pa.list_(pa.int64())
    schema = pa.schema([("pack", pa.int64()), ("ids", longs), ("langs", pa.list_(pa.string())), ("halves", longs), ("bounds", longs), ("data", pa.binary()), ("grams", longs)])
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), F.expr(HALF))
    return rows.mapInArrow(freeing(pack), "pack long, ids array<long>, langs array<string>, halves array<long>, bounds array<long>, data binary, grams array<long>")


def _blocks(data: bytes, bounds: np.ndarray) -> Iterator[Block]:
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.asarray(bounds, np.int64)), pa.py_buffer(data)])
    yield from text_blocks(column)


def perplexities(docs: DataFrame, trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``lang``, ``half``, ``by_0``, ``by_1`` of every row of ``docs``, given the ``text`` of ``trusted``.

    The last two are the perplexity per byte under a model of either half of
    ``trusted``; ``half`` is the one that the row's own text belongs to. An empty or null text has no perplexity (null).
    """
    packs = write_buckets(_packs(docs, order), work_path(docs.sparkSession, "packs"), "pack")
    held = packs.select(F.col("pack").alias("owner"), F.explode("grams").alias("gram"))
    wanted = held.select("gram").distinct().checkpoint()
    counts = gram_counts(trusted, order, ("half",)).checkpoint()
    first, second = (gram_probabilities(wanted, counts.where(f"half = {k}").select("gram", "n"), order).withColumnRenamed("p", f"p{k}") for k in (0, 1))
    known = first.join(second, "gram").select("gram", F.col("p0").cast("float"), F.col("p1").cast("float")).checkpoint()

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("gram")
        grams, surprise = right["gram"].to_numpy(), -np.log(right[["p0", "p1"]].to_numpy(float))
        parts = []
        for row in left.drop_duplicates("pack").itertuples():
            means = []
            for block in _blocks(zstandard.decompress(row.data), row.bounds):
                total = np.zeros((len(block.data) + 1, 2))
                if len(block.data):
                    np.cumsum(surprise[np.searchsorted(grams, byte_grams(block, order))], axis=0, out=total[1:])
                size = np.diff(block.bounds)[:, None]
                means.append(np.where(size > 0, np.exp(np.diff(total[block.bounds], axis=0) / np.maximum(size, 1)), np.nan))
            by = np.concatenate(means)
            parts += [pd.DataFrame({"doc_id": pd.array(list(row.ids), "Int64"), "lang": list(row.langs), "half": list(row.halves), "by_0": by[:, 0], "by_1": by[:, 1]})] * int((left["pack"] == row.pack).sum())
        del grams, surprise
        give_back()
        return pd.concat(parts)

    both = packs.drop("grams").groupBy("pack").cogroup(held.join(known, "gram").groupBy("owner"))
    return both.applyInPandas(score, "doc_id long, lang string, half long, by_0 double, by_1 double").replace(float("nan"), None, ["by_0", "by_1"])


def quality_by_perplexity(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold``, ``kept`` of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Two models are trained, on either half of the documents whose id is in
    ``trusted_ids`` (``doc_id``). A trusted document is judged by the one that
    has not seen it, any other by both (geometric mean). A language's threshold
    is a quantile over its trusted documents; a language without any, and a null one, uses the
    quantile over all. Texts without a perplexity are not kept. Repeated rows
    are scored each; without trusted text, nothing can be judged and all that
    is not empty stays.
    """
    checkpoint_root(docs.sparkSession)
    ids = trusted_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    trusted = only_ids(docs, ids)
    scored = perplexities(docs, trusted).join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    unseen = F.when(F.col("half") == 0, F.col("by_1")).otherwise(F.col("by_0"))
    perplexity = F.when(F.col("trusted"), unseen).otherwise(F.sqrt(F.col("by_0") * F.col("by_1")))
    scored = scored.select("doc_id", "lang", "trusted", perplexity.alias("perplexity")).checkpoint()
    limits = scored.where("trusted").cube("lang").agg(
        F.percentile_approx("perplexity", QUANTILE, 10_000).alias("threshold"), F.grouping("lang").alias("all")
    )
    by_lang = limits.where("all = 0 AND lang IS NOT NULL").select("lang", F.col("threshold").alias("own"))
    overall = limits.where("all = 1").agg(F.max("threshold")).first()[0]
    out = scored.join(by_lang, "lang", "left").withColumn("threshold", F.coalesce("own", F.lit(overall).cast("double")))
    kept = F.coalesce(F.col("perplexity") <= F.coalesce("threshold", F.lit(float("inf"))), F.lit(False))
    return out.select("doc_id", "lang", "perplexity", "threshold", kept.alias("kept"))
