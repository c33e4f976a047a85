"""Documents of a set of ids, found without shuffling the others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm import bloom
from palimpsest.llm.memory import freeing
from palimpsest.session import work_path
from palimpsest.sources.tables import write_table


def _filter_of(ids: DataFrame) -> np.ndarray:
    return bloom.build(ids.select(F.col("doc_id").cast("long")).dropna().distinct())


def _part(docs: DataFrame, table: np.ndarray, inside: bool) -> DataFrame:
    def choose(batches):
        for batch in batches:
            held = np.asarray(batch.column(0).is_valid()) & bloom.may_hold(table, np.asarray(batch.column(0).fill_null(0), np.int64))
            yield batch.filter(pa.array(held == inside))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(freeing(choose), "doc_id long, text string")


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``text`` of all documents whose ``doc_id`` is in ``ids`` and of few others; and all the rest.

    A fixed-size Bloom filter does it, so that a join with ``ids`` moves few
    texts. Rows without an id are in the rest.
    """
    table = _filter_of(ids)
    return _part(docs, table, True), _part(docs, table, False)


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` of the documents whose ``doc_id`` is in ``ids``, null texts left out.

    The few others that pass the filter are found by their ids alone and stored. Spark broadcasts
    that table while it is small, and then shuffles no text.
    """
    table = _filter_of(ids)
    named = docs.select("doc_id", F.lit(None).cast("string").alias("text"))
    others = _part(named, table, True).select("doc_id").distinct().join(ids.select(F.col("doc_id").cast("long")), "doc_id", "left_anti")
    others = write_table(others, work_path(docs.sparkSession, "other-ids"))
    return _part(docs, table, True).dropna().join(others, "doc_id", "left_anti")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` of the documents in ``ids``, with its further columns."""
    return split_by_ids(docs, ids)[0].dropna().join(ids.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id")
