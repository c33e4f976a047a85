import numpy as np

from palimpsest.llm import labelled


def test_texts_of_some_ids_are_found_without_shuffling_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "d"), (4, "e")], "doc_id long, text string")
    ids = spark.createDataFrame([(2,), (2,), (3,), (None,), (9,)], "doc_id long")
    found = labelled.only_ids(docs, ids)
    assert sorted(map(tuple, found.collect())) == [(2, "b"), (2, "b")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # A full filter lets every row through.
    monkeypatch.setattr(labelled, "_filter_of", lambda _: np.full(1 << 20, 2**64 - 1, np.uint64))
    assert sorted(map(tuple, labelled.only_ids(docs, ids).collect())) == [(2, "b"), (2, "b")]
