"""A corpus without language labels goes through the language stage."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "\u00e9", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}
