"""Documents are dropped row by row, also where ids are missing or repeated."""

from __future__ import annotations

import pytest

import corpus_pipeline
from roadlens.llm import decontaminate, exact_dedup, similar_sets
from tests.llm.test_corpus import prose

LONG, OTHER, THIRD = (" ".join(prose(seed, 60)) for seed in (1, 2, 3))
ROWS = [(1, LONG), (1, LONG), (2, LONG), (2, OTHER), (None, THIRD), (None, THIRD)]


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, similar_sets.drop_similar])
def test_one_row_stays_of_each_group(spark, drop):
    left = drop(spark.createDataFrame(ROWS, "doc_id long, text string"))
    assert left.columns == ["doc_id", "text"]
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, LONG), (2, OTHER), (None, THIRD)], key=str)


def test_largest_id_stays(spark):
    left = exact_dedup.drop_copies(spark.createDataFrame([*ROWS, (None, LONG)], "doc_id long, text string"), keep="largest")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(2, LONG), (2, OTHER), (None, THIRD)], key=str)


def test_only_the_leaked_text_of_an_id_goes(spark):
    benchmark = spark.createDataFrame([(1, LONG), (2, THIRD)], "item_id long, text string")
    left = decontaminate.drop_contaminated(spark.createDataFrame(ROWS, "doc_id long, text string"), benchmark)
    assert list(map(tuple, left.collect())) == [(2, OTHER)]


def test_stages_keep_one_row_of_each_text(spark, tmp_path):
    docs = spark.createDataFrame([(*row, "aa") for row in ROWS], "doc_id long, text string, lang string")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(1, LONG), (2, OTHER), (0, THIRD)])
