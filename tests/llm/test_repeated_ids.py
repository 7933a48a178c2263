"""Different texts and pages under one id, and short benchmark items; all rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from roadlens.llm import warc
from roadlens.llm.bitset import bit_set, maybe_held, slot_bits_for
from roadlens.llm.decontaminate import benchmark_overlaps
from roadlens.llm.similar_sets import similar_documents
from pyspark.sql import functions as F

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(seed: int, size: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def test_links_of_different_texts_under_one_id(spark):
    rows = [(5, prose(1)), (5, prose(2)), (3, prose(1) + " more"), (9, prose(2) + " more"), (7, prose(3))]
    got = sorted((r.doc_id, r.component_id) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(3, 3), (5, 3), (5, 5), (7, 7), (9, 5)]


def test_payloads_of_different_pages_under_one_id(spark, tmp_path):
    page, other, third = (f"<p>{prose(seed)}</p>" for seed in (1, 2, 3))
    rows = [(1, "u", page), (2, "u", page), (2, "u", other), (4, "u", third), (4, "u", third)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "out"))
    records = warc.read_archives(spark, str(tmp_path / "out")).collect()
    assert {bytes(r.payload).decode() for r in records if r.record_type == "response"} == {page, other, third}
    assert [(r.record_id, r.payload_digest.removeprefix("sha256:")) for r in records if r.record_type == "revisit"] == [
        ("<urn:page:2>", sha256(page.encode()).hexdigest())]


def test_short_items_word_for_word(spark):
    items = [(n, prose(n, n)) for n in range(4, 10)]
    docs = [(n, f"{prose(100)} {text}, {prose(200)}") for n, text in items]
    docs += [(n + 10, f"{prose(100)} {text.rsplit(' ', 1)[0]} changed {prose(200)}") for n, text in items]
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(5, 5), (6, 6), (7, 7), (8, 8), (9, 9), (18, 8), (19, 9)}
    with pytest.raises(ValueError, match="two replaced"):
        benchmark_overlaps(got, got, min_equal=8)


@pytest.mark.parametrize("size", [0, 1, 100_000])
def test_bit_set_holds_its_keys_and_little_else(spark, size):
    bits = slot_bits_for(size)
    keys = spark.range(size).select(F.xxhash64("id").alias("key"))
    tested = spark.range(200_000).select("id", maybe_held(bit_set(keys, "key", bits).scalar(), F.xxhash64("id"), bits).alias("held"))
    inside, outside = tested.agg(F.count_if((F.col("id") < size) & F.col("held")), F.count_if((F.col("id") >= size) & F.col("held"))).first()
    assert inside == size and outside < 0.01 * (200_000 - size)
