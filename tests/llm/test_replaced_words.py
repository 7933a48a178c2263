"""Every placement of replaced words that the overlap rule allows is found."""

from __future__ import annotations

from itertools import combinations

import pytest

from roadlens.llm.decontaminate import benchmark_overlaps


@pytest.mark.parametrize("sizes", [(12, 15), (8, 9, 10, 11, 12)])
def test_two_replaced_words_anywhere(spark, sizes):
    docs, items, expected = [], [], set()
    for size in sizes:
        item = [f"w{size}x{k}" for k in range(size)]
        items.append((size, " ".join(item)))
        for places in combinations(range(min(size, 12)), 2):
            text = ["other" if k in places else word for k, word in enumerate(item)]
            docs.append((len(docs), " ".join(["before", *text, "after"])))
            expected.add((docs[-1][0], size, 1, size - 2))
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in found.collect()} == expected
