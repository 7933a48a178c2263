"""Licence texts with long names, repeated rows and nothing to find; the documents are made up for the tests."""

from __future__ import annotations

from roadlens.llm.licenses import ANY, KNOWN_TEXTS, find_licenses


def test_names_of_any_length(spark):
    known = spark.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    parts = next(text for name, text in KNOWN_TEXTS if name == "BSD-3-Clause").split(ANY)
    long_name = "the regents and all the many friends " * 300
    rows = [(1, long_name.join(parts)), (8, 'nothing'), (1, long_name.join(parts)), (2, f"\n{long_name}\n".join(reversed(parts))), (None, long_name.join(parts)),
            (3, long_name.join(parts[:-1])), (4, "Licensed under the MIT License.\n" * 5000)]
    got = sorted(map(str, find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).select("doc_id", "license_id").collect()))
    assert got == sorted(["Row(doc_id=1, license_id='BSD-3-Clause')", "Row(doc_id=None, license_id='BSD-3-Clause')", "Row(doc_id=4, license_id='MIT')"])


def test_parts_of_two_rows_with_one_id_don_t_add_up(spark):
    known = spark.createDataFrame([("x", f"begin of the text {ANY} end of the text")], "license_id string, text string")
    docs = spark.createDataFrame([(1, "Begin of the text"), (1, "End of the text"), (2, "Begin of the text, end of the text")], "doc_id long, text string")
    assert [r.doc_id for r in find_licenses(docs, known).collect()] == [2]
    assert find_licenses(docs, known.limit(0)).collect() == [] == find_licenses(docs.limit(0), known).collect()
