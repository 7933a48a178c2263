"""Personal data in extreme texts and tables; all of it is made up for the tests."""

from __future__ import annotations

import re
import time
from hashlib import sha256

import pytest

from roadlens.llm.pii import document_personal_data, find_personal_data, learn_field, pattern_spans

KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find by their definition, kind by kind."""
    found = []
    for k, (kind, pattern) in enumerate(KINDS.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), k, match.end()))
    return sorted(found)


@pytest.mark.parametrize("text", ["", "1.2.3.4.5.6.7.8", "12.3.4.5 256.1.1.1 0001.2.3.4", "1..2.3.4 1.2.3.4.", "a@b.c@d.e.f 9@x.y",
                                  "4111 1111-1111 1111 and 4111111111111112", "+49 (30) 123-456.78 9", "+1 ((((", "x1.1.1.1x", "é+44 20 7946 0958"])
def test_patterns_by_their_definition(text):
    assert pattern_spans(text) == plain_spans(text)


@pytest.mark.parametrize("table", [[], [(1, None), (2, ""), (3, "no such thing"), (None, "none here")]])
def test_nothing_to_learn_from(spark, table):
    docs = spark.createDataFrame(table, "doc_id long, text string")
    assert [r.spans for r in find_personal_data(docs, learn_field(docs)).collect()] == [[] for _ in table]


@pytest.mark.parametrize("text", ["7" * 1_000_000, "1." * 500_000, "12.34." * 100_000 + "x", "a@" * 300_000, "+1 " * 300_000,
                                  "10.0.0.1 " * 50_000, "me@example.org " * 50_000])
def test_long_texts_take_linear_time(spark, text):
    docs = spark.createDataFrame([(1, text), (2, "call +49 30 12345678 or me@example.org")], "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: r.spans for r in find_personal_data(docs, learn_field(docs)).collect()}
    assert time.monotonic() - start < 60 and len(found[2]) >= 2


def test_documents_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r for r in document_personal_data(spark, odd_dir).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        spans, row = plain_spans(text or ""), got[doc_id]
        line = ",".join(f"{list(KINDS)[k]}:{a}:{b}" for a, k, b in spans)
        assert row.base_sha256 == sha256(line.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert set(filter(None, line.split(","))) <= set(row.spans.split(","))
