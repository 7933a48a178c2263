"""Fill-in-the-middle texts against a plain Python version, and back again."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from roadlens.llm.fill_middle import RUN, document_middles, fill_in_middle, restored


def made(key, text, percent=90):
    """(n, form, prefix, middle, output) of one text."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    cut, other, drawn, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((cut % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or drawn % 100 >= percent:
        return len(units), "plain", None, None, text
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ["", None, "a", " ", "one two three", "line\nbreaks\r\n\n and\ttabs", "é\U0001F600ß 漢字 x", "holds <S> itself", "ends with <", "S>begins",
         "$1 \\ {2}+ (?s)", "x " * RUN, "x" * 5000, "y, " * 20_000]


def test_every_text_is_cut_like_the_plain_version(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 12)] + [(None, "no id here"), (3, "id twice"), (3, "id twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit(1)).withColumn("n", F.lit("x"))
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, ((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in got))) == \
        sorted(map(repr, ((key, *made(key, text), text or "") for key, text in rows)))
    assert {"psm", "spm", "plain"} == {r.form for r in got}


def test_share_and_seed_are_parameters(spark):
    docs = spark.createDataFrame([(i, "some words to move") for i in range(300)], "doc_id long, text string")
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(docs, percent=100, suffix_first_percent=100).collect()} == {"spm"}
    one, two = (sorted(r.output for r in fill_in_middle(docs, seed=seed).collect()) for seed in (1, 2))
    assert one != two


def test_documents_table(spark, odd_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {(key, *made(key, text)[:4], digest(made(key, text)[4]), digest(text or "")) for key, text in docs}
    assert {tuple(r) for r in document_middles(spark, odd_dir).collect()} == want


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
