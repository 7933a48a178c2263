"""Main text of web pages; all pages are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from roadlens.llm.main_text import main_text, page_texts, with_main_text

LONG = "The council said on Monday that the bridge over the river is to be closed for a year and that buses will go round it."
MORE = "It was built in the fifties, and the steel has rusted so much that no lorry has been allowed on it since the spring."

PAGES = {
    "marked article": (f"""<!doctype html><html><head><title>Bridge | News</title><style>p{{}}</style></head>
        <body class="with-sidebar"><header><a href=/>Daily News</a></header><nav><ul><li><a href=/a>Sport</a></ul></nav>
        <div class="cookie-notice">{MORE}</div><main><article><h1>Bridge closes</h1><p>{LONG}<p><b>In short:</b> bad.
        <div class="ad-slot">{MORE}</div><p>0x1f 0x2e 0x3d {'9a8b7c ' * 20}</p></article>
        <section id="comments"><article class="comment"><p>{LONG}</p></article></section></main>
        <aside><p>{MORE}</p></aside><footer>&copy; Daily News</footer>""",
        f"Bridge closes {LONG} In short: bad. 0x1f 0x2e 0x3d {'9a8b7c ' * 20}".strip()),
    "plain blocks": (f"""<div><a href=/>Home</a> <a href=/b>Blog</a></div><div>Log in</div><h2>A bridge</h2><div>{LONG}</div>
        <div>Short one.</div><div>{MORE}</div><ul><li><a href=/1>{MORE}</a></li><li><a href=/2>Next</a></li></ul>
        <div>© 2020 {LONG}</div>""", f"A bridge {LONG} Short one. {MORE}"),
    "white space and references": ("<article><p>Caf&eacute;\n\t &amp;&nbsp; t&#233;a &lt;b&gt;<br>x<i>y</i>z</p></article>", "Café & téa <b> xyz"),
    "broken markup": (f"<article><p>1 < 2 and <b>{LONG}<a href='x'>link<p>after</article><script>if (a < b) '</p>'", f"1 < 2 and {LONG}link after"),
    "hidden parts": (f'<main><p hidden>{LONG}</p><p style="display: none">{LONG}</p><p style="overflow:hidden">Seen</p></main>', "Seen"),
    "script only": ("<script>document.write('x')</script>", ""),
    "empty": ("", ""), "null": (None, ""), "text only": ("hello", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    page, text = PAGES[name]
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<a \"", "<!--", "<![x", "<p", "<script>", "<div><p>", "<b>", "</p>", "&amp", "<a href='"])
def test_repeated_fragments_take_linear_time(part):
    start = time.monotonic()
    main_text(part * 100_000)
    assert time.monotonic() - start < 10


def test_table_keeps_its_other_columns(spark):
    rows = [(i, page) for i, (page, _) in enumerate(PAGES.values())] * 2
    pages = spark.createDataFrame(rows, "id int, html string").withColumn("text", F.lit("old")).withColumn("n", F.col("id"))
    got = with_main_text(pages)
    assert got.columns == ["id", "n", "text"]
    assert sorted(map(tuple, got.collect())) == \
        sorted([(i, i, text) for i, (_, text) in enumerate(PAGES.values())] * 2)
    assert with_main_text(pages.limit(0)).collect() == []


def test_pages_table(spark, odd_dir):
    pages = {r.page_id: r for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    got = page_texts(spark, odd_dir).collect()
    assert {r.page_id for r in got} == set(pages) and len(got) == len(pages)
    for row in got:
        assert (row.url, row.n_chars) == (pages[row.page_id].url, len(row.text))
        assert row.text or not pages[row.page_id].html
        assert "©" not in row.text and "track(" not in row.text
