"""Pages with very long urls come back from their archive."""

from __future__ import annotations

from roadlens.llm import warc


def test_long_url(spark, tmp_path):
    url = "http://a.example/?q=" + "x" * 100_000
    warc.write_archives(spark.createDataFrame([(1, url, "<p>text")], "page_id long, url string, html string"), str(tmp_path / "archive"))
    assert [(r.gap_reason, r.target_uri) for r in warc.read_archives(spark, str(tmp_path / "archive")).collect()] == [(None, url)]
