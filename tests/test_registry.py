"""The query registry behind the command line."""

from __future__ import annotations

from roadlens.__main__ import main
from roadlens.plans.registry import QUERIES


def test_every_query_is_documented_and_callable():
    assert len(QUERIES) >= 110
    for name, fn in QUERIES.items():
        assert callable(fn), name
        assert (fn.__doc__ or "").strip(), f"{name} has no description"


def test_command_line_lists_queries(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "critical_bottlenecks" in out and "stream_ingest" in out
