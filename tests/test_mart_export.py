"""The mart export reads each of the returns once."""

from __future__ import annotations

from collections import Counter

from roadlens.plans import base, jobs


def test_facts_are_derived_once(spark, tiny_dir, tmp_path, monkeypatch):
    calls = Counter()
    for name in ("slot_fact", "month_fact", "severity_fact"):
        def counted(*args, name=name, plain=getattr(base, name)):
            calls[name] += 1
            return plain(*args)
        monkeypatch.setattr(base, name, counted)
    assert jobs.mart_export(spark, tiny_dir, str(tmp_path)).count() == 7
    assert calls == {"slot_fact": 1, "month_fact": 1, "severity_fact": 1}
