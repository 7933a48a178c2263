"""Stored tables, schemas and exact quantiles under the conditions that could damage them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from roadlens.functions.quantiles import exact_quantiles
from roadlens.plans import jobs
from roadlens.sources import store
from roadlens.sources.tables import read_table


def test_failed_read_leaves_stored_reports_alone(spark, tiny_dir, tmp_path, monkeypatch):
    log, out = read_table(spark, tiny_dir, "incident_log"), str(tmp_path / "reports")
    jobs.merge_reports_into_store(spark, log, out)
    before = store.read_current(spark, out, "current_reports").count()

    def unreadable(*_):
        raise PySparkException("the store does not answer")

    with monkeypatch.context() as patch:
        patch.setattr(store, "read_current", unreadable)
        with pytest.raises(PySparkException):
            jobs.merge_reports_into_store(spark, log.limit(5), out)
    assert store.read_current(spark, out, "current_reports").count() == before


def test_merging_the_log_again_changes_nothing(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "again")
    first = sorted(map(str, jobs.merge_current_reports(spark, tiny_dir, out).collect()))
    assert sorted(map(str, jobs.merge_current_reports(spark, tiny_dir, out).collect())) == first
    assert len({row.split(",")[0] for row in first}) == len(first)


def test_missing_column_is_an_error(spark, tiny_dir, tmp_path):
    table = read_table(spark, tiny_dir, "slot_returns")
    table.drop("road_accidents_h18_21_night").write.parquet(str(tmp_path / "slot_returns.parquet"))
    with pytest.raises(ValueError, match="road_accidents_h18_21_night"):
        read_table(spark, str(tmp_path), "slot_returns")


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_quantiles_with_and_without_reused_shuffles(spark, reuse):
    values = np.random.default_rng(3).permutation(20_000) * 7.0
    rows = spark.createDataFrame([("a", float(v)) for v in values], "g string, v double").repartition(9)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = exact_quantiles(rows, "g", "v", [0.25, 0.5, 0.75]).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert np.allclose(got[1:], np.quantile(values, [0.25, 0.5, 0.75]))
