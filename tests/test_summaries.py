"""Stored yearly summaries against the rows they stand for, and the forest against single paths."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators import isoforest
from roadlens.operators.summaries import quartiles_by_level, yearly_summaries
from roadlens.plans import etl, jobs, mart
from roadlens.sources.tables import read_table


def close(value, values, p) -> bool:
    """``value`` is one of ``values``, and one of its ranks is near the wanted one."""
    ranks = np.flatnonzero(np.sort(values) == value) + 1
    return len(ranks) > 0 and np.abs(ranks - p * len(values)).min() <= 0.02 * len(values) + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_of_every_level(spark, folder):
    root = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    rows = (read_table(spark, root, "slot_returns").distinct().where(~F.lower("state_ut").contains("total"))
            .select(F.trim("state_ut"), "total_traffic_accidents_total").collect())
    regions = {r.State: r.Region for r in read_table(spark, root, "region_lookup").collect()}
    groups = {}
    for place, value in rows:
        for key in (("location", place, None), ("region", None, regions.get(place, "Other")), ("all", None, None)):
            groups.setdefault(key, []).extend([] if value is None else [value])
    got = {tuple(r)[:3]: r for r in jobs.quartiles_by_level(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key].rows == len(values)
        for p, value in ((0.25, got[key].p25), (0.5, got[key].p50), (0.75, got[key].p75)):
            assert value is None if not values else close(value, values, p)


def test_new_year_leaves_the_stored_ones(spark, sf_dir, tmp_path):
    returns, out = read_table(spark, sf_dir, "slot_returns"), str(tmp_path / "summaries")
    jobs.store_yearly_summaries(returns.where("year < 2023"), out)
    files = {str(p): p.read_bytes() for p in (tmp_path / "summaries").glob("year=*/*.parquet")}
    jobs.store_yearly_summaries(returns.where("year = 2023"), out)
    assert all((tmp_path / "summaries" / path).read_bytes() == content for path, content in files.items())
    assert spark.read.parquet(out).select("year").distinct().count() == 10


def test_groups_without_known_values(spark, sf_dir):
    returns = read_table(spark, sf_dir, "slot_returns").withColumn("total_traffic_accidents_total", F.lit(None).cast("bigint"))
    got = quartiles_by_level(yearly_summaries(returns), read_table(spark, sf_dir, "region_lookup")).collect()
    assert got and all(tuple(r)[3:] == (0, None, None, None) for r in got)


def test_paths_of_a_whole_batch():
    rng = np.random.default_rng(2)
    trees, points = [], rng.normal(size=(40, 3))
    for _ in range(7):
        trees.append(dict(zip(("feature", "threshold", "left", "right", "size"), isoforest._grow(points[:25], rng, 5)), tree=0))
    want = []
    for point in points:
        lengths = []
        for tree in trees:
            node, depth = 0, 0
            while tree["feature"][node] >= 0:
                node = tree["left" if point[tree["feature"][node]] < tree["threshold"][node] else "right"][node]
                depth += 1
            lengths.append(depth + isoforest.average_path_length(tree["size"][node]))
        want.append(np.mean(lengths))
    assert np.allclose(isoforest._path_lengths(points, isoforest._flat_forest(trees)), want)


def test_anomaly_summary_counts_what_the_analyses_flag(spark, sf_dir):
    summary = mart.anomaly_summary(spark, sf_dir).first()
    assert summary.time_anomalies_count == mart.slot_anomalies(spark, sf_dir).count()
    assert summary.monthly_anomalies_count == mart.month_anomalies(spark, sf_dir).count()
    severity = mart.severity_anomalies(spark, sf_dir).collect()
    assert summary.severity_anomalies_count == len(severity)
    highest = sorted((r for r in severity if r.fatality_z is not None), key=lambda r: (-r.fatality_z, r.location))[:3]
    assert summary.highest_fatality_anomalies[:len(highest)] == [r.location for r in highest]
    flagged = sorted((r.anomaly_score, r.location) for r in mart.isolation_forest(spark, sf_dir).where("is_anomaly").collect())
    assert summary.isolation_forest_anomalies == [location for _, location in flagged]


def test_profile_reads_each_table_once(spark, tiny_dir):
    """The figures come from the stored counts: the result's plan has no column of the tables."""
    assert "total_non_transport" not in etl.column_profile(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString().split("Relation")[-1]
