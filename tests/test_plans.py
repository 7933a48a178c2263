"""Plan shapes the design relies on: pruned scans, single lineage, bounded top-k, no cartesian products."""

from __future__ import annotations

import pytest

from roadlens.plans import hotspots, incidents, mart, patterns, timeseries


def _executed(df) -> str:
    """The final physical plan (adaptive execution also prints the initial one; drop it)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_current_reports_read_only_the_columns_they_use(spark, sf_dir):
    plan = _executed(incidents.incident_slot_fact(spark, sf_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("description" not in s and "source_file" not in s for s in schemas)


def test_incident_filters_reach_the_scan(spark, sf_dir):
    df = incidents.late_arrivals(spark, sf_dir)
    df.collect()
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(occurred_time)" in physical


@pytest.mark.parametrize("fn, max_scans", [
    (hotspots.critical_bottlenecks, 6), (hotspots.severity_hotspots, 1), (hotspots.volume_hotspots, 1),
    (mart.outliers_iqr, 1), (mart.severity_anomalies, 1), (patterns.state_comparison, 1),
    (timeseries.seasonality, 1), (mart.congestion_features, 1)])
def test_per_location_statistics_do_not_rescan(spark, sf_dir, fn, max_scans):
    plan = _executed(fn(spark, sf_dir))
    assert plan.count("Scan parquet") <= max_scans


@pytest.mark.parametrize("fn", [
    hotspots.critical_bottlenecks, hotspots.bottleneck_summary, patterns.pattern_summary, mart.star_fact_dim,
    timeseries.yoy_change, incidents.location_alerts, mart.congestion_levels])
def test_no_cartesian_products(spark, sf_dir, fn):
    plan = _executed(fn(spark, sf_dir))
    assert "CartesianProduct" not in plan


def test_top_k_is_a_bounded_take(spark, sf_dir):
    plan = _executed(hotspots.top_n_locations(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
