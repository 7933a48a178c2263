"""Every query with independent SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from roadlens.plans import (
    etl, etl_sql, hotspots, hotspots_sql, incident_mart, incidents, incidents_sql, infrastructure, infrastructure_sql,
    jobs, mart, mart_sql, patterns,
    patterns_sql, reconcile, reconcile_sql, streams, timeseries, timeseries_sql,
)
from tests.compare import assert_same, duck

CASES = [
    ("peak_slots", patterns.peak_slots, patterns_sql.PEAK_SLOTS_SQL),
    ("peak_slots_one_location", patterns.peak_slots_one_location,
     patterns_sql.PEAK_SLOTS_ONE_LOCATION_SQL),
    ("monthly_patterns", patterns.monthly_patterns, patterns_sql.MONTHLY_PATTERNS_SQL),
    ("state_comparison", patterns.state_comparison, patterns_sql.STATE_COMPARISON_SQL),
    ("peak_slot_by_location", patterns.peak_slot_by_location, patterns_sql.PEAK_SLOT_BY_LOCATION_SQL),
    ("day_night", patterns.day_night, patterns_sql.DAY_NIGHT_SQL),
    ("day_night_national", patterns.day_night_national, patterns_sql.DAY_NIGHT_NATIONAL_SQL),
    ("hourly_distribution", patterns.hourly_distribution, patterns_sql.HOURLY_DISTRIBUTION_SQL),
    ("peak_offpeak_ratio", patterns.peak_offpeak_ratio, patterns_sql.PEAK_OFFPEAK_RATIO_SQL),
    ("severity_hotspots", hotspots.severity_hotspots, hotspots_sql.SEVERITY_HOTSPOTS_SQL),
    ("fatality_hotspots", hotspots.fatality_hotspots, hotspots_sql.FATALITY_HOTSPOTS_SQL),
    ("volume_hotspots", hotspots.volume_hotspots, hotspots_sql.VOLUME_HOTSPOTS_SQL),
    ("time_concentration", hotspots.time_concentration, hotspots_sql.TIME_CONCENTRATION_SQL),
    ("density_risk", hotspots.density_risk, hotspots_sql.DENSITY_RISK_SQL),
    ("critical_bottlenecks", hotspots.critical_bottlenecks, hotspots_sql.CRITICAL_BOTTLENECKS_SQL),
    ("bottleneck_summary", hotspots.bottleneck_summary, hotspots_sql.BOTTLENECK_SUMMARY_SQL),
    ("weighted_fatality_rate", hotspots.weighted_fatality_rate, hotspots_sql.WEIGHTED_FATALITY_RATE_SQL),
    ("risk_quadrants", hotspots.risk_quadrants, hotspots_sql.RISK_QUADRANTS_SQL),
    ("top_n_locations", hotspots.top_n_locations, hotspots_sql.TOP_N_LOCATIONS_SQL),
    ("rate_histogram", hotspots.rate_histogram, hotspots_sql.RATE_HISTOGRAM_SQL),
    ("quartiles", hotspots.quartiles, hotspots_sql.QUARTILES_SQL),
    ("slot_volume_band", hotspots.slot_volume_band, hotspots_sql.SLOT_VOLUME_BAND_SQL),
    ("pivot_location_slot", hotspots.pivot_location_slot, hotspots_sql.PIVOT_LOCATION_SLOT_SQL),
    ("boxplot_stats", hotspots.boxplot_stats, hotspots_sql.BOXPLOT_STATS_SQL),
    ("correlation_matrix", hotspots.correlation_matrix, hotspots_sql.CORRELATION_MATRIX_SQL),
    ("summary_statistics", hotspots.summary_statistics, hotspots_sql.SUMMARY_STATISTICS_SQL),
    ("slot_statistics", hotspots.slot_statistics, hotspots_sql.SLOT_STATISTICS_SQL),
    ("rollup_location_slot", hotspots.rollup_location_slot, hotspots_sql.ROLLUP_LOCATION_SLOT_SQL),
    ("grouping_sets_levels", hotspots.grouping_sets_levels, hotspots_sql.GROUPING_SETS_LEVELS_SQL),
    ("join_key_coverage", hotspots.join_key_coverage, hotspots_sql.JOIN_KEY_COVERAGE_SQL),
    ("state_summary_outer", hotspots.state_summary_outer, hotspots_sql.STATE_SUMMARY_OUTER_SQL),
    ("location_risk_profile", hotspots.location_risk_profile, hotspots_sql.LOCATION_RISK_PROFILE_SQL),
    ("monthly_trend", timeseries.monthly_trend, timeseries_sql.MONTHLY_TREND_SQL),
    ("seasonality", timeseries.seasonality, timeseries_sql.SEASONALITY_SQL),
    ("quarter_comparison", timeseries.quarter_comparison, timeseries_sql.QUARTER_COMPARISON_SQL),
    ("location_seasonality", timeseries.location_seasonality, timeseries_sql.LOCATION_SEASONALITY_SQL),
    ("timeseries_summary", timeseries.timeseries_summary, timeseries_sql.TIMESERIES_SUMMARY_SQL),
    ("trend_direction", timeseries.trend_direction, timeseries_sql.TREND_DIRECTION_SQL),
    ("decompose_trend", timeseries.decompose_trend, timeseries_sql.DECOMPOSE_TREND_SQL),
    ("moving_average", timeseries.moving_average, timeseries_sql.MOVING_AVERAGE_SQL),
    ("yoy_change", timeseries.yoy_change, timeseries_sql.YOY_CHANGE_SQL),
    ("peak_flag", timeseries.peak_flag, timeseries_sql.PEAK_FLAG_SQL),
    ("forecast_features", timeseries.forecast_features, timeseries_sql.FORECAST_FEATURES_SQL),
    ("regression_metrics", timeseries.regression_metrics, timeseries_sql.REGRESSION_METRICS_SQL),
    ("mart_fact_time", mart.mart_fact_time, mart_sql.MART_FACT_TIME_SQL),
    ("mart_fact_month", mart.mart_fact_month, mart_sql.MART_FACT_MONTH_SQL),
    ("mart_dim_location", mart.mart_dim_location, mart_sql.MART_DIM_LOCATION_SQL),
    ("agg_slot_summary", mart.agg_slot_summary, mart_sql.AGG_SLOT_SUMMARY_SQL),
    ("agg_month_summary", mart.agg_month_summary, mart_sql.AGG_MONTH_SUMMARY_SQL),
    ("summary_kpi", mart.summary_kpi_frame, mart_sql.SUMMARY_KPI_SQL),
    ("star_fact_dim", mart.star_fact_dim, mart_sql.STAR_FACT_DIM_SQL),
    ("outliers_zscore", mart.outliers_zscore, mart_sql.OUTLIERS_ZSCORE_SQL),
    ("outliers_iqr", mart.outliers_iqr, mart_sql.OUTLIERS_IQR_SQL),
    ("slot_anomalies", mart.slot_anomalies, mart_sql.SLOT_ANOMALIES_SQL),
    ("month_anomalies", mart.month_anomalies, mart_sql.MONTH_ANOMALIES_SQL),
    ("severity_anomalies", mart.severity_anomalies, mart_sql.SEVERITY_ANOMALIES_SQL),
    ("congestion_levels", mart.congestion_levels, mart_sql.CONGESTION_LEVELS_SQL),
    ("congestion_distribution", mart.congestion_distribution, mart_sql.CONGESTION_DISTRIBUTION_SQL),
    ("congestion_features", mart.congestion_features, mart_sql.CONGESTION_FEATURES_SQL),
]


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf_dir, con, name, fn, sql):
    assert_same(fn(spark, sf_dir), con, sql)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, odd_con, name, fn, sql):
    assert_same(fn(spark, odd_dir), odd_con, sql)


ETL_CASES = [
    ("tidy_slot_fact", etl.tidy_slot_fact, etl_sql.TIDY_SLOT_FACT_SQL),
    ("tidy_month_fact", etl.tidy_month_fact, etl_sql.TIDY_MONTH_FACT_SQL),
    ("tidy_severity_fact", etl.tidy_severity_fact, etl_sql.TIDY_SEVERITY_FACT_SQL),
    ("tidy_vehicles", etl.tidy_vehicles, etl_sql.TIDY_VEHICLES_SQL),
    ("scrub_numbers", etl.scrub_numbers, etl_sql.SCRUB_NUMBERS_SQL),
    ("union_by_name", etl.union_by_name, etl_sql.UNION_BY_NAME_SQL),
    ("catalog_info", etl.catalog_info, etl_sql.CATALOG_INFO_SQL),
    ("table_validity", etl.table_validity, etl_sql.TABLE_VALIDITY_SQL),
    ("dq_duplicates", etl.dq_duplicates, etl_sql.DQ_DUPLICATES_SQL),
    ("dq_missing", etl.dq_missing, etl_sql.DQ_MISSING_SQL),
    ("column_profile", etl.column_profile, etl_sql.COLUMN_PROFILE_SQL),
    ("detect_roles", etl.detect_roles, etl_sql.DETECT_ROLES_SQL),
    ("role_mapping", etl.role_mapping, etl_sql.ROLE_MAPPING_SQL),
    ("dataset_type", etl.dataset_type, etl_sql.DATASET_TYPE_SQL),
    ("match_template", etl.match_template, etl_sql.MATCH_TEMPLATE_SQL),
    ("missing_required", etl.missing_required, etl_sql.MISSING_REQUIRED_SQL),
    ("describe_numeric", incidents.describe_numeric, incidents_sql.DESCRIBE_NUMERIC_SQL),
    ("column_outlier_counts", incidents.column_outlier_counts, incidents_sql.COLUMN_OUTLIER_COUNTS_SQL),
    ("high_activity_locations", incidents.high_activity_locations, incidents_sql.HIGH_ACTIVITY_LOCATIONS_SQL),
    ("top_locations", incidents.top_locations, incidents_sql.TOP_LOCATIONS_SQL),
    ("activity_levels", incidents.activity_levels, incidents_sql.ACTIVITY_LEVELS_SQL),
    ("location_activity_levels", incidents.location_activity_levels,
     incidents_sql.LOCATION_ACTIVITY_LEVELS_SQL),
    ("month_of_year", incidents.month_of_year, incidents_sql.MONTH_OF_YEAR_SQL),
    ("day_of_week", incidents.day_of_week, incidents_sql.DAY_OF_WEEK_SQL),
    ("monthly_series", incidents.monthly_series, incidents_sql.MONTHLY_SERIES_SQL),
    ("trend_forecast", incidents.trend_forecast, incidents_sql.TREND_FORECAST_SQL),
    ("merge_current_reports", jobs.merge_current_reports, incidents_sql.MERGE_CURRENT_REPORTS_SQL),
    ("incident_slot_fact", incidents.incident_slot_fact, incidents_sql.INCIDENT_SLOT_FACT_SQL),
    ("late_arrivals", incidents.late_arrivals, incidents_sql.LATE_ARRIVALS_SQL),
    ("recommendations", incidents.recommendations, incidents_sql.RECOMMENDATIONS_SQL),
    ("location_alerts", incidents.location_alerts, incidents_sql.LOCATION_ALERTS_SQL),
    ("top_location_slots", patterns.top_location_slots, patterns_sql.TOP_LOCATION_SLOTS_SQL),
    ("road_length_trends", infrastructure.road_length_trends, infrastructure_sql.ROAD_LENGTH_TRENDS_SQL),
    ("vehicle_category_growth", infrastructure.vehicle_category_growth,
     infrastructure_sql.VEHICLE_CATEGORY_GROWTH_SQL),
    ("pattern_summary", patterns.pattern_summary, patterns_sql.PATTERN_SUMMARY_SQL),
    ("summary_kpi_written", jobs.summary_kpi, mart_sql.SUMMARY_KPI_SQL),
    ("batch_etl", jobs.batch_etl, etl_sql.BATCH_ETL_SQL),
    ("mart_export", jobs.mart_export, mart_sql.MART_EXPORT_SQL),
    ("incident_month_fact", reconcile.incident_month_fact, reconcile_sql.INCIDENT_MONTH_FACT_SQL),
    ("severity_mix", reconcile.severity_mix, reconcile_sql.SEVERITY_MIX_SQL),
    ("returns_vs_reports", reconcile.returns_vs_reports, reconcile_sql.RETURNS_VS_REPORTS_SQL),
    ("subtotal_consistency", reconcile.subtotal_consistency, reconcile_sql.SUBTOTAL_CONSISTENCY_SQL),
    ("road_length_totals_check", reconcile.road_length_totals_check, reconcile_sql.ROAD_LENGTH_TOTALS_CHECK_SQL),
    ("location_report", reconcile.location_report, reconcile_sql.LOCATION_REPORT_SQL),
    ("district_profile", reconcile.district_profile, reconcile_sql.DISTRICT_PROFILE_SQL),
    ("stream_ingest", streams.stream_ingest, incidents_sql.MERGE_CURRENT_REPORTS_SQL),
    ("stream_slot_counts", streams.stream_slot_counts, incidents_sql.STREAM_SLOT_COUNTS_SQL),
    ("stream_slot_anomalies", streams.stream_slot_anomalies, incidents_sql.STREAM_SLOT_ANOMALIES_SQL),
    ("incident_mart_refresh", incident_mart.incident_mart_refresh, incidents_sql.INCIDENT_MART_SQL),
    ("figure_revisions", incident_mart.figure_revisions, incidents_sql.FIGURE_REVISIONS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ETL_CASES, ids=[c[0] for c in ETL_CASES])
def test_etl_matches_duckdb_sql(spark, sf_dir, con, name, fn, sql):
    assert_same(fn(spark, sf_dir), con, sql)


@pytest.mark.parametrize("name,fn,sql", ETL_CASES, ids=[c[0] for c in ETL_CASES])
def test_etl_matches_duckdb_sql_on_odd_rows(spark, odd_dir, odd_con, name, fn, sql):
    assert_same(fn(spark, odd_dir), odd_con, sql)
