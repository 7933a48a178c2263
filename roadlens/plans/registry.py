"""Every named query of the library, by name: (spark, data_folder) -> DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import (
    etl, hotspots, incident_mart, incidents, infrastructure, jobs, mart, models, patterns, reconcile, severity, streams, timeseries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "peak_slots": patterns.peak_slots,
    "peak_slots_one_location": patterns.peak_slots_one_location,
    "monthly_patterns": patterns.monthly_patterns,
    "state_comparison": patterns.state_comparison,
    "peak_slot_by_location": patterns.peak_slot_by_location,
    "day_night": patterns.day_night,
    "day_night_national": patterns.day_night_national,
    "hourly_distribution": patterns.hourly_distribution,
    "peak_offpeak_ratio": patterns.peak_offpeak_ratio,
    "pattern_summary": patterns.pattern_summary,
    "top_location_slots": patterns.top_location_slots,
    "severity_hotspots": hotspots.severity_hotspots,
    "fatality_hotspots": hotspots.fatality_hotspots,
    "volume_hotspots": hotspots.volume_hotspots,
    "time_concentration": hotspots.time_concentration,
    "density_risk": hotspots.density_risk,
    "critical_bottlenecks": hotspots.critical_bottlenecks,
    "bottleneck_summary": hotspots.bottleneck_summary,
    "weighted_fatality_rate": hotspots.weighted_fatality_rate,
    "risk_quadrants": hotspots.risk_quadrants,
    "top_n_locations": hotspots.top_n_locations,
    "rate_histogram": hotspots.rate_histogram,
    "quartiles": hotspots.quartiles,
    "slot_volume_band": hotspots.slot_volume_band,
    "pivot_location_slot": hotspots.pivot_location_slot,
    "boxplot_stats": hotspots.boxplot_stats,
    "correlation_matrix": hotspots.correlation_matrix,
    "summary_statistics": hotspots.summary_statistics,
    "slot_statistics": hotspots.slot_statistics,
    "rollup_location_slot": hotspots.rollup_location_slot,
    "grouping_sets_levels": hotspots.grouping_sets_levels,
    "join_key_coverage": hotspots.join_key_coverage,
    "state_summary_outer": hotspots.state_summary_outer,
    "location_risk_profile": hotspots.location_risk_profile,
    "monthly_trend": timeseries.monthly_trend,
    "seasonality": timeseries.seasonality,
    "quarter_comparison": timeseries.quarter_comparison,
    "location_seasonality": timeseries.location_seasonality,
    "timeseries_summary": timeseries.timeseries_summary,
    "trend_direction": timeseries.trend_direction,
    "decompose_trend": timeseries.decompose_trend,
    "moving_average": timeseries.moving_average,
    "yoy_change": timeseries.yoy_change,
    "peak_flag": timeseries.peak_flag,
    "forecast_features": timeseries.forecast_features,
    "regression_metrics": timeseries.regression_metrics,
    "mart_fact_time": mart.mart_fact_time,
    "mart_fact_month": mart.mart_fact_month,
    "mart_dim_location": mart.mart_dim_location,
    "agg_slot_summary": mart.agg_slot_summary,
    "agg_month_summary": mart.agg_month_summary,
    "summary_kpi": jobs.summary_kpi,
    "star_fact_dim": mart.star_fact_dim,
    "mart_export": jobs.mart_export,
    "quartiles_by_level": jobs.quartiles_by_level,
    "outliers_zscore": mart.outliers_zscore,
    "outliers_iqr": mart.outliers_iqr,
    "slot_anomalies": mart.slot_anomalies,
    "month_anomalies": mart.month_anomalies,
    "severity_anomalies": mart.severity_anomalies,
    "isolation_forest": mart.isolation_forest,
    "anomaly_summary": mart.anomaly_summary,
    "congestion_levels": mart.congestion_levels,
    "congestion_distribution": mart.congestion_distribution,
    "congestion_features": mart.congestion_features,
    "tidy_slot_fact": etl.tidy_slot_fact,
    "tidy_month_fact": etl.tidy_month_fact,
    "tidy_severity_fact": etl.tidy_severity_fact,
    "tidy_vehicles": etl.tidy_vehicles,
    "scrub_numbers": etl.scrub_numbers,
    "union_by_name": etl.union_by_name,
    "batch_etl": jobs.batch_etl,
    "catalog_info": etl.catalog_info,
    "table_validity": etl.table_validity,
    "dq_duplicates": etl.dq_duplicates,
    "dq_missing": etl.dq_missing,
    "column_profile": etl.column_profile,
    "detect_roles": etl.detect_roles,
    "role_mapping": etl.role_mapping,
    "dataset_type": etl.dataset_type,
    "match_template": etl.match_template,
    "missing_required": etl.missing_required,
    "approx_distinct_profile": etl.approx_distinct_profile,
    "describe_numeric": incidents.describe_numeric,
    "column_outlier_counts": incidents.column_outlier_counts,
    "high_activity_locations": incidents.high_activity_locations,
    "top_locations": incidents.top_locations,
    "activity_levels": incidents.activity_levels,
    "location_activity_levels": incidents.location_activity_levels,
    "month_of_year": incidents.month_of_year,
    "day_of_week": incidents.day_of_week,
    "monthly_series": incidents.monthly_series,
    "trend_forecast": incidents.trend_forecast,
    "recommendations": incidents.recommendations,
    "location_alerts": incidents.location_alerts,
    "upload_analysis": jobs.upload_analysis,
    "merge_current_reports": jobs.merge_current_reports,
    "clean_incident_reports": jobs.clean_incident_reports,
    "incident_slot_fact": incidents.incident_slot_fact,
    "incident_mart_refresh": incident_mart.incident_mart_refresh,
    "figure_revisions": incident_mart.figure_revisions,
    "late_arrivals": incidents.late_arrivals,
    "approx_quartiles": incidents.approx_quartiles,
    "forecast_linear": models.forecast_linear,
    "forecast_forest": models.forecast_forest,
    "model_comparison": models.model_comparison,
    "recursive_forecast": models.recursive_forecast,
    "forecast_training": models.forecast_training,
    "forest_forecast": models.forest_forecast,
    "forecast_backtest": models.forecast_backtest,
    "congestion_importance": models.congestion_importance,
    "congestion_forest": models.congestion_forest,
    "congestion_gbt": models.congestion_gbt,
    "congestion_predict": models.congestion_predict,
    "classification_report": models.classification_report,
    "congestion_training": models.congestion_training,
    "severity_classifier": severity.severity_classifier,
    "road_length_trends": infrastructure.road_length_trends,
    "vehicle_category_growth": infrastructure.vehicle_category_growth,
    "incident_month_fact": reconcile.incident_month_fact,
    "severity_mix": reconcile.severity_mix,
    "returns_vs_reports": reconcile.returns_vs_reports,
    "subtotal_consistency": reconcile.subtotal_consistency,
    "road_length_totals_check": reconcile.road_length_totals_check,
    "location_report": reconcile.location_report,
    "district_profile": reconcile.district_profile,
    "location_crosswalk": reconcile.location_crosswalk,
    "stream_ingest": streams.stream_ingest,
    "stream_slot_counts": streams.stream_slot_counts,
    "stream_slot_anomalies": streams.stream_slot_anomalies,
}
