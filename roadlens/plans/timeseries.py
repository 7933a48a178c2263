"""Named queries of the time-series analyses over the monthly returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import patterns as P
from roadlens.operators import timeseries as TS
from roadlens.plans import base


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """National month-by-month trend."""
    return TS.monthly_trend(base.month_long(spark, root))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """National seasonality over calendar months."""
    return TS.seasonality(base.month_long(spark, root))


def quarter_comparison(spark: SparkSession, root: str) -> DataFrame:
    """National accidents per quarter."""
    return TS.quarter_comparison(base.month_long(spark, root))


def location_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Seasonality and evening-peak ratio of every location."""
    return TS.location_seasonality(base.month_long(spark, root),
                                   P.location_peak_offpeak(base.slot_wide(spark, root)))


def timeseries_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row of the time-series analyses."""
    months = base.month_long(spark, root)
    wide = base.slot_wide(spark, root)
    return TS.timeseries_summary(TS.seasonality(months), P.peak_offpeak_ratio(wide),
                                 TS.quarter_comparison(months),
                                 TS.location_seasonality(months, P.location_peak_offpeak(wide)))


def trend_direction(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend of every location's monthly accidents."""
    return TS.trend_direction(base.month_grid(spark, root))


def decompose_trend(spark: SparkSession, root: str) -> DataFrame:
    """Additive decomposition of the national monthly series."""
    return TS.decompose_trend(base.month_grid(spark, root))


def moving_average(spark: SparkSession, root: str, window: int = 3) -> DataFrame:
    """Trailing moving average of each location's months."""
    return TS.moving_average(base.month_grid(spark, root), window)


def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change per location and month."""
    return TS.yoy_change(base.month_grid(spark, root))


def peak_flag(spark: SparkSession, root: str) -> DataFrame:
    """The national peak year-month."""
    return TS.peak_flag(base.month_grid(spark, root))


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forecasting features per location."""
    return TS.forecast_features(base.month_grid(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error of the naive previous-month forecast over all location months."""
    feats = TS.forecast_features(base.month_grid(spark, root))
    return TS.regression_metrics(feats, "target", "lag1").select("rows", "mae", "rmse", "r2")
