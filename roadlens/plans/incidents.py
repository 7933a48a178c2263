"""Named queries over the event-level incident log (an uploaded incident table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import incidents as INC
from roadlens.operators import upload as U
from roadlens.plans import base
from roadlens.session import run_dir
from roadlens.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> tuple[DataFrame, U.Roles]:
    log = read_table(spark, root, "incident_log")
    return log, U.Roles.detect(log)


def stored_cube(spark: SparkSession, table: DataFrame, roles: U.Roles) -> tuple[DataFrame, U.Roles]:
    """The daily cube of ``table``, written once for all the analyses that read it."""
    cube, found = U.daily_cube(table, roles)
    path = run_dir(spark, "daily_cube")
    cube.write.parquet(path)
    return spark.read.schema(cube.schema).parquet(path), found


def all_recommendations(table: DataFrame, roles: U.Roles) -> DataFrame:
    return U.recommendations(U.month_of_year(table, roles), U.top_locations(table, roles),
                             U.trend_forecast(U.monthly_series(table, roles)),
                             U.high_activity_locations(table, roles), U.activity_levels(table, roles))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of every numeric incident-log column."""
    return U.describe_numeric(read_table(spark, root, "incident_log"))


def column_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Extreme values of the first five numeric columns."""
    return U.column_outlier_counts(read_table(spark, root, "incident_log"))


def high_activity_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations with totals above mean + 2 sd."""
    log, roles = _log(spark, root)
    return U.high_activity_locations(log, roles)


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    """Ten locations with the highest totals."""
    log, roles = _log(spark, root)
    return U.top_locations(log, roles)


def activity_levels(spark: SparkSession, root: str) -> DataFrame:
    """Rows per activity level with quartile bounds."""
    log, roles = _log(spark, root)
    return U.activity_levels(log, roles)


def location_activity_levels(spark: SparkSession, root: str) -> DataFrame:
    """Activity level of every location's scaled total."""
    log, roles = _log(spark, root)
    return U.location_activity_levels(log, roles)


def month_of_year(spark: SparkSession, root: str) -> DataFrame:
    """Accidents per calendar month with the peak."""
    log, roles = _log(spark, root)
    return U.month_of_year(log, roles)


def day_of_week(spark: SparkSession, root: str) -> DataFrame:
    """Accidents per weekday with the peak."""
    log, roles = _log(spark, root)
    return U.day_of_week(log, roles)


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Reports and accidents per calendar month."""
    log, roles = _log(spark, root)
    return U.monthly_series(log, roles)


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend of the monthly series and a three-month forecast."""
    log, roles = _log(spark, root)
    return U.trend_forecast(U.monthly_series(log, roles))


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based recommendations from the upload analyses."""
    return all_recommendations(*stored_cube(spark, *_log(spark, root)))


def location_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per-location alerts: peak month, monthly trend, high activity, activity level."""
    return U.location_alerts(*stored_cube(spark, *_log(spark, root)))


def incident_slot_fact(spark: SparkSession, root: str) -> DataFrame:
    """Location by slot counts of current incident reports."""
    return INC.incident_slot_fact(read_table(spark, root, "incident_log"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival lateness per month."""
    return INC.late_arrivals(read_table(spark, root, "incident_log"))


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of district-year accidents per slot."""
    return INC.approx_slot_quartiles(base.slot_fact(spark, root))
