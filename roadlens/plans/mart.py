"""Named queries of the BI mart, anomaly rules and congestion levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import anomaly as A
from roadlens.operators import buckets as B
from roadlens.operators import isoforest as IF
from roadlens.operators import mart as MT
from roadlens.plans import base
from roadlens.sources.tables import read_table

SLOT_COLUMNS = [f"slot_{i}" for i in range(8)]


def mart_fact_time(spark: SparkSession, root: str) -> DataFrame:
    """BI fact of accidents by location and slot."""
    return MT.mart_fact_time(base.slot_fact(spark, root))


def mart_fact_month(spark: SparkSession, root: str) -> DataFrame:
    """BI fact of accidents by location and month."""
    return MT.mart_fact_month(base.month_fact(spark, root))


def mart_dim_location(spark: SparkSession, root: str) -> DataFrame:
    """BI location dimension."""
    return MT.mart_dim_location(base.severity(spark, root), read_table(spark, root, "region_lookup"))


def agg_slot_summary(spark: SparkSession, root: str) -> DataFrame:
    """BI aggregate per slot."""
    return MT.agg_slot_summary(base.slot_long(spark, root))


def agg_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """BI aggregate per month."""
    return MT.agg_month_summary(base.month_long(spark, root))


def summary_kpi_frame(spark: SparkSession, root: str) -> DataFrame:
    return MT.summary_kpi(base.severity(spark, root), base.slot_long(spark, root),
                          base.month_long(spark, root))


def star_fact_dim(spark: SparkSession, root: str) -> DataFrame:
    """Time fact joined many-to-one to the location dimension."""
    return MT.star_fact_dim(mart_fact_time(spark, root), mart_dim_location(spark, root))


def outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Locations whose cases lie beyond three population sds."""
    return A.outliers_zscore(base.severity(spark, root))


def outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Locations whose cases fall outside the IQR fences."""
    return A.outliers_iqr(base.severity(spark, root))


def slot_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Location-slot cells far from the slot mean."""
    return A.slot_anomalies(base.slot_long(spark, root))


def month_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Location-month cells far from the month mean."""
    return A.month_anomalies(base.month_long(spark, root))


def severity_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Locations with extreme fatality or injury rates."""
    return A.severity_anomalies(base.severity(spark, root))


def isolation_forest(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest anomaly scores of the locations' standardised slot profiles."""
    scaled = IF.standardize(base.slot_wide(spark, root), "location", SLOT_COLUMNS)
    return IF.isolation_forest(scaled, "location", SLOT_COLUMNS)


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row of the anomaly analyses."""
    return A.anomaly_summary(slot_anomalies(spark, root), month_anomalies(spark, root),
                             severity_anomalies(spark, root), isolation_forest(spark, root))


def congestion_levels(spark: SparkSession, root: str) -> DataFrame:
    """Congestion level of every location-slot cell."""
    return B.congestion_levels(base.slot_long(spark, root))


def congestion_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cells per congestion level."""
    return B.level_distribution(congestion_levels(spark, root), "congestion_level", "cells")


def congestion_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature table of the congestion classifier."""
    return B.congestion_features(congestion_levels(spark, root))
