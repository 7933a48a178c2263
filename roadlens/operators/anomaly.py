"""Statistical anomaly rules over per-location facts.

Each rule computes its baseline statistic (mean, standard deviation, quartiles,
per-slot or per-month expectation) as a window aggregate over the per-location (or
per-cell) frame, which holds one row per location (or location and slot/month), so
that frame and the scan behind it are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.semantics import (
    quartile_struct, round_half_even, safe_div, sorted_names, with_totals,
)


def outliers_zscore(severity: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Population z-score of location cases; outlier beyond ``threshold``."""
    z = F.when(F.col("_sd") > 0, (F.col("cases") - F.col("_m")) / F.col("_sd"))
    return (with_totals(severity, _m=F.avg("cases"), _sd=F.stddev_pop("cases"))
            .select("location", "cases", z.alias("z"))
            .withColumn("is_outlier", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False))))


def outliers_iqr(severity: DataFrame) -> DataFrame:
    """Cases outside the 1.5 IQR fences of the location quartiles."""
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return (with_totals(severity, _q=quartile_struct(F.col("cases"), (0.25, 0.75)))
            .select("location", "cases", (F.col("_q")[0] - F.lit(1.5) * iqr).alias("lower"),
                    (F.col("_q")[1] + F.lit(1.5) * iqr).alias("upper"))
            .withColumn("is_outlier", F.coalesce((F.col("cases") < F.col("lower"))
                                                 | (F.col("cases") > F.col("upper")), F.lit(False))))


def _deviation_anomalies(cells: DataFrame, key: str, high: float = 100.0, low: float = -50.0) -> DataFrame:
    # Mean over locations per slot or month: a window partitioned by that key.
    dev = round_half_even(safe_div(F.col("accidents") - F.col("expected"), F.col("expected")) * 100.0, 2)
    return (cells.withColumn("expected", F.avg("accidents").over(Window.partitionBy(key)))
            .withColumn("deviation", dev)
            .where((F.col("deviation") > high) | (F.col("deviation") < low)))


def slot_anomalies(location_slot: DataFrame) -> DataFrame:
    """Location-slot cells far above (> +100 %) or below (< -50 %) the slot mean."""
    return (_deviation_anomalies(location_slot, "slot_no")
            .select("location", "slot", "slot_no", "accidents", "expected", "deviation"))


def month_anomalies(location_month: DataFrame) -> DataFrame:
    """Location-month cells far above or below the month mean."""
    return (_deviation_anomalies(location_month, "month_num")
            .select("location", "month", "month_num", "accidents", "expected", "deviation"))


def severity_anomalies(severity: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Locations whose fatality or injury rate lies beyond ``threshold`` population sds."""
    fz = F.when(F.col("_sf") > 0, (F.col("fatality_rate") - F.col("_mf")) / F.col("_sf"))
    iz = F.when(F.col("_si") > 0, (F.col("injury_rate") - F.col("_mi")) / F.col("_si"))
    stats = with_totals(severity, _mf=F.avg("fatality_rate"), _sf=F.stddev_pop("fatality_rate"),
                        _mi=F.avg("injury_rate"), _si=F.stddev_pop("injury_rate"))
    return (stats
            .select("location", "cases", "fatality_rate", "injury_rate", fz.alias("fatality_z"),
                    iz.alias("injury_z"))
            .where(F.coalesce(F.abs(F.col("fatality_z")) > threshold, F.lit(False))
                   | F.coalesce(F.abs(F.col("injury_z")) > threshold, F.lit(False))))


def anomaly_summary(slot_anom: DataFrame, month_anom: DataFrame, severity_anom: DataFrame,
                    forest: DataFrame) -> DataFrame:
    """One row: counts per rule, forest-flagged locations, most deviant cells, top fatality anomalies."""
    # Top-k lists come from a bounded ordered take, never from collecting every anomaly.
    top_slots = (slot_anom.orderBy(F.desc_nulls_last("deviation"), "location", "slot_no").limit(5)
                 .agg(sorted_names(F.collect_list(F.struct(
                     F.col("deviation").isNull(), -F.col("deviation"), F.col("location"), F.col("slot_no"),
                     F.col("location").alias("name")))).alias("most_deviant_time_patterns")))
    slots = slot_anom.agg(F.count(F.lit(1)).alias("time_anomalies_count")).crossJoin(top_slots)
    months = month_anom.agg(F.count(F.lit(1)).alias("monthly_anomalies_count"))
    top_fat = (severity_anom.orderBy(F.desc_nulls_last("fatality_z"), "location").limit(3)
               .agg(sorted_names(F.collect_list(F.struct(
                   F.col("fatality_z").isNull(), -F.col("fatality_z"), F.col("location"),
                   F.col("location").alias("name")))).alias("highest_fatality_anomalies")))
    sev = severity_anom.agg(F.count(F.lit(1)).alias("severity_anomalies_count")).crossJoin(top_fat)
    flagged = forest.agg(sorted_names(F.collect_list(F.when(
        F.col("is_anomaly"), F.struct(F.col("anomaly_score"), F.col("location"), F.col("location").alias("name")))))
        .alias("isolation_forest_anomalies"))
    return (slots.crossJoin(months).crossJoin(sev).crossJoin(flagged)
            .select(F.col("time_anomalies_count").cast("bigint"),
                    F.col("monthly_anomalies_count").cast("bigint"),
                    F.col("severity_anomalies_count").cast("bigint"), "isolation_forest_anomalies",
                    "most_deviant_time_patterns", "highest_fatality_anomalies"))
