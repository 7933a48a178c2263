"""Calendar trends, seasonality, decomposition and per-location monthly series.

National series are reduced to twelve months (or 120 year-months) by a grouped
aggregate before any whole-frame window runs.  Per-location series windows are
partitioned by location over the fixed calendar grid, so a partition holds one
location's 120 months no matter how many raw rows that location has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.semantics import (
    mean_of_rounded, month_name, pct, round_half_even, safe_div, sorted_names,
    with_totals,
)


def national_months(location_month: DataFrame) -> DataFrame:
    """N(m): national total per month_num over all years and locations."""
    return (location_month.groupBy("month_num")
            .agg(F.sum("accidents").cast("bigint").alias("accidents"))
            .withColumn("month", month_name(F.col("month_num"))))


def monthly_trend(location_month: DataFrame) -> DataFrame:
    """Month-on-month change and percent, running total and centred 3-month mean."""
    n = national_months(location_month)
    w = Window.orderBy("month_num")
    prev = F.lag("accidents", 1).over(w)
    nxt = F.lead("accidents", 1).over(w)
    # Twelve rows.
    return n.select(
        "month", "month_num", "accidents",
        (F.col("accidents") - prev).cast("bigint").alias("mom_change"),
        round_half_even(safe_div(F.col("accidents") - prev, prev) * 100.0, 2).alias("mom_percent"),
        F.sum("accidents").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint").alias("cumulative"),
        F.rint((prev + F.col("accidents") + nxt) / F.lit(3.0)).alias("ma_3"))


def _season_stats(df: DataFrame, group: list[str], extra: list | None = None) -> DataFrame:
    """mean, sd, amplitude, max/min month per group of (month_num, month, accidents) rows."""
    agg = [*(extra or []), F.avg("accidents").alias("_mean"), F.stddev_samp("accidents").alias("_sd"),
           F.max("accidents").alias("_max"), F.min("accidents").alias("_min"),
           F.min_by("month", F.struct(-F.col("accidents"), F.col("month_num"))).alias("max_month"),
           F.min_by("month", F.struct(F.col("accidents"), F.col("month_num"))).alias("min_month")]
    grouped = df.groupBy(*group).agg(*agg) if group else df.agg(*agg)
    return grouped.withColumn("amplitude", round_half_even(
        safe_div(F.col("_max") - F.col("_min"), F.col("_mean")) * 100.0, 2))


def seasonality(location_month: DataFrame) -> DataFrame:
    """National seasonality: amplitude, z-score peak and trough months, CV."""
    n = national_months(location_month)
    z = safe_div(F.col("accidents") - F.col("_mean"), F.col("_sd"))
    # Twelve rows: the mean and sd ride along as window aggregates, then one pass builds the row.
    months = with_totals(n, _mean=F.avg("accidents"), _sd=F.stddev_samp("accidents")).withColumn("_z", z)
    stats = _season_stats(months, [], extra=[
        sorted_names(F.collect_list(F.when(F.col("_z") > 1, F.struct("month_num", F.col("month").alias("name")))))
        .alias("peak_months"),
        sorted_names(F.collect_list(F.when(F.col("_z") < -1, F.struct("month_num", F.col("month").alias("name")))))
        .alias("trough_months")])
    return (stats
            .select(F.coalesce(F.col("amplitude") > 20, F.lit(False)).alias("has_seasonality"),
                    "amplitude", "peak_months", "trough_months", "max_month", "min_month",
                    round_half_even(safe_div(F.col("_sd"), F.col("_mean")) * 100.0, 2)
                    .alias("coefficient_of_variation")))


def quarter_comparison(location_month: DataFrame) -> DataFrame:
    """National accidents per quarter with share and quarter-on-quarter change."""
    q = (national_months(location_month)
         .withColumn("quarter", F.concat(F.lit("Q"), (F.floor((F.col("month_num") - 1) / 3) + 1).cast("string")))
         .groupBy("quarter").agg(F.sum("accidents").cast("bigint").alias("accidents")))
    w = Window.orderBy("quarter")
    prev = F.lag("accidents", 1).over(w)
    # Four rows.
    return (q.select("quarter", "accidents",
                     pct(F.col("accidents"), F.sum("accidents").over(Window.partitionBy())).alias("percentage"),
                     (F.col("accidents") - prev).cast("bigint").alias("qoq_change"),
                     round_half_even(safe_div(F.col("accidents") - prev, prev) * 100.0, 2).alias("qoq_percent")))


def location_seasonality(location_month: DataFrame, location_ratio: DataFrame) -> DataFrame:
    """Per-location seasonality (rules of ``seasonality``) and evening-peak ratio."""
    stats = _season_stats(location_month, ["location"])
    return (stats.join(location_ratio, "location", "left")
            .select("location",
                    F.coalesce(F.col("amplitude") > 20, F.lit(False)).alias("has_seasonality"),
                    "amplitude", F.col("max_month").alias("peak_month"),
                    F.col("min_month").alias("trough_month"),
                    F.coalesce(F.col("peak_to_offpeak_ratio"), F.lit(0.0)).alias("peak_to_offpeak_ratio")))


def timeseries_summary(season: DataFrame, ratio: DataFrame, quarters: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """One row: national seasonality, ratio, best and worst quarter, seasonal locations."""
    q = quarters.agg(F.min_by("quarter", F.struct(-F.col("accidents"), F.col("quarter"))).alias("highest_quarter"),
                     F.min_by("quarter", F.struct(F.col("accidents"), F.col("quarter"))).alias("lowest_quarter"))
    locs = locations.agg(
        sorted_names(F.collect_list(F.when(F.col("amplitude") > 30, F.struct(
            -F.col("amplitude"), F.col("location"), F.col("location").alias("name")))))
        .alias("high_seasonality_locations"),
        mean_of_rounded(F.col("peak_to_offpeak_ratio")).alias("avg_peak_to_offpeak_ratio"))
    return (season.select("amplitude", "has_seasonality")
            .crossJoin(ratio.select("peak_to_offpeak_ratio")).crossJoin(q).crossJoin(locs)
            .select("amplitude", "has_seasonality", "peak_to_offpeak_ratio", "highest_quarter",
                    "lowest_quarter", "high_seasonality_locations", "avg_peak_to_offpeak_ratio"))


def trend_direction(grid: DataFrame) -> DataFrame:
    """Least-squares slope of monthly accidents on months since start, R^2, direction."""
    x = F.col("t").cast("double")
    y = F.col("accidents").cast("double")
    fit = grid.groupBy("location").agg(
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    slope = F.try_divide(F.col("_cxy"), F.col("_vx"))
    r2 = F.when(F.col("_vy") > 0, F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy")))
    return fit.select("location", slope.alias("slope"), r2.alias("r2")).withColumn(
        "direction", F.when(F.col("slope") > 0, "increasing").when(F.col("slope") < 0, "decreasing")
        .otherwise("stable"))


def national_year_months(grid: DataFrame) -> DataFrame:
    """National total per year and month (120 rows on the standard grid)."""
    return (grid.groupBy("year", "month_num", "t")
            .agg(F.sum("accidents").cast("bigint").alias("accidents")))


def decompose_trend(grid: DataFrame) -> DataFrame:
    """Classical additive decomposition: 2x12 centred trend, monthly seasonal, residual."""
    y = national_year_months(grid)
    w = Window.orderBy("t")
    inner = F.sum("accidents").over(w.rowsBetween(-5, 5))
    ends = F.lag("accidents", 6).over(w) + F.lead("accidents", 6).over(w)
    trended = y.withColumn("trend", (inner + F.lit(0.5) * ends) / F.lit(12.0))
    detr = (trended.where(F.col("trend").isNotNull()).groupBy("month_num")
            .agg(F.avg(F.col("accidents") - F.col("trend")).alias("_s")))
    seasonal = detr.select("month_num", (F.col("_s") - F.avg("_s").over(Window.partitionBy())).alias("seasonal"))
    # 120 year-month rows and twelve seasonal rows.
    return (trended.join(F.broadcast(seasonal), "month_num", "left")
            .select("year", "month_num", "accidents", "trend", "seasonal",
                    (F.col("accidents") - F.col("trend") - F.col("seasonal")).alias("residual")))


def moving_average(grid: DataFrame, window: int = 3) -> DataFrame:
    """Trailing mean of each location's months, null until ``window`` months exist."""
    w = Window.partitionBy("location").orderBy("t").rowsBetween(-(window - 1), 0)
    return grid.select("location", "year", "month_num", "accidents",
                       F.when(F.count(F.lit(1)).over(w) == window, F.avg("accidents").over(w))
                       .alias("moving_average"))


def yoy_change(grid: DataFrame) -> DataFrame:
    """Change against the same month one year earlier, per location."""
    w = Window.partitionBy("location").orderBy("t")
    prev = F.lag("accidents", 12).over(w)
    return (grid.select("location", "year", "month_num", "accidents", prev.cast("bigint").alias("previous_year"))
            .withColumn("yoy_change", (F.col("accidents") - F.col("previous_year")).cast("bigint"))
            .withColumn("yoy_percent", round_half_even(
                safe_div(F.col("yoy_change"), F.col("previous_year")) * 100.0, 2)))


def peak_flag(grid: DataFrame) -> DataFrame:
    """National year-months flagged where accidents equal the overall maximum."""
    y = national_year_months(grid)
    return (with_totals(y, _max=F.max("accidents"))
            .select("year", "month_num", "accidents", (F.col("accidents") == F.col("_max")).alias("is_peak")))


# Calendar months flagged as high-accident months by the forecasting features.
PEAK_MONTHS = [5, 10, 11]


def calendar_features(month_num):
    """month_sin, month_cos, quarter and peak-month flag of a month number column."""
    angle = F.lit(2 * math.pi) * month_num / F.lit(12.0)
    return [F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos"),
            (F.floor((month_num - 1) / 3) + 1).cast("int").alias("quarter"),
            month_num.isin(*PEAK_MONTHS).cast("int").alias("is_peak_month")]


def forecast_features(grid: DataFrame) -> DataFrame:
    """Per location and month: calendar encodings, two lags (mean-filled), rolling mean."""
    w = Window.partitionBy("location").orderBy("t")
    loc_mean = F.avg("accidents").over(Window.partitionBy("location"))
    return grid.select(
        "location", "year", "month_num", *calendar_features(F.col("month_num")),
        F.coalesce(F.lag("accidents", 1).over(w).cast("double"), loc_mean).alias("lag1"),
        F.coalesce(F.lag("accidents", 2).over(w).cast("double"), loc_mean).alias("lag2"),
        F.avg("accidents").over(w.rowsBetween(-2, 0)).alias("rolling_mean_3"),
        F.col("accidents").cast("bigint").alias("target"))


def regression_metrics(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """rows, MAE, RMSE and R^2 of predictions against truth (R^2 null for constant truth)."""
    err = F.col(truth).cast("double") - F.col(prediction).cast("double")
    sums = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
                  F.sqrt(F.avg(err * err)).alias("rmse"), F.sum(err * err).alias("_sse"),
                  F.var_pop(F.col(truth).cast("double")).alias("_var"))
    sst = F.col("_var") * F.col("rows")
    return sums.select("rows", "mae", "rmse",
                       F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))

