"""Time-of-day, monthly and per-location accident patterns.

Inputs are the per-location facts of ``roadlens.operators.facts``.  Aggregations over
locations run as grouped aggregates (partial + final); whole-frame windows appear
only on frames already reduced to eight slots, twelve months or one row per location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.semantics import (
    DAY_SLOTS, NIGHT_SLOTS, mean_of_rounded, pct, round_half_even, row_sum, safe_div, slot_label,
    sorted_names, with_totals,
)


def _all():
    return Window.partitionBy()


def _spread_label(value, mean, sd, high: str, low: str, mid: str):
    return (F.when(value > mean + sd, F.lit(high))
            .when(value < mean - sd, F.lit(low))
            .otherwise(F.lit(mid)))


def peak_slots(location_slot: DataFrame) -> DataFrame:
    """Rank the eight slots by accidents; PEAK / MODERATE / LOW by share spread.

    percentage = slot total / all totals * 100 (2 dp, half-even); with m and sd the
    mean and sample std of the eight rounded percentages, PEAK above m + sd, LOW below
    m - sd.  rank by total descending, ties by slot_no.
    """
    per_slot = (location_slot.groupBy("slot_no", "slot")
                .agg(F.sum("accidents").cast("bigint").alias("total_accidents"),
                     F.avg("accidents").alias("mean_accidents"),
                     F.stddev_samp("accidents").alias("std_accidents")))
    # Eight rows: the whole-frame windows below sort a frame of fixed size.
    shares = per_slot.withColumn(
        "percentage", pct(F.col("total_accidents"), F.sum("total_accidents").over(_all())))
    return (shares
            .withColumn("classification", _spread_label(
                F.col("percentage"), F.avg("percentage").over(_all()),
                F.stddev_samp("percentage").over(_all()), "PEAK", "LOW", "MODERATE"))
            .withColumn("rank", F.row_number().over(
                Window.orderBy(F.desc("total_accidents"), F.asc("slot_no"))))
            .select("slot", "slot_no", "total_accidents", "mean_accidents", "std_accidents",
                    "percentage", "classification", "rank"))


def peak_slots_for(location_slot: DataFrame, location: str) -> DataFrame:
    """peak_slots restricted to one location (exact label); unknown gives no rows."""
    return peak_slots(location_slot.where(F.col("location") == F.lit(location)))


def monthly_patterns(location_month: DataFrame) -> DataFrame:
    """Per month: total, mean/std over locations, share, deviation from the mean month."""
    per_month = (location_month.groupBy("month_num", "month")
                 .agg(F.sum("accidents").cast("bigint").alias("total_accidents"),
                      F.avg("accidents").alias("mean_accidents"),
                      F.stddev_samp("accidents").alias("std_accidents")))
    # Twelve rows.
    out = (per_month
           .withColumn("percentage", pct(F.col("total_accidents"),
                                         F.sum("total_accidents").over(_all())))
           .withColumn("deviation_from_mean", round_half_even(
               safe_div(F.col("total_accidents") - F.avg("total_accidents").over(_all()),
                        F.avg("total_accidents").over(_all())) * 100.0, 2)))
    return (out.withColumn("classification",
                           F.when(F.col("deviation_from_mean") > 10, "HIGH")
                           .when(F.col("deviation_from_mean") < -10, "LOW").otherwise("NORMAL"))
            .select("month", "month_num", "total_accidents", "mean_accidents", "std_accidents",
                    "percentage", "deviation_from_mean", "classification"))


def state_comparison(location_slot: DataFrame) -> DataFrame:
    """Per location: total, mean and sample std over its slots, national share, rank."""
    per_loc = (location_slot.groupBy("location")
               .agg(F.sum("accidents").cast("bigint").alias("total_accidents"),
                    F.avg("accidents").alias("mean_accidents"),
                    F.stddev_samp("accidents").alias("std_accidents")))
    return (with_totals(per_loc, _grand=F.sum("total_accidents"))
            .withColumn("national_share", pct(F.col("total_accidents"), F.col("_grand")))
            .withColumn("rank", F.row_number().over(
                Window.orderBy(F.desc("total_accidents"), F.asc("location"))))
            .select("location", "total_accidents", "mean_accidents", "std_accidents",
                    "national_share", "rank"))


def peak_slot_by_location(location_slot_wide: DataFrame) -> DataFrame:
    """Per location the slot with most accidents (ties to the lowest slot_no)."""
    values = F.array(*[F.col(f"slot_{i}") for i in range(8)])
    peak = F.greatest(*[F.col(f"slot_{i}") for i in range(8)])
    slot_no = (F.array_position(values, peak) - 1).cast("int")
    return location_slot_wide.select(
        "location",
        slot_label(slot_no).alias("peak_slot"),
        slot_no.alias("peak_slot_no"),
        peak.cast("bigint").alias("peak_accidents"))


def day_night(location_slot_wide: DataFrame) -> DataFrame:
    """Day (06-18 h) against night accidents per location, ratio and day share."""
    day = row_sum([F.col(f"slot_{i}") for i in DAY_SLOTS]).cast("bigint")
    night = row_sum([F.col(f"slot_{i}") for i in NIGHT_SLOTS]).cast("bigint")
    return (location_slot_wide.select("location", day.alias("day"), night.alias("night"))
            .withColumn("day_night_ratio", round_half_even(safe_div(F.col("day"), F.col("night")), 2))
            .withColumn("total", (F.col("day") + F.col("night")).cast("bigint"))
            .withColumn("day_percentage", pct(F.col("day"), F.col("total"))))


def day_night_national(location_slot_wide: DataFrame) -> DataFrame:
    """National day/night split by volume and as the mean of location day shares."""
    per_loc = day_night(location_slot_wide)
    return (per_loc.agg(F.sum("day").cast("bigint").alias("day"),
                        F.sum("night").cast("bigint").alias("night"),
                        mean_of_rounded(F.col("day_percentage")).alias("mean_day_percentage"))
            .select("day", "night", (F.col("day") + F.col("night")).cast("bigint").alias("total"),
                    "mean_day_percentage")
            .select("day", "night", "total",
                    pct(F.col("day"), F.col("total")).alias("day_percentage"),
                    "mean_day_percentage"))


def hourly_distribution(location_slot: DataFrame) -> DataFrame:
    """Share per slot and the running sum of rounded shares in clock order."""
    per_slot = (location_slot.groupBy("slot_no", "slot")
                .agg(F.sum("accidents").cast("bigint").alias("accidents")))
    clock = Window.orderBy("slot_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Eight rows.
    return (per_slot
            .withColumn("percentage", pct(F.col("accidents"), F.sum("accidents").over(_all())))
            .withColumn("cumulative_percent",
                        round_half_even(F.sum("percentage").over(clock), 2))
            .select("slot", "slot_no", "accidents", "percentage", "cumulative_percent"))


def _peak_offpeak_columns(wide: DataFrame) -> DataFrame:
    return wide.select(
        "*",
        row_sum([F.col("slot_5"), F.col("slot_6")]).cast("bigint").alias("peak_accidents"),
        row_sum([F.col("slot_0"), F.col("slot_1")]).cast("bigint").alias("offpeak_accidents"),
        row_sum([F.col(f"slot_{i}") for i in range(8)]).cast("bigint").alias("_all"))


def peak_offpeak_ratio(location_slot_wide: DataFrame) -> DataFrame:
    """Evening peak (15-21 h) against small hours (00-06 h), nationally."""
    sums = location_slot_wide.agg(*[F.sum(f"slot_{i}").alias(f"slot_{i}") for i in range(8)])
    with_parts = _peak_offpeak_columns(sums.na.fill(0))
    return with_parts.select(
        "peak_accidents", "offpeak_accidents",
        F.coalesce(round_half_even(safe_div(F.col("peak_accidents"), F.col("offpeak_accidents")), 2),
                   F.lit(0.0)).alias("peak_to_offpeak_ratio"),
        pct(F.col("peak_accidents"), F.col("_all")).alias("peak_percentage"),
        pct(F.col("offpeak_accidents"), F.col("_all")).alias("offpeak_percentage"))


def location_peak_offpeak(location_slot_wide: DataFrame) -> DataFrame:
    """Per location peak / off-peak ratio (2 dp, 0 when off-peak is 0)."""
    return _peak_offpeak_columns(location_slot_wide).select(
        "location",
        F.coalesce(round_half_even(safe_div(F.col("peak_accidents"), F.col("offpeak_accidents")), 2),
                   F.lit(0.0)).alias("peak_to_offpeak_ratio"))


def pattern_summary(peak: DataFrame, months: DataFrame, comparison: DataFrame,
                    national: DataFrame) -> DataFrame:
    """One row: peak and safest slots, high and low months, top five, day share, total."""
    def names(cond, order_col, name_col):
        return sorted_names(F.collect_list(F.when(cond, F.struct(F.col(order_col), F.col(name_col).alias("name")))))

    # One aggregate per input frame (8 slots, 12 months, one row per location).
    slots = peak.agg(names(F.col("classification") == "PEAK", "rank", "slot").alias("peak_time_slots"),
                     names(F.col("classification") == "LOW", "rank", "slot").alias("safest_time_slots"),
                     F.coalesce(F.sum("total_accidents"), F.lit(0)).cast("bigint").alias("total_accidents"))
    month_lists = months.agg(
        names(F.col("classification") == "HIGH", "month_num", "month").alias("high_accident_months"),
        names(F.col("classification") == "LOW", "month_num", "month").alias("low_accident_months"))
    top5 = comparison.agg(names(F.col("rank") <= 5, "rank", "location").alias("top_5_locations"))
    day = national.select(F.col("mean_day_percentage").alias("national_day_percentage"))
    return (slots.crossJoin(month_lists).crossJoin(top5).crossJoin(day)
            .select("peak_time_slots", "safest_time_slots", "high_accident_months", "low_accident_months",
                    "top_5_locations", "national_day_percentage", "total_accidents"))


def top_location_slots(location_slot: DataFrame, n: int = 10) -> DataFrame:
    """Slot cells of the n locations with the most accidents (ties by location), for drill-down.

    The top-n list is a bounded take; the cells are kept with a left-semi join on it.
    """
    totals = location_slot.groupBy("location").agg(F.sum("accidents").alias("_total"))
    top = totals.orderBy(F.desc("_total"), F.asc("location")).limit(n).select("location")
    return location_slot.join(top, "location", "left_semi").select("location", "slot_no", "slot", "accidents")
