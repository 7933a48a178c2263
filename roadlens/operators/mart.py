"""BI star schema: fact tables, the location dimension, aggregate views and the KPI row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.semantics import mean_of_rounded, quartile_struct, with_totals

# Season of each calendar month, month_num 1..12, as the BI model names them.
SEASONS = ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Monsoon",
           "Monsoon", "Autumn", "Autumn", "Winter"]


def mart_fact_time(slot_fact: DataFrame) -> DataFrame:
    """Every tidy slot row with its label, day or night and clock order."""
    return slot_fact.select(
        "location", "district_code", "year", F.col("slot").alias("time_dimension"),
        F.col("slot").alias("period"), F.lit("TimeSlot").alias("data_type"),
        F.when(F.col("slot_no").between(2, 5), "Day").otherwise("Night").alias("day_night"),
        F.col("slot_no").alias("time_order"), "accidents")


def mart_fact_month(month_fact: DataFrame) -> DataFrame:
    """Every tidy month row with quarter and season."""
    m = F.col("month_num")
    return month_fact.select(
        "location", "district_code", "year", "month", "month_num", "accidents",
        F.concat(F.lit("Q"), (F.floor((m - 1) / 3) + 1).cast("string")).alias("quarter"),
        F.element_at(F.array(*[F.lit(s) for s in SEASONS]), m).alias("season"))


def mart_dim_location(severity: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Location dimension: severity totals and rates, fatality risk category, region.

    The region lookup is joined as a dimension on the exact label; unmatched
    locations fall to 'Other'.
    """
    rate = F.col("fatality_rate")
    regions = (region_lookup.select(F.col("State").alias("location"), F.col("Region").alias("_region"))
               .dropDuplicates(["location"]))
    return (with_totals(severity, _q=quartile_struct(rate, (0.5, 0.75)))
            .withColumn("risk_category", F.when(rate >= F.col("_q")[1], "High Risk")
                        .when(rate >= F.col("_q")[0], "Medium Risk").otherwise("Low Risk"))
            .join(regions, "location", "left")
            .select("location", "cases", "injured", "died", "fatality_rate", "injury_rate",
                    "risk_category", F.coalesce(F.col("_region"), F.lit("Other")).alias("region")))


def agg_slot_summary(location_slot: DataFrame) -> DataFrame:
    """Per slot: total, mean and sample std over locations, in clock order."""
    return (location_slot.groupBy("slot_no", "slot")
            .agg(F.sum("accidents").cast("bigint").alias("total_accidents"),
                 F.avg("accidents").alias("avg_accidents"),
                 F.stddev_samp("accidents").alias("std_accidents"))
            .select("slot", F.col("slot_no").alias("time_order"), "total_accidents", "avg_accidents",
                    "std_accidents"))


def agg_month_summary(location_month: DataFrame) -> DataFrame:
    """Per calendar month: total, mean and sample std over locations."""
    return (location_month.groupBy("month_num", "month")
            .agg(F.sum("accidents").cast("bigint").alias("total_accidents"),
                 F.avg("accidents").alias("avg_accidents"),
                 F.stddev_samp("accidents").alias("std_accidents"))
            .select("month", "month_num", "total_accidents", "avg_accidents", "std_accidents"))


def summary_kpi(severity: DataFrame, location_slot: DataFrame, location_month: DataFrame) -> DataFrame:
    """Headline KPI row: totals, mean rates, worst locations, count, peak slot and month."""
    rate = F.col("fatality_rate")
    kpi = severity.agg(
        F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("total_accidents"),
        F.coalesce(F.sum("died"), F.lit(0)).cast("bigint").alias("total_deaths"),
        F.coalesce(F.sum("injured"), F.lit(0)).cast("bigint").alias("total_injuries"),
        mean_of_rounded(rate).alias("avg_fatality_rate"),
        mean_of_rounded(F.col("injury_rate")).alias("avg_injury_rate"),
        F.min_by("location", F.when(rate.isNotNull(), F.struct(-rate, F.col("location"))))
        .alias("highest_fatality_location"),
        F.min_by("location", F.struct(-F.col("cases"), F.col("location"))).alias("highest_cases_location"),
        F.count(F.lit(1)).alias("total_locations"))
    slots = (location_slot.groupBy("slot_no", "slot").agg(F.sum("accidents").alias("_t"))
             .agg(F.min_by("slot", F.struct(-F.col("_t"), F.col("slot_no"))).alias("peak_time_slot")))
    months = (location_month.groupBy("month_num", "month").agg(F.sum("accidents").alias("_t"))
              .agg(F.min_by("month", F.struct(-F.col("_t"), F.col("month_num"))).alias("peak_month")))
    return kpi.crossJoin(slots).crossJoin(months)


def star_fact_dim(fact_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Every time-fact row with the region and risk category of its location (left join)."""
    dim = dim_location.select("location", "region", "risk_category")
    return (fact_time.join(dim, "location", "left")
            .select("location", "district_code", "year", "time_dimension", "day_night", "time_order",
                    "accidents", "region", "risk_category"))
