"""Quartile bucketing: congestion levels of location-slot cells and their features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.semantics import pct, quartile_struct, with_totals

# Congestion levels, lowest first.
LEVELS = ["LOW", "MODERATE", "HIGH", "SEVERE"]
# Slot numbers flagged by the congestion features: evening peak, night, rush hours.
PEAK_HOUR_SLOTS = [6]
NIGHT_SLOTS = [0, 1, 7]
RUSH_HOUR_SLOTS = [2, 5, 6]


def quartile_level(value, q, closed: str = "left"):
    """LOW / MODERATE / HIGH / SEVERE of ``value`` against quartile array ``q``.

    closed='left' uses ``<`` boundaries (a value equal to q25 is MODERATE);
    closed='right' uses ``<=`` (equal to q25 is LOW).
    """
    below = (lambda a, b: a < b) if closed == "left" else (lambda a, b: a <= b)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(below(value, q[0]), "LOW").when(below(value, q[1]), "MODERATE")
            .when(below(value, q[2]), "HIGH").otherwise("SEVERE"))


def congestion_levels(location_slot: DataFrame) -> DataFrame:
    """Level of every location-slot cell by quartiles of all cells (``<`` boundaries)."""
    return (with_totals(location_slot, _q=quartile_struct(F.col("accidents")))
            .select("location", "slot", "slot_no", "accidents",
                    quartile_level(F.col("accidents"), F.col("_q")).alias("congestion_level")))


def level_distribution(levels: DataFrame, level_col: str, count_name: str) -> DataFrame:
    """Rows per level with percentage of all rows (levels that occur)."""
    counts = levels.where(F.col(level_col).isNotNull()).groupBy(level_col).agg(F.count(F.lit(1)).alias(count_name))
    return (with_totals(counts, _all=F.sum(count_name))
            .select(F.col(level_col).alias("level"), count_name,
                    pct(F.col(count_name), F.col("_all")).alias("percentage")))


def congestion_features(levels: DataFrame) -> DataFrame:
    """Cyclical slot encoding, peak/night/rush flags, min-max scaled location volume, label."""
    totals = with_totals(levels.withColumn("_loc_total", F.sum("accidents").over(Window.partitionBy("location"))),
                         _lo=F.min("_loc_total"), _hi=F.max("_loc_total"))
    volume = F.when(F.col("_hi") > F.col("_lo"),
                    (F.col("_loc_total") - F.col("_lo")).cast("double") / (F.col("_hi") - F.col("_lo")))
    angle = F.lit(2 * math.pi) * F.col("slot_no") / F.lit(8.0)
    s = F.col("slot_no")
    return (totals
            .select("location", "slot_no", F.sin(angle).alias("time_sin"), F.cos(angle).alias("time_cos"),
                    s.isin(*PEAK_HOUR_SLOTS).cast("int").alias("is_peak_hour"),
                    s.isin(*NIGHT_SLOTS).cast("int").alias("is_night"),
                    s.isin(*RUSH_HOUR_SLOTS).cast("int").alias("is_rush_hour"),
                    volume.alias("location_volume"), F.col("congestion_level").alias("label")))
