"""Named queries of the pattern analyses over the published returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import facts
from roadlens.operators import patterns as P
from roadlens.plans import base

# Location used by the one-location peak-slot query when none is given.
DEFAULT_LOCATION = "Koravan"


def peak_slots(spark: SparkSession, root: str) -> DataFrame:
    """Eight slots ranked by accidents, labelled PEAK / MODERATE / LOW."""
    return P.peak_slots(base.slot_long(spark, root))


def peak_slots_one_location(spark: SparkSession, root: str,
                            location: str = DEFAULT_LOCATION) -> DataFrame:
    """peak_slots for one location."""
    return P.peak_slots_for(base.slot_long(spark, root), location)


def monthly_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals, shares and HIGH / NORMAL / LOW deviation labels."""
    return P.monthly_patterns(base.month_long(spark, root))


def state_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Locations by total slot accidents with share and rank."""
    return P.state_comparison(base.slot_long(spark, root))


def peak_slot_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Busiest slot of every location."""
    return P.peak_slot_by_location(base.slot_wide(spark, root))


def day_night(spark: SparkSession, root: str) -> DataFrame:
    """Day against night accidents per location."""
    return P.day_night(base.slot_wide(spark, root))


def day_night_national(spark: SparkSession, root: str) -> DataFrame:
    """National day/night split."""
    return P.day_night_national(base.slot_wide(spark, root))


def hourly_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Slot shares and cumulative shares in clock order."""
    return P.hourly_distribution(base.slot_long(spark, root))


def peak_offpeak_ratio(spark: SparkSession, root: str) -> DataFrame:
    """National evening-peak to small-hours ratio."""
    return P.peak_offpeak_ratio(base.slot_wide(spark, root))


def top_location_slots(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Slot cells of the n locations with most accidents."""
    return P.top_location_slots(base.slot_long(spark, root), n)


def pattern_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row of the pattern analyses."""
    wide = base.slot_wide(spark, root)
    slot_long = facts.wide_to_long(wide)
    return P.pattern_summary(P.peak_slots(slot_long), P.monthly_patterns(base.month_long(spark, root)),
                             P.state_comparison(slot_long), P.day_night_national(wide))
