"""Named queries that set published figures, their subtotals and incident reports against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import reconcile as R
from roadlens.plans import base
from roadlens.sources.tables import read_table


def incident_month_fact(spark: SparkSession, root: str) -> DataFrame:
    """Location by calendar month counts of current incident reports."""
    return R.incident_month_fact(read_table(spark, root, "incident_log"))


def severity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Shares of fatal, grievous, minor and non-injury reports per location."""
    return R.severity_mix(read_table(spark, root, "incident_log"))


def returns_vs_reports(spark: SparkSession, root: str) -> DataFrame:
    """Published road accidents against counted incident reports per location and slot."""
    return R.returns_vs_reports(base.slot_fact(spark, root), read_table(spark, root, "incident_log"))


def subtotal_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Every published subtotal against the sum of the rows it covers."""
    levels = read_table(spark, root, "area_levels")
    return reduce(DataFrame.unionByName, [
        R.subtotal_consistency(read_table(spark, root, name), name, levels)
        for name in ("slot_returns", "month_returns", "severity_returns")])


def road_length_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Printed total road lengths against the sum of their surface types."""
    return R.road_length_totals_check(read_table(spark, root, "road_lengths"))


def location_report(spark: SparkSession, root: str, location: str | None = "Koravan") -> DataFrame:
    """Slots, months and quarters of one chosen location with shares and changes."""
    return R.location_report(base.slot_fact(spark, root), base.month_fact(spark, root), location)


def district_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume, share, rank, peaks and fatality rate of every district."""
    return R.district_profile(*[read_table(spark, root, f"{name}_returns") for name in ("slot", "month", "severity")])


def location_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Place labels that exact joins with the slot returns lose, each with the nearest known name."""
    columns = {"month_returns": "state_ut_city", "severity_returns": "state_ut", "incident_log": "state", "region_lookup": "State"}
    return R.location_crosswalk(read_table(spark, root, "slot_returns").select("state_ut"),
                                {name: read_table(spark, root, name).select(column) for name, column in columns.items()})
