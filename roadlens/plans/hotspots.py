"""Named queries of the hotspot, bottleneck and distribution analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import distribution as D
from roadlens.operators import hotspots as H
from roadlens.plans import base
from roadlens.sources.tables import read_table

# Numeric location measures correlated by correlation_matrix.
SEVERITY_MEASURES = ["cases", "injured", "died", "fatality_rate", "injury_rate"]


def severity_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Locations scored by weighted fatality and injury rates, banded by quartile."""
    return H.severity_hotspots(base.severity(spark, root))


def fatality_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Locations ranked by fatality rate against the national mean rate."""
    return H.fatality_hotspots(base.severity(spark, root))


def volume_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Pareto table of locations by cases."""
    return H.volume_hotspots(base.severity(spark, root))


def time_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Herfindahl concentration of each location over the eight slots."""
    return H.time_concentration(base.slot_wide(spark, root))


def density_risk(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 cities and towns by registered vehicles with density bands."""
    return H.density_risk(base.vehicles(spark, root))


def critical_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Weighted combination of severity, volume and time concentration per location."""
    sev = base.severity(spark, root)
    return H.critical_bottlenecks(H.severity_hotspots(sev), H.volume_hotspots(sev),
                                  H.time_concentration(base.slot_wide(spark, root)))


def bottleneck_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row of the bottleneck analyses."""
    sev = base.severity(spark, root)
    critical = H.critical_bottlenecks(H.severity_hotspots(sev), H.volume_hotspots(sev),
                                      H.time_concentration(base.slot_wide(spark, root)))
    return H.bottleneck_summary(critical, H.fatality_ranked(sev))


def weighted_fatality_rate(spark: SparkSession, root: str) -> DataFrame:
    """National fatality rate weighted by cases."""
    return H.weighted_fatality_rate(base.severity_fact(spark, root))


def risk_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Volume by fatality quadrant of every location."""
    return H.risk_quadrants(base.severity(spark, root))


def top_n_locations(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The n locations with most cases."""
    return H.top_n_locations(base.severity(spark, root), n)


def rate_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bin histogram of location fatality rates."""
    return H.rate_histogram(base.severity(spark, root))


def quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of fatality rate, severity score and cases over locations."""
    return H.quartiles(H.severity_hotspots(base.severity(spark, root)))


def slot_volume_band(spark: SparkSession, root: str) -> DataFrame:
    """National slot totals with volume and risk bands."""
    return D.slot_volume_band(base.slot_long(spark, root))


def pivot_location_slot(spark: SparkSession, root: str) -> DataFrame:
    """Location by slot accident matrix."""
    return D.pivot_location_slot(base.slot_wide(spark, root))


def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of location values per slot."""
    return D.boxplot_stats(base.slot_long(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of the location severity measures."""
    return D.correlation_matrix(base.severity(spark, root), SEVERITY_MEASURES)


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean, median, std of the numeric columns of the tidy facts."""
    return D.numeric_summary({
        "slot_fact": (base.slot_fact(spark, root), ["district_code", "year", "slot_no", "accidents"]),
        "month_fact": (base.month_fact(spark, root), ["district_code", "year", "month_num", "accidents"]),
        "severity_fact": (base.severity_fact(spark, root),
                          ["district_code", "year", "cases", "injured", "died", "fatality_rate",
                           "injury_rate"]),
    })


def slot_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of location values per slot."""
    return D.slot_statistics(base.slot_long(spark, root))


def rollup_location_slot(spark: SparkSession, root: str) -> DataFrame:
    """Location then slot rollup."""
    return D.rollup_location_slot(base.slot_long(spark, root))


def grouping_sets_levels(spark: SparkSession, root: str) -> DataFrame:
    """Location, region and national totals recomputed from district rows."""
    return D.grouping_sets_levels(read_table(spark, root, "slot_returns"),
                                  read_table(spark, root, "region_lookup"))


def join_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Locations not present in all three tidy facts."""
    return D.join_key_coverage(base.slot_fact(spark, root), base.month_fact(spark, root),
                               base.severity_fact(spark, root))


def state_summary_outer(spark: SparkSession, root: str) -> DataFrame:
    """Per-location totals of the three facts, full outer joined."""
    return D.state_summary_outer(base.slot_fact(spark, root), base.month_fact(spark, root),
                                 base.severity_fact(spark, root))


def location_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Risk profile of every location."""
    return D.location_risk_profile(base.slot_long(spark, root), base.severity(spark, root),
                                   base.month_wide(spark, root))
