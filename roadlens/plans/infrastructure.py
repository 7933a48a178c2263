"""Named queries over the road-length and vehicle-sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import infrastructure as INF
from roadlens.sources.tables import read_table


def road_length_trends(spark: SparkSession, root: str) -> DataFrame:
    """Road length per category, owner and surface type by year, with yearly change."""
    return INF.road_length_trends(read_table(spark, root, "road_lengths"))


def vehicle_category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle sales per category and segment by fiscal year, with yearly growth."""
    return INF.vehicle_category_growth(read_table(spark, root, "vehicle_category_sales"))
