"""Tidy facts of one data folder, the common start of every named query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import facts, tidy
from roadlens.sources.tables import read_table


def slot_fact(spark: SparkSession, root: str) -> DataFrame:
    return tidy.tidy_slot_fact(read_table(spark, root, "slot_returns"))


def month_fact(spark: SparkSession, root: str) -> DataFrame:
    return tidy.tidy_month_fact(read_table(spark, root, "month_returns"))


def severity_fact(spark: SparkSession, root: str) -> DataFrame:
    return tidy.tidy_severity_fact(read_table(spark, root, "severity_returns"))


def vehicles(spark: SparkSession, root: str) -> DataFrame:
    return tidy.tidy_vehicles(read_table(spark, root, "vehicle_registrations"))


def slot_wide(spark: SparkSession, root: str) -> DataFrame:
    return facts.location_slot_wide(slot_fact(spark, root))


def slot_long(spark: SparkSession, root: str) -> DataFrame:
    return facts.location_slot(slot_fact(spark, root))


def month_wide(spark: SparkSession, root: str) -> DataFrame:
    return facts.location_month_wide(month_fact(spark, root))


def month_long(spark: SparkSession, root: str) -> DataFrame:
    return facts.location_month(month_fact(spark, root))


def severity(spark: SparkSession, root: str) -> DataFrame:
    return facts.location_severity(severity_fact(spark, root))


def month_grid(spark: SparkSession, root: str) -> DataFrame:
    return facts.location_month_grid(month_fact(spark, root))
