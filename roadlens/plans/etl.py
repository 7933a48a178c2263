"""Named queries of the batch ETL, data quality and column-role inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import profile as PR
from roadlens.operators import tidy
from roadlens.plans import base
from roadlens.sources.tables import INPUT_TABLES, read_table, table_path


def tidy_slot_fact(spark: SparkSession, root: str) -> DataFrame:
    """Wide slot returns reshaped to one row per return row and slot."""
    return base.slot_fact(spark, root)


def tidy_month_fact(spark: SparkSession, root: str) -> DataFrame:
    """Wide monthly returns reshaped to one row per return row and month."""
    return base.month_fact(spark, root)


def tidy_severity_fact(spark: SparkSession, root: str) -> DataFrame:
    """Cases, injured, died and rates per severity return row."""
    return base.severity_fact(spark, root)


def tidy_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Parsed vehicle registration counts per city or town."""
    return base.vehicles(spark, root)


def scrub_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct printed count text with its integer value."""
    return tidy.scrub_numbers(read_table(spark, root, "vehicle_registrations"))


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The two vehicle sources stacked by column name."""
    return tidy.union_by_name(read_table(spark, root, "vehicle_registrations"),
                              read_table(spark, root, "vehicle_category_sales"))


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in INPUT_TABLES}


def input_files(spark: SparkSession, root: str, more: list[str] | None = None) -> dict[str, DataFrame]:
    """The input tables (and ``more``) with the columns and types that their files really have."""
    return {name: spark.read.parquet(table_path(root, name)) for name in [*INPUT_TABLES, *(more or [])]}


def catalog_info(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every input table."""
    return PR.catalog_info(_tables(spark, root))


def table_validity(spark: SparkSession, root: str) -> DataFrame:
    """Whether each input table can be analysed at all."""
    return PR.table_validity(PR.catalog_info(_tables(spark, root)))


def dq_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate rows per input table."""
    return PR.dq_duplicates(_tables(spark, root))


def dq_missing(spark: SparkSession, root: str) -> DataFrame:
    """Share of null cells per input table."""
    return PR.dq_missing(_tables(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of every input table."""
    return PR.column_profile(_tables(spark, root))


def detect_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of every column of every input table."""
    return PR.detect_roles(spark, input_files(spark, root))


def role_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Date, location, count and severity column chosen per table."""
    return PR.role_mapping(PR.detect_roles(spark, input_files(spark, root)))


def dataset_type(spark: SparkSession, root: str) -> DataFrame:
    """Dataset type of every input table from its column roles."""
    return PR.dataset_type(PR.detect_roles(spark, input_files(spark, root)))


def match_template(spark: SparkSession, root: str) -> DataFrame:
    """Best dataset template of every input table."""
    return PR.match_template(PR.column_names(spark, input_files(spark, root)))


def missing_required(spark: SparkSession, root: str, template: str = "traffic") -> DataFrame:
    """Required column groups of a template that each table lacks."""
    return PR.missing_required(PR.column_names(spark, input_files(spark, root)), template)


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct counts of every incident-log column."""
    return PR.approx_distinct_profile(read_table(spark, root, "incident_log"))
