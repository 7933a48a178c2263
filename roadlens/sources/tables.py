"""Explicit-schema readers of the input tables.

Every input is read with its declared schema, so a file with a drifted schema fails
loudly instead of silently changing types, and Catalyst can prune columns and push
filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadlens.session import use_utc

# The eight three-hour slot column suffixes of the time-of-day returns, in hour order.
SLOT_SUFFIXES = [
    "h00_03_night", "h03_06_night", "h06_09_day", "h09_12_day",
    "h12_15_day", "h15_18_day", "h18_21_night", "h21_24_night",
]
# Calendar month column suffixes of the monthly returns, in calendar order.
MONTH_SUFFIXES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
# The four count families of the returns, in published order.
FAMILIES = ["road_accidents", "railway_crossing_accidents", "railway_accidents",
            "total_traffic_accidents"]
# The ten printed count columns of the vehicle registrations, in source order.
VEHICLE_COUNT_COLUMNS = [
    "two_wheelers_scooters", "two_wheelers_mopeds", "two_wheelers_motor_cycles", "cars",
    "jeeps", "omni_buses", "tractors", "trailers", "others", "total_non_transport",
]
# Fiscal-year columns of the vehicle category sales, fy2001_02 ... fy2016_17.
FISCAL_YEARS = [f"fy{y}_{(y + 1) % 100:02d}" for y in range(2001, 2017)]


def _returns_schema(label: str, measures: list[str]) -> T.StructType:
    fields = [
        T.StructField("sl_no", T.StringType()),
        T.StructField(label, T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("district_code", T.LongType()),
        T.StructField("year", T.IntegerType()),
    ]
    fields += [T.StructField(f"{fam}_{m}", T.LongType()) for fam in FAMILIES for m in measures]
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "slot_returns": _returns_schema("state_ut", SLOT_SUFFIXES + ["total"]),
    "month_returns": _returns_schema("state_ut_city", MONTH_SUFFIXES + ["total"]),
    "severity_returns": _returns_schema("state_ut", ["cases", "injured", "died"]),
    "incident_log": T.StructType([
        T.StructField("incident_id", T.LongType()),
        T.StructField("occurred_time", T.TimestampType()),
        T.StructField("reported_time", T.TimestampType()),
        T.StructField("incident_date", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("district_code", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("road_category", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("accidents", T.IntegerType()),
        T.StructField("injured", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("severity", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]),
    "vehicle_registrations": T.StructType(
        [T.StructField("cities", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in VEHICLE_COUNT_COLUMNS]),
    "vehicle_category_sales": T.StructType(
        [T.StructField("vehicle_category", T.StringType()),
         T.StructField("segment", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in FISCAL_YEARS]),
    "road_lengths": T.StructType(
        [T.StructField("row_no", T.LongType()),
         T.StructField("road_category", T.StringType()),
         T.StructField("road_organized_by", T.StringType()),
         T.StructField("road_type", T.StringType())]
        + [T.StructField(f"y{y}", T.DoubleType()) for y in range(2012, 2019)]),
    "region_lookup": T.StructType([
        T.StructField("State", T.StringType()),
        T.StructField("Region", T.StringType()),
    ]),
    "area_levels": T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("level", T.StringType()),
    ]),
}

# The project's input tables, in catalog order.
INPUT_TABLES = ["slot_returns", "month_returns", "severity_returns", "incident_log",
                "vehicle_registrations", "vehicle_category_sales", "road_lengths",
                "region_lookup"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema.

    A declared column that the files lack is an error: it would read as null and be
    counted as 0.

    Tables with event times switch the session to UTC first (see ``session.use_utc``).
    """
    if any(isinstance(f.dataType, T.TimestampType) for f in SCHEMAS[name].fields):
        use_utc(spark)
    path = table_path(root, name)
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in SCHEMAS[name].names if c not in present]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy accessor for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {name: read_table(self.spark, self.root, name) for name in INPUT_TABLES}
