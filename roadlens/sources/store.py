"""Versioned table sets with an all-or-nothing switch to the new version.

A job writes every table of a set to a new version folder, then writes a manifest
naming the version, its tables, paths and row counts.  Readers resolve the newest
manifest, so a job that fails before its manifest leaves the previous version as
the readable one and never exposes a partial table; a rerun publishes a complete
new version with the same content.  Row counts are observed while writing
(``DataFrame.observe``), not by reading the tables again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFESTS = "_manifests"


def new_version() -> str:
    """Sortable version id: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
                partition_by: list[str] | None = None) -> int:
    """Write ``df`` to ``path`` (replacing it) and return the number of rows written.

    ``partition_by`` lays the table out in folders by those columns (for example
    year), so readers filtering on them touch only the matching folders.
    """
    obs = Observation()
    # Brings the rows of a folder together, and splits a folder that holds too many of them:
    # files of even size, whatever the number of tasks before.
    balanced = df.hint("rebalance", *partition_by) if partition_by else df
    observed = balanced.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    return int(obs.get["rows"])


def publish(spark: SparkSession, base: str, version: str, written: list[tuple[str, str, int]]) -> DataFrame:
    """Write the manifest of ``version`` (table, path, rows); returns it as a DataFrame."""
    manifest = spark.createDataFrame([(version, t, p, r) for t, p, r in written],
                                     "version string, table string, path string, rows bigint")
    manifest.coalesce(1).write.mode("overwrite").json(f"{base}/{MANIFESTS}/version={version}")
    return manifest


def write_set(spark: SparkSession, base: str, tables: dict[str, DataFrame], fmt: str = "parquet",
              options: dict | None = None, partition_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Write a set of tables as one new version and publish it; returns (table, rows)."""
    version = new_version()
    written = []
    for name, df in tables.items():
        path = f"{base}/{name}/version={version}"
        written.append((name, path, write_table(df, path, fmt, options, (partition_by or {}).get(name))))
    return publish(spark, base, version, written).select("table", "rows")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in whatever store it lies."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def current_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the newest published manifest under ``base``."""
    manifests = spark.read.schema("version string, table string, path string, rows bigint") \
        .json(f"{base}/{MANIFESTS}/*")
    newest = manifests.agg(F.max("version").alias("_v"))
    return manifests.join(newest, manifests["version"] == newest["_v"]).drop("_v")


def read_current(spark: SparkSession, base: str, table: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """The published version of ``table`` under ``base``."""
    row = current_manifest(spark, base).where(F.col("table") == table).select("path").first()
    if row is None:
        raise FileNotFoundError(f"no published version of {table} under {base}")
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(row["path"])
