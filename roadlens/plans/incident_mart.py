"""A stored mart of incident counts by location, month and slot, kept current as reports arrive.

Each refresh reads only the reports that arrived and the stored versions of those reports.
It publishes, as one version, the mart, the versions it saw and what each arrival day changed
(``changes``); a refresh that fails leaves the last mart readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import revisions as R
from roadlens.session import run_dir
from roadlens.sources import store
from roadlens.sources.tables import read_table

#: Versions are stored once per refresh; this many such parts are folded into one.
MOST_PARTS = 50


def refresh_incident_mart(spark: SparkSession, arrived: DataFrame, out: str) -> DataFrame:
    """Bring the mart under ``out`` up to date with ``arrived`` report rows; returns the new mart.

    Rows that were applied before change nothing.  Several days may arrive together.
    """
    published = {}
    if store.exists(spark, f"{out}/{store.MANIFESTS}"):
        for row in store.current_manifest(spark, out).collect():
            published.setdefault(row["table"], []).append((row["table"], row["path"], row["rows"]))
    parts = published.get("versions", [])
    known = spark.read.parquet(*[path for _, path, _ in parts]) if parts else None
    version = store.new_version()

    def write(table: str, rows: DataFrame) -> tuple[DataFrame, tuple[str, str, int]]:
        path = f"{out}/{table}/version={version}"
        count = store.write_table(rows, path)
        return spark.read.schema(rows.schema).parquet(path), (table, path, count)

    versions, part = write("versions", R.new_versions(R.placed_reports(arrived), known))
    changes, changed = write("changes", R.cell_changes(versions, "day", *R.CELL))
    last = spark.read.parquet(published["mart"][0][1]) if published else None
    mart, current = write("mart", R.add_changes(last, changes.drop("day"), R.CELL))
    parts = [*parts, part]
    if len(parts) > MOST_PARTS:
        everything = known.unionByName(versions)
        latest = everything.groupBy("incident_id").agg(
            F.max_by(F.struct(*[c for c in everything.columns if c != "incident_id"]), "reported_time").alias("v"))
        path = f"{out}/versions/folded={version}"
        parts = [("versions", path, store.write_table(latest.select("incident_id", "v.*"), path))]
    store.publish(spark, out, version, [current, *parts, *published.get("changes", []), changed])
    return mart


def incident_mart_refresh(spark: SparkSession, root: str, out: str | None = None, single_days: int = 3) -> DataFrame:
    """The mart after the whole incident log, the last ``single_days`` arrival days applied one at a time.

    The days before them are applied together, as the backlog that a new mart starts from.
    """
    out, log = out or run_dir(spark, "incident_mart"), read_table(spark, root, "incident_log")
    day = F.to_date("reported_time")
    last = [row["day"] for row in log.select(day.alias("day")).distinct().orderBy(F.desc("day")).limit(single_days).collect()]
    mart = refresh_incident_mart(spark, log.where(day < min(last)) if last else log, out)
    for arrival_day in sorted(last):
        mart = refresh_incident_mart(spark, log.where(day == F.lit(arrival_day)), out)
    return mart.select(*R.CELL, "reports", *R.COUNTS)


def figure_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each location's monthly reports and deaths changed as late reports and corrections came in."""
    return R.figure_revisions(read_table(spark, root, "incident_log"))
