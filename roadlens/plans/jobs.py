"""Batch jobs that write tables: the ETL, the BI mart export, the KPI row, the upload analysis.

Output goes to the folder given, or to a folder under the shared work folder
(``spark.checkpoint.dir``).  Table sets are published as versions with a manifest
(``roadlens.sources.store``): a failed run leaves the previous version readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import distribution as D
from roadlens.operators import facts as FT
from roadlens.operators import incidents as INC
from roadlens.operators import mart as MT
from roadlens.operators import profile as PR
from roadlens.operators import summaries as SM
from roadlens.operators import upload as U
from roadlens.plans import base, mart
from roadlens.plans.incidents import all_recommendations, stored_cube
from roadlens.session import run_dir, shared_dir
from roadlens.sources import store
from roadlens.sources.tables import read_table


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or f"{shared_dir(spark)}/roadlens/{job}"


def batch_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tidy slot, month, severity and vehicle tables written as one published version.

    Returns (table, rows) of the written tables.
    """
    tables = {"slot_fact": base.slot_fact(spark, root), "month_fact": base.month_fact(spark, root),
              "severity_fact": base.severity_fact(spark, root), "vehicle_fact": base.vehicles(spark, root)}
    # The yearly facts are laid out by year, so a one-year analysis reads one folder.
    by_year = {name: ["year"] for name in ("slot_fact", "month_fact", "severity_fact")}
    return store.write_set(spark, _out(spark, "batch_etl", out), tables, partition_by=by_year)


def merge_reports_into_store(spark: SparkSession, updates: DataFrame, out: str) -> DataFrame:
    """Upsert ``updates`` into the current-reports table published under ``out``.

    A later ``reported_time`` replaces the stored version of a report, an equal or
    earlier one changes nothing, so merging the same rows twice, or several days at
    once instead of one by one, publishes the same table.  Each merge publishes a new
    version (copy on write); a failed merge leaves the previous version readable.
    The table starts empty only where nothing was ever published; a failed read stops the
    merge.  Returns (table, rows).
    """
    if store.exists(spark, f"{out}/{store.MANIFESTS}"):
        current = store.read_current(spark, out, "current_reports")
    else:
        current = spark.createDataFrame([], updates.schema)
    merged = INC.merge_reports(current, updates.select(*current.columns))
    return store.write_set(spark, out, {"current_reports": merged})


def merge_current_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the whole incident log into a stored current-reports table and return its content.

    Without ``out`` the run starts a table of its own.
    """
    out = out or run_dir(spark, "current_reports")
    merge_reports_into_store(spark, read_table(spark, root, "incident_log"), out)
    return store.read_current(spark, out, "current_reports")


def clean_incident_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sort current incident reports into a clean table and a quarantine with reasons.

    Both are published together as ``clean`` and ``quarantine`` under ``out`` (default: a new
    run folder).  Returns all reports; those of the clean table have no ``problems``.
    """
    out = out or run_dir(spark, "clean_reports")
    shared_dir(spark)
    # kept on shared storage, so that both tables come from one reading of the log
    reports = INC.assessed_reports(read_table(spark, root, "incident_log")).checkpoint()
    fine = F.size("problems") == 0
    store.write_set(spark, out, {"clean": reports.where(fine), "quarantine": reports.where(~fine)})
    return store.read_current(spark, out, "clean").unionByName(store.read_current(spark, out, "quarantine"))


def merge_arrival_days(spark: SparkSession, root: str, days: list[str], out: str | None = None) -> DataFrame:
    """Merge the incident-log rows that arrived on each of ``days`` (UTC dates), in order."""
    out = _out(spark, "current_reports", out)
    log = read_table(spark, root, "incident_log")
    result = None
    for day in sorted(days):
        arrived = log.where(F.to_date("reported_time") == F.lit(day).cast("date"))
        result = merge_reports_into_store(spark, arrived, out)
    return result if result is not None else store.current_manifest(spark, out).select("table", "rows")


def store_yearly_summaries(slot_returns: DataFrame, out: str) -> None:
    """Store the summaries of the years in ``slot_returns`` under ``out``; those of other years stay as they are."""
    (SM.yearly_summaries(slot_returns).hint("rebalance", "year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(out))


def quartiles_by_level(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quartiles of district-year accidents per location, region and nation, read from stored summaries."""
    out = out or run_dir(spark, "yearly_summaries")
    store_yearly_summaries(read_table(spark, root, "slot_returns"), out)
    return SM.quartiles_by_level(spark.read.parquet(out), read_table(spark, root, "region_lookup"))


def _kpi(spark: SparkSession, root: str) -> DataFrame:
    return mart.summary_kpi_frame(spark, root)


def summary_kpi(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Headline KPI row; also written as one JSON object under ``out``."""
    kpi = _kpi(spark, root)
    target = out or run_dir(spark, "summary_kpi")
    kpi.coalesce(1).write.mode("overwrite").json(f"{target}/kpi")
    return spark.read.schema(kpi.schema).json(f"{target}/kpi")


def mart_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The BI star schema as headed delimited text (plus the KPI row as JSON), one folder for each table.

    A BI tool is pointed at the folders, so a rerun replaces their content.  Returns (table,
    rows) for fact_time, fact_month, dim_location, agg_location, agg_slot, agg_month and kpi.
    """
    base_dir = _out(spark, "mart_export", out)
    # The tidy facts are stored once: repeated returns are found in one shuffle, not in one for each table.
    facts = run_dir(spark, "mart_facts")

    def stored(name: str, fact: DataFrame) -> DataFrame:
        fact.write.parquet(f"{facts}/{name}")
        return spark.read.schema(fact.schema).parquet(f"{facts}/{name}")

    slots, months = stored("slots", base.slot_fact(spark, root)), stored("months", base.month_fact(spark, root))
    severities = stored("severities", base.severity_fact(spark, root))
    slot_long, month_long, severity = FT.location_slot(slots), FT.location_month(months), FT.location_severity(severities)
    tables = {
        "fact_time": MT.mart_fact_time(slots),
        "fact_month": MT.mart_fact_month(months),
        "dim_location": MT.mart_dim_location(severity, read_table(spark, root, "region_lookup")),
        "agg_location": D.state_summary_outer(slots, months, severities),
        "agg_slot": MT.agg_slot_summary(slot_long),
        "agg_month": MT.agg_month_summary(month_long),
        "kpi": MT.summary_kpi(severity, slot_long, month_long),
    }
    written = [(name, store.write_table(df.coalesce(1) if name == "kpi" else df, f"{base_dir}/{name}", "csv", {"header": "true"}))
               for name, df in tables.items()]
    store.write_table(tables["kpi"].coalesce(1), f"{base_dir}/kpi_json", "json")
    return spark.createDataFrame(written, "table string, rows bigint")


def upload_analysis(spark: SparkSession, root: str, table: str = "incident_log") -> DataFrame:
    """Validate an uploaded table, detect roles, run the analyses, return one result document.

    One row with nested columns: validity, roles and dataset type, template match,
    patterns (months, weekdays, top locations, numeric summary), forecast, anomalies,
    activity levels and recommendations.  Every list in it is bounded (months,
    weekdays, levels, top-k, columns).
    """
    uploaded = read_table(spark, root, table)
    roles = U.Roles.detect(uploaded)
    # The upload is read once: what the analyses need is a narrow copy and a small cube of it.
    numbers, narrow = U.numeric_columns(uploaded), run_dir(spark, "upload")
    uploaded.select(*dict.fromkeys([c for c in (roles.date, roles.location, roles.count) if c] + numbers)).write.parquet(narrow)
    df = spark.read.parquet(narrow)
    cube, found = stored_cube(spark, df, roles)
    info = cube.agg(found.number().alias("rows")).select(
        F.lit(table).alias("table"), "rows", F.lit(len(uploaded.columns)).alias("columns"))
    doc = PR.table_validity(info).select(F.struct("rows", "columns", "is_valid", "reason").alias("validity"))
    tables = {table: uploaded}
    dtype = PR.dataset_type(PR.detect_roles(spark, tables)).select("dataset_type")
    template = PR.match_template(PR.column_names(spark, tables)).select(
        F.struct("template", "score", "confidence", "low_confidence").alias("template"))
    role_struct = spark.range(1).select(F.struct(
        F.lit(roles.date).alias("date"), F.lit(roles.location).alias("location"),
        F.lit(roles.count).alias("count"), F.lit(roles.severity).alias("severity")).alias("roles"))

    def as_list(frame: DataFrame, alias: str, order: str) -> DataFrame:
        cols = frame.columns
        return frame.agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *cols)))
                         .alias("_l")).select(F.transform("_l", lambda s: s.dropFields("_o")).alias(alias))

    high = U.high_activity_locations(cube, found).agg(F.count(F.lit(1)).alias("high_activity_locations"))
    for part in (dtype, template, role_struct,
                 as_list(U.month_of_year(cube, found), "months", "month"),
                 as_list(U.day_of_week(cube, found), "weekdays", "weekday"),
                 as_list(U.top_locations(cube, found), "top_locations", "rank"),
                 as_list(U.describe_numeric(df.select(*numbers)), "numeric_summary", "column"),
                 as_list(U.trend_forecast(U.monthly_series(cube, found)), "forecast", "period"),
                 as_list(U.column_outlier_counts(df.select(*numbers)), "outlier_counts", "column"), high,
                 as_list(U.activity_levels(cube, found), "activity_levels", "rows"),
                 as_list(all_recommendations(cube, found), "recommendations", "rule")):
        doc = doc.crossJoin(part)
    return doc.select(F.lit(table).alias("table"), "*")
