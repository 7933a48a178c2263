"""Event-level incident reports: current versions, slot facts and arrival lateness.

Reports arrive as uploads and are corrected by re-sends with the same id and a later
``reported_time``.  The current version of a report is the latest one; it is picked
with ``max_by`` in a grouped aggregate, which combines map-side, so an id re-sent a
million times never gathers its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.semantics import is_subtotal, parse_day, slot_label
from roadlens.operators.tidy import strip


def current_reports(reports: DataFrame, key: str = "incident_id", version: str = "reported_time",
                    columns: list[str] | None = None) -> DataFrame:
    """Latest version of every report (rows equal in key and version are copies).

    ``columns`` limits the carried columns (key and version are always kept), so a
    caller needing a few columns reads only those from the scan.
    """
    if columns is not None:
        reports = reports.select(*dict.fromkeys([key, version, *columns]))
    cols = reports.columns
    others = [c for c in cols if c != key]
    latest = (reports.groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row")))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def merge_reports(current: DataFrame, updates: DataFrame, key: str = "incident_id",
                  version: str = "reported_time") -> DataFrame:
    """Upsert ``updates`` into ``current``: a later version replaces, an equal or earlier one is ignored.

    Because the merge keeps the latest version per key, applying the same updates
    twice, or several batches in any grouping, gives the same table.
    """
    return current_reports(current.unionByName(updates), key, version)


def incident_slot_fact(reports: DataFrame) -> DataFrame:
    """Location by three-hour slot counts of current reports with a known time and state."""
    cur = current_reports(reports, columns=["occurred_time", "state", "accidents", "injured", "deaths"])
    location = F.lower(strip(F.col("state")))
    slot_no = F.floor(F.hour("occurred_time") / 3).cast("int")
    return (cur.where(F.col("occurred_time").isNotNull() & F.col("state").isNotNull() & (location != ""))
            .groupBy(location.alias("location"), slot_no.alias("slot_no"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum(F.coalesce(F.col("accidents"), F.lit(0))).cast("bigint").alias("accidents"),
                 F.sum(F.coalesce(F.col("injured"), F.lit(0))).cast("bigint").alias("injured"),
                 F.sum(F.coalesce(F.col("deaths"), F.lit(0))).cast("bigint").alias("deaths"))
            .select("location", "slot_no",
                    slot_label(F.col("slot_no")).alias("slot"),
                    "reports", "accidents", "injured", "deaths"))


# Severities of a report, as printed.
SEVERITIES = ["Fatal", "Grievous", "Minor", "Non-Injury"]


def assessed_reports(reports: DataFrame) -> DataFrame:
    """Current reports with a usable date, place and severity, and what is wrong with each (``problems``).

    The date is that of ``occurred_time``, or of the text ``incident_date`` where that is null.
    Problems are 'no date', 'no location' and 'negative count'; unknown counts and severities are none.
    """
    counts = ["accidents", "injured", "deaths"]
    current = current_reports(reports, columns=["occurred_time", "incident_date", "state", "severity", *counts])
    place = F.lower(strip(F.col("state")))
    labels = F.create_map(*[F.lit(x) for label in SEVERITIES for x in (label.lower(), label)])
    cleaned = current.select(
        "incident_id", F.coalesce(F.to_date("occurred_time"), parse_day(F.col("incident_date"))).alias("event_date"),
        F.when(place != "", place).alias("location"), F.element_at(labels, F.lower(strip(F.col("severity")))).alias("severity"), *counts)
    problems = F.array(F.when(F.col("event_date").isNull(), "no date"), F.when(F.col("location").isNull(), "no location"),
                       F.when(F.least(*counts) < 0, "negative count"))
    return cleaned.withColumn("problems", F.array_compact(problems))


def late_arrivals(reports: DataFrame) -> DataFrame:
    """Per arrival month: rows, rows a day or a month late, the largest lag, negative lags."""
    lag = F.floor((F.unix_micros("reported_time") - F.unix_micros("occurred_time")) / F.lit(3_600_000_000))
    return (reports.where(F.col("occurred_time").isNotNull())
            .select(F.trunc(F.to_date("reported_time"), "month").alias("month"), lag.cast("bigint").alias("_lag"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_lag") >= 24, 1)).alias("late_1d"),
                 F.count(F.when(F.col("_lag") >= 720, 1)).alias("late_30d"),
                 F.max("_lag").alias("max_lag_hours"), F.count(F.when(F.col("_lag") < 0, 1)).alias("negative")))


def approx_slot_quartiles(slot_fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per slot of non-subtotal return rows (rank error <= 1/accuracy)."""
    q = F.percentile_approx(F.col("accidents").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (slot_fact.where(~is_subtotal(F.col("location"))).groupBy("slot_no").agg(q.alias("_q"))
            .select("slot_no", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))
