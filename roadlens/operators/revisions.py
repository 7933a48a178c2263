"""Counts that stay right while reports are corrected.

A correction takes the old version of a report out of the cell that it was counted in and
puts the new one into its own, perhaps another.  These signed differences keep stored counts
current without a second reading of old reports, and show how figures changed over time.
A cell is a location, a month and a three-hour slot (UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.semantics import safe_div
from roadlens.operators.tidy import strip

CELL = ["location", "month", "slot_no"]
COUNTS = ["accidents", "injured", "deaths"]


def placed_reports(reports: DataFrame) -> DataFrame:
    """``incident_id``, ``reported_time`` and the ``cell`` of each row with its counts.

    A row without event time or state belongs in no cell (null); unknown counts are 0.
    """
    location = F.lower(strip(F.col("state")))
    cell = F.struct(location.alias("location"), F.trunc(F.to_date("occurred_time"), "month").alias("month"),
                    F.floor(F.hour("occurred_time") / 3).cast("int").alias("slot_no"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])
    return reports.select("incident_id", "reported_time",
                          F.when(F.col("occurred_time").isNotNull() & (location != ""), cell).alias("cell"))


def new_versions(arrived: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The versions in ``arrived`` that are later than the known ones, each with the cell it replaces (``previous``).

    Both frames are placed reports.  Of ``known`` only the reports that arrive again are
    looked up.  Repeated rows, and versions older than the known one, change nothing, so the
    same rows may arrive twice and in any order.
    """
    rows = arrived.dropDuplicates(["incident_id", "reported_time"]).withColumn("stored", F.lit(None).cast("timestamp"))
    if known is not None:
        again = known.select(*arrived.columns).join(arrived.select("incident_id"), "incident_id", "left_semi")
        latest = again.groupBy("incident_id").agg(F.max("reported_time").alias("reported_time"),
                                                  F.max_by("cell", "reported_time").alias("cell"))
        rows = rows.unionByName(latest.withColumn("stored", F.col("reported_time")))
    report = Window.partitionBy("incident_id")
    return (rows.withColumn("previous", F.lag("cell").over(report.orderBy("reported_time")))
            .withColumn("stored", F.max("stored").over(report))
            .where(F.col("stored").isNull() | (F.col("reported_time") > F.col("stored"))).drop("stored"))


def cell_changes(versions: DataFrame, *by: str) -> DataFrame:
    """What new ``versions`` add to and take from the counts of each ``by`` (fields of a cell, or the arrival ``day``)."""
    moves = versions.select(F.to_date("reported_time").alias("day"), F.inline(F.array(
        F.struct("cell", F.lit(1).alias("sign")), F.struct(F.col("previous").alias("cell"), F.lit(-1).alias("sign")))))
    return (moves.where(F.col("cell").isNotNull()).select("day", "cell.*", "sign").groupBy(*by)
            .agg(F.sum("sign").alias("reports"), *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTS]))


def add_changes(counts: DataFrame | None, changes: DataFrame, by: list[str]) -> DataFrame:
    """``counts`` brought up to date; a cell without reports disappears."""
    both = changes if counts is None else counts.select(*changes.columns).unionByName(changes)
    return (both.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ["reports", *COUNTS]]).where(F.col("reports") != 0))


def figure_revisions(reports: DataFrame, months: int = 6) -> DataFrame:
    """How complete each location's month was when it ended, and each month after that.

    ``months_later`` 0 is what was known at the end of the month itself.
    """
    changes = cell_changes(new_versions(placed_reports(reports)), "location", "month", "day")
    late = F.floor(F.months_between(F.trunc("day", "month"), "month"))
    seen = F.array(*[F.struct(F.lit(m).alias("months_later"), *[
        F.sum(F.when(late <= m, F.col(c)).otherwise(0)).alias(c) for c in ("reports", "deaths")]) for m in range(months)])
    return (changes.groupBy("location", "month").agg(seen.alias("seen"), F.sum("reports").alias("final_reports"))
            .select("location", "month", "final_reports", F.inline("seen"))
            .select("location", "month", "months_later", "reports", "deaths", "final_reports",
                    safe_div(F.col("reports"), F.col("final_reports")).alias("completeness")))
