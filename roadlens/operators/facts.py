"""Per-location facts that most analyses start from.

* ``location_slot_wide`` / ``location_slot``: S, accidents per location and slot,
  subtotal rows dropped, summed over districts and years, dense (all eight slots).
* ``location_month_wide`` / ``location_month``: M, the same per calendar month.
* ``location_severity``: V, cases/injured/died per location with the two rates.
* ``location_month_grid``: Y, accidents per location, year and month on a complete
  calendar grid.

Each is one grouped pass over the tidy fact: conditional sums produce the dense
wide row directly (no cross join with a slot list, no pivot discovery job), and the
partial aggregation before the exchange keeps a location that holds a third of the
rows from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.semantics import MONTH_NAMES, SLOT_LABELS, is_subtotal, pct


def _without_subtotals(fact: DataFrame) -> DataFrame:
    return fact.where(~is_subtotal(F.col("location")))


def location_slot_wide(slot_fact: DataFrame) -> DataFrame:
    """location, slot_0 .. slot_7 (bigint, 0 when missing)."""
    sums = [F.sum(F.when(F.col("slot_no") == i, F.col("accidents")).otherwise(F.lit(0)))
            .cast("bigint").alias(f"slot_{i}") for i in range(8)]
    return _without_subtotals(slot_fact).groupBy("location").agg(*sums)


def wide_to_long(location_slot_wide: DataFrame) -> DataFrame:
    """S in long form from its wide form (no shuffle: one ``inline`` per location row)."""
    cells = F.array(*[F.struct(F.lit(i).alias("slot_no"), F.lit(SLOT_LABELS[i]).alias("slot"),
                               F.col(f"slot_{i}").alias("accidents")) for i in range(8)])
    return location_slot_wide.select("location", F.inline(cells))


def location_slot(slot_fact: DataFrame) -> DataFrame:
    """S in long form: location, slot_no, slot, accidents."""
    return wide_to_long(location_slot_wide(slot_fact))


def location_month_wide(month_fact: DataFrame) -> DataFrame:
    """location, m_1 .. m_12: accidents per calendar month over all years."""
    sums = [F.sum(F.when(F.col("month_num") == m, F.col("accidents")).otherwise(F.lit(0)))
            .cast("bigint").alias(f"m_{m}") for m in range(1, 13)]
    return _without_subtotals(month_fact).groupBy("location").agg(*sums)


def location_month(month_fact: DataFrame) -> DataFrame:
    """M in long form: location, month, month_num, accidents."""
    cells = F.array(*[F.struct(F.lit(MONTH_NAMES[m - 1]).alias("month"), F.lit(m).alias("month_num"),
                               F.col(f"m_{m}").alias("accidents")) for m in range(1, 13)])
    return location_month_wide(month_fact).select("location", F.inline(cells))


def location_severity(severity_fact: DataFrame) -> DataFrame:
    """V: location, cases, injured, died, fatality_rate, injury_rate."""
    return (_without_subtotals(severity_fact).groupBy("location")
            .agg(F.sum("cases").cast("bigint").alias("cases"),
                 F.sum("injured").cast("bigint").alias("injured"),
                 F.sum("died").cast("bigint").alias("died"))
            .withColumn("fatality_rate", pct(F.col("died"), F.col("cases")))
            .withColumn("injury_rate", pct(F.col("injured"), F.col("cases"))))


def location_month_grid(month_fact: DataFrame, first_year: int = 2014,
                        last_year: int = 2023) -> DataFrame:
    """Y: location, year, month_num, t, accidents on the complete calendar grid.

    t = months since January of ``first_year``.  The grid is one row per location
    and year (each location exploded over the fixed year range) expanded by an
    ``inline`` of the twelve monthly sums and left-joined to the per-year sums.
    """
    sums = [F.sum(F.when(F.col("month_num") == m, F.col("accidents")).otherwise(F.lit(0)))
            .cast("bigint").alias(f"m_{m}") for m in range(1, 13)]
    per_year = (_without_subtotals(month_fact)
                .where(F.col("year").between(first_year, last_year))
                .groupBy("location", "year").agg(*sums))
    # Every location fans out to the fixed list of years (an explode, no join).
    grid = (_without_subtotals(month_fact).select("location").distinct()
            .select("location", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")))
    cells = F.array(*[F.struct(F.lit(m).alias("month_num"),
                               F.coalesce(F.col(f"m_{m}"), F.lit(0)).cast("bigint").alias("accidents"))
                      for m in range(1, 13)])
    return (grid.join(per_year, ["location", "year"], "left")
            .select("location", "year", F.inline(cells))
            .withColumn("t", ((F.col("year") - first_year) * 12 + F.col("month_num") - 1).cast("int")))
