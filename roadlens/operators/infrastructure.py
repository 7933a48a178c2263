"""Road network and vehicle market context: yearly series from the wide statistical tables.

Both sources print one column per year with subtotal rows among the data; the
operators unpivot the years, drop the printed subtotals (recomputable by grouping)
and attach the change against the previous year of the same series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.semantics import round_half_even, safe_div
from roadlens.operators.tidy import strip
from roadlens.sources.tables import FISCAL_YEARS

ROAD_YEARS = list(range(2012, 2019))


def road_length_trends(road_lengths: DataFrame) -> DataFrame:
    """Reported road length per series row and year, with percent change from the year before.

    Rows whose road type is a printed 'Total' are dropped; unreported years are absent
    and make the next year's change null.
    """
    cells = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"y{y}").alias("length_km")) for y in ROAD_YEARS])
    long = (road_lengths.where(F.lower(strip(F.col("road_type"))) != "total")
            .select("row_no", "road_category", "road_organized_by", "road_type", F.inline(cells)))
    prev_year = F.lag("length_km", 1).over(Window.partitionBy("row_no").orderBy("year"))
    return (long.withColumn("change_percent", round_half_even(
                safe_div(F.col("length_km") - prev_year, prev_year) * 100.0, 2))
            .where(F.col("length_km").isNotNull()))


def vehicle_category_growth(sales: DataFrame) -> DataFrame:
    """Sales per vehicle category, segment and fiscal year with growth over the year before.

    Printed 'Total' segments and the 'Grand Total' row are dropped; copies of a
    (category, segment) row count once; unreported years are absent.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(fy).alias("fiscal_year"), F.col(fy).alias("sales"))
                      for i, fy in enumerate(FISCAL_YEARS)])
    rows = (sales.where((strip(F.col("segment")) != "Total") & (strip(F.col("vehicle_category")) != "Grand Total"))
            .dropDuplicates(["vehicle_category", "segment"]))
    long = rows.select("vehicle_category", "segment", F.inline(cells))
    prev = F.lag("sales", 1).over(Window.partitionBy("vehicle_category", "segment").orderBy("_i"))
    return (long.withColumn("growth_percent", round_half_even(safe_div(F.col("sales") - prev, prev) * 100.0, 2))
            .where(F.col("sales").isNotNull()).drop("_i"))
