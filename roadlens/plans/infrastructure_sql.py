"""Independent SQL (DuckDB) of the road-length and vehicle-sales queries."""

from __future__ import annotations

from roadlens.plans.facts_sql import STRIP, rnd
from roadlens.sources.tables import FISCAL_YEARS

ROAD_LENGTH_TRENDS_SQL = """
WITH long AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT row_no, road_category, road_organized_by, road_type, {y} AS year, y{y} AS length_km FROM road_lengths "
    f"WHERE lower({STRIP.format('road_type')}) <> 'total'" for y in range(2012, 2019)) + """
),
ch AS (
  SELECT *, """ + rnd("(length_km - lag(length_km) OVER w) / NULLIF(lag(length_km) OVER w, 0) * 100") + """ AS change_percent
  FROM long WINDOW w AS (PARTITION BY row_no ORDER BY year)
)
SELECT row_no, road_category, road_organized_by, road_type, year::INTEGER AS year, length_km, change_percent
FROM ch WHERE length_km IS NOT NULL"""

VEHICLE_CATEGORY_GROWTH_SQL = """
WITH rows_ AS (
  SELECT DISTINCT ON (vehicle_category, segment) * FROM vehicle_category_sales
  WHERE """ + STRIP.format("segment") + " <> 'Total' AND " + STRIP.format("vehicle_category") + """ <> 'Grand Total'
),
long AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT vehicle_category, segment, {i} AS i, '{fy}' AS fiscal_year, {fy} AS sales FROM rows_"
    for i, fy in enumerate(FISCAL_YEARS)) + """
),
g AS (
  SELECT *, """ + rnd("(sales - lag(sales) OVER w)::DOUBLE / NULLIF(lag(sales) OVER w, 0) * 100") + """ AS growth_percent
  FROM long WINDOW w AS (PARTITION BY vehicle_category, segment ORDER BY i)
)
SELECT vehicle_category, segment, fiscal_year, sales, growth_percent FROM g WHERE sales IS NOT NULL"""
