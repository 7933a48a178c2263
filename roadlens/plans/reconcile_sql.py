"""DuckDB SQL of the reconciliation queries, written apart from the Spark code and used by the tests."""

from __future__ import annotations

from roadlens.sources.tables import FAMILIES, MONTH_SUFFIXES, SLOT_SUFFIXES

_CURRENT = """(SELECT * FROM incident_log
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_time DESC NULLS LAST) = 1)"""

INCIDENT_MONTH_FACT_SQL = f"""
SELECT lower(trim(state)) AS location, year(occurred_time)::INT AS year, month(occurred_time)::INT AS month_num,
       count(*) AS reports, sum(coalesce(accidents, 0))::BIGINT AS accidents, sum(coalesce(injured, 0))::BIGINT AS injured,
       sum(coalesce(deaths, 0))::BIGINT AS deaths,
       coalesce(sum(accidents) FILTER (lower(trim(mode)) = 'road'), 0)::BIGINT AS road_accidents
FROM {_CURRENT} WHERE occurred_time IS NOT NULL AND trim(state) <> '' GROUP BY ALL"""

SEVERITY_MIX_SQL = f"""
WITH r AS (SELECT lower(trim(state)) AS location, lower(trim(severity)) AS s FROM {_CURRENT} WHERE trim(state) <> ''),
c AS (SELECT location, count(*) AS reports, count(*) FILTER (s = 'fatal') AS f, count(*) FILTER (s = 'grievous') AS g,
             count(*) FILTER (s = 'minor') AS m, count(*) FILTER (s = 'non-injury') AS n FROM r GROUP BY location)
SELECT location, reports, reports - (f + g + m + n) AS unknown,
       round_even(f / nullif(f + g + m + n, 0) * 100, 2) AS fatal_share,
       round_even(g / nullif(f + g + m + n, 0) * 100, 2) AS grievous_share,
       round_even(m / nullif(f + g + m + n, 0) * 100, 2) AS minor_share,
       round_even(n / nullif(f + g + m + n, 0) * 100, 2) AS non_injury_share
FROM c"""

_SLOT_CELLS = " UNION ALL ".join(
    f"SELECT trim(state_ut) AS location, year, {i} AS slot_no, coalesce(road_accidents_{s}, 0) AS accidents FROM slot_rows"
    for i, s in enumerate(SLOT_SUFFIXES))
_MONTH_CELLS = " UNION ALL ".join(
    f"SELECT trim(state_ut_city) AS location, {i} AS month_num, coalesce(road_accidents_{s}, 0) AS accidents FROM month_rows"
    for i, s in enumerate(MONTH_SUFFIXES, 1))

RETURNS_VS_REPORTS_SQL = f"""
WITH slot_rows AS (SELECT DISTINCT * FROM slot_returns),
p AS (SELECT lower(location) AS location, year, slot_no, accidents FROM ({_SLOT_CELLS})
      WHERE location <> '' AND NOT contains(lower(location), 'total')),
road AS (SELECT incident_id, year(occurred_time) AS year, hour(occurred_time) // 3 AS slot_no, lower(trim(state)) AS s, lower(trim(city)) AS c
         FROM {_CURRENT} WHERE occurred_time IS NOT NULL AND lower(trim(mode)) = 'road'),
r AS (SELECT incident_id, year, slot_no, s AS location FROM road WHERE s <> ''
      UNION SELECT incident_id, year, slot_no, c FROM road WHERE c <> ''),
years AS (SELECT year FROM p INTERSECT SELECT year FROM r),
places AS (SELECT location FROM p WHERE year IN (FROM years) UNION SELECT location FROM r WHERE year IN (FROM years)),
pp AS (SELECT location, slot_no, sum(accidents) AS n FROM p WHERE year IN (FROM years) GROUP BY ALL),
rr AS (SELECT location, slot_no, count(*) AS n FROM r WHERE year IN (FROM years) GROUP BY ALL)
SELECT location, slot_no::INT AS slot_no, coalesce(pp.n, 0)::BIGINT AS published, coalesce(rr.n, 0) AS reports,
       coalesce(rr.n, 0) / nullif(coalesce(pp.n, 0), 0)::DOUBLE AS ratio
FROM places CROSS JOIN range(8) t(slot_no) LEFT JOIN pp USING (location, slot_no) LEFT JOIN rr USING (location, slot_no)"""


def _subtotals(table: str, label: str, measures: list[str]) -> str:
    return " UNION ALL ".join(f"""
SELECT '{table}' AS "table", p.subtotal, p.year, '{family}' AS family, '{measure}' AS measure, p.n::BIGINT AS published,
       coalesce(c.n, 0)::BIGINT AS covered, (p.n - coalesce(c.n, 0))::BIGINT AS difference
FROM (SELECT trim({label}) AS subtotal, year, sum({family}_{measure}) AS n FROM (SELECT DISTINCT * FROM {table})
      WHERE trim({label}) IN (SELECT subtotal FROM covers) GROUP BY ALL) p
LEFT JOIN (SELECT subtotal, year, sum({family}_{measure}) AS n
           FROM (SELECT DISTINCT * FROM {table}) JOIN members ON trim({label}) = label GROUP BY ALL) c
  ON p.subtotal = c.subtotal AND p.year IS NOT DISTINCT FROM c.year""" for family in FAMILIES for measure in measures)


SUBTOTAL_CONSISTENCY_SQL = f"""
WITH covers(subtotal, level) AS (VALUES ('Total (States)', 'State'), ('Total (UTs)', 'UT'), ('Total (Cities)', 'City'),
                                        ('Total (Nation)', 'State'), ('Total (Nation)', 'UT')),
members AS (SELECT DISTINCT subtotal, label FROM covers JOIN area_levels USING (level))
{_subtotals("slot_returns", "state_ut", SLOT_SUFFIXES + ["total"])}
UNION ALL {_subtotals("month_returns", "state_ut_city", MONTH_SUFFIXES + ["total"])}
UNION ALL {_subtotals("severity_returns", "state_ut", ["cases", "injured", "died"])}"""

ROAD_LENGTH_TOTALS_CHECK_SQL = """
WITH long AS (FROM road_lengths UNPIVOT INCLUDE NULLS (raw FOR y IN (y2012, y2013, y2014, y2015, y2016, y2017, y2018))),
v AS (SELECT *, CASE WHEN NOT isnan(raw) THEN raw END AS km, coalesce(lower(trim(road_type)) = 'total', false) AS printed FROM long),
g AS (SELECT road_category, road_organized_by, y[2:]::INT AS year, sum(km) FILTER (printed) AS printed_total,
             sum(km) FILTER (NOT printed) AS surface_sum, count(*) FILTER (NOT printed AND km IS NULL) AS missing_types
      FROM v GROUP BY ALL HAVING count(km) > 0)
SELECT *, round_even(printed_total - surface_sum, 3) AS difference FROM g"""

LOCATION_REPORT_SQL = f"""
WITH slot_rows AS (SELECT DISTINCT * FROM slot_returns), month_rows AS (SELECT DISTINCT * FROM month_returns),
r AS (SELECT 'slot' AS section, slot_no AS period, accidents FROM ({_SLOT_CELLS}) WHERE location = 'Koravan'
      UNION ALL SELECT 'month', month_num, accidents FROM ({_MONTH_CELLS}) WHERE location = 'Koravan'
      UNION ALL SELECT 'quarter', (month_num + 2) // 3, accidents FROM ({_MONTH_CELLS}) WHERE location = 'Koravan'),
s AS (SELECT section, period::INT AS period, sum(accidents)::BIGINT AS accidents FROM r GROUP BY ALL),
w AS (SELECT *, sum(accidents) OVER (PARTITION BY section) AS whole, lag(accidents) OVER (PARTITION BY section ORDER BY period) AS before FROM s)
SELECT section, period, accidents, round_even(accidents / nullif(whole, 0)::DOUBLE * 100, 2) AS percentage, accidents - before AS change,
       round_even((accidents - before) / nullif(before, 0)::DOUBLE * 100, 2) AS change_percent
FROM w"""

DISTRICT_PROFILE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM slot_returns WHERE district_code IS NOT NULL AND NOT contains(lower(coalesce(state_ut, '')), 'total')),
m AS (SELECT DISTINCT * FROM month_returns WHERE district_code IS NOT NULL AND NOT contains(lower(coalesce(state_ut_city, '')), 'total')),
v AS (SELECT DISTINCT * FROM severity_returns WHERE district_code IS NOT NULL AND NOT contains(lower(coalesce(state_ut, '')), 'total')),
sl AS ({" UNION ALL ".join(f"SELECT district_code, {i} AS no, sum(coalesce(road_accidents_{c}, 0)) AS n FROM s GROUP BY 1" for i, c in enumerate(SLOT_SUFFIXES))}),
mo AS ({" UNION ALL ".join(f"SELECT district_code, {i} AS no, sum(coalesce(road_accidents_{c}, 0)) AS n FROM m GROUP BY 1" for i, c in enumerate(MONTH_SUFFIXES, 1))}),
names AS (SELECT district_code, min(trim(state_ut)) AS location, min(trim(district)) AS district FROM s GROUP BY 1),
totals AS (SELECT district_code, sum(n)::BIGINT AS accidents FROM sl GROUP BY 1),
ps AS (SELECT district_code, no AS peak_slot FROM sl QUALIFY row_number() OVER (PARTITION BY district_code ORDER BY n DESC, no) = 1),
pm AS (SELECT district_code, no AS peak_month FROM mo QUALIFY row_number() OVER (PARTITION BY district_code ORDER BY n DESC, no) = 1),
f AS (SELECT district_code, round_even(sum(coalesce(total_traffic_accidents_died, 0))
             / nullif(sum(coalesce(total_traffic_accidents_cases, 0)), 0)::DOUBLE * 100, 2) AS fatality_rate FROM v GROUP BY 1)
SELECT district_code, location, district, accidents,
       round_even(accidents / nullif(sum(accidents) OVER (PARTITION BY location), 0)::DOUBLE * 100, 2) AS location_share,
       row_number() OVER (PARTITION BY location ORDER BY accidents DESC, district_code)::INT AS rank, peak_slot, peak_month, fatality_rate
FROM names JOIN totals USING (district_code) JOIN ps USING (district_code) LEFT JOIN pm USING (district_code) LEFT JOIN f USING (district_code)"""
