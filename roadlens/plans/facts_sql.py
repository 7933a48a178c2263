"""Independent SQL (DuckDB dialect) for the tidy facts, used as CTEs by the query tests.

Each constant is a comma-joined list of CTE definitions over the raw input tables,
registered as views under their table names.  They restate the tidy-fact rules in
plain SQL so that every query can be checked against an independent engine.
"""

from __future__ import annotations

from roadlens.functions.semantics import MONTH_NAMES, SLOT_LABELS
from roadlens.sources.tables import MONTH_SUFFIXES, SLOT_SUFFIXES

STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
NOT_TOTAL = "NOT coalesce(lower(location) LIKE '%total%', false)"


def rnd(expr: str, digits: int = 2) -> str:
    """Half-even rounding of the binary double, the rule of the Spark side."""
    scale = 10 ** digits
    return f"(round_even(({expr})::DOUBLE * {scale}, 0) / {scale})"


def mean_of_rounded(expr: str, digits: int = 2) -> str:
    """Exact half-even mean of values already rounded to ``digits`` (integer arithmetic)."""
    scale = 10 ** digits
    units = f"(round_even(({expr})::DOUBLE * {scale}, 0))::BIGINT"
    s, n = f"sum({units})", f"count({units})"
    r = f"((({s}) % ({n}) + ({n})) % ({n}))"
    q = f"((({s}) - {r}) // ({n}))"
    return (f"(CASE WHEN {n} = 0 THEN NULL WHEN 2 * {r} > {n} THEN {q} + 1 "
            f"WHEN 2 * {r} = {n} THEN {q} + ({q} % 2 + 2) % 2 ELSE {q} END / {float(scale)})")


def pct(num: str, den: str) -> str:
    return rnd(f"({num})::DOUBLE / NULLIF(({den})::DOUBLE, 0) * 100")


_slot_rows = "\n  UNION ALL ".join(
    f"SELECT {STRIP.format('state_ut')} AS location, district_code, year, {i} AS slot_no, "
    f"'{SLOT_LABELS[i]}' AS slot, coalesce(road_accidents_{s}, 0)::BIGINT AS accidents FROM slot_dedup"
    for i, s in enumerate(SLOT_SUFFIXES))

_month_rows = "\n  UNION ALL ".join(
    f"SELECT {STRIP.format('state_ut_city')} AS location, district_code, year, '{MONTH_NAMES[i]}' AS month, "
    f"{i + 1} AS month_num, coalesce(road_accidents_{s}, 0)::BIGINT AS accidents FROM month_dedup"
    for i, s in enumerate(MONTH_SUFFIXES))

# tidy_slot_fact as CTE "slot_fact"; S as CTE "s" (location, slot_no, slot, accidents).
SLOT_FACT = f"""
slot_dedup AS (SELECT DISTINCT * FROM slot_returns),
slot_fact AS (
  {_slot_rows}
),
s AS (
  SELECT location, slot_no, min(slot) AS slot, sum(accidents)::BIGINT AS accidents
  FROM slot_fact WHERE {NOT_TOTAL} GROUP BY location, slot_no
)"""

# tidy_month_fact as CTE "month_fact"; M as CTE "m" (location, month, month_num, accidents).
MONTH_FACT = f"""
month_dedup AS (SELECT DISTINCT * FROM month_returns),
month_fact AS (
  {_month_rows}
),
m AS (
  SELECT location, min(month) AS month, month_num, sum(accidents)::BIGINT AS accidents
  FROM month_fact WHERE {NOT_TOTAL} GROUP BY location, month_num
)"""

# tidy_severity_fact as CTE "severity_fact"; V as CTE "v".
SEVERITY_FACT = f"""
severity_dedup AS (SELECT DISTINCT * FROM severity_returns),
severity_fact AS (
  SELECT {STRIP.format('state_ut')} AS location, district_code, year,
         coalesce(total_traffic_accidents_cases, 0)::BIGINT AS cases,
         coalesce(total_traffic_accidents_injured, 0)::BIGINT AS injured,
         coalesce(total_traffic_accidents_died, 0)::BIGINT AS died,
         {pct('coalesce(total_traffic_accidents_died, 0)', 'coalesce(total_traffic_accidents_cases, 0)')} AS fatality_rate,
         {pct('coalesce(total_traffic_accidents_injured, 0)', 'coalesce(total_traffic_accidents_cases, 0)')} AS injury_rate
  FROM severity_dedup
),
v_sums AS (
  SELECT location, sum(cases)::BIGINT AS cases, sum(injured)::BIGINT AS injured,
         sum(died)::BIGINT AS died
  FROM severity_fact WHERE {NOT_TOTAL} GROUP BY location
),
v AS (
  SELECT *, {pct('died', 'cases')} AS fatality_rate, {pct('injured', 'cases')} AS injury_rate
  FROM v_sums
)"""

# Y as CTE "y" (location, year, month_num, t, accidents) on the 2014-2023 grid.
MONTH_GRID = f"""
y_sums AS (
  SELECT location, year, month_num, sum(accidents)::BIGINT AS accidents
  FROM month_fact WHERE {NOT_TOTAL} AND year BETWEEN 2014 AND 2023
  GROUP BY location, year, month_num
),
y_locs AS (SELECT DISTINCT location FROM month_fact WHERE {NOT_TOTAL}),
y AS (
  SELECT l.location, yr.year::INTEGER AS year, mo.month_num::INTEGER AS month_num,
         ((yr.year - 2014) * 12 + mo.month_num - 1)::INTEGER AS t,
         coalesce(ys.accidents, 0)::BIGINT AS accidents
  FROM y_locs l
  CROSS JOIN (SELECT range AS year FROM range(2014, 2024)) yr
  CROSS JOIN (SELECT range AS month_num FROM range(1, 13)) mo
  LEFT JOIN y_sums ys ON ys.location = l.location AND ys.year = yr.year AND ys.month_num = mo.month_num
)"""


def scrub(col: str) -> str:
    """Printed count text to integer: commas out, outer space stripped, sentinels 0."""
    text = STRIP.format(f"replace({col}, ',', '')")
    return (f"(CASE WHEN {col} IS NULL OR {text} IN ('', '-', '^') THEN 0::BIGINT "
            f"WHEN regexp_matches({text}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN coalesce(TRY_CAST(regexp_extract({text}, '^([+-]?[0-9]+)', 1) AS BIGINT), 0) "
            f"ELSE 0::BIGINT END)")


def scrub_parsed(col: str) -> str:
    text = STRIP.format(f"replace({col}, ',', '')")
    return (f"coalesce({text} NOT IN ('', '-', '^') "
            f"AND regexp_matches({text}, '^[+-]?[0-9]+(\\.[0-9]+)?$'), false)")


_VEHICLE_SOURCES = ["two_wheelers_scooters", "two_wheelers_mopeds", "two_wheelers_motor_cycles", "cars",
                    "jeeps", "omni_buses", "tractors", "trailers", "others", "total_non_transport"]
_VEHICLE_NAMES = ["scooters", "mopeds", "motor_cycles", "cars", "jeeps", "omni_buses", "tractors",
                  "trailers", "others", "total_non_transport"]

# tidy_vehicles as CTE "veh".
VEHICLES = """
veh AS (
  SELECT """ + STRIP.format("cities") + """ AS city, """ + ", ".join(
    f"{scrub(src)} AS {dst}" for src, dst in zip(_VEHICLE_SOURCES, _VEHICLE_NAMES)) + """,
    """ + f"{scrub('two_wheelers_scooters')} + {scrub('two_wheelers_mopeds')} + {scrub('two_wheelers_motor_cycles')}" + """ AS total_two_wheelers,
    """ + f"{scrub('cars')} + {scrub('jeeps')}" + """ AS total_four_wheelers
  FROM vehicle_registrations
  WHERE """ + STRIP.format("cities") + """ NOT IN ('TOTAL', 'Share (%)', 'Symbols')
)"""


def with_ctes(*parts: str, body: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n" + body
