"""Independent SQL (DuckDB) of the incident-log queries."""

from __future__ import annotations

from roadlens.plans.facts_sql import NOT_TOTAL, SLOT_FACT, STRIP, rnd, with_ctes
from roadlens.sources.tables import SCHEMAS

_TS = "(occurred_time AT TIME ZONE 'UTC')"
_NUMERIC = ["incident_id", "district_code", "accidents", "injured", "deaths"]

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25,
       quantile_cont({c}::DOUBLE, 0.5) AS p50, quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max
FROM incident_log""" for c in _NUMERIC)

COLUMN_OUTLIER_COUNTS_SQL = "WITH " + ",\n".join(
    f"""st_{c} AS (SELECT count({c}) AS n, avg({c}::DOUBLE) AS m, stddev_samp({c}::DOUBLE) AS sd FROM incident_log)"""
    for c in _NUMERIC) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column",
       (SELECT count(*) FROM incident_log WHERE {c} IS NOT NULL AND abs({c} - m) / sd > 3)::BIGINT AS outlier_count,
       m + 3 * sd AS threshold,
       coalesce((SELECT list(v ORDER BY v DESC) FROM (SELECT {c}::DOUBLE AS v FROM incident_log
                  WHERE {c} IS NOT NULL AND abs({c} - m) / sd > 3 ORDER BY v DESC LIMIT 5)), []) AS sample_values
FROM st_{c} WHERE n >= 10 AND sd > 0""" for c in _NUMERIC)

_TOTALS = """
tot AS (
  SELECT state AS location, coalesce(sum(accidents), 0)::BIGINT AS total, avg(accidents::DOUBLE) AS mean,
         count(accidents)::BIGINT AS count
  FROM incident_log WHERE state IS NOT NULL GROUP BY state
)"""

HIGH_ACTIVITY_LOCATIONS_SQL = with_ctes(_TOTALS, """
st AS (SELECT avg(total) AS m, stddev_samp(total) AS sd FROM tot)""", body="""
SELECT location, total, m + 2 * sd AS threshold FROM tot, st WHERE sd > 0 AND total > m + 2 * sd""")

TOP_LOCATIONS_SQL = with_ctes(_TOTALS, body="""
SELECT location, total, mean, count, row_number() OVER (ORDER BY total DESC, location)::INTEGER AS rank
FROM tot ORDER BY total DESC, location LIMIT 10""")

_Q = """
q AS (
  SELECT quantile_cont(accidents::DOUBLE, 0.25) AS q1, quantile_cont(accidents::DOUBLE, 0.5) AS q2,
         quantile_cont(accidents::DOUBLE, 0.75) AS q3, min(accidents)::DOUBLE AS lo, max(accidents)::DOUBLE AS hi
  FROM incident_log
)"""

ACTIVITY_LEVELS_SQL = with_ctes(_Q, """
lv AS (
  SELECT CASE WHEN accidents <= q1 THEN 'LOW' WHEN accidents <= q2 THEN 'MODERATE' WHEN accidents <= q3 THEN 'HIGH'
              ELSE 'SEVERE' END AS level
  FROM incident_log, q WHERE accidents IS NOT NULL
),
names(level, i) AS (VALUES ('LOW', 0), ('MODERATE', 1), ('HIGH', 2), ('SEVERE', 3))""", body="""
SELECT names.level, (SELECT count(*) FROM lv WHERE lv.level = names.level)::BIGINT AS rows,
       CASE i WHEN 0 THEN lo WHEN 1 THEN q1 WHEN 2 THEN q2 ELSE q3 END AS lower,
       CASE i WHEN 0 THEN q1 WHEN 1 THEN q2 WHEN 2 THEN q3 ELSE hi END AS upper
FROM names, q""")

LOCATION_ACTIVITY_LEVELS_SQL = with_ctes(_TOTALS, _Q, """
sc AS (
  SELECT location, total, total / (SELECT count(*) FROM incident_log)::DOUBLE * (SELECT count(*) FROM tot) AS scaled
  FROM tot
)""", body="""
SELECT location, total, scaled,
       CASE WHEN scaled <= q1 THEN 'LOW' WHEN scaled <= q2 THEN 'MODERATE' WHEN scaled <= q3 THEN 'HIGH'
            WHEN scaled IS NULL THEN NULL ELSE 'SEVERE' END AS level
FROM sc, q""")

MONTH_OF_YEAR_SQL = """
WITH per AS (
  SELECT month(""" + _TS + """)::INTEGER AS month, coalesce(sum(accidents), 0)::BIGINT AS accidents
  FROM incident_log WHERE occurred_time IS NOT NULL GROUP BY 1
)
SELECT month, accidents, month = (SELECT month FROM per ORDER BY accidents DESC, month LIMIT 1) AS is_peak FROM per"""

DAY_OF_WEEK_SQL = """
WITH d AS (SELECT * FROM incident_log WHERE occurred_time IS NOT NULL),
per AS (
  SELECT (isodow(""" + _TS + """) - 1)::INTEGER AS weekday, coalesce(sum(accidents), 0)::BIGINT AS accidents
  FROM d GROUP BY 1
)
SELECT weekday, ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday + 1] AS day_name,
       accidents, weekday = (SELECT weekday FROM per ORDER BY accidents DESC, weekday LIMIT 1) AS is_peak
FROM per WHERE (SELECT count(DISTINCT day(""" + _TS + """)) FROM d) > 7"""

_SERIES = """
series AS (
  SELECT date_trunc('month', """ + _TS + """)::DATE AS period, count(*)::BIGINT AS reports,
         sum(coalesce(accidents, 0))::BIGINT AS accidents
  FROM incident_log WHERE occurred_time IS NOT NULL GROUP BY 1
)"""

MONTHLY_SERIES_SQL = with_ctes(_SERIES, body="SELECT * FROM series")

TREND_FORECAST_SQL = with_ctes(_SERIES, """
ix AS (SELECT *, (row_number() OVER (ORDER BY period) - 1)::DOUBLE AS x FROM series),
fit AS (
  SELECT regr_slope(accidents::DOUBLE, x) AS slope, regr_intercept(accidents::DOUBLE, x) AS b,
         avg(accidents) AS avg_value, count(*) AS k, sum(reports) AS reps
  FROM ix
)""", body="""
SELECT p.range::INTEGER AS period, greatest(0.0, b + slope * (k - 1 + p.range)) AS value,
       CASE WHEN slope > 0 THEN 'increasing' ELSE 'decreasing' END AS trend, slope, avg_value
FROM fit, range(1, 4) p WHERE k >= 3 AND reps >= 3""")

_LOG_COLS = ", ".join(SCHEMAS["incident_log"].fieldNames())

MERGE_CURRENT_REPORTS_SQL = """
SELECT DISTINCT """ + _LOG_COLS + """ FROM (
  SELECT *, max(reported_time) OVER (PARTITION BY incident_id) AS latest FROM incident_log
) WHERE reported_time = latest"""

INCIDENT_SLOT_FACT_SQL = """
WITH cur AS (""" + MERGE_CURRENT_REPORTS_SQL + """),
f AS (
  SELECT lower(""" + STRIP.format("state") + """) AS location, (hour(""" + _TS + """) // 3)::INTEGER AS slot_no, *
  FROM cur WHERE occurred_time IS NOT NULL AND state IS NOT NULL AND lower(""" + STRIP.format("state") + """) <> ''
)
SELECT location, slot_no,
       lpad((slot_no * 3)::VARCHAR, 2, '0') || ':00-' || lpad((slot_no * 3 + 3)::VARCHAR, 2, '0') || ':00' AS slot,
       count(*)::BIGINT AS reports, sum(coalesce(accidents, 0))::BIGINT AS accidents,
       sum(coalesce(injured, 0))::BIGINT AS injured, sum(coalesce(deaths, 0))::BIGINT AS deaths
FROM f GROUP BY location, slot_no"""

LATE_ARRIVALS_SQL = """
WITH l AS (
  SELECT date_trunc('month', reported_time AT TIME ZONE 'UTC')::DATE AS month,
         floor((epoch_us(reported_time) - epoch_us(occurred_time)) / 3600000000.0)::BIGINT AS lag
  FROM incident_log WHERE occurred_time IS NOT NULL
)
SELECT month, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag >= 24)::BIGINT AS late_1d,
       count(*) FILTER (WHERE lag >= 720)::BIGINT AS late_30d, max(lag)::BIGINT AS max_lag_hours,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS negative
FROM l GROUP BY month"""

RECOMMENDATIONS_SQL = "WITH moy AS (" + MONTH_OF_YEAR_SQL + "),\ntl AS (" + TOP_LOCATIONS_SQL + \
    "),\ntf AS (" + TREND_FORECAST_SQL + "),\nha AS (" + HIGH_ACTIVITY_LOCATIONS_SQL + "),\nal AS (" + \
    ACTIVITY_LEVELS_SQL + """),
fired AS (
  SELECT 'peak_month' AS rule, month::VARCHAR AS value FROM moy WHERE is_peak
  UNION ALL SELECT 'top_location', location FROM tl WHERE rank = 1
  UNION ALL SELECT 'trend', trend FROM tf WHERE period = 1
  UNION ALL SELECT 'high_activity', count(*)::VARCHAR FROM ha HAVING count(*) > 0
  UNION ALL SELECT 'severe', rows::VARCHAR FROM al WHERE level = 'SEVERE' AND rows > 0
)
SELECT rule, value FROM fired
UNION ALL SELECT 'none', NULL WHERE NOT EXISTS (SELECT 1 FROM fired)"""

LOCATION_ALERTS_SQL = "WITH ha AS (" + HIGH_ACTIVITY_LOCATIONS_SQL + "),\nla AS (" + \
    LOCATION_ACTIVITY_LEVELS_SQL + """),
d AS (SELECT * FROM incident_log WHERE occurred_time IS NOT NULL AND state IS NOT NULL),
pm AS (
  SELECT location, arg_min(m, -acc * 100 + m) AS peak_month FROM (
    SELECT state AS location, month(""" + _TS + """) AS m, sum(coalesce(accidents, 0)) AS acc FROM d GROUP BY 1, 2)
  GROUP BY location
),
ser AS (
  SELECT state AS location, date_trunc('month', """ + _TS + """) AS p, sum(coalesce(accidents, 0))::DOUBLE AS y
  FROM d GROUP BY 1, 2
),
tr AS (
  SELECT location, CASE WHEN count(*) >= 3 THEN CASE WHEN regr_slope(y, x) > 0 THEN 'increasing' ELSE 'decreasing' END
                   END AS trend
  FROM (SELECT *, (row_number() OVER (PARTITION BY location ORDER BY p) - 1)::DOUBLE AS x FROM ser)
  GROUP BY location
)
SELECT la.location, la.total, pm.peak_month::INTEGER AS peak_month, tr.trend, ha.location IS NOT NULL AS high_activity,
       la.level,
       list_filter([CASE WHEN pm.peak_month IS NOT NULL THEN 'peak month ' || pm.peak_month::VARCHAR END,
                    CASE WHEN tr.trend = 'increasing' THEN 'rising trend' END,
                    CASE WHEN ha.location IS NOT NULL THEN 'high activity' END,
                    CASE WHEN la.level = 'SEVERE' THEN 'severe activity level' END], lambda x: x IS NOT NULL) AS alerts
FROM la LEFT JOIN pm ON pm.location = la.location LEFT JOIN tr ON tr.location = la.location
LEFT JOIN ha ON ha.location = la.location"""

STREAM_SLOT_COUNTS_SQL = """
SELECT date_trunc('day', """ + _TS + """) + INTERVAL 3 HOUR * (hour(""" + _TS + """) // 3) AS window_start,
       date_trunc('day', """ + _TS + """) + INTERVAL 3 HOUR * (hour(""" + _TS + """) // 3 + 1) AS window_end,
       count(DISTINCT incident_id)::BIGINT AS reports
FROM incident_log WHERE occurred_time IS NOT NULL GROUP BY 1, 2"""

STREAM_SLOT_ANOMALIES_SQL = with_ctes(SLOT_FACT, """
share AS (
  SELECT slot_no, sum(accidents) / (SELECT sum(accidents) FROM s)::DOUBLE AS share FROM s GROUP BY slot_no
),
cur AS (""" + MERGE_CURRENT_REPORTS_SQL + """),
cnt AS (
  SELECT lower(""" + STRIP.format("state") + """) AS location, (hour(""" + _TS + """) // 3)::INTEGER AS slot_no,
         count(*) AS reports
  FROM cur
  WHERE occurred_time IS NOT NULL AND state IS NOT NULL AND lower(""" + STRIP.format("state") + """) <> ''
  GROUP BY 1, 2
),
loc AS (SELECT location, sum(reports) AS total FROM cnt GROUP BY location),
cells AS (
  SELECT loc.location, sl.range::INTEGER AS slot_no, coalesce(cnt.reports, 0)::BIGINT AS reports,
         loc.total * share.share AS expected
  FROM loc CROSS JOIN range(0, 8) sl
  LEFT JOIN cnt ON cnt.location = loc.location AND cnt.slot_no = sl.range
  LEFT JOIN share ON share.slot_no = sl.range
),
dev AS (SELECT *, """ + rnd("(reports - expected) / NULLIF(expected, 0) * 100") + """ AS deviation FROM cells)""",
                                      body="SELECT * FROM dev WHERE deviation > 100 OR deviation < -50")

# Exact per-slot value lists are the truth approximate quartiles are held against.
SLOT_VALUES_SQL = with_ctes(SLOT_FACT, body="""
SELECT slot_no, list(accidents ORDER BY accidents) AS vals FROM slot_fact WHERE """ + NOT_TOTAL + " GROUP BY slot_no")


# The mart built afresh from all reports.
INCIDENT_MART_SQL = """
WITH cur AS (""" + MERGE_CURRENT_REPORTS_SQL + """)
SELECT lower(""" + STRIP.format("state") + """) AS location, date_trunc('month', """ + _TS + """)::DATE AS month,
       (hour(""" + _TS + """) // 3)::INTEGER AS slot_no, count(*)::BIGINT AS reports,
       sum(coalesce(accidents, 0))::BIGINT AS accidents, sum(coalesce(injured, 0))::BIGINT AS injured,
       sum(coalesce(deaths, 0))::BIGINT AS deaths
FROM cur WHERE occurred_time IS NOT NULL AND lower(""" + STRIP.format("state") + """) <> ''
GROUP BY ALL"""

# Every version looked at from every month end: the latest one before it counts.
FIGURE_REVISIONS_SQL = """
WITH v AS (
  SELECT DISTINCT incident_id, reported_time AT TIME ZONE 'UTC' AS arrived, coalesce(deaths, 0) AS deaths,
         CASE WHEN occurred_time IS NOT NULL AND lower(""" + STRIP.format("state") + """) <> ''
              THEN lower(""" + STRIP.format("state") + """) END AS location,
         date_trunc('month', """ + _TS + """)::DATE AS month
  FROM incident_log
),
cells AS (
  SELECT DISTINCT location, month, k::INTEGER AS months_later, month + to_months((k + 1)::INTEGER) AS t
  FROM v, range(0, 6) r(k) WHERE location IS NOT NULL
),
ends AS (SELECT DISTINCT t FROM cells UNION SELECT TIMESTAMP '9999-01-01'),
seen AS (
  SELECT t, location, month, count(*) AS reports, sum(deaths) AS deaths
  FROM (SELECT t, v.*, row_number() OVER (PARTITION BY t, incident_id ORDER BY arrived DESC) AS n FROM ends JOIN v ON arrived < t)
  WHERE n = 1 GROUP BY ALL
)
SELECT c.location, c.month, c.months_later, coalesce(s.reports, 0)::BIGINT AS reports, coalesce(s.deaths, 0)::BIGINT AS deaths,
       coalesce(f.reports, 0)::BIGINT AS final_reports, coalesce(s.reports, 0) / nullif(f.reports, 0)::DOUBLE AS completeness
FROM cells c LEFT JOIN seen s USING (location, month, t)
LEFT JOIN seen f ON f.t = TIMESTAMP '9999-01-01' AND f.location = c.location AND f.month = c.month"""
