"""Independent SQL (DuckDB) of the mart, anomaly and congestion-level queries."""

from __future__ import annotations

from roadlens.plans.facts_sql import (
    MONTH_FACT, SEVERITY_FACT, SLOT_FACT, mean_of_rounded, pct, rnd, with_ctes,
)
from roadlens.plans.hotspots_sql import STATE_SUMMARY_OUTER_SQL

MART_FACT_TIME_SQL = with_ctes(SLOT_FACT, body="""
SELECT location, district_code, year, slot AS time_dimension, slot AS period, 'TimeSlot' AS data_type,
       CASE WHEN slot_no BETWEEN 2 AND 5 THEN 'Day' ELSE 'Night' END AS day_night,
       slot_no::INTEGER AS time_order, accidents
FROM slot_fact""")

MART_FACT_MONTH_SQL = with_ctes(MONTH_FACT, body="""
SELECT location, district_code, year, month, month_num::INTEGER AS month_num, accidents,
       'Q' || ((month_num - 1) // 3 + 1)::VARCHAR AS quarter,
       CASE WHEN month_num IN (12, 1, 2) THEN 'Winter' WHEN month_num IN (3, 4, 5) THEN 'Spring'
            WHEN month_num IN (6, 7) THEN 'Summer' WHEN month_num IN (8, 9) THEN 'Monsoon'
            ELSE 'Autumn' END AS season
FROM month_fact""")

_DIM = """
dim AS (
  SELECT v.location, cases, injured, died, fatality_rate, injury_rate,
         CASE WHEN fatality_rate >= (SELECT quantile_cont(fatality_rate, 0.75) FROM v) THEN 'High Risk'
              WHEN fatality_rate >= (SELECT quantile_cont(fatality_rate, 0.5) FROM v) THEN 'Medium Risk'
              ELSE 'Low Risk' END AS risk_category,
         coalesce((SELECT min(g."Region") FROM region_lookup g WHERE g."State" = v.location), 'Other') AS region
  FROM v
)"""

MART_DIM_LOCATION_SQL = with_ctes(SEVERITY_FACT, _DIM, body="SELECT * FROM dim")

AGG_SLOT_SUMMARY_SQL = with_ctes(SLOT_FACT, body="""
SELECT min(slot) AS slot, slot_no::INTEGER AS time_order, sum(accidents)::BIGINT AS total_accidents,
       avg(accidents) AS avg_accidents, stddev_samp(accidents) AS std_accidents
FROM s GROUP BY slot_no""")

AGG_MONTH_SUMMARY_SQL = with_ctes(MONTH_FACT, body="""
SELECT min(month) AS month, month_num::INTEGER AS month_num, sum(accidents)::BIGINT AS total_accidents,
       avg(accidents) AS avg_accidents, stddev_samp(accidents) AS std_accidents
FROM m GROUP BY month_num""")

SUMMARY_KPI_SQL = with_ctes(SEVERITY_FACT, SLOT_FACT, MONTH_FACT, """
st AS (SELECT slot_no, min(slot) AS slot, sum(accidents) AS t FROM s GROUP BY slot_no),
mt AS (SELECT month_num, min(month) AS month, sum(accidents) AS t FROM m GROUP BY month_num)""", body="""
SELECT coalesce(sum(cases), 0)::BIGINT AS total_accidents, coalesce(sum(died), 0)::BIGINT AS total_deaths,
       coalesce(sum(injured), 0)::BIGINT AS total_injuries,
       """ + mean_of_rounded("fatality_rate") + """ AS avg_fatality_rate,
       """ + mean_of_rounded("injury_rate") + """ AS avg_injury_rate,
       (SELECT location FROM v WHERE fatality_rate IS NOT NULL ORDER BY fatality_rate DESC, location LIMIT 1)
         AS highest_fatality_location,
       (SELECT location FROM v ORDER BY cases DESC, location LIMIT 1) AS highest_cases_location,
       count(*)::BIGINT AS total_locations,
       (SELECT slot FROM st ORDER BY t DESC, slot_no LIMIT 1) AS peak_time_slot,
       (SELECT month FROM mt ORDER BY t DESC, month_num LIMIT 1) AS peak_month
FROM v""")

STAR_FACT_DIM_SQL = with_ctes(SLOT_FACT, SEVERITY_FACT, _DIM, body="""
SELECT f.location, f.district_code, f.year, f.slot AS time_dimension,
       CASE WHEN f.slot_no BETWEEN 2 AND 5 THEN 'Day' ELSE 'Night' END AS day_night,
       f.slot_no::INTEGER AS time_order, f.accidents, dim.region, dim.risk_category
FROM slot_fact f LEFT JOIN dim ON dim.location = f.location""")

OUTLIERS_ZSCORE_SQL = with_ctes(SEVERITY_FACT, """
st AS (SELECT avg(cases) AS m_, stddev_pop(cases) AS sd_ FROM v)""", body="""
SELECT location, cases, CASE WHEN sd_ > 0 THEN (cases - m_) / sd_ END AS z,
       coalesce(abs(CASE WHEN sd_ > 0 THEN (cases - m_) / sd_ END) > 3, false) AS is_outlier
FROM v, st""")

OUTLIERS_IQR_SQL = with_ctes(SEVERITY_FACT, """
q AS (SELECT quantile_cont(cases::DOUBLE, 0.25) AS q1, quantile_cont(cases::DOUBLE, 0.75) AS q3 FROM v)""", body="""
SELECT location, cases, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       coalesce(cases < q1 - 1.5 * (q3 - q1) OR cases > q3 + 1.5 * (q3 - q1), false) AS is_outlier
FROM v, q""")

_SLOT_ANOM = """
sa AS (
  SELECT s.location, s.slot, s.slot_no, s.accidents, e.expected,
         """ + rnd("(s.accidents - e.expected) / NULLIF(e.expected, 0) * 100") + """ AS deviation
  FROM s JOIN (SELECT slot_no, avg(accidents) AS expected FROM s GROUP BY slot_no) e ON e.slot_no = s.slot_no
),
slot_anom AS (SELECT * FROM sa WHERE deviation > 100 OR deviation < -50)"""

_MONTH_ANOM = """
ma AS (
  SELECT m.location, m.month, m.month_num, m.accidents, e.expected,
         """ + rnd("(m.accidents - e.expected) / NULLIF(e.expected, 0) * 100") + """ AS deviation
  FROM m JOIN (SELECT month_num, avg(accidents) AS expected FROM m GROUP BY month_num) e ON e.month_num = m.month_num
),
month_anom AS (SELECT * FROM ma WHERE deviation > 100 OR deviation < -50)"""

_SEV_ANOM = """
sz AS (
  SELECT location, cases, fatality_rate, injury_rate,
         CASE WHEN sf > 0 THEN (fatality_rate - mf) / sf END AS fatality_z,
         CASE WHEN si > 0 THEN (injury_rate - mi) / si END AS injury_z
  FROM v, (SELECT avg(fatality_rate) AS mf, stddev_pop(fatality_rate) AS sf, avg(injury_rate) AS mi,
                  stddev_pop(injury_rate) AS si FROM v)
),
sev_anom AS (SELECT * FROM sz WHERE coalesce(abs(fatality_z) > 2, false) OR coalesce(abs(injury_z) > 2, false))"""

SLOT_ANOMALIES_SQL = with_ctes(SLOT_FACT, _SLOT_ANOM, body="SELECT * FROM slot_anom")

MONTH_ANOMALIES_SQL = with_ctes(MONTH_FACT, _MONTH_ANOM, body="SELECT * FROM month_anom")

SEVERITY_ANOMALIES_SQL = with_ctes(SEVERITY_FACT, _SEV_ANOM, body="SELECT * FROM sev_anom")

_LEVELS = """
q AS (SELECT quantile_cont(accidents::DOUBLE, 0.25) AS q1, quantile_cont(accidents::DOUBLE, 0.5) AS q2,
             quantile_cont(accidents::DOUBLE, 0.75) AS q3 FROM s),
lv AS (
  SELECT location, slot, slot_no, accidents,
         CASE WHEN accidents < q1 THEN 'LOW' WHEN accidents < q2 THEN 'MODERATE' WHEN accidents < q3 THEN 'HIGH'
              ELSE 'SEVERE' END AS congestion_level
  FROM s, q
)"""

CONGESTION_LEVELS_SQL = with_ctes(SLOT_FACT, _LEVELS, body="SELECT * FROM lv")

CONGESTION_DISTRIBUTION_SQL = with_ctes(SLOT_FACT, _LEVELS, body="""
SELECT congestion_level AS level, count(*)::BIGINT AS cells,
       """ + pct("count(*)", "sum(count(*)) OVER ()") + """ AS percentage
FROM lv GROUP BY congestion_level""")

CONGESTION_FEATURES_SQL = with_ctes(SLOT_FACT, _LEVELS, """
lt AS (SELECT location, sum(accidents) AS t FROM lv GROUP BY location),
lr AS (SELECT min(t) AS lo, max(t) AS hi FROM lt)""", body="""
SELECT lv.location, lv.slot_no::INTEGER AS slot_no, sin(2 * pi() * lv.slot_no / 8.0) AS time_sin,
       cos(2 * pi() * lv.slot_no / 8.0) AS time_cos,
       (CASE WHEN lv.slot_no = 6 THEN 1 ELSE 0 END)::INTEGER AS is_peak_hour,
       (CASE WHEN lv.slot_no IN (0, 1, 7) THEN 1 ELSE 0 END)::INTEGER AS is_night,
       (CASE WHEN lv.slot_no IN (2, 5, 6) THEN 1 ELSE 0 END)::INTEGER AS is_rush_hour,
       CASE WHEN hi > lo THEN (lt.t - lo)::DOUBLE / (hi - lo) END AS location_volume,
       lv.congestion_level AS label
FROM lv JOIN lt ON lt.location = lv.location, lr""")

MART_EXPORT_SQL = "WITH sso AS (" + STATE_SUMMARY_OUTER_SQL + """),
dim_ AS (""" + MART_DIM_LOCATION_SQL + """),
fm AS (""" + MART_FACT_MONTH_SQL + """),
ft AS (""" + MART_FACT_TIME_SQL + """),
asl AS (""" + AGG_SLOT_SUMMARY_SQL + """),
amo AS (""" + AGG_MONTH_SUMMARY_SQL + """)
SELECT 'fact_time' AS "table", (SELECT count(*) FROM ft)::BIGINT AS rows
UNION ALL SELECT 'fact_month', (SELECT count(*) FROM fm)::BIGINT
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_)::BIGINT
UNION ALL SELECT 'agg_location', (SELECT count(*) FROM sso)::BIGINT
UNION ALL SELECT 'agg_slot', (SELECT count(*) FROM asl)::BIGINT
UNION ALL SELECT 'agg_month', (SELECT count(*) FROM amo)::BIGINT
UNION ALL SELECT 'kpi', 1::BIGINT"""
