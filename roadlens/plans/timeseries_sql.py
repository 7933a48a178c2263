"""Independent SQL (DuckDB) of the time-series queries."""

from __future__ import annotations

from roadlens.plans.facts_sql import (
    MONTH_FACT, MONTH_GRID, SLOT_FACT, mean_of_rounded, pct, rnd, with_ctes,
)

_N = """
n AS (SELECT month_num, min(month) AS month, sum(accidents)::BIGINT AS accidents FROM m GROUP BY month_num)"""

MONTHLY_TREND_SQL = with_ctes(MONTH_FACT, _N, body="""
SELECT month, month_num, accidents,
       (accidents - lag(accidents) OVER w)::BIGINT AS mom_change,
       """ + rnd("(accidents - lag(accidents) OVER w)::DOUBLE / NULLIF(lag(accidents) OVER w, 0) * 100") + """ AS mom_percent,
       sum(accidents) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative,
       round_even((lag(accidents) OVER w + accidents + lead(accidents) OVER w) / 3.0, 0)::DOUBLE AS ma_3
FROM n WINDOW w AS (ORDER BY month_num)""")

_SEASON = """
st AS (
  SELECT avg(accidents) AS mean_, stddev_samp(accidents) AS sd_, max(accidents) AS max_, min(accidents) AS min_,
         arg_max(month, accidents * 100 - month_num) AS max_month,
         arg_min(month, accidents * 100 + month_num) AS min_month
  FROM n
)"""

SEASONALITY_SQL = with_ctes(MONTH_FACT, _N, _SEASON, body="""
SELECT coalesce(""" + rnd("(max_ - min_)::DOUBLE / NULLIF(mean_, 0) * 100") + """ > 20, false) AS has_seasonality,
       """ + rnd("(max_ - min_)::DOUBLE / NULLIF(mean_, 0) * 100") + """ AS amplitude,
       coalesce((SELECT list(month ORDER BY month_num) FROM n WHERE (accidents - mean_) / NULLIF(sd_, 0) > 1), []) AS peak_months,
       coalesce((SELECT list(month ORDER BY month_num) FROM n WHERE (accidents - mean_) / NULLIF(sd_, 0) < -1), []) AS trough_months,
       max_month, min_month,
       """ + rnd("sd_ / NULLIF(mean_, 0) * 100") + """ AS coefficient_of_variation
FROM st""")

_Q = """
q AS (
  SELECT 'Q' || ((month_num - 1) // 3 + 1)::VARCHAR AS quarter, sum(accidents)::BIGINT AS accidents
  FROM n GROUP BY 1
),
qc AS (
  SELECT quarter, accidents,
         """ + pct("accidents", "sum(accidents) OVER ()") + """ AS percentage,
         (accidents - lag(accidents) OVER (ORDER BY quarter))::BIGINT AS qoq_change,
         """ + rnd("(accidents - lag(accidents) OVER (ORDER BY quarter))::DOUBLE / NULLIF(lag(accidents) OVER (ORDER BY quarter), 0) * 100") + """ AS qoq_percent
  FROM q
)"""

QUARTER_COMPARISON_SQL = with_ctes(MONTH_FACT, _N, _Q, body="SELECT * FROM qc")

_LOC_SEASON = """
wide AS (
  SELECT location, """ + ", ".join(
    f"sum(CASE WHEN slot_no = {i} THEN accidents ELSE 0 END)::BIGINT AS slot_{i}" for i in range(8)) + """
  FROM s GROUP BY location
),
ratio AS (
  SELECT location, coalesce(""" + rnd("(slot_5 + slot_6)::DOUBLE / NULLIF((slot_0 + slot_1)::DOUBLE, 0)") + """, 0.0) AS r
  FROM wide
),
ls AS (
  SELECT location, avg(accidents) AS mean_, max(accidents) AS max_, min(accidents) AS min_,
         arg_max(month, accidents * 100 - month_num) AS peak_month,
         arg_min(month, accidents * 100 + month_num) AS trough_month
  FROM m GROUP BY location
),
loc_season AS (
  SELECT ls.location,
         coalesce(""" + rnd("(max_ - min_)::DOUBLE / NULLIF(mean_, 0) * 100") + """ > 20, false) AS has_seasonality,
         """ + rnd("(max_ - min_)::DOUBLE / NULLIF(mean_, 0) * 100") + """ AS amplitude,
         peak_month, trough_month, coalesce(ratio.r, 0.0) AS peak_to_offpeak_ratio
  FROM ls LEFT JOIN ratio ON ratio.location = ls.location
)"""

LOCATION_SEASONALITY_SQL = with_ctes(MONTH_FACT, SLOT_FACT, _LOC_SEASON, body="SELECT * FROM loc_season")

TIMESERIES_SUMMARY_SQL = with_ctes(MONTH_FACT, SLOT_FACT, _N, _SEASON, _Q, _LOC_SEASON, """
nat AS (
  SELECT coalesce(sum(CASE WHEN slot_no IN (5, 6) THEN accidents END), 0) AS p,
         coalesce(sum(CASE WHEN slot_no IN (0, 1) THEN accidents END), 0) AS o
  FROM s
)""", body="""
SELECT """ + rnd("(max_ - min_)::DOUBLE / NULLIF(mean_, 0) * 100") + """ AS amplitude,
       coalesce(""" + rnd("(max_ - min_)::DOUBLE / NULLIF(mean_, 0) * 100") + """ > 20, false) AS has_seasonality,
       (SELECT coalesce(""" + rnd("p::DOUBLE / NULLIF(o::DOUBLE, 0)") + """, 0.0) FROM nat) AS peak_to_offpeak_ratio,
       (SELECT arg_max(quarter, accidents * 10 - right(quarter, 1)::INTEGER) FROM qc) AS highest_quarter,
       (SELECT arg_min(quarter, accidents * 10 + right(quarter, 1)::INTEGER) FROM qc) AS lowest_quarter,
       coalesce((SELECT list(location ORDER BY amplitude DESC, location) FROM loc_season WHERE amplitude > 30), [])
         AS high_seasonality_locations,
       (SELECT """ + mean_of_rounded("peak_to_offpeak_ratio") + """ FROM loc_season) AS avg_peak_to_offpeak_ratio
FROM st""")

TREND_DIRECTION_SQL = with_ctes(MONTH_FACT, MONTH_GRID, """
fit AS (
  SELECT location, covar_pop(t::DOUBLE, accidents::DOUBLE) AS cxy, var_pop(t::DOUBLE) AS vx,
         var_pop(accidents::DOUBLE) AS vy
  FROM y GROUP BY location
)""", body="""
SELECT location, cxy / NULLIF(vx, 0) AS slope,
       CASE WHEN vy > 0 THEN cxy * cxy / NULLIF(vx * vy, 0) END AS r2,
       CASE WHEN cxy / NULLIF(vx, 0) > 0 THEN 'increasing' WHEN cxy / NULLIF(vx, 0) < 0 THEN 'decreasing'
            ELSE 'stable' END AS direction
FROM fit""")

_NATIONAL_YM = """
ny AS (SELECT year, month_num, t, sum(accidents)::BIGINT AS accidents FROM y GROUP BY year, month_num, t)"""

DECOMPOSE_TREND_SQL = with_ctes(MONTH_FACT, MONTH_GRID, _NATIONAL_YM, """
tr AS (
  SELECT *, (sum(accidents) OVER (ORDER BY t ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
             + 0.5 * (lag(accidents, 6) OVER (ORDER BY t) + lead(accidents, 6) OVER (ORDER BY t))) / 12.0 AS trend
  FROM ny
),
sm AS (SELECT month_num, avg(accidents - trend) AS s_ FROM tr WHERE trend IS NOT NULL GROUP BY month_num),
se AS (SELECT month_num, s_ - avg(s_) OVER () AS seasonal FROM sm)""", body="""
SELECT tr.year, tr.month_num, tr.accidents, tr.trend, se.seasonal,
       tr.accidents - tr.trend - se.seasonal AS residual
FROM tr LEFT JOIN se ON se.month_num = tr.month_num""")

MOVING_AVERAGE_SQL = with_ctes(MONTH_FACT, MONTH_GRID, body="""
SELECT location, year, month_num, accidents,
       CASE WHEN count(*) OVER w = 3 THEN avg(accidents) OVER w END AS moving_average
FROM y WINDOW w AS (PARTITION BY location ORDER BY t ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)""")

YOY_CHANGE_SQL = with_ctes(MONTH_FACT, MONTH_GRID, """
p AS (SELECT *, lag(accidents, 12) OVER (PARTITION BY location ORDER BY t)::BIGINT AS previous_year FROM y)""",
                           body="""
SELECT location, year, month_num, accidents, previous_year, (accidents - previous_year)::BIGINT AS yoy_change,
       """ + rnd("(accidents - previous_year)::DOUBLE / NULLIF(previous_year, 0) * 100") + """ AS yoy_percent
FROM p""")

PEAK_FLAG_SQL = with_ctes(MONTH_FACT, MONTH_GRID, _NATIONAL_YM, body="""
SELECT year, month_num, accidents, accidents = max(accidents) OVER () AS is_peak FROM ny""")

_FEATURES = """
feat AS (
  SELECT location, year, month_num, sin(2 * pi() * month_num / 12.0) AS month_sin,
         cos(2 * pi() * month_num / 12.0) AS month_cos, ((month_num - 1) // 3 + 1)::INTEGER AS quarter,
         (CASE WHEN month_num IN (5, 10, 11) THEN 1 ELSE 0 END)::INTEGER AS is_peak_month,
         coalesce(lag(accidents, 1) OVER w::DOUBLE, avg(accidents) OVER (PARTITION BY location)) AS lag1,
         coalesce(lag(accidents, 2) OVER w::DOUBLE, avg(accidents) OVER (PARTITION BY location)) AS lag2,
         avg(accidents) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean_3,
         accidents::BIGINT AS target
  FROM y WINDOW w AS (PARTITION BY location ORDER BY t)
)"""

FORECAST_FEATURES_SQL = with_ctes(MONTH_FACT, MONTH_GRID, _FEATURES, body="SELECT * FROM feat")

REGRESSION_METRICS_SQL = with_ctes(MONTH_FACT, MONTH_GRID, _FEATURES, body="""
SELECT count(*)::BIGINT AS rows, avg(abs(target - lag1)) AS mae, sqrt(avg((target - lag1) * (target - lag1))) AS rmse,
       CASE WHEN sum((target - m_) * (target - m_)) > 0
            THEN 1 - sum((target - lag1) * (target - lag1)) / sum((target - m_) * (target - m_)) END AS r2
FROM feat, (SELECT avg(target) AS m_ FROM feat)""")
