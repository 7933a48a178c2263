"""Independent SQL (DuckDB) of the hotspot, bottleneck and distribution queries."""

from __future__ import annotations

from roadlens.plans.facts_sql import (
    MONTH_FACT, NOT_TOTAL, SEVERITY_FACT, SLOT_FACT, STRIP, VEHICLES, mean_of_rounded, pct, rnd, with_ctes,
)

_SEVERITY_HOT = """
scored AS (SELECT *, """ + rnd("0.7 * fatality_rate + 0.3 * injury_rate") + """ AS severity_score FROM v),
sq AS (SELECT quantile_cont(severity_score, 0.25) AS q1, quantile_cont(severity_score, 0.5) AS q2,
              quantile_cont(severity_score, 0.75) AS q3 FROM scored),
sev_hot AS (
  SELECT location, cases, injured, died, fatality_rate, injury_rate, severity_score,
         CASE WHEN severity_score >= q3 THEN 'CRITICAL' WHEN severity_score >= q2 THEN 'SEVERE'
              WHEN severity_score >= q1 THEN 'MODERATE' ELSE 'LOW' END AS classification,
         row_number() OVER (ORDER BY severity_score DESC NULLS LAST, location)::INTEGER AS rank
  FROM scored, sq
)"""

_FATALITY_HOT = """
fat_hot AS (
  SELECT location, cases, died, fatality_rate,
         coalesce(fatality_rate > (SELECT avg(fatality_rate) FROM v), false) AS above_national_avg,
         """ + rnd("(fatality_rate - (SELECT avg(fatality_rate) FROM v)) / NULLIF((SELECT avg(fatality_rate) FROM v), 0) * 100") + """ AS deviation_from_avg,
         row_number() OVER (ORDER BY fatality_rate DESC NULLS LAST, location)::INTEGER AS rank
  FROM v
)"""

_VOLUME_HOT = """
vol_base AS (
  SELECT location, cases, """ + pct("cases", "(SELECT sum(cases) FROM v)") + """ AS national_share,
         row_number() OVER (ORDER BY cases DESC, location)::INTEGER AS rank
  FROM v
),
vol_hot AS (
  SELECT location, cases, national_share,
         """ + rnd("sum(national_share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)") + """ AS cumulative_share,
         rank
  FROM vol_base
)"""

_share_terms = " + ".join(
    f"(slot_{i}::DOUBLE / NULLIF(tot::DOUBLE, 0)) * (slot_{i}::DOUBLE / NULLIF(tot::DOUBLE, 0))"
    for i in range(8))

_WIDE = """
wide AS (
  SELECT location, """ + ", ".join(
    f"sum(CASE WHEN slot_no = {i} THEN accidents ELSE 0 END)::BIGINT AS slot_{i}" for i in range(8)) + """
  FROM s GROUP BY location
)"""

_TIME_CONC = _WIDE + """,
conc_base AS (
  SELECT location, CASE WHEN tot = 0 THEN 0.0 ELSE """ + _share_terms + """ END AS time_concentration
  FROM (SELECT *, """ + " + ".join(f"slot_{i}" for i in range(8)) + """ AS tot FROM wide)
),
conc AS (
  SELECT location, time_concentration,
         coalesce(time_concentration > (SELECT avg(time_concentration) FROM conc_base), false) AS high_concentration
  FROM conc_base
)"""

_CRITICAL = """
joined AS (
  SELECT h.location, h.severity_score, h.classification AS severity_classification, vh.cases,
         vh.national_share, c.time_concentration
  FROM sev_hot h JOIN vol_hot vh ON vh.location = h.location JOIN conc c ON c.location = h.location
),
normed AS (
  SELECT *, """ + rnd("severity_score / NULLIF(max(severity_score) OVER (), 0) * 100") + """ AS norm_severity,
         """ + rnd("cases::DOUBLE / NULLIF(max(cases) OVER (), 0) * 100") + """ AS norm_volume,
         """ + rnd("time_concentration / NULLIF(max(time_concentration) OVER (), 0) * 100") + """ AS norm_concentration
  FROM joined
),
scored_all AS (
  SELECT *, """ + rnd("0.4 * norm_severity + 0.4 * norm_volume + 0.2 * norm_concentration") + """ AS overall_risk_score
  FROM normed
),
crit AS (
  SELECT location, severity_score, severity_classification, cases, national_share, time_concentration,
         norm_severity, norm_volume, norm_concentration, overall_risk_score,
         CASE WHEN overall_risk_score >= (SELECT quantile_cont(overall_risk_score, 0.75) FROM scored_all) THEN 'CRITICAL'
              WHEN overall_risk_score >= (SELECT quantile_cont(overall_risk_score, 0.5) FROM scored_all) THEN 'HIGH'
              ELSE 'MODERATE' END AS risk_classification,
         row_number() OVER (ORDER BY overall_risk_score DESC NULLS LAST, location)::INTEGER AS rank
  FROM scored_all
)"""

SEVERITY_HOTSPOTS_SQL = with_ctes(SEVERITY_FACT, _SEVERITY_HOT, body="SELECT * FROM sev_hot")

FATALITY_HOTSPOTS_SQL = with_ctes(SEVERITY_FACT, _FATALITY_HOT, body="SELECT * FROM fat_hot")

VOLUME_HOTSPOTS_SQL = with_ctes(SEVERITY_FACT, _VOLUME_HOT, body="SELECT * FROM vol_hot")

TIME_CONCENTRATION_SQL = with_ctes(SLOT_FACT, _TIME_CONC, body="SELECT * FROM conc")

CRITICAL_BOTTLENECKS_SQL = with_ctes(SEVERITY_FACT, SLOT_FACT, _SEVERITY_HOT, _VOLUME_HOT, _TIME_CONC,
                                     _CRITICAL, body="SELECT * FROM crit")

BOTTLENECK_SUMMARY_SQL = with_ctes(SEVERITY_FACT, SLOT_FACT, _SEVERITY_HOT, _VOLUME_HOT, _TIME_CONC,
                                   _CRITICAL, _FATALITY_HOT, body="""
SELECT coalesce((SELECT list(location ORDER BY rank) FROM crit WHERE risk_classification = 'CRITICAL'), []) AS critical_locations,
       coalesce((SELECT list(location ORDER BY rank) FROM crit WHERE risk_classification = 'HIGH'), []) AS high_risk_locations,
       coalesce((SELECT list(location ORDER BY rank) FROM fat_hot WHERE rank <= 5), []) AS top_5_by_severity,
       coalesce((SELECT list(location ORDER BY rank) FROM crit WHERE rank <= 5), []) AS top_5_by_volume,
       (SELECT """ + mean_of_rounded("fatality_rate") + """ FROM v) AS national_fatality_rate,
       (SELECT """ + mean_of_rounded("injury_rate") + """ FROM v) AS national_injury_rate""")

WEIGHTED_FATALITY_RATE_SQL = with_ctes(SEVERITY_FACT, body="""
SELECT coalesce(sum(cases), 0)::BIGINT AS total_cases, coalesce(sum(died), 0)::BIGINT AS total_died,
       coalesce(""" + pct("coalesce(sum(died), 0)", "coalesce(sum(cases), 0)") + """, 0.0) AS weighted_fatality_rate
FROM severity_fact WHERE """ + NOT_TOTAL)

RISK_QUADRANTS_SQL = with_ctes(SEVERITY_FACT, body="""
SELECT location, cases, died, fatality_rate, a.avg_cases, a.avg_fatality,
       (CASE WHEN coalesce(cases > a.avg_cases, false) THEN 'High Volume' ELSE 'Low Volume' END) || ', ' ||
       (CASE WHEN coalesce(fatality_rate > a.avg_fatality, false) THEN 'High Fatality' ELSE 'Low Fatality' END) AS quadrant
FROM v, (SELECT avg(cases) AS avg_cases, avg(fatality_rate) AS avg_fatality FROM v) a""")

TOP_N_LOCATIONS_SQL = with_ctes(SEVERITY_FACT, body="""
SELECT location, cases, died, fatality_rate,
       row_number() OVER (ORDER BY cases DESC, location)::INTEGER AS rank
FROM v ORDER BY cases DESC, location LIMIT 15""")

RATE_HISTOGRAM_SQL = with_ctes(SEVERITY_FACT, """
r AS (SELECT fatality_rate FROM v WHERE fatality_rate IS NOT NULL),
b AS (SELECT min(fatality_rate) AS lo, max(fatality_rate) AS hi FROM r),
w AS (SELECT lo, hi, (hi - lo) / 20.0 AS width FROM b WHERE lo IS NOT NULL),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((fatality_rate - lo) / width)::INTEGER + 1, 20) END AS bin
  FROM r, w
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 21))""", body="""
SELECT bins.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bins.bin - 1) * width END AS bin_start,
       CASE WHEN hi = lo THEN lo ELSE lo + bins.bin * width END AS bin_end,
       coalesce(n, 0)::BIGINT AS count
FROM bins CROSS JOIN w LEFT JOIN counts ON counts.bin = bins.bin
WHERE hi != lo OR bins.bin = 1""")

QUARTILES_SQL = with_ctes(SEVERITY_FACT, _SEVERITY_HOT, body="""
SELECT 'fatality_rate' AS measure, quantile_cont(fatality_rate, 0.25) AS p25,
       quantile_cont(fatality_rate, 0.5) AS p50, quantile_cont(fatality_rate, 0.75) AS p75 FROM sev_hot
UNION ALL
SELECT 'severity_score', quantile_cont(severity_score, 0.25), quantile_cont(severity_score, 0.5),
       quantile_cont(severity_score, 0.75) FROM sev_hot
UNION ALL
SELECT 'cases', quantile_cont(cases::DOUBLE, 0.25), quantile_cont(cases::DOUBLE, 0.5),
       quantile_cont(cases::DOUBLE, 0.75) FROM sev_hot""")

_SLOT_TOTALS = """
st AS (SELECT slot_no, min(slot) AS slot, sum(accidents)::BIGINT AS accidents FROM s GROUP BY slot_no)"""

SLOT_VOLUME_BAND_SQL = with_ctes(SLOT_FACT, _SLOT_TOTALS, """
stats AS (SELECT quantile_cont(accidents::DOUBLE, 0.25) AS q1, quantile_cont(accidents::DOUBLE, 0.75) AS q3,
                 avg(accidents) AS m, stddev_samp(accidents) AS sd FROM st)""", body="""
SELECT slot, slot_no, accidents,
       CASE WHEN accidents < q1 THEN 'low' WHEN accidents < q3 THEN 'medium' ELSE 'high' END AS volume_band,
       CASE WHEN accidents > m + sd THEN 'High Risk' WHEN accidents < m - sd THEN 'Low Risk'
            ELSE 'Moderate Risk' END AS risk_band
FROM st, stats""")

PIVOT_LOCATION_SLOT_SQL = with_ctes(SLOT_FACT, _WIDE, body="""
SELECT *, (""" + " + ".join(f"slot_{i}" for i in range(8)) + """)::BIGINT AS total FROM wide""")

BOXPLOT_STATS_SQL = with_ctes(SLOT_FACT, """
q AS (
  SELECT slot_no, quantile_cont(accidents::DOUBLE, 0.25) AS q1, quantile_cont(accidents::DOUBLE, 0.5) AS median,
         quantile_cont(accidents::DOUBLE, 0.75) AS q3
  FROM s GROUP BY slot_no
)""", body="""
SELECT min(s.slot) AS slot, s.slot_no, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN accidents >= q.q1 - 1.5 * (q.q3 - q.q1) THEN accidents END)::BIGINT AS lower_whisker,
       max(CASE WHEN accidents <= q.q3 + 1.5 * (q.q3 - q.q1) THEN accidents END)::BIGINT AS upper_whisker,
       count(CASE WHEN accidents < q.q1 - 1.5 * (q.q3 - q.q1) OR accidents > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END)::BIGINT AS outliers
FROM s JOIN q ON q.slot_no = s.slot_no
GROUP BY s.slot_no, q.q1, q.median, q.q3""")

_MEASURES = ["cases", "injured", "died", "fatality_rate", "injury_rate"]

CORRELATION_MATRIX_SQL = with_ctes(SEVERITY_FACT, body="\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN count(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END) >= 2
             AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a}::DOUBLE END) > 0
             AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b}::DOUBLE END) > 0
            THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS correlation
FROM v""" for a in _MEASURES for b in _MEASURES))

_SUMMARY_COLS = {
    "slot_fact": ["district_code", "year", "slot_no", "accidents"],
    "month_fact": ["district_code", "year", "month_num", "accidents"],
    "severity_fact": ["district_code", "year", "cases", "injured", "died", "fatality_rate", "injury_rate"],
}

SUMMARY_STATISTICS_SQL = with_ctes(SLOT_FACT, MONTH_FACT, SEVERITY_FACT, body="\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", min({c})::DOUBLE AS min, max({c})::DOUBLE AS max,
       avg({c}::DOUBLE) AS mean, quantile_cont({c}::DOUBLE, 0.5) AS median, stddev_samp({c}::DOUBLE) AS std
FROM {t}""" for t, cols in _SUMMARY_COLS.items() for c in cols))

SLOT_STATISTICS_SQL = with_ctes(SLOT_FACT, body="""
SELECT min(slot) AS slot, slot_no, sum(accidents)::BIGINT AS total, avg(accidents) AS mean,
       stddev_samp(accidents) AS std, min(accidents)::BIGINT AS min, max(accidents)::BIGINT AS max,
       """ + pct("sum(accidents)", "sum(sum(accidents)) OVER ()") + """ AS percent
FROM s GROUP BY slot_no""")

ROLLUP_LOCATION_SLOT_SQL = with_ctes(SLOT_FACT, body="""
SELECT 'location_slot' AS level, location, slot, slot_no, accidents FROM s
UNION ALL
SELECT 'location', location, NULL, NULL, sum(accidents)::BIGINT FROM s GROUP BY location
UNION ALL
SELECT 'all', NULL, NULL, NULL, sum(accidents)::BIGINT FROM s""")

GROUPING_SETS_LEVELS_SQL = with_ctes("""
r AS (
  SELECT """ + STRIP.format("state_ut") + """ AS location,
         coalesce(total_traffic_accidents_total, 0) AS value
  FROM (SELECT DISTINCT * FROM slot_returns)
),
t AS (
  SELECT r.location, coalesce(g."Region", 'Other') AS region, value
  FROM r LEFT JOIN region_lookup g ON g."State" = r.location
  WHERE """ + NOT_TOTAL.replace("location", "r.location") + """
)""", body="""
SELECT 'location' AS level, location, NULL AS region, sum(value)::BIGINT AS accidents FROM t GROUP BY location
UNION ALL
SELECT 'region', NULL, region, sum(value)::BIGINT FROM t GROUP BY region
UNION ALL
SELECT 'all', NULL, NULL, sum(value)::BIGINT FROM t""")

_SETS = """
ls AS (SELECT DISTINCT location FROM slot_fact WHERE """ + NOT_TOTAL + """),
lm AS (SELECT DISTINCT location FROM month_fact WHERE """ + NOT_TOTAL + """),
lv AS (SELECT DISTINCT location FROM severity_fact WHERE """ + NOT_TOTAL + """),
alll AS (SELECT location FROM ls UNION SELECT location FROM lm UNION SELECT location FROM lv),
sets AS (
  SELECT a.location, ls.location IS NOT NULL AS in_slot, lm.location IS NOT NULL AS in_month,
         lv.location IS NOT NULL AS in_severity
  FROM alll a LEFT JOIN ls ON ls.location = a.location LEFT JOIN lm ON lm.location = a.location
  LEFT JOIN lv ON lv.location = a.location
)"""

JOIN_KEY_COVERAGE_SQL = with_ctes(SLOT_FACT, MONTH_FACT, SEVERITY_FACT, _SETS, body="""
SELECT * FROM sets WHERE NOT (in_slot AND in_month AND in_severity)""")

STATE_SUMMARY_OUTER_SQL = with_ctes(SLOT_FACT, MONTH_FACT, SEVERITY_FACT, _SETS, body="""
SELECT sets.location,
       coalesce((SELECT sum(accidents) FROM slot_fact f WHERE f.location = sets.location), 0)::BIGINT AS time_accidents,
       coalesce((SELECT sum(accidents) FROM month_fact f WHERE f.location = sets.location), 0)::BIGINT AS month_accidents,
       coalesce((SELECT sum(cases) FROM severity_fact f WHERE f.location = sets.location), 0)::BIGINT AS cases,
       coalesce((SELECT sum(injured) FROM severity_fact f WHERE f.location = sets.location), 0)::BIGINT AS injured,
       coalesce((SELECT sum(died) FROM severity_fact f WHERE f.location = sets.location), 0)::BIGINT AS died
FROM sets""")

LOCATION_RISK_PROFILE_SQL = with_ctes(SLOT_FACT, MONTH_FACT, SEVERITY_FACT, """
sm AS (SELECT slot_no, avg(accidents) AS mean_acc FROM s GROUP BY slot_no),
hi AS (
  SELECT s.location,
         coalesce(list(s.slot ORDER BY s.slot_no) FILTER (WHERE s.accidents / NULLIF(sm.mean_acc, 0) > 1.5), []) AS high_risk_time_slots,
         sum(s.accidents)::BIGINT AS total_accidents
  FROM s JOIN sm ON sm.slot_no = s.slot_no GROUP BY s.location
),
mp AS (
  SELECT location, arg_max(month, accidents * 100 - month_num) AS peak_m,
         arg_min(month, accidents * 100 + month_num) AS low_m
  FROM m GROUP BY location
),
mr AS (SELECT avg(fatality_rate) AS mean_rate FROM v)""", body="""
SELECT hi.location, hi.high_risk_time_slots, coalesce(v.fatality_rate, 0.0) AS fatality_rate,
       CASE WHEN v.location IS NULL THEN 0.0
            ELSE coalesce(""" + rnd("coalesce(v.fatality_rate, 0.0) / NULLIF(mr.mean_rate, 0)") + """, 0.0) END AS fatality_vs_national,
       coalesce(mp.peak_m, 'N/A') AS peak_accident_month, coalesce(mp.low_m, 'N/A') AS lowest_accident_month,
       hi.total_accidents
FROM hi LEFT JOIN v ON v.location = hi.location LEFT JOIN mp ON mp.location = hi.location, mr""")

DENSITY_RISK_SQL = with_ctes(VEHICLES, """
rows_ AS (
  SELECT city, (scooters + mopeds + motor_cycles + cars + jeeps + omni_buses + tractors + trailers + others)::BIGINT AS total_vehicles,
         total_two_wheelers
  FROM veh
),
q AS (SELECT quantile_cont(total_vehicles::DOUBLE, 0.25) AS q1, quantile_cont(total_vehicles::DOUBLE, 0.75) AS q3 FROM rows_)""",
                             body="""
SELECT city, total_vehicles, """ + pct("total_two_wheelers", "total_vehicles") + """ AS two_wheeler_ratio,
       CASE WHEN total_vehicles >= q3 THEN 'HIGH' WHEN total_vehicles >= q1 THEN 'MEDIUM' ELSE 'LOW' END AS density_class
FROM rows_, q
ORDER BY total_vehicles DESC, city, two_wheeler_ratio NULLS FIRST LIMIT 20""")
