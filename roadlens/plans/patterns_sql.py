"""Independent SQL (DuckDB) of the pattern queries, for the tests."""

from __future__ import annotations

from roadlens.plans.facts_sql import MONTH_FACT, SLOT_FACT, mean_of_rounded, pct, rnd, with_ctes

_PER_SLOT = """
per_slot AS (
  SELECT slot_no, min(slot) AS slot, sum(accidents)::BIGINT AS total_accidents,
         avg(accidents) AS mean_accidents, stddev_samp(accidents) AS std_accidents
  FROM s_in GROUP BY slot_no
),
shares AS (
  SELECT *, """ + pct("total_accidents", "sum(total_accidents) OVER ()") + """ AS percentage
  FROM per_slot
)"""

_PEAK_BODY = """
SELECT slot, slot_no, total_accidents, mean_accidents, std_accidents, percentage,
       CASE WHEN percentage > avg(percentage) OVER () + stddev_samp(percentage) OVER () THEN 'PEAK'
            WHEN percentage < avg(percentage) OVER () - stddev_samp(percentage) OVER () THEN 'LOW'
            ELSE 'MODERATE' END AS classification,
       row_number() OVER (ORDER BY total_accidents DESC, slot_no)::INTEGER AS rank
FROM shares"""

PEAK_SLOTS_SQL = with_ctes(SLOT_FACT, "s_in AS (SELECT * FROM s)", _PER_SLOT, body=_PEAK_BODY)

PEAK_SLOTS_ONE_LOCATION_SQL = with_ctes(
    SLOT_FACT, "s_in AS (SELECT * FROM s WHERE location = 'Koravan')", _PER_SLOT, body=_PEAK_BODY)

MONTHLY_PATTERNS_SQL = with_ctes(MONTH_FACT, """
per_month AS (
  SELECT month_num, min(month) AS month, sum(accidents)::BIGINT AS total_accidents,
         avg(accidents) AS mean_accidents, stddev_samp(accidents) AS std_accidents
  FROM m GROUP BY month_num
),
dev AS (
  SELECT *, """ + pct("total_accidents", "sum(total_accidents) OVER ()") + """ AS percentage,
         """ + rnd("(total_accidents - avg(total_accidents) OVER ()) / NULLIF(avg(total_accidents) OVER (), 0) * 100") + """ AS deviation_from_mean
  FROM per_month
)""", body="""
SELECT month, month_num, total_accidents, mean_accidents, std_accidents, percentage,
       deviation_from_mean,
       CASE WHEN deviation_from_mean > 10 THEN 'HIGH' WHEN deviation_from_mean < -10 THEN 'LOW'
            ELSE 'NORMAL' END AS classification
FROM dev""")

STATE_COMPARISON_SQL = with_ctes(SLOT_FACT, """
per_loc AS (
  SELECT location, sum(accidents)::BIGINT AS total_accidents, avg(accidents) AS mean_accidents,
         stddev_samp(accidents) AS std_accidents
  FROM s GROUP BY location
)""", body="""
SELECT location, total_accidents, mean_accidents, std_accidents,
       """ + pct("total_accidents", "sum(total_accidents) OVER ()") + """ AS national_share,
       row_number() OVER (ORDER BY total_accidents DESC, location)::INTEGER AS rank
FROM per_loc""")

PEAK_SLOT_BY_LOCATION_SQL = with_ctes(SLOT_FACT, body="""
SELECT location, arg_max(slot, accidents * 10 - slot_no) AS peak_slot,
       arg_max(slot_no, accidents * 10 - slot_no)::INTEGER AS peak_slot_no,
       max(accidents)::BIGINT AS peak_accidents
FROM s GROUP BY location""")

_DAY_NIGHT = """
dn AS (
  SELECT location,
         sum(CASE WHEN slot_no BETWEEN 2 AND 5 THEN accidents ELSE 0 END)::BIGINT AS day,
         sum(CASE WHEN slot_no BETWEEN 2 AND 5 THEN 0 ELSE accidents END)::BIGINT AS night
  FROM s GROUP BY location
),
dn_loc AS (
  SELECT location, day, night,
         """ + rnd("day::DOUBLE / NULLIF(night::DOUBLE, 0)") + """ AS day_night_ratio,
         (day + night)::BIGINT AS total,
         """ + pct("day", "day + night") + """ AS day_percentage
  FROM dn
)"""

DAY_NIGHT_SQL = with_ctes(SLOT_FACT, _DAY_NIGHT, body="SELECT * FROM dn_loc")

DAY_NIGHT_NATIONAL_SQL = with_ctes(SLOT_FACT, _DAY_NIGHT, body="""
SELECT sum(day)::BIGINT AS day, sum(night)::BIGINT AS night, sum(total)::BIGINT AS total,
       """ + pct("sum(day)", "sum(total)") + """ AS day_percentage,
       """ + mean_of_rounded("day_percentage") + """ AS mean_day_percentage
FROM dn_loc""")

HOURLY_DISTRIBUTION_SQL = with_ctes(SLOT_FACT, """
per_slot AS (SELECT slot_no, min(slot) AS slot, sum(accidents)::BIGINT AS accidents FROM s GROUP BY slot_no),
sh AS (SELECT *, """ + pct("accidents", "sum(accidents) OVER ()") + """ AS percentage FROM per_slot)""",
                                    body="""
SELECT slot, slot_no, accidents, percentage,
       """ + rnd("sum(percentage) OVER (ORDER BY slot_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)") + """ AS cumulative_percent
FROM sh""")

TOP_LOCATION_SLOTS_SQL = with_ctes(SLOT_FACT, """
top AS (SELECT location FROM s GROUP BY location ORDER BY sum(accidents) DESC, location LIMIT 10)""", body="""
SELECT location, slot_no, slot, accidents FROM s WHERE location IN (SELECT location FROM top)""")

PATTERN_SUMMARY_SQL ="WITH peak AS (" + PEAK_SLOTS_SQL + "),\nmonths AS (" + MONTHLY_PATTERNS_SQL + \
    "),\ncomp AS (" + STATE_COMPARISON_SQL + "),\nnat AS (" + DAY_NIGHT_NATIONAL_SQL + "),\ns_all AS (" + \
    with_ctes(SLOT_FACT, body="SELECT coalesce(sum(accidents), 0)::BIGINT AS total FROM s") + """)
SELECT coalesce((SELECT list(slot ORDER BY rank) FROM peak WHERE classification = 'PEAK'), []) AS peak_time_slots,
       coalesce((SELECT list(slot ORDER BY rank) FROM peak WHERE classification = 'LOW'), []) AS safest_time_slots,
       coalesce((SELECT list(month ORDER BY month_num) FROM months WHERE classification = 'HIGH'), []) AS high_accident_months,
       coalesce((SELECT list(month ORDER BY month_num) FROM months WHERE classification = 'LOW'), []) AS low_accident_months,
       coalesce((SELECT list(location ORDER BY rank) FROM comp WHERE rank <= 5), []) AS top_5_locations,
       (SELECT mean_day_percentage FROM nat) AS national_day_percentage,
       (SELECT total FROM s_all) AS total_accidents"""

PEAK_OFFPEAK_RATIO_SQL = with_ctes(SLOT_FACT, """
t AS (
  SELECT coalesce(sum(CASE WHEN slot_no IN (5, 6) THEN accidents END), 0)::BIGINT AS peak_accidents,
         coalesce(sum(CASE WHEN slot_no IN (0, 1) THEN accidents END), 0)::BIGINT AS offpeak_accidents,
         coalesce(sum(accidents), 0)::BIGINT AS all_acc
  FROM s
)""", body="""
SELECT peak_accidents, offpeak_accidents,
       coalesce(""" + rnd("peak_accidents::DOUBLE / NULLIF(offpeak_accidents::DOUBLE, 0)") + """, 0.0) AS peak_to_offpeak_ratio,
       """ + pct("peak_accidents", "all_acc") + """ AS peak_percentage,
       """ + pct("offpeak_accidents", "all_acc") + """ AS offpeak_percentage
FROM t""")
