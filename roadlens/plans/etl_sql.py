"""Independent SQL (DuckDB) of the ETL, data-quality and role-inference queries."""

from __future__ import annotations

from pyspark.sql import types as T

from roadlens.plans.facts_sql import (
    MONTH_FACT, SEVERITY_FACT, SLOT_FACT, VEHICLES, pct, scrub, scrub_parsed, with_ctes,
)
from roadlens.sources.tables import INPUT_TABLES, SCHEMAS, VEHICLE_COUNT_COLUMNS

TIDY_SLOT_FACT_SQL = with_ctes(SLOT_FACT, body="SELECT * FROM slot_fact")

TIDY_MONTH_FACT_SQL = with_ctes(MONTH_FACT, body="SELECT * FROM month_fact")

TIDY_SEVERITY_FACT_SQL = with_ctes(SEVERITY_FACT, body="SELECT * FROM severity_fact")

TIDY_VEHICLES_SQL = with_ctes(VEHICLES, body="SELECT * FROM veh")

SCRUB_NUMBERS_SQL = "WITH raw_ AS (\n" + "\nUNION\n".join(
    f"SELECT {c} AS raw FROM vehicle_registrations WHERE {c} IS NOT NULL" for c in VEHICLE_COUNT_COLUMNS) + """
)
SELECT raw, """ + scrub("raw") + """ AS value, """ + scrub_parsed("raw") + """ AS parsed FROM raw_"""

_REG = SCHEMAS["vehicle_registrations"].fieldNames()
_SALES = SCHEMAS["vehicle_category_sales"].fieldNames()

UNION_BY_NAME_SQL = (
    "SELECT " + ", ".join(_REG) + ", " + ", ".join(
        f"NULL::{'BIGINT' if c.startswith('fy') else 'VARCHAR'} AS {c}" for c in _SALES)
    + ", 'vehicle_registrations' AS source FROM vehicle_registrations\nUNION ALL\nSELECT "
    + ", ".join(f"NULL::VARCHAR AS {c}" for c in _REG) + ", " + ", ".join(_SALES)
    + ", 'vehicle_category_sales' FROM vehicle_category_sales")

CATALOG_INFO_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", count(*)::BIGINT AS rows, {len(SCHEMAS[t].fields)}::INTEGER AS columns FROM {t}"""
    for t in INPUT_TABLES)

TABLE_VALIDITY_SQL = "WITH c AS (" + CATALOG_INFO_SQL + """)
SELECT "table", rows, columns, rows > 0 AND columns >= 2 AS is_valid,
       CASE WHEN rows = 0 THEN 'empty' WHEN columns < 2 THEN 'too few columns' END AS reason
FROM c"""

DQ_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", (SELECT count(*) FROM {t})::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicate_rows"""
    for t in INPUT_TABLES)

DQ_MISSING_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", (count(*) * {len(SCHEMAS[t].fields)})::BIGINT AS cells,
       ({' + '.join(f'count(*) - count("{f.name}")' for f in SCHEMAS[t].fields)})::BIGINT AS missing_cells,
       {pct(' + '.join(f'count(*) - count("{f.name}")' for f in SCHEMAS[t].fields), f'count(*) * {len(SCHEMAS[t].fields)}')} AS missing_percent
FROM {t}""" for t in INPUT_TABLES)

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType)


def _profile_column(t: str, f: T.StructField) -> str:
    c = f'"{f.name}"'
    numeric = isinstance(f.dataType, _NUMERIC)
    text = isinstance(f.dataType, T.StringType)
    stats = (f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c})::DOUBLE AS mean" if numeric
             else "NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS mean")
    samples = (f"coalesce((SELECT list(v ORDER BY v) FROM (SELECT DISTINCT {c} AS v FROM {t} "
               f"WHERE {c} IS NOT NULL ORDER BY v LIMIT 5)), [])" if text else "NULL::VARCHAR[]")
    return (f"""SELECT '{t}' AS "table", '{f.name}' AS "column", '{f.dataType.simpleString()}' AS data_type,
       count({c})::BIGINT AS non_null, (count(*) - count({c}))::BIGINT AS nulls,
       count(DISTINCT {c})::BIGINT AS distinct_values, {stats}, {samples} AS samples FROM {t}""")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_column(t, f) for t in INPUT_TABLES for f in SCHEMAS[t].fields)

_COLS = ("information_schema.columns WHERE table_name IN (" + ", ".join(f"'{t}'" for t in INPUT_TABLES) + ")")

_ROLE_CASE = """
CASE WHEN regexp_matches(lower(column_name), 'date|datetime|time|timestamp|period|month|year') THEN 'date'
     WHEN regexp_matches(lower(column_name), 'state|city|location|region|area|district|zone') THEN 'location'
     WHEN regexp_matches(lower(column_name), 'count|total|accidents|incidents|cases|number|volume|enrollments|admissions') THEN 'count'
     WHEN regexp_matches(lower(column_name), 'severity|fatality|fatal|injury|deaths|killed|injured') THEN 'severity'
     WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'SMALLINT', 'TINYINT', 'FLOAT') THEN 'numeric'
     ELSE 'categorical' END"""

_ROLES = "roles AS (SELECT table_name AS \"table\", column_name AS \"column\", ordinal_position::INTEGER AS position, " \
    + _ROLE_CASE + " AS role FROM " + _COLS + ")"

DETECT_ROLES_SQL = "WITH " + _ROLES + " SELECT * FROM roles"

ROLE_MAPPING_SQL = "WITH " + _ROLES + """
SELECT "table", arg_min("column", position) FILTER (WHERE role = 'date') AS date_column,
       arg_min("column", position) FILTER (WHERE role = 'location') AS location_column,
       coalesce(arg_min("column", position) FILTER (WHERE role = 'count'),
                arg_min("column", position) FILTER (WHERE role = 'numeric')) AS count_column,
       arg_min("column", position) FILTER (WHERE role = 'severity') AS severity_column
FROM roles GROUP BY "table\""""

DATASET_TYPE_SQL = "WITH " + _ROLES + """
SELECT "table",
       CASE WHEN bool_or(role = 'count') AND (bool_or(role = 'date') OR bool_or(role = 'location'))
                 AND bool_or(role = 'severity') THEN 'traffic_accidents'
            WHEN bool_or(role = 'count') AND (bool_or(role = 'date') OR bool_or(role = 'location')) THEN 'traffic_counts'
            WHEN bool_or(role = 'date') AND bool_or(role = 'numeric') THEN 'time_series'
            ELSE 'generic' END AS dataset_type
FROM roles GROUP BY "table\""""

_GROUPS = """
grp(template, ord, grp, kind) AS (VALUES
  ('traffic', 0, 'state|city|location|region', 'required'), ('traffic', 0, 'accidents|incidents|count|total', 'required'),
  ('traffic', 0, 'date|month|year|time', 'optional'), ('traffic', 0, 'severity|fatality|deaths|injured', 'optional'),
  ('healthcare', 1, 'patient|cases|admission|diagnosis', 'required'), ('healthcare', 1, 'hospital|facility|region|state', 'required'),
  ('healthcare', 1, 'date|month|year', 'optional'), ('healthcare', 1, 'age|gender|department', 'optional'),
  ('aadhaar', 2, 'enrollment|aadhaar|uid|id', 'required'), ('aadhaar', 2, 'state|district|region', 'required'),
  ('aadhaar', 2, 'date|month|year', 'optional'), ('aadhaar', 2, 'gender|age|status', 'optional')
),
cols AS (SELECT table_name AS "table", lower(column_name) AS c FROM """ + _COLS + """),
hit AS (
  SELECT DISTINCT cols."table", grp.template, grp.ord, grp.grp, grp.kind
  FROM cols JOIN grp ON regexp_matches(cols.c, grp.grp)
)"""

MATCH_TEMPLATE_SQL = "WITH " + _GROUPS + """,
sc AS (SELECT "table", template, ord, sum(CASE WHEN kind = 'required' THEN 2 ELSE 1 END) AS score
       FROM hit GROUP BY "table", template, ord),
best AS (SELECT "table", arg_min(template, -score * 10 + ord) AS template, max(score) AS score FROM sc GROUP BY "table"),
t AS (SELECT DISTINCT "table" FROM cols)
SELECT t."table", CASE WHEN coalesce(best.score, 0) = 0 THEN 'generic' ELSE best.template END AS template,
       coalesce(best.score, 0)::INTEGER AS score,
       CASE WHEN coalesce(best.score, 0) = 0 THEN 0.3 ELSE least(1.0, best.score / 6.0) END AS confidence,
       (CASE WHEN coalesce(best.score, 0) = 0 THEN 0.3 ELSE least(1.0, best.score / 6.0) END) < 0.5 AS low_confidence
FROM t LEFT JOIN best ON best."table" = t."table\""""

MISSING_REQUIRED_SQL = "WITH " + _GROUPS + """,
t AS (SELECT DISTINCT "table" FROM cols)
SELECT t."table", replace(grp.grp, '|', ' or ') AS expected
FROM t CROSS JOIN grp
WHERE grp.template = 'traffic' AND grp.kind = 'required'
  AND NOT EXISTS (SELECT 1 FROM hit WHERE hit."table" = t."table" AND hit.grp = grp.grp AND hit.template = 'traffic')"""

# Exact distinct counts per incident-log column: the truth an estimate is held against.
EXACT_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f.name}' AS "column", count(DISTINCT "{f.name}")::BIGINT AS distinct_count FROM incident_log"""
    for f in SCHEMAS["incident_log"].fields)

BATCH_ETL_SQL = with_ctes(SLOT_FACT, MONTH_FACT, SEVERITY_FACT, VEHICLES, body="""
SELECT 'slot_fact' AS "table", (SELECT count(*) FROM slot_fact)::BIGINT AS rows
UNION ALL SELECT 'month_fact', (SELECT count(*) FROM month_fact)::BIGINT
UNION ALL SELECT 'severity_fact', (SELECT count(*) FROM severity_fact)::BIGINT
UNION ALL SELECT 'vehicle_fact', (SELECT count(*) FROM veh)::BIGINT""")
