"""Data quality, column profiles and column-role inference over any set of tables.

Profiles are computed by stacking a table's columns into (column, value) rows so
that one grouped aggregate covers every column; per-column "smallest values" lists
use a two-level top-k (per input partition, then per column) so that a column with
billions of distinct values never sorts in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.semantics import pct, sorted_names
from roadlens.session import run_dir, ship_package

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)

# Name fragments of each column role, tried in this order (first match wins).
ROLE_PATTERNS = [
    ("date", ["date", "datetime", "time", "timestamp", "period", "month", "year"]),
    ("location", ["state", "city", "location", "region", "area", "district", "zone"]),
    ("count", ["count", "total", "accidents", "incidents", "cases", "number", "volume",
               "enrollments", "admissions"]),
    ("severity", ["severity", "fatality", "fatal", "injury", "deaths", "killed", "injured"]),
]

# Dataset templates in priority order: (name, required groups, optional groups); a group
# lists alternative name fragments.
TEMPLATES = [
    ("traffic", ["state|city|location|region", "accidents|incidents|count|total"],
     ["date|month|year|time", "severity|fatality|deaths|injured"]),
    ("healthcare", ["patient|cases|admission|diagnosis", "hospital|facility|region|state"],
     ["date|month|year", "age|gender|department"]),
    ("aadhaar", ["enrollment|aadhaar|uid|id", "state|district|region"],
     ["date|month|year", "gender|age|status"]),
]


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)


def column_role(name: str, data_type: T.DataType) -> str:
    """Role of one column from its lower-cased name, else from its type."""
    lowered = name.lower()
    for role, fragments in ROLE_PATTERNS:
        if any(f in lowered for f in fragments):
            return role
    return "numeric" if is_numeric(data_type) else "categorical"


def role_rows(tables: dict[str, DataFrame]) -> list[tuple[str, str, int, str]]:
    """(table, column, position, role) of every column, read from the table schemas."""
    return [(name, f.name, i + 1, column_role(f.name, f.dataType))
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]


def role_mapping_of(df: DataFrame) -> dict[str, str | None]:
    """Driver-side role mapping of one table's schema: first column of each role.

    The count role falls back to the first numeric column.
    """
    roles = [(f.name, column_role(f.name, f.dataType)) for f in df.schema.fields]

    def first(role):
        return next((c for c, r in roles if r == role), None)

    return {"date": first("date"), "location": first("location"),
            "count": first("count") or first("numeric"), "severity": first("severity")}


def detect_roles(spark, tables: dict[str, DataFrame]) -> DataFrame:
    schema = "table string, column string, position int, role string"
    return spark.createDataFrame(role_rows(tables), schema)


def role_mapping(roles: DataFrame) -> DataFrame:
    """Per table the lowest-position column of each role (count falls back to numeric)."""
    def first(role):
        return F.min_by("column", F.when(F.col("role") == role, F.col("position")))

    return (roles.groupBy("table")
            .agg(first("date").alias("date_column"), first("location").alias("location_column"),
                 F.coalesce(first("count"), first("numeric")).alias("count_column"),
                 first("severity").alias("severity_column")))


def dataset_type(roles: DataFrame) -> DataFrame:
    has = {r: F.bool_or(F.col("role") == r) for r in ("count", "date", "location", "severity", "numeric")}
    return (roles.groupBy("table")
            .agg(F.when(has["count"] & (has["date"] | has["location"]) & has["severity"], "traffic_accidents")
                 .when(has["count"] & (has["date"] | has["location"]), "traffic_counts")
                 .when(has["date"] & has["numeric"], "time_series")
                 .otherwise("generic").alias("dataset_type")))


def _group_literals():
    """Array literal of every (template, order, group, kind) with its alternatives."""
    items = []
    for order, (name, required, optional) in enumerate(TEMPLATES):
        for kind, groups in (("required", required), ("optional", optional)):
            for g in groups:
                items.append(F.struct(F.lit(name).alias("template"), F.lit(order).alias("order"),
                                      F.lit(g).alias("group"), F.lit(kind).alias("kind"),
                                      F.array(*[F.lit(a) for a in g.split("|")]).alias("alts")))
    return F.array(*items)


def matched_groups(columns: DataFrame) -> DataFrame:
    """Distinct (table, template, order, group, kind) matched by some column name."""
    lowered = F.lower(F.col("column"))
    hits = F.filter(_group_literals(), lambda g: F.exists(g["alts"], lambda a: F.contains(lowered, a)))
    return (columns.select("table", F.explode(hits).alias("g"))
            .select("table", "g.template", "g.order", "g.group", "g.kind").distinct())


def match_template(columns: DataFrame) -> DataFrame:
    """Best template per table by name matches: +2 per required, +1 per optional group."""
    scores = (matched_groups(columns)
              .groupBy("table", "template", "order")
              .agg(F.sum(F.when(F.col("kind") == "required", 2).otherwise(1)).cast("int").alias("score")))
    best = scores.groupBy("table").agg(
        F.min_by(F.struct("template", "score"), F.struct(-F.col("score"), F.col("order"))).alias("b"))
    tables = columns.select("table").distinct()
    score = F.coalesce(F.col("b.score"), F.lit(0))
    generic = score == 0
    confidence = F.when(generic, F.lit(0.3)).otherwise(F.least(F.lit(1.0), score / F.lit(6.0)))
    return (tables.join(best, "table", "left")
            .select("table", F.when(generic, "generic").otherwise(F.col("b.template")).alias("template"),
                    score.alias("score"), confidence.alias("confidence"))
            .withColumn("low_confidence", F.col("confidence") < 0.5))


def missing_required(columns: DataFrame, template: str = "traffic") -> DataFrame:
    """Required groups of ``template`` that no column name of a table matches."""
    required = next(t[1] for t in TEMPLATES if t[0] == template)
    wanted = (columns.select("table").distinct()
              .select("table", F.explode(F.array(*[F.lit(g) for g in required])).alias("group")))
    found = matched_groups(columns).where((F.col("template") == template) & (F.col("kind") == "required"))
    return (wanted.join(found.select("table", "group"), ["table", "group"], "left_anti")
            .select("table", F.regexp_replace("group", r"\|", " or ").alias("expected")))


def column_names(spark, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, f.name, i + 1) for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table string, column string, position int")


def catalog_info(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_validity(catalog: DataFrame) -> DataFrame:
    """Quality gate: non-empty with at least two columns."""
    return catalog.select(
        "table", "rows", "columns", ((F.col("rows") > 0) & (F.col("columns") >= 2)).alias("is_valid"),
        F.when(F.col("rows") == 0, "empty").when(F.col("columns") < 2, "too few columns").alias("reason"))


def dq_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (nulls equal) and duplicate rows per table."""
    parts = []
    for name, df in tables.items():
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(rows.crossJoin(distinct).select(
            F.lit(name).alias("table"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")))
    return reduce(DataFrame.unionByName, parts)


def dq_missing(tables: dict[str, DataFrame]) -> DataFrame:
    """Null cells over all cells per table."""
    parts = []
    for name, df in tables.items():
        nulls = [F.sum(F.col(c).isNull().cast("long")) for c in df.columns]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     reduce(lambda a, b: a + b, nulls).alias("_missing") if nulls else F.lit(0).alias("_missing"))
        parts.append(agg.select(
            F.lit(name).alias("table"), (F.col("_rows") * F.lit(len(df.columns))).cast("bigint").alias("cells"),
            F.coalesce(F.col("_missing"), F.lit(0)).cast("bigint").alias("missing_cells"))
            .withColumn("missing_percent", pct(F.col("missing_cells"), F.col("cells"))))
    return reduce(DataFrame.unionByName, parts)


def _smallest_rows(batches: Iterable[pa.RecordBatch], group: str, keys: list[str], k: int) -> Iterator[pa.RecordBatch]:
    """The k smallest rows of each group by ``keys``, nulls first; holds no more than those and one batch."""
    best = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if best is None else [*best.to_batches(), batch]).combine_chunks()
        if rows.num_rows == 0:
            continue
        rows = rows.take(pc.sort_indices(rows, sort_keys=[(key, "ascending") for key in [group, *keys]], null_placement="at_start"))
        codes = pa.concat_arrays(rows[group].chunks).dictionary_encode(null_encoding="encode").indices.to_numpy()
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
        best = rows.filter(pa.array(place < k))
    if best is not None:
        yield from best.to_batches()


def bottom_k(df: DataFrame, group: str, order: str, k: int) -> DataFrame:
    """The k smallest rows of each group, without sorting or moving whole groups.

    First each input partition keeps its own k smallest per group, batch by batch, then the
    at most k * partitions survivors of a group are ranked together.
    """
    ship_package(df.sparkSession)
    # NaN is the largest number
    is_float = isinstance(df.schema[order].dataType, (T.FloatType, T.DoubleType))
    flagged = df.withColumn("_nan", F.isnan(order) if is_float else F.lit(False))
    kept = flagged.mapInArrow(lambda batches: _smallest_rows(batches, group, ["_nan", order], k), flagged.schema)
    final = Window.partitionBy(group).orderBy(order)
    return kept.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= k).drop("_nan", "_r")


def _stacked_values(tables: dict[str, DataFrame]) -> DataFrame:
    """The text value ``v`` of every cell of every table; ``no`` counts the columns of all tables."""
    parts, first = [], 0
    for df in tables.values():
        cells = F.array(*[F.struct(F.lit(no).alias("no"), F.col(name).cast("string").alias("v")) for no, name in enumerate(df.columns, first)])
        parts.append(df.select(F.inline(cells)))
        first += len(df.columns)
    return reduce(DataFrame.unionByName, parts)


def column_profile(tables: dict[str, DataFrame], samples: int = 5) -> DataFrame:
    """Type, null and distinct counts, numeric range and mean or string samples per column.

    Every cell of every table is stacked into (column, value) and counted per distinct
    value in one shuffle (map-side combined).  These counts are stored, and all
    per-column figures and samples come from them, so each table is scanned once.

    Tasks hold every distinct value that they count, so a value has only the number of
    its column with it.  Names join the figures, and numbers are read from their text again.
    """
    spark = next(iter(tables.values())).sparkSession
    fields = [(name, f) for name, df in tables.items() for f in df.schema.fields]
    meta = spark.createDataFrame(
        [(no, name, f.name, f.dataType.simpleString(), isinstance(f.dataType, T.StringType)) for no, (name, f) in enumerate(fields)],
        "no int, table string, column string, data_type string, is_string boolean")

    def any_of(chosen: Callable[[T.DataType], bool]) -> Column:
        return F.col("no").isin([no for no, (_, f) in enumerate(fields) if chosen(f.dataType)])

    per_value = _stacked_values(tables).groupBy("no", "v").agg(F.count(F.lit(1)).alias("n"))
    path = run_dir(spark, "distinct_values")
    per_value.write.parquet(path)
    per_value = spark.read.schema(per_value.schema).parquet(path)
    known = F.col("v").isNotNull()
    # The text of a float is exact as a float only.
    number = (F.when(any_of(lambda kind: isinstance(kind, T.FloatType)), F.col("v").cast("float").cast("double"))
              .when(any_of(is_numeric), F.col("v").cast("double")))
    per_col = per_value.withColumn("v_num", number).groupBy("no").agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count(F.col("v")).cast("bigint").alias("distinct_values"),
        F.min("v_num").alias("min"), F.max("v_num").alias("max"),
        F.try_divide(F.sum(F.col("v_num") * F.col("n")), F.sum(F.when(F.col("v_num").isNotNull(), F.col("n"))))
        .alias("mean"))
    # One row per column: broadcast, since a join by column would move all values of a column into one task.
    strings = F.broadcast(meta.where("is_string").select("no"))
    smallest = bottom_k(per_value.where(known).join(strings, "no", "left_semi").select("no", "v"), "no", "v", samples)
    sample_lists = smallest.groupBy("no").agg(
        sorted_names(F.collect_list(F.struct(F.col("v"), F.col("v").alias("name")))).alias("samples"))
    return (meta.join(per_col, "no", "left").join(sample_lists, "no", "left")
            .select("table", "column", "data_type",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("non_null", "nulls", "distinct_values")], "min", "max", "mean",
                    F.when(F.col("is_string"), F.coalesce(F.col("samples"), F.array().cast("array<string>")))
                    .alias("samples")))


def approx_distinct_profile(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column, from one theta sketch each in one pass.

    Sketches of 2**log_entries hashes are exact for columns with fewer distinct values
    and within about two percent for the rest.
    """
    def hashed(field: T.StructField) -> Column:
        col = F.col(field.name)
        return F.unix_micros(col) if isinstance(field.dataType, T.TimestampType) else col

    counts = [F.struct(F.lit(f.name).alias("column"),
                       F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(hashed(f), log_entries)), F.lit(0))
                       .cast("long").alias("distinct_estimate")) for f in df.schema.fields]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
