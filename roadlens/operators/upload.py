"""Analyses of an uploaded incident table through its detected column roles.

The date, location and count columns come from ``profile.role_mapping_of`` (or are
passed explicitly), so the same operators serve any table with such roles.  Every
analysis is a grouped aggregate over the whole table; lists in the results are
bounded top-k takes.  Several analyses of one table share a ``daily_cube`` of it, so the
table itself is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.quantiles import exact_quantiles
from roadlens.functions.semantics import DAY_NAMES, quartile_struct, safe_div, with_scalars
from roadlens.operators.buckets import LEVELS, quartile_level
from roadlens.operators.profile import bottom_k, is_numeric, role_mapping_of


@dataclass(frozen=True)
class Roles:
    """Column roles of an uploaded table; ``rows`` tells how many uploaded rows a row stands for, if not one."""
    date: str | None
    location: str | None
    count: str | None
    severity: str | None = None
    rows: str | None = None

    @classmethod
    def detect(cls, df: DataFrame) -> "Roles":
        m = role_mapping_of(df)
        return cls(m["date"], m["location"], m["count"], m["severity"])

    def number(self, where: Column | None = None) -> Column:
        """Aggregate: uploaded rows, or those ``where`` a condition holds."""
        one = F.lit(1) if self.rows is None else F.col(self.rows)
        return F.coalesce(F.sum(one if where is None else F.when(where, one)), F.lit(0)).cast("bigint")

    def total(self) -> Column:
        """Aggregate: sum of the count column over the uploaded rows, null if none is known."""
        return F.sum(F.col(self.count) if self.rows is None else F.col(self.count) * F.col(self.rows))


def daily_cube(df: DataFrame, roles: Roles) -> tuple[DataFrame, Roles]:
    """Number of rows for each day, location and count value, and the roles of the cube's columns.

    All analyses of dates, locations and counts give the same on the cube as on ``df``.
    """
    day = F.lit(None).cast("date") if roles.date is None else F.to_date(F.col(roles.date))
    place = F.lit(None).cast("string") if roles.location is None else F.col(roles.location)
    cube = df.groupBy(day.alias("day"), place.alias("location"), F.col(roles.count).alias("value")).agg(roles.number().alias("rows"))
    return cube, Roles("day", "location", "value", rows="rows")


def numeric_columns(df: DataFrame, limit: int | None = None) -> list[str]:
    cols = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    return cols[:limit] if limit else cols


def _stack(df: DataFrame, cols: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.inline(cells))


def describe_numeric(df: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles, max of every numeric column (exact quartiles)."""
    cols = numeric_columns(df)
    stacked = _stack(df, cols)
    stats = (stacked.groupBy("column")
             .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                  F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max")))
    q = exact_quantiles(stacked, "column", "value", [0.25, 0.5, 0.75])
    return (stats.join(q, "column", "left")
            .select("column", "count", "mean", "std", "min", F.col("p0").alias("p25"), F.col("p1").alias("p50"),
                    F.col("p2").alias("p75"), "max"))


def column_outlier_counts(df: DataFrame, columns: int = 5, z: float = 3.0, min_values: int = 10,
                          samples: int = 5) -> DataFrame:
    """Values beyond ``z`` sample sds in the first numeric columns, with the largest ones."""
    cols = numeric_columns(df, columns)
    stacked = _stack(df, cols).where(F.col("value").isNotNull())
    stats = (stacked.groupBy("column")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_m"), F.stddev_samp("value").alias("_sd"))
             .where((F.col("_n") >= min_values) & (F.col("_sd") > 0)))
    # At most ``columns`` statistic rows.
    flagged = (stacked.join(F.broadcast(stats), "column")
               .withColumn("_out", F.abs(F.col("value") - F.col("_m")) / F.col("_sd") > z))
    counts = flagged.groupBy("column", "_m", "_sd").agg(F.count(F.when(F.col("_out"), 1)).alias("outlier_count"))
    top = bottom_k(flagged.where(F.col("_out")).withColumn("_neg", -F.col("value")), "column", "_neg", samples)
    lists = top.groupBy("column").agg(F.array_sort(F.collect_list("_neg")).alias("_negs"))
    return (counts.join(lists, "column", "left")
            .select("column", F.col("outlier_count").cast("bigint"),
                    (F.col("_m") + F.lit(z) * F.col("_sd")).alias("threshold"),
                    F.coalesce(F.transform("_negs", lambda x: -x), F.array().cast("array<double>"))
                    .alias("sample_values")))


def location_totals(df: DataFrame, roles: Roles) -> DataFrame:
    """Per non-null location: total (0 if no counts), mean and count of non-null counts."""
    c = F.col(roles.count)
    return (df.where(F.col(roles.location).isNotNull())
            .groupBy(F.col(roles.location).alias("location"))
            .agg(F.coalesce(roles.total(), F.lit(0)).cast("bigint").alias("total"),
                 safe_div(roles.total(), roles.number(c.isNotNull())).alias("mean"), roles.number(c.isNotNull()).alias("count")))


def high_activity_locations(df: DataFrame, roles: Roles, k: float = 2.0) -> DataFrame:
    """Locations whose total exceeds mean + k * sample sd of location totals."""
    totals = location_totals(df, roles)
    stats = totals.agg(F.avg("total").alias("_m"), F.stddev_samp("total").alias("_sd"))
    threshold = F.col("_m") + F.lit(k) * F.col("_sd")
    return (with_scalars(totals, stats).where((F.col("_sd") > 0) & (F.col("total") > threshold))
            .select("location", "total", threshold.alias("threshold")))


def top_locations(df: DataFrame, roles: Roles, n: int = 10) -> DataFrame:
    """The n locations with the largest totals, with mean and count."""
    top = location_totals(df, roles).orderBy(F.desc("total"), F.asc("location")).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("location"))))


def _row_quartiles(df: DataFrame, roles: Roles) -> DataFrame:
    c = F.col(roles.count)
    quartiles = quartile_struct(c) if roles.rows is None else F.percentile(c.cast("double"), [0.25, 0.5, 0.75], F.col(roles.rows))
    return df.agg(quartiles.alias("_q"), F.min(c).cast("double").alias("_min"),
                  F.max(c).cast("double").alias("_max"))


def activity_levels(df: DataFrame, roles: Roles) -> DataFrame:
    """Rows per level by quartiles of the count (``<=`` boundaries), with bounds."""
    q = _row_quartiles(df, roles)
    levelled = with_scalars(df, q).withColumn("level", quartile_level(F.col(roles.count), F.col("_q"), closed="right"))
    counts = levelled.where(F.col("level").isNotNull()).groupBy("level").agg(roles.number().alias("rows"))
    spark = df.sparkSession
    names = spark.createDataFrame([(lv, i) for i, lv in enumerate(LEVELS)], "level string, _i int")
    lower = F.element_at(F.array(F.col("_min"), F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]), F.col("_i") + 1)
    upper = F.element_at(F.array(F.col("_q")[0], F.col("_q")[1], F.col("_q")[2], F.col("_max")), F.col("_i") + 1)
    return (with_scalars(names, q).join(counts, "level", "left")
            .select("level", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    lower.alias("lower"), upper.alias("upper")))


def location_activity_levels(df: DataFrame, roles: Roles) -> DataFrame:
    """Level of each location's scaled total (total / rows * locations) on row quartiles."""
    totals = location_totals(df, roles)
    scale = totals.agg(F.count(F.lit(1)).alias("_locs")).crossJoin(df.agg(roles.number().alias("_rows")))
    q = _row_quartiles(df, roles)
    scaled = F.col("total") / F.col("_rows") * F.col("_locs")
    return (with_scalars(with_scalars(totals, scale), q)
            .select("location", "total", scaled.alias("scaled"),
                    quartile_level(scaled, F.col("_q"), closed="right").alias("level")))


def _dated(df: DataFrame, roles: Roles) -> DataFrame:
    return df.where(F.col(roles.date).isNotNull())


def _peak_flag(df: DataFrame, key: str) -> DataFrame:
    top = df.agg(F.min_by(key, F.struct(-F.col("accidents"), F.col(key))).alias("_peak"))
    return with_scalars(df, top).withColumn("is_peak", F.col(key) == F.col("_peak")).drop("_peak")


def month_of_year(df: DataFrame, roles: Roles) -> DataFrame:
    """Counts per calendar month of the date role, with the peak month."""
    per = (_dated(df, roles).groupBy(F.month(roles.date).alias("month"))
           .agg(F.coalesce(roles.total(), F.lit(0)).cast("bigint").alias("accidents")))
    return _peak_flag(per, "month")


def day_of_week(df: DataFrame, roles: Roles, min_days: int = 7) -> DataFrame:
    """Counts per weekday (Monday 0), when the dates cover more than ``min_days`` days of month."""
    dated = _dated(df, roles)
    gate = dated.agg(F.countDistinct(F.dayofmonth(roles.date)).alias("_days"))
    per = (dated.groupBy(F.weekday(roles.date).alias("weekday"))
           .agg(F.coalesce(roles.total(), F.lit(0)).cast("bigint").alias("accidents")))
    names = F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.col("weekday") + 1)
    return (with_scalars(_peak_flag(per, "weekday"), gate).where(F.col("_days") > min_days)
            .select("weekday", names.alias("day_name"), "accidents", "is_peak"))


def monthly_series(df: DataFrame, roles: Roles) -> DataFrame:
    """Reports and summed counts per calendar month of the date role."""
    return (_dated(df, roles)
            .groupBy(F.trunc(F.to_date(F.col(roles.date)), "month").alias("period"))
            .agg(roles.number().alias("reports"), F.coalesce(roles.total(), F.lit(0)).cast("bigint").alias("accidents")))


def trend_forecast(series: DataFrame, periods: int = 3, min_points: int = 3) -> DataFrame:
    """Least-squares line over the month index and the next periods clamped at 0.

    No rows when fewer than ``min_points`` months (or reports) exist.
    """
    indexed = series.withColumn("_x", (F.row_number().over(Window.orderBy("period")) - 1).cast("double"))
    fit = indexed.agg(F.regr_slope(F.col("accidents").cast("double"), F.col("_x")).alias("slope"),
                      F.regr_intercept(F.col("accidents").cast("double"), F.col("_x")).alias("_b"),
                      F.avg("accidents").alias("avg_value"), F.count(F.lit(1)).alias("_k"),
                      F.sum("reports").alias("_reports"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("period")
    out = (fit.where((F.col("_k") >= min_points) & (F.col("_reports") >= min_points))
           .select("*", steps))
    value = F.greatest(F.lit(0.0), F.col("_b") + F.col("slope") * (F.col("_k") - 1 + F.col("period")))
    return out.select(F.col("period").cast("int"), value.alias("value"),
                      F.when(F.col("slope") > 0, "increasing").otherwise("decreasing").alias("trend"),
                      "slope", "avg_value")


def recommendations(months: DataFrame, top: DataFrame, trend: DataFrame, high: DataFrame,
                    levels: DataFrame) -> DataFrame:
    """One row per rule that fires (or a single 'none' row)."""
    spark = months.sparkSession
    peak = months.where("is_peak").select(F.lit("peak_month").alias("rule"), F.col("month").cast("string").alias("value"))
    loc = top.where(F.col("rank") == 1).select(F.lit("top_location").alias("rule"), F.col("location").alias("value"))
    tr = trend.where(F.col("period") == 1).select(F.lit("trend").alias("rule"), F.col("trend").alias("value"))
    ha = (high.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
          .select(F.lit("high_activity").alias("rule"), F.col("_n").cast("string").alias("value")))
    sev = (levels.where((F.col("level") == "SEVERE") & (F.col("rows") > 0))
           .select(F.lit("severe").alias("rule"), F.col("rows").cast("string").alias("value")))
    fired = peak.unionByName(loc).unionByName(tr).unionByName(ha).unionByName(sev)
    none = spark.createDataFrame([("none", None)], T.StructType([T.StructField("rule", T.StringType()),
                                                                  T.StructField("value", T.StringType())]))
    n = fired.agg(F.count(F.lit(1)).alias("_fired"))
    return fired.unionByName(with_scalars(none, n).where(F.col("_fired") == 0).drop("_fired"))


def location_alerts(df: DataFrame, roles: Roles, min_points: int = 3) -> DataFrame:
    """One alert row per location: its peak month, monthly trend, high-activity flag and level.

    The rules of ``recommendations`` evaluated for every location at once: grouped
    passes per (location, month) and per (location, calendar month) joined on the
    location, with the alert texts gathered into one array per location.
    """
    loc = F.col(roles.location)
    total = F.coalesce(roles.total(), F.lit(0))
    dated = _dated(df, roles).where(loc.isNotNull())
    peaks = (dated.groupBy(loc.alias("location"), F.month(roles.date).alias("_m"))
             .agg(total.alias("_acc"))
             .groupBy("location").agg(F.min_by("_m", F.struct(-F.col("_acc"), F.col("_m"))).alias("peak_month")))
    monthly = (dated.groupBy(loc.alias("location"), F.trunc(F.to_date(F.col(roles.date)), "month").alias("_p"))
               .agg(total.cast("double").alias("_y")))
    # Months of one location: a bounded calendar span per partition.
    indexed = monthly.withColumn(
        "_x", (F.row_number().over(Window.partitionBy("location").orderBy("_p")) - 1).cast("double"))
    trends = (indexed.groupBy("location")
              .agg(F.regr_slope("_y", "_x").alias("_slope"), F.count(F.lit(1)).alias("_k"))
              .select("location", F.when(F.col("_k") >= min_points,
                                         F.when(F.col("_slope") > 0, "increasing").otherwise("decreasing"))
                      .alias("trend")))
    high = high_activity_locations(df, roles).select("location", F.lit(True).alias("_high"))
    levels = location_activity_levels(df, roles)
    joined = (levels.join(peaks, "location", "left").join(trends, "location", "left")
              .join(high, "location", "left")
              .withColumn("high_activity", F.coalesce(F.col("_high"), F.lit(False))))
    texts = F.array(
        F.when(F.col("peak_month").isNotNull(), F.concat(F.lit("peak month "), F.col("peak_month").cast("string"))),
        F.when(F.col("trend") == "increasing", F.lit("rising trend")),
        F.when(F.col("high_activity"), F.lit("high activity")),
        F.when(F.col("level") == "SEVERE", F.lit("severe activity level")))
    return joined.select("location", "total", F.col("peak_month").cast("int"), "trend", "high_activity", "level",
                         F.filter(texts, lambda t: t.isNotNull()).alias("alerts"))
