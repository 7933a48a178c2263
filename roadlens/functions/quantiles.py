"""Exact linear-interpolated quantiles that scale with the data.

Spark's ``percentile`` aggregate keeps a value -> count map per group and merges it
in one task, which is ideal for columns with few distinct values (counts, codes)
but not for a column whose values are all distinct.  ``exact_quantiles`` instead
counts equal values and deals the distinct ones out by range: every partition holds a
contiguous slice of (group, value) order, the counts give each slice its starting rank,
and only slices with a wanted rank are looked at again.  Neither a group with a third of
all rows nor a value that most rows share lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import shared_dir

#: Distinct values that one task sorts and ranks, about.
SLICE_VALUES = 100_000


def slices_for(vals: DataFrame) -> int:
    """How many ranges ``vals`` is dealt out to: more for more distinct rows, so that one range doesn't grow with them."""
    distinct = vals.agg(F.approx_count_distinct(F.xxhash64(*vals.columns))).first()[0]
    return max(int(vals.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-distinct // SLICE_VALUES))


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float],
                    partitions: int | None = None) -> DataFrame:
    """One row per group: ``p<k>`` columns (k = 0..len(probs)-1) of exact quantiles.

    Quantile p of n sorted values v_0..v_{n-1} is v_lo + (h - lo) * (v_hi - v_lo) with
    h = (n - 1) * p, lo = floor(h), hi = ceil(h): the rule of ``percentile``.
    Nulls are skipped; groups without values are absent.
    """
    vals = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # A value that fills most rows becomes one row with its count, so ranges of equal size exist.
    # Stored once: slices hold for one partitioning only, and both uses below need the same.
    shared_dir(df.sparkSession)
    ordered = (vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c")).repartitionByRange(partitions or slices_for(vals), "_g", "_v")
               .withColumn("_pid", F.spark_partition_id()).checkpoint())
    # Values per (group, partition) and the rank at which each slice starts.
    slices = ordered.groupBy("_g", "_pid").agg(F.sum("_c").alias("_cnt"))
    before = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_cnt").over(Window.partitionBy("_g"))))
    wanted = []
    for k, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(k).alias("k"), F.floor(h).alias("lo"), F.ceil(h).alias("hi"),
                               h.alias("h")))

    def holds(w: Column, first: Column, count: Column) -> Column:
        return ((w["lo"] >= first) & (w["lo"] < first + count)) | ((w["hi"] >= first) & (w["hi"] < first + count))

    # Only slices with a wanted rank are ranked value by value: at most two for each quantile of a group.
    needed = (slices.withColumn("_w", F.filter(F.array(*wanted), lambda w: holds(w, F.col("_offset"), F.col("_cnt"))))
              .where(F.size("_w") > 0).select("_g", "_pid", "_offset", "_w"))
    upto = Window.partitionBy("_g", "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ordered.join(needed, ["_g", "_pid"]).withColumn("_first", F.col("_offset") + F.sum("_c").over(upto) - F.col("_c"))
    marks = ranked.select("_g", "_v", "_first", "_c", F.explode("_w").alias("w")).where(holds(F.col("w"), F.col("_first"), F.col("_c")))
    per_k = (marks.groupBy("_g", "w.k", "w.lo", "w.h")
             .agg(F.min("_v").alias("_vlo"), F.max("_v").alias("_vhi"))
             .withColumn("_q", F.col("_vlo") + (F.col("h") - F.col("lo")) * (F.col("_vhi") - F.col("_vlo"))))
    return (per_k.groupBy("_g").pivot("k", list(range(len(probs)))).agg(F.first("_q"))
            .select(F.col("_g").alias(group), *[F.col(str(k)).alias(f"p{k}") for k in range(len(probs))]))
