"""Quartiles at every level from small stored summaries.

A KLL sketch of each location and year stands for its rows: its size hardly grows with them,
and sketches can be merged, so the quartiles of any location, region or the nation follow
without a second look at the rows.  Each year is stored by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.semantics import is_subtotal
from roadlens.operators.tidy import distinct_rows, strip

#: Parameter of the sketches: ranks are off by less than one in a hundred.
ACCURACY = 400


def yearly_summaries(slot_returns: DataFrame) -> DataFrame:
    """For each ``year`` and ``location``, how many district rows have known accidents (``rows``) and a ``sketch`` of them."""
    value = F.col("total_traffic_accidents_total")
    return (distinct_rows(slot_returns).select("year", strip(F.col("state_ut")).alias("location"), value.alias("value"))
            .where(~is_subtotal(F.col("location"))).groupBy("year", "location")
            .agg(F.count("value").alias("rows"), F.kll_sketch_agg_bigint("value", ACCURACY).alias("sketch")))


def quartiles_by_level(summaries: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Rows and approximate quartiles per location, per region and for all, from ``summaries`` alone."""
    regions = region_lookup.select(F.col("State").alias("location"), F.col("Region").alias("region"))
    tagged = summaries.join(regions, "location", "left").withColumn("region", F.coalesce("region", F.lit("Other")))
    merged = (tagged.groupingSets([["location"], ["region"], []], "location", "region")
              .agg(F.sum("rows").cast("bigint").alias("rows"), F.grouping_id().alias("left_out"),
                   F.kll_merge_agg_bigint(F.when(F.col("rows") > 0, F.col("sketch")), ACCURACY).alias("sketch")))
    level = F.when(F.col("left_out") == 1, "location").when(F.col("left_out") == 2, "region").otherwise("all")

    def quartile(p: float) -> Column:
        return F.when(F.col("rows") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))).cast("double")

    return merged.select(level.alias("level"), "location", "region", "rows",
                         quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75"))
