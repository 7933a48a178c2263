"""Setting sources against each other: printed totals, published returns and incident reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.semantics import is_subtotal, pct, round_half_even, safe_div, with_scalars
from roadlens.operators.incidents import SEVERITIES, current_reports
from roadlens.operators.infrastructure import ROAD_YEARS
from roadlens.operators.tidy import distinct_rows, strip
from roadlens.sources.tables import FAMILIES, MONTH_SUFFIXES, SLOT_SUFFIXES

# Published subtotal labels and the levels of the locations that each covers.
SUBTOTAL_LEVELS = {"Total (States)": ["State"], "Total (UTs)": ["UT"], "Total (Cities)": ["City"],
                   "Total (Nation)": ["State", "UT"]}


def _known(name: Column) -> Column:
    """Trimmed lower-case name, NULL if blank."""
    return F.nullif(F.lower(strip(name)), F.lit(""))


def _is_road(mode: Column) -> Column:
    return F.coalesce(F.lower(strip(mode)) == "road", F.lit(False))


def incident_month_fact(reports: DataFrame) -> DataFrame:
    """Location by calendar month counts of current reports with a known time and state.

    ``road_accidents`` leaves out the railway modes, as the published monthly returns do.
    """
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).cast("bigint")
    return (current_reports(reports, columns=["occurred_time", "state", "mode", "accidents", "injured", "deaths"])
            .withColumn("location", _known(F.col("state")))
            .where(F.col("occurred_time").isNotNull() & F.col("location").isNotNull())
            .groupBy("location", F.year("occurred_time").alias("year"), F.month("occurred_time").alias("month_num"))
            .agg(F.count(F.lit(1)).alias("reports"), *[total(F.col(c)).alias(c) for c in ("accidents", "injured", "deaths")],
                 total(F.when(_is_road(F.col("mode")), F.col("accidents"))).alias("road_accidents")))


def severity_mix(reports: DataFrame) -> DataFrame:
    """Shares of the four severities among each location's current reports of known severity."""
    severity = F.lower(strip(F.col("severity")))
    counts = [F.count(F.when(severity == s.lower(), 1)) for s in SEVERITIES]
    known = sum(counts[1:], counts[0])
    return (current_reports(reports, columns=["state", "severity"])
            .withColumn("location", _known(F.col("state"))).where("location is not null")
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("reports"), (F.count(F.lit(1)) - known).alias("unknown"),
                 *[pct(n, known).alias(f"{s.lower().replace('-', '_')}_share") for s, n in zip(SEVERITIES, counts)]))


def returns_vs_reports(slot_fact: DataFrame, reports: DataFrame) -> DataFrame:
    """Published road accidents and counted road reports per location and slot, in the years that both cover.

    A report counts for its state and for its city.  A low ratio hints at missing reports,
    a high one at under-published returns.
    """
    none = F.lit(None).cast("bigint")
    published = (slot_fact.where(~is_subtotal(F.col("location")))
                 .groupBy(_known(F.col("location")).alias("location"), "year", "slot_no")
                 .agg(F.sum("accidents").alias("published")).withColumn("reports", none))
    names = F.array_distinct(F.array_compact(F.array(_known(F.col("state")), _known(F.col("city")))))
    counted = (current_reports(reports, columns=["occurred_time", "state", "city", "mode"])
               .where(F.col("occurred_time").isNotNull() & _is_road(F.col("mode")))
               .select(F.explode(names).alias("location"), F.year("occurred_time").alias("year"),
                       F.floor(F.hour("occurred_time") / 3).cast("int").alias("slot_no"))
               .groupBy("location", "year", "slot_no").agg(F.count(F.lit(1)).alias("reports")))
    in_year = Window.partitionBy("year")
    both = (published.unionByName(counted.withColumn("published", none))
            .withColumn("_covered", (F.count("published").over(in_year) > 0) & (F.count("reports").over(in_year) > 0))
            .where("_covered and location is not null"))
    total = lambda c, slot: F.coalesce(F.sum(F.when(F.col("slot_no") == slot, F.col(c))), F.lit(0)).alias(c)
    slots = F.array(*[F.struct(F.lit(s).alias("slot_no"), total("published", s), total("reports", s)) for s in range(8)])
    return (both.groupBy("location").agg(slots.alias("_slots")).select("location", F.inline("_slots"))
            .withColumn("ratio", safe_div(F.col("reports"), F.col("published"))))


def subtotal_consistency(returns: DataFrame, table: str, area_levels: DataFrame) -> DataFrame:
    """Published subtotals of one returns table against the sums of the rows that they cover, per count column."""
    label_col = returns.columns[1]
    counts = returns.columns[returns.columns.index("year") + 1:]
    levels = area_levels.groupBy(F.col("label").alias("_label")).agg(F.collect_set("level").alias("_levels"))
    covering = F.array_compact(F.array(*[
        F.when(F.arrays_overlap("_levels", F.array(*map(F.lit, covered))), F.lit(subtotal))
        for subtotal, covered in SUBTOTAL_LEVELS.items()]))
    printed = F.col("_label").isin(*SUBTOTAL_LEVELS)
    rows = (distinct_rows(returns).withColumn("_label", strip(F.col(label_col))).join(levels, "_label", "left")
            .withColumn("_printed", printed)
            .withColumn("subtotal", F.explode(F.when(printed, F.array("_label")).otherwise(covering))))
    cells = []
    for name in counts:
        family = next(f for f in FAMILIES if name.startswith(f + "_"))
        cells.append(F.struct(
            F.lit(family).alias("family"), F.lit(name[len(family) + 1:]).alias("measure"),
            F.sum(F.when(F.col("_printed"), F.col(name))).alias("published"),
            F.coalesce(F.sum(F.when(~F.col("_printed"), F.col(name))), F.lit(0)).alias("covered")))
    return (rows.groupBy("subtotal", "year").agg(F.array(*cells).alias("_cells"), F.bool_or("_printed").alias("_occurs"))
            .where("_occurs").select(F.lit(table).alias("table"), "subtotal", "year", F.inline("_cells"))
            .withColumn("difference", F.col("published") - F.col("covered")))


def road_length_totals_check(road_lengths: DataFrame) -> DataFrame:
    """Printed total road lengths against the sums of their surface types, per year with any reported length."""
    printed = F.coalesce(F.lower(strip(F.col("road_type"))) == "total", F.lit(False))
    cells = []
    for year in ROAD_YEARS:
        length = F.nanvl(F.col(f"y{year}"), F.lit(None).cast("double"))
        cells.append(F.struct(
            F.lit(year).alias("year"), F.sum(F.when(printed, length)).alias("printed_total"),
            F.sum(F.when(~printed, length)).alias("surface_sum"),
            F.count(F.when(~printed & length.isNull(), 1)).alias("missing_types")))
    return (road_lengths.groupBy("road_category", "road_organized_by").agg(F.array(*cells).alias("_years"))
            .select("road_category", "road_organized_by", F.inline("_years"))
            .where("printed_total is not null or surface_sum is not null")
            .withColumn("difference", round_half_even(F.col("printed_total") - F.col("surface_sum"), 3)))


def location_report(slot_fact: DataFrame, month_fact: DataFrame, location: str | None = None) -> DataFrame:
    """Slots, months and quarters of one location (or of all, without subtotal rows) with shares and changes."""
    chosen = ~is_subtotal(F.col("location")) if location is None else F.col("location") == location
    section = lambda fact, name, period: (fact.where(chosen).groupBy(period.cast("int").alias("period"))
                                          .agg(F.sum("accidents").alias("accidents"))
                                          .select(F.lit(name).alias("section"), "period", "accidents"))
    rows = (section(slot_fact, "slot", F.col("slot_no")).union(section(month_fact, "month", F.col("month_num")))
            .union(section(month_fact, "quarter", F.ceil(F.col("month_num") / 3))))
    whole = Window.partitionBy("section")
    before = F.lag("accidents").over(whole.orderBy("period"))
    return (rows.select("*", pct(F.col("accidents"), F.sum("accidents").over(whole)).alias("percentage"),
                        (F.col("accidents") - before).alias("change"), before.alias("_before"))
            .withColumn("change_percent", pct(F.col("change"), F.col("_before"))).drop("_before"))


def district_profile(slot_returns: DataFrame, month_returns: DataFrame, severity_returns: DataFrame) -> DataFrame:
    """Volume, share and rank within its location, peak slot, peak month and fatality rate of every district."""
    def districts(returns: DataFrame):
        label = F.col(returns.columns[1])
        return distinct_rows(returns).where(F.col("district_code").isNotNull() & ~is_subtotal(label)).groupBy("district_code")

    total = lambda name: F.coalesce(F.sum(name), F.lit(0))

    def peak(suffixes: list[str], first: int) -> Column:
        cells = [F.struct(total(f"road_accidents_{s}").alias("n"), F.lit(-i).alias("no")) for i, s in enumerate(suffixes, first)]
        return -F.array_max(F.array(*cells))["no"]

    slots = districts(slot_returns).agg(
        F.min(strip(F.col("state_ut"))).alias("location"), F.min(strip(F.col("district"))).alias("district"),
        sum(total(f"road_accidents_{s}") for s in SLOT_SUFFIXES).alias("accidents"), peak(SLOT_SUFFIXES, 0).alias("peak_slot"))
    months = districts(month_returns).agg(peak(MONTH_SUFFIXES, 1).alias("peak_month"))
    severity = districts(severity_returns).agg(
        pct(total("total_traffic_accidents_died"), total("total_traffic_accidents_cases")).alias("fatality_rate"))
    within = Window.partitionBy("location")
    return (slots.withColumn("location_share", pct(F.col("accidents"), F.sum("accidents").over(within)))
            .withColumn("rank", F.row_number().over(within.orderBy(F.desc("accidents"), "district_code")))
            .join(months, "district_code", "left").join(severity, "district_code", "left")
            .select("district_code", "location", "district", "accidents", "location_share", "rank", "peak_slot", "peak_month",
                    "fatality_rate"))


def location_crosswalk(known: DataFrame, labels: dict[str, DataFrame]) -> DataFrame:
    """Labels that aren't exactly a known place name, with the rows that have them and the nearest name.

    ``known`` and every source in ``labels`` are one column of names.  ``distance`` counts the
    letters to insert, delete or replace, whatever their case.  Blank labels and totals are left
    out.  The known names travel in one row: they are the places of a country, however many rows there are.
    """
    def usable(names: DataFrame) -> DataFrame:
        label = strip(F.col(names.columns[0]))
        return names.select(label.alias("label")).where((F.col("label") != "") & ~F.lower("label").contains("total"))

    names = usable(known).agg(F.collect_set("label").alias("_names"))
    found = reduce(DataFrame.unionByName, [
        usable(column).groupBy("label").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(source))
        for source, column in labels.items()])
    nearest = F.array_min(F.transform("_names", lambda name: F.struct(
        F.levenshtein(F.lower("label"), F.lower(name)).alias("distance"), name.alias("name"))))
    return (with_scalars(found, names).where(~F.array_contains("_names", F.col("label")))
            .withColumn("_nearest", nearest)
            .select("source", "label", "rows", F.col("_nearest.name").alias("nearest"), F.col("_nearest.distance").alias("distance")))
