"""Batch ETL: wide published returns and printed vehicle counts into tidy tables.

The wide returns hold one column per slot or month; the tidy facts hold one row per
return row and slot (or month).  The reshape is a single ``inline`` of an array of
structs per row, so it stays inside one whole-stage-codegen span and needs no
shuffle; only the removal of exact repeated rows shuffles (with map-side partial
aggregation, so a heavily repeated row collapses before the exchange).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.semantics import MONTH_NAMES, SLOT_LABELS, pct, row_sum, strip
from roadlens.sources.tables import MONTH_SUFFIXES, SLOT_SUFFIXES, VEHICLE_COUNT_COLUMNS

# Footer rows of the printed vehicle registrations: a total, a percent share and a legend.
VEHICLE_FOOTER_LABELS = ["TOTAL", "Share (%)", "Symbols"]
# Printed placeholders that stand for zero.
ZERO_SENTINELS = ["", "-", "^"]
# Output names of the nine vehicle categories, in source order.
VEHICLE_CATEGORIES = ["scooters", "mopeds", "motor_cycles", "cars", "jeeps", "omni_buses",
                      "tractors", "trailers", "others"]

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once (all columns compared, nulls equal)."""
    return df.dropDuplicates()


def tidy_slot_fact(slot_returns: DataFrame, family: str = "road_accidents") -> DataFrame:
    """One row per return row and three-hour slot of one count family.

    Columns: location, district_code, year, slot_no, slot, accidents (null cell -> 0).
    Subtotal rows stay, as published.
    """
    cells = F.array(*[
        F.struct(F.lit(i).alias("slot_no"), F.lit(SLOT_LABELS[i]).alias("slot"),
                 F.coalesce(F.col(f"{family}_{suffix}"), F.lit(0)).cast("bigint").alias("accidents"))
        for i, suffix in enumerate(SLOT_SUFFIXES)
    ])
    return (distinct_rows(slot_returns)
            .select(strip(F.col("state_ut")).alias("location"), "district_code", "year",
                    F.inline(cells)))


def tidy_month_fact(month_returns: DataFrame, family: str = "road_accidents") -> DataFrame:
    """One row per return row and calendar month of one count family."""
    cells = F.array(*[
        F.struct(F.lit(MONTH_NAMES[i]).alias("month"), F.lit(i + 1).alias("month_num"),
                 F.coalesce(F.col(f"{family}_{suffix}"), F.lit(0)).cast("bigint").alias("accidents"))
        for i, suffix in enumerate(MONTH_SUFFIXES)
    ])
    return (distinct_rows(month_returns)
            .select(strip(F.col("state_ut_city")).alias("location"), "district_code", "year",
                    F.inline(cells)))


def tidy_severity_fact(severity_returns: DataFrame,
                       family: str = "total_traffic_accidents") -> DataFrame:
    """Cases, injured, died and the fatality and injury rates per return row."""
    cases = F.coalesce(F.col(f"{family}_cases"), F.lit(0)).cast("bigint")
    injured = F.coalesce(F.col(f"{family}_injured"), F.lit(0)).cast("bigint")
    died = F.coalesce(F.col(f"{family}_died"), F.lit(0)).cast("bigint")
    return (distinct_rows(severity_returns)
            .select(strip(F.col("state_ut")).alias("location"), "district_code", "year",
                    cases.alias("cases"), injured.alias("injured"), died.alias("died"))
            .withColumn("fatality_rate", pct(F.col("died"), F.col("cases")))
            .withColumn("injury_rate", pct(F.col("injured"), F.col("cases"))))


def scrub_count(raw: Column) -> tuple[Column, Column]:
    """Printed count text -> (integer value, parsed flag).

    Commas (lakh or thousands grouping) are removed and outer white space stripped.
    Empty, '-' and '^' mean zero; a decimal number is truncated toward zero; any other
    text (footnote marks, 'n.a.', percents) gives 0 and parsed = false.
    """
    text = strip(F.regexp_replace(raw, ",", ""))
    is_number = text.rlike(_DECIMAL)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    zero = F.lit(0).cast("bigint")
    value = (F.when(raw.isNull() | text.isin(*ZERO_SENTINELS), zero)
             .when(is_number, F.coalesce(whole.try_cast("bigint"), zero))
             .otherwise(zero))
    parsed = F.coalesce(~text.isin(*ZERO_SENTINELS) & is_number, F.lit(False))
    return value, parsed


def scrub_numbers(vehicle_registrations: DataFrame) -> DataFrame:
    """Every distinct printed count text with the integer it stands for."""
    cells = F.array(*[F.col(c) for c in VEHICLE_COUNT_COLUMNS])
    raw = (vehicle_registrations.select(F.explode(cells).alias("raw"))
           .where(F.col("raw").isNotNull()).distinct())
    value, parsed = scrub_count(F.col("raw"))
    return raw.select("raw", value.alias("value"), parsed.alias("parsed"))


def tidy_vehicles(vehicle_registrations: DataFrame) -> DataFrame:
    """Parsed vehicle counts per city or town, footer rows dropped, repeats kept."""
    city = strip(F.col("cities"))
    counts = [scrub_count(F.col(c))[0].alias(name)
              for c, name in zip(VEHICLE_COUNT_COLUMNS, VEHICLE_CATEGORIES + ["total_non_transport"])]
    return (vehicle_registrations
            .where(~city.isin(*VEHICLE_FOOTER_LABELS))
            .select(city.alias("city"), *counts)
            .withColumn("total_two_wheelers",
                        row_sum([F.col("scooters"), F.col("mopeds"), F.col("motor_cycles")]))
            .withColumn("total_four_wheelers", row_sum([F.col("cars"), F.col("jeeps")])))


def union_by_name(vehicle_registrations: DataFrame, vehicle_category_sales: DataFrame) -> DataFrame:
    """Stack the two vehicle sources by column name, null-padding, with a source column."""
    left = vehicle_registrations.withColumn("source", F.lit("vehicle_registrations"))
    right = vehicle_category_sales.withColumn("source", F.lit("vehicle_category_sales"))
    stacked = left.unionByName(right, allowMissingColumns=True)
    ordered = ([c for c in vehicle_registrations.columns]
               + [c for c in vehicle_category_sales.columns] + ["source"])
    return stacked.select(*ordered)
