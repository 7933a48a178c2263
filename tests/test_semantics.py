"""Hand-made frames for the numeric rules and edge cases every operator relies on."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.functions.quantiles import exact_quantiles
from roadlens.functions.semantics import mean_of_rounded, pct, round_half_even
from roadlens.operators import facts, incidents, patterns, tidy


def test_half_even_rounding(spark):
    row = spark.range(1).select(round_half_even(F.lit(2.5), 0).alias("a"), round_half_even(F.lit(0.125), 2).alias("b"),
                                round_half_even(F.lit(-0.125), 2).alias("c")).first()
    assert (row.a, row.b, row.c) == (2.0, 0.12, -0.12)


@pytest.mark.parametrize("values,expected", [
    ([39.03, 39.04], 39.04), ([0.01, 0.02], 0.02), ([0.03, 0.04], 0.04), ([1.0, 2.0, 2.0], 1.67),
    ([-0.01, -0.02], -0.02), ([None, 5.55], 5.55), ([None], None)])
def test_mean_of_rounded_is_exact(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(mean_of_rounded(F.col("x")).alias("m")).first().m == expected


def test_zero_denominator_gives_null(spark):
    assert spark.range(1).select(pct(F.lit(3), F.lit(0)).alias("p")).first().p is None


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    hot = [("hot", float(v)) for v in rng.integers(0, 10_000, 3000)]
    cold = [("cold", float(v)) for v in rng.normal(5, 2, 7)] + [("one", 4.0), ("nulls", None)]
    df = spark.createDataFrame(hot + cold, "g string, v double")
    got = {r.g: (r.p0, r.p1, r.p2) for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], partitions=7).collect()}
    for g in ("hot", "cold", "one"):
        vals = np.array([v for k, v in hot + cold if k == g and v is not None])
        assert got[g] == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])), rel=1e-12)
    assert "nulls" not in got


@pytest.mark.parametrize("raw,value,parsed", [
    ("12,34,567", 1234567, True), ("41.17", 41, True), ("-5", -5, True), (" 7 ", 7, True), ("-", 0, False),
    ("^", 0, False), ("", 0, False), ("***", 0, False), ("18,4%", 0, False), ("n.a.", 0, False),
    ("-0.5", 0, True), (None, 0, False)])
def test_scrub_count(spark, raw, value, parsed):
    df = spark.createDataFrame([(raw,)], "raw string")
    v, p = tidy.scrub_count(F.col("raw"))
    row = df.select(v.alias("v"), p.alias("p")).first()
    assert (row.v, row.p) == (value, parsed)


def _slot_fact(spark, rows):
    return spark.createDataFrame(
        [(loc, None, 2020, s, f"x{s}", int(a)) for loc, s, a in rows],
        "location string, district_code bigint, year int, slot_no int, slot string, accidents bigint")


def test_peak_slot_ties_go_to_the_lower_slot(spark):
    rows = [("A", s, 5 if s in (3, 6) else 1) for s in range(8)]
    out = patterns.peak_slot_by_location(facts.location_slot_wide(_slot_fact(spark, rows))).first()
    assert (out.peak_slot_no, out.peak_accidents) == (3, 5)


def test_subtotal_rows_and_single_location(spark):
    rows = [("Total (States)", s, 100) for s in range(8)] + [("Solo", s, s) for s in range(8)]
    out = patterns.peak_slots(facts.location_slot(_slot_fact(spark, rows))).collect()
    assert len(out) == 8
    assert all(r.std_accidents is None for r in out)
    assert sum(r.total_accidents for r in out) == sum(range(8))


def _rates(spark, rates):
    return spark.createDataFrame([(f"L{i}", r) for i, r in enumerate(rates)], "location string, fatality_rate double")


def test_current_reports_keep_the_latest_version(spark):
    # Made-up reports: id 1 corrected once and repeated, id 2 sent once.
    rows = [(1, "2021-01-01 00:00:00", 1), (1, "2021-01-01 00:00:00", 1), (1, "2021-02-01 00:00:00", 3),
            (2, "2021-01-05 00:00:00", 7)]
    df = spark.createDataFrame(rows, "incident_id long, reported_time string, accidents int") \
        .withColumn("reported_time", F.to_timestamp("reported_time"))
    out = {r.incident_id: r.accidents for r in incidents.current_reports(df).collect()}
    assert out == {1: 3, 2: 7}
    again = incidents.merge_reports(incidents.current_reports(df), df)
    assert {r.incident_id: r.accidents for r in again.collect()} == out
