"""Property checks of the numeric helpers against brute-force Python on generated inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions.quantiles import exact_quantiles
from roadlens.functions.semantics import mean_of_rounded

CENTS = st.integers(min_value=-10_000_00, max_value=10_000_00)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(CENTS, min_size=1, max_size=40))
def test_mean_of_rounded_equals_exact_decimal_mean(spark, cents):
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(mean_of_rounded(F.col("x")).alias("m")).first().m
    exact = (sum(Decimal(c) for c in cents) / len(cents) / 100).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    assert got == pytest.approx(float(exact), abs=1e-12)


def _scrub_by_rule(raw):
    """The printed-count rule written out in plain Python."""
    import re
    if raw is None:
        return 0, False
    text = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", raw.replace(",", ""))
    if text in ("", "-", "^"):
        return 0, False
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return int(re.match(r"[+-]?[0-9]+", text).group(0)), True
    return 0, False


PRINTED = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789,.-+^* n%")), max_size=12),
    st.integers(min_value=-10**9, max_value=10**9).map(lambda v: f"{v:,}"),
)


@SETTINGS
@given(st.lists(PRINTED, min_size=1, max_size=30))
def test_scrub_count_follows_the_printed_number_rule(spark, raws):
    from roadlens.operators.tidy import scrub_count
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i int, raw string")
    value, parsed = scrub_count(F.col("raw"))
    got = {r.i: (r.v, r.p) for r in df.select("i", value.alias("v"), parsed.alias("p")).collect()}
    for i, raw in enumerate(raws):
        assert got[i] == _scrub_by_rule(raw), raw


@SETTINGS
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]),
                       st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60),
                       min_size=1),
       st.integers(min_value=1, max_value=5))
def test_exact_quantiles_equal_numpy_linear_interpolation(spark, groups, partitions):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p0, r.p1, r.p2) for r in exact_quantiles(df, "g", "v", [0.1, 0.5, 0.9], partitions).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        want = np.percentile(np.array(vals, dtype=float), [10, 50, 90])
        assert got[g] == pytest.approx(tuple(want), rel=1e-9, abs=1e-9)
