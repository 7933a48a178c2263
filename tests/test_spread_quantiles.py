"""Quantiles of a column in which most rows are equal; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadlens.functions import quantiles
from roadlens.functions.quantiles import exact_quantiles
from roadlens.session import shared_dir


def stored_bytes(spark) -> int:
    folder = shared_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_a_value_that_most_rows_share_is_ranked_once(spark):
    rows = spark.range(200_000).select(F.lit("g").alias("g"), F.when(F.col("id") < 10, F.col("id") + 5).otherwise(1).alias("v"))
    before = stored_bytes(spark)
    got = exact_quantiles(rows, "g", "v", [0.0, 0.5, 0.99999, 1.0]).first()
    assert got[1:] == (1.0, 1.0, pytest.approx(12.00001), 14.0)
    assert stored_bytes(spark) - before < 100_000


def test_slices_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SLICE_VALUES", 100)
    rows = spark.range(4000).select(F.lit("x").alias("column"), F.col("id").cast("double").alias("value"))
    assert 36 <= quantiles.slices_for(rows) <= 44
    assert quantiles.slices_for(rows.where("value < 10")) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert quantiles.exact_quantiles(rows, "column", "value", [0.5]).collect() == [("x", 1999.5)]
