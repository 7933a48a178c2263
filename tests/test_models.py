"""Learned and randomised queries: the laws their results must obey, plus brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roadlens.operators import models as ML
from roadlens.operators import timeseries as TS
from roadlens.plans import base, mart, models
from roadlens.session import run_dir


def test_isolation_forest_flags_about_a_tenth(spark, sf_dir):
    rows = mart.isolation_forest(spark, sf_dir).collect()
    n = len(rows)
    flagged = [r for r in rows if r.is_anomaly]
    assert n >= 20
    assert 0.05 * n <= len(flagged) <= 0.15 * n
    worst_unflagged = min(r.anomaly_score for r in rows if not r.is_anomaly)
    assert all(r.anomaly_score < worst_unflagged for r in flagged)
    assert len({r.location for r in rows}) == n


def test_isolation_forest_finds_a_planted_outlier(spark):
    # Made-up points: a tight cloud and one far-away point.
    rng = np.random.default_rng(7)
    pts = [(f"p{i}", *map(float, rng.normal(0, 1, 3))) for i in range(60)] + [("far", 25.0, 25.0, 25.0)]
    df = spark.createDataFrame(pts, "location string, a double, b double, c double")
    from roadlens.operators.isoforest import isolation_forest
    out = {r.location: r for r in isolation_forest(df, "location", ["a", "b", "c"], n_trees=50).collect()}
    assert out["far"].is_anomaly
    assert out["far"].anomaly_score == min(r.anomaly_score for r in out.values())


def test_forecast_linear_laws(spark, sf_dir):
    r = models.forecast_linear(spark, sf_dir).first()
    feats = TS.forecast_features(base.month_grid(spark, sf_dir)).count()
    assert r.rows_train + r.rows_test == feats
    assert 0 <= r.mae <= r.rmse
    assert r.r2 <= 1


def test_linear_model_recovers_exact_linear_target(spark, sf_dir):
    feats = TS.forecast_features(base.month_grid(spark, sf_dir))
    exact = feats.withColumn("target", (F.col("quarter") * 7 + F.col("month_num") * 3 + F.col("is_peak_month") * 11
                                        + 5).cast("bigint"))
    rows = ML.forecast_rows(exact)
    report = ML.linear_report(ML.fit(ML.linear_pipeline(), rows), rows).first()
    assert report.r2 == pytest.approx(1.0, abs=1e-9)


def test_forest_importances_sum_to_one(spark, sf_dir):
    rows = models.forecast_forest(spark, sf_dir).collect()
    assert len(rows) == 8
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-6)


def test_model_comparison_laws(spark, sf_dir):
    rows = models.model_comparison(spark, sf_dir).collect()
    assert sorted(r.model for r in rows) == ["linear_regression", "random_forest"]
    for r in rows:
        assert 0 <= r.mae <= r.rmse and r.r2 <= 1


def test_recursive_forecast_matches_step_by_step_model(spark, sf_dir):
    grid = base.month_grid(spark, sf_dir)
    rows = ML.forecast_rows(TS.forecast_features(grid))
    model = ML.fit(ML.linear_pipeline(), rows)
    got = {(r.location, r.step): r for r in ML.recursive_forecast(model, grid).collect()}
    start = {r.location: r for r in grid.where("year = 2023 AND month_num >= 10").groupBy("location").agg(
        F.sum(F.when(F.col("month_num") == 12, F.col("accidents"))).alias("last"),
        F.sum(F.when(F.col("month_num") == 11, F.col("accidents"))).alias("second"),
        F.avg("accidents").alias("rolling")).collect()}
    loc = sorted(start)[0]
    last, second, rolling = float(start[loc].last), float(start[loc].second), float(start[loc].rolling)
    month = 12
    for step in (1, 2, 3):
        month = month % 12 + 1
        row = spark.createDataFrame([(float(month), math.sin(2 * math.pi * month / 12), math.cos(2 * math.pi * month / 12),
                                      float((month - 1) // 3 + 1), 1.0 if month in (5, 10, 11) else 0.0,
                                      last, second, rolling)], ", ".join(f"{c} double" for c in ML.FORECAST_FEATURES))
        pred = model.transform(row).first().prediction
        assert got[(loc, step)].month == month
        assert got[(loc, step)].forecast == pytest.approx(float(np.rint(pred)), abs=1.0)
        second, last, rolling = last, pred, (2 * rolling + pred) / 3


def test_congestion_forest_laws(spark, sf_dir):
    r = models.congestion_forest(spark, sf_dir).first()
    cells = base.slot_long(spark, sf_dir).count()
    assert r.rows_train + r.rows_test == cells
    for acc in (r.cv_mean, r.test_accuracy):
        assert 0 <= acc <= 1


def test_classification_report_laws(spark, sf_dir):
    rows = models.classification_report(spark, sf_dir).collect()
    rows_test = models._congestion_rows(spark, sf_dir).where(~F.col("is_train")).count()
    assert sum(r["count"] for r in rows) == rows_test
    for label in {r.label for r in rows}:
        mine = [r for r in rows if r.label == label]
        assert mine[0].support == sum(r["count"] for r in mine)
        assert 0 <= mine[0].precision <= 1 and 0 <= mine[0].recall <= 1


def test_congestion_predict_covers_every_location_and_slot(spark, sf_dir):
    rows = models.congestion_predict(spark, sf_dir).collect()
    s_locs = {r.location for r in base.slot_wide(spark, sf_dir).select("location").collect()}
    v_locs = {r.location for r in base.severity(spark, sf_dir).select("location").collect()}
    assert {(r.location, r.slot_no) for r in rows} == {(loc, s) for loc in s_locs | v_locs for s in range(8)}
    assert all(r.known_location == (r.location in s_locs) for r in rows)
    assert {r.predicted_level for r in rows} <= {"LOW", "MODERATE", "HIGH", "SEVERE"}


def test_forecast_training_saves_models_that_reload(spark, sf_dir):
    out = run_dir(spark, "test_forecast_training")
    rows = models.forecast_training(spark, sf_dir, out).collect()
    assert sorted(r.model for r in rows) == ["linear_regression", "random_forest"]
    feats = ML.forecast_rows(spark.read.parquet(f"{out}/features"))
    for name in ("linear_regression", "random_forest"):
        model = PipelineModel.load(f"{out}/models/{name}")
        fresh = ML.fit(ML.linear_pipeline() if name == "linear_regression" else ML.forest_pipeline(), feats)
        a = [r.prediction for r in model.transform(feats).orderBy("location", "year", "month_num").collect()]
        b = [r.prediction for r in fresh.transform(feats).orderBy("location", "year", "month_num").collect()]
        assert a == pytest.approx(b, rel=1e-9)
    assert spark.read.parquet(f"{out}/forecast").count() == 3 * feats.select("location").distinct().count()


def test_congestion_gbt_laws(spark, tiny_dir):
    r = models.congestion_gbt(spark, tiny_dir).first()
    assert r.rows_train + r.rows_test == base.slot_long(spark, tiny_dir).count()
    assert 0 <= r.cv_mean <= 1 and 0 <= r.test_accuracy <= 1
