"""Named queries and training jobs of the forecasting and congestion models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators import buckets as B
from roadlens.operators import models as ML
from roadlens.operators import timeseries as TS
from roadlens.plans import base
from roadlens.session import run_dir


def _training_rows(grid: DataFrame) -> DataFrame:
    return ML.kept_for_training(ML.forecast_rows(TS.forecast_features(grid)), ["location", "year", "month_num"])


def _forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    return _training_rows(base.month_grid(spark, root))


def forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    """Linear regression of monthly accidents on the forecasting features: test error."""
    rows = _forecast_rows(spark, root)
    return ML.linear_report(ML.fit(ML.linear_pipeline(), rows), rows)


def forecast_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest regression of monthly accidents: feature importances."""
    rows = _forecast_rows(spark, root)
    return ML.forest_importances(ML.fit(ML.forest_pipeline(), rows), rows)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Linear and forest models on the same split, by test error."""
    rows = _forecast_rows(spark, root)
    return ML.compare({"linear_regression": ML.fit(ML.linear_pipeline(), rows),
                       "random_forest": ML.fit(ML.forest_pipeline(), rows)}, rows)


def recursive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next three months per location from the linear model, fed back recursively."""
    grid = base.month_grid(spark, root)
    return ML.recursive_forecast(ML.fit(ML.linear_pipeline(), _training_rows(grid)), grid)


def forest_forecast(spark: SparkSession, root: str, steps: int = 12) -> DataFrame:
    """Next twelve months per location from the random forest, fed back recursively."""
    grid = base.month_grid(spark, root)
    return ML.recursive_forecast(ML.fit(ML.forest_pipeline(), _training_rows(grid)), grid, steps)


def forecast_backtest(spark: SparkSession, root: str, year: int = 2023, out: str | None = None) -> DataFrame:
    """Forecasts of ``year`` by models that know only the years before it, beside what happened.

    Writes forecast/ and errors/ (mae and rmse of each method) under ``out``, by default a
    new run folder, and returns the forecasts.
    """
    out = out or run_dir(spark, "forecast_backtest")
    grid = base.month_grid(spark, root)
    features = TS.forecast_features(grid.where(F.col("year") < year))
    rows = ML.kept_for_training(ML.forecast_rows(features).withColumn("is_train", F.lit(True)), ["location", "year", "month_num"])
    models = {"linear": ML.fit(ML.linear_pipeline(), rows), "forest": ML.fit(ML.forest_pipeline(), rows)}
    ML.backtest(models, grid, year).write.parquet(f"{out}/forecast")
    forecasts = spark.read.parquet(f"{out}/forecast")
    ML.forecast_errors(forecasts, ["naive", *models]).write.parquet(f"{out}/errors")
    return forecasts


def forecast_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training job: features, both models, comparison and recursive forecast, all saved.

    Writes under ``out`` (default: a new run folder in the shared work folder):
    features/, models/linear_regression, models/random_forest, comparison/, forecast/.
    Returns the comparison rows, read back from what was written.
    """
    out = out or run_dir(spark, "forecast_training")
    grid = base.month_grid(spark, root)
    features = TS.forecast_features(grid)
    features.write.mode("overwrite").parquet(f"{out}/features")
    rows = ML.forecast_rows(spark.read.parquet(f"{out}/features"))
    linear = ML.fit(ML.linear_pipeline(), rows)
    forest = ML.fit(ML.forest_pipeline(), rows)
    linear.write().overwrite().save(f"{out}/models/linear_regression")
    forest.write().overwrite().save(f"{out}/models/random_forest")
    ML.compare({"linear_regression": linear, "random_forest": forest}, rows) \
        .write.mode("overwrite").parquet(f"{out}/comparison")
    ML.recursive_forecast(linear, grid).write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/comparison")


def _congestion_rows(spark: SparkSession, root: str) -> DataFrame:
    return ML.congestion_rows(B.congestion_features(B.congestion_levels(base.slot_long(spark, root))))


def congestion_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest congestion classifier: 5-fold CV and held-out accuracy."""
    rows = _congestion_rows(spark, root)
    model, cv_mean, cv_std = ML.cross_validated(ML.forest_classifier(), rows)
    return ML.classifier_report(model, rows, cv_mean, cv_std)


def congestion_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each input feature matters to the congestion forest, ranked."""
    rows = _congestion_rows(spark, root)
    found = ML.forest_importances(ML.fit(ML.forest_classifier(), rows), rows, ML.CONGESTION_FEATURES)
    return found.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))


def congestion_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted (one-versus-rest) congestion classifier: CV and held-out accuracy."""
    rows = _congestion_rows(spark, root)
    model, cv_mean, cv_std = ML.cross_validated(ML.boosted_classifier(), rows)
    return ML.classifier_report(model, rows, cv_mean, cv_std)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and per-class scores of the forest on its test rows."""
    rows = _congestion_rows(spark, root)
    return ML.classification_report(ML.fit(ML.forest_classifier(), rows), rows)


def congestion_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predicted level of every (location, slot), including locations the forest never saw."""
    rows = _congestion_rows(spark, root)
    model = ML.fit(ML.forest_classifier(), rows)
    requests = ML.congestion_requests(rows, base.severity(spark, root))
    return ML.predict_levels(model, requests)


def congestion_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training job: features, forest and boosted classifiers, report and predictions, saved.

    Returns one row per model with its cross-validated and held-out accuracy.
    """
    out = out or run_dir(spark, "congestion_training")
    features = B.congestion_features(B.congestion_levels(base.slot_long(spark, root)))
    features.write.mode("overwrite").parquet(f"{out}/features")
    rows = ML.congestion_rows(spark.read.parquet(f"{out}/features"))
    forest, f_mean, f_std = ML.cross_validated(ML.forest_classifier(), rows)
    gbt, g_mean, g_std = ML.cross_validated(ML.boosted_classifier(), rows)
    forest.write().overwrite().save(f"{out}/models/random_forest")
    gbt.write().overwrite().save(f"{out}/models/gradient_boosting")
    ML.classification_report(forest, rows).write.mode("overwrite").parquet(f"{out}/report")
    ML.predict_levels(forest, ML.congestion_requests(rows, base.severity(spark, root))) \
        .write.mode("overwrite").parquet(f"{out}/predictions")
    summary = (ML.classifier_report(forest, rows, f_mean, f_std).selectExpr("'random_forest' AS model", "*")
               .unionByName(ML.classifier_report(gbt, rows, g_mean, g_std)
                            .selectExpr("'gradient_boosting' AS model", "*")))
    summary.select("model", "cv_mean", "cv_std", "test_accuracy").write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")
