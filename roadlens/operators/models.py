"""Forecasting and congestion classifiers with ``pyspark.ml``.

Training sets are all locations at once (location x month, location x slot), split
by a hash of the row key so that a rerun (or a different partitioning) puts every row
on the same side.  Fitting is distributed by Spark ML; recursive forecasts score all
locations together, one month after the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.semantics import MONTH_NAMES, safe_div, with_scalars
from roadlens.operators.boosting import BoostedTrees
from roadlens.operators.buckets import NIGHT_SLOTS, PEAK_HOUR_SLOTS, RUSH_HOUR_SLOTS
from roadlens.operators.timeseries import calendar_features, regression_metrics
from roadlens.session import shared_dir

FORECAST_FEATURES = ["month_num", "month_sin", "month_cos", "quarter", "is_peak_month", "lag1", "lag2",
                     "rolling_mean_3"]
CONGESTION_FEATURES = ["slot_no", "time_sin", "time_cos", "is_peak_hour", "is_night", "is_rush_hour",
                       "location_volume"]
SEED = 42


def hash_split(df: DataFrame, keys: list[str], train_share: float = 0.75, seed: int = SEED) -> DataFrame:
    """Add ``is_train``: a deterministic per-row draw from the row key and the seed."""
    draw = (F.abs(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))) % F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("is_train", draw < F.lit(train_share))


def linear_pipeline() -> Pipeline:
    """Standardised inputs, ordinary least squares."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0),
    ])


def forest_pipeline() -> Pipeline:
    """Random forest of 100 regression trees, depth 5, every feature at each split."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=100, maxDepth=5,
                              featureSubsetStrategy="all", seed=SEED),
    ])


def forecast_rows(features: DataFrame) -> DataFrame:
    return hash_split(features.withColumn("label", F.col("target").cast("double")),
                      ["location", "year", "month_num"])


def fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    return pipeline.fit(rows.where("is_train"))


def test_metrics(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """rows, MAE, RMSE, R^2 of the model on the test rows."""
    scored = model.transform(rows.where(~F.col("is_train")))
    return regression_metrics(scored, "label", "prediction")


def linear_report(model: PipelineModel, rows: DataFrame) -> DataFrame:
    counts = rows.agg(F.count(F.when(F.col("is_train"), 1)).alias("rows_train"),
                      F.count(F.when(~F.col("is_train"), 1)).alias("rows_test"))
    return counts.crossJoin(test_metrics(model, rows).select("mae", "rmse", "r2"))


def forest_importances(model: PipelineModel, rows: DataFrame, features: list[str] = FORECAST_FEATURES) -> DataFrame:
    """One row per input feature with the forest's impurity importance."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    return rows.sparkSession.createDataFrame(list(zip(features, values)), "feature string, importance double")


def compare(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    parts = [test_metrics(m, rows).select(F.lit(name).alias("model"), "mae", "rmse", "r2")
             for name, m in models.items()]
    return reduce(DataFrame.unionByName, parts)


def forecast_ahead(model: PipelineModel, grid: DataFrame, steps: int, last_year: int = 2023) -> DataFrame:
    """``location``, ``step`` and unrounded ``prediction`` of the ``steps`` months after December of ``last_year``.

    Every prediction becomes the next month's lag.  All locations take each step together,
    with any fitted forecasting pipeline.
    """
    def known(month: int) -> Column:
        return F.sum(F.when(F.col("month_num") == month, F.col("accidents"))).cast("double")

    state = (grid.where(F.col("year") == last_year).groupBy("location")
             .agg(known(12).alias("lag1"), known(11).alias("lag2"),
                  F.avg(F.when(F.col("month_num") >= 10, F.col("accidents"))).alias("rolling_mean_3"))
             .withColumn("done", F.array().cast("array<double>")))
    for step in range(steps):
        inputs = state.withColumn("month_num", F.lit(step % 12 + 1))
        state = model.transform(inputs.select("*", *calendar_features(F.col("month_num")))).select(
            "location", F.col("prediction").alias("lag1"), F.col("lag1").alias("lag2"),
            ((2 * F.col("rolling_mean_3") + F.col("prediction")) / 3).alias("rolling_mean_3"),
            F.array_append("done", F.col("prediction")).alias("done"))
    return state.select("location", F.posexplode("done").alias("step", "prediction")).withColumn("step", F.col("step") + 1)


def recursive_forecast(model: PipelineModel, grid: DataFrame, steps: int = 3, last_year: int = 2023) -> DataFrame:
    """The next ``steps`` months of every location in whole accidents, with their calendar months."""
    month = (F.col("step") - 1) % 12 + 1
    return forecast_ahead(model, grid, steps, last_year).select(
        "location", "step", month.alias("month"),
        F.element_at(F.array(*[F.lit(name) for name in MONTH_NAMES]), month).alias("month_name"),
        F.rint("prediction").alias("forecast"))


def backtest(models: dict[str, PipelineModel], grid: DataFrame, year: int) -> DataFrame:
    """Each location's months of ``year``: what happened, the same month a year before, and each model's forecast.

    The models must have been fitted on earlier years only.
    """
    def accidents(of: int) -> Column:
        return F.sum(F.when(F.col("year") == of, F.col("accidents"))).cast("long")

    result = grid.where(F.col("year").isin(year, year - 1)).groupBy("location", "month_num").agg(
        accidents(year).alias("actual"), accidents(year - 1).alias("naive"))
    for name, model in models.items():
        ahead = forecast_ahead(model, grid, 12, year - 1)
        result = result.join(ahead.select("location", F.col("step").alias("month_num"), F.col("prediction").alias(name)),
                             ["location", "month_num"])
    return result


def forecast_errors(forecasts: DataFrame, methods: list[str]) -> DataFrame:
    """Mean absolute error and root mean squared error of each of the columns ``methods`` against ``actual``."""
    return reduce(DataFrame.unionByName, [
        regression_metrics(forecasts, "actual", method).select(F.lit(method).alias("method"), "mae", "rmse") for method in methods])


def kept_for_training(rows: DataFrame, keys: list[str], partitions: int = 4) -> DataFrame:
    """``rows`` cached, placed and ordered by their keys.

    Bagging draws by place and order, so equal rows give an equal model on every run.  There
    are few partitions, because fitting starts many jobs with one task for each; the rows
    are locations by slot or month, so they don't grow with the returns.
    """
    shared_dir(rows.sparkSession)
    return rows.checkpoint().repartition(partitions, *keys).sortWithinPartitions(*keys).cache()


def congestion_rows(features: DataFrame) -> DataFrame:
    rows = features.withColumn("location_volume", F.coalesce(F.col("location_volume"), F.lit(0.0)))
    return kept_for_training(hash_split(rows, ["location", "slot_no"]), ["location", "slot_no"])


def _classifier_pipeline(estimator) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=CONGESTION_FEATURES, outputCol="features"),
        estimator,
    ])


def forest_classifier() -> Pipeline:
    return _classifier_pipeline(RandomForestClassifier(featuresCol="features", labelCol="label_idx",
                                                       numTrees=100, maxDepth=10, seed=SEED))


def boosted_classifier() -> Pipeline:
    """Gradient-boosted trees, one binary model per level (one-versus-rest)."""
    return _classifier_pipeline(BoostedTrees(inputCols=CONGESTION_FEATURES, labelCol="label_idx", maxIter=100, maxDepth=5))


def cross_validated(pipeline: Pipeline, rows: DataFrame, folds: int = 5) -> tuple[PipelineModel, float, float]:
    """Fit on the training rows with k-fold accuracy; returns model, mean and std accuracy.

    A row's fold follows from its key alone.
    """
    evaluator = MulticlassClassificationEvaluator(labelCol="label_idx", predictionCol="prediction",
                                                  metricName="accuracy")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=ParamGridBuilder().build(), evaluator=evaluator,
                        numFolds=folds, foldCol="fold", seed=SEED, parallelism=folds)
    fold = F.pmod(F.xxhash64("location", "slot_no", F.lit(SEED + 1)), F.lit(folds)).cast("int")
    train = rows.where("is_train").withColumn("fold", fold)
    cv_model = cv.fit(train)
    std = cv_model.stdMetrics[0] if cv_model.stdMetrics else None
    return cv_model.bestModel, float(cv_model.avgMetrics[0]), float(std) if std is not None else None


def with_label_names(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_level", labels=labels).transform(scored)


def classifier_report(model: PipelineModel, rows: DataFrame, cv_mean: float, cv_std: float) -> DataFrame:
    """cv_mean, cv_std, test_accuracy, rows_train, rows_test."""
    scored = model.transform(rows.where(~F.col("is_train")))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label_idx")).cast("double")).alias("test_accuracy"))
    counts = rows.agg(F.count(F.when(F.col("is_train"), 1)).alias("rows_train"),
                      F.count(F.when(~F.col("is_train"), 1)).alias("rows_test"))
    return (acc.crossJoin(counts)
            .select(F.lit(cv_mean).alias("cv_mean"), F.lit(cv_std).cast("double").alias("cv_std"),
                    "test_accuracy", "rows_train", "rows_test"))


def classification_report(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Confusion counts with per-class precision, recall, F1 and support on the test rows."""
    scored = with_label_names(model, model.transform(rows.where(~F.col("is_train"))))
    pairs = (scored.groupBy(F.col("label"), F.col("predicted_level").alias("prediction"))
             .agg(F.count(F.lit(1)).alias("count")))
    support = pairs.groupBy("label").agg(F.sum("count").alias("support"))
    predicted = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("count").alias("_pred"))
    correct = pairs.where(F.col("label") == F.col("prediction")).select("label", F.col("count").alias("_ok"))
    per_class = (support.join(predicted, "label", "left").join(correct, "label", "left")
                 .select("label", "support",
                         F.coalesce(safe_div(F.col("_ok"), F.col("_pred")), F.lit(0.0)).alias("precision"),
                         F.coalesce(safe_div(F.col("_ok"), F.col("support")), F.lit(0.0)).alias("recall")))
    per_class = per_class.withColumn("f1", F.coalesce(safe_div(
        F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    return (pairs.join(per_class, "label")
            .select("label", "prediction", "count", "precision", "recall", "f1",
                    F.col("support").cast("bigint")))


def congestion_requests(features: DataFrame, other_locations: DataFrame) -> DataFrame:
    """Feature rows for every known location and every other location x the eight slots."""
    known = features.select("location", "location_volume").distinct()
    mean_volume = known.agg(F.avg("location_volume").alias("_mean"))
    unknown = with_scalars(other_locations.select("location").distinct()
                           .join(known.select("location"), "location", "left_anti"), mean_volume)
    base = (known.withColumn("known_location", F.lit(True))
            .unionByName(unknown.select("location", F.col("_mean").alias("location_volume"),
                                        F.lit(False).alias("known_location"))))
    slots = F.array(*[F.lit(s) for s in range(8)])
    angle = F.lit(2 * 3.141592653589793) * F.col("slot_no") / F.lit(8.0)
    s = F.col("slot_no")
    return (base.select("location", "known_location", "location_volume", F.explode(slots).alias("slot_no"))
            .select("location", "known_location", "slot_no", F.sin(angle).alias("time_sin"),
                    F.cos(angle).alias("time_cos"), s.isin(*PEAK_HOUR_SLOTS).cast("int").alias("is_peak_hour"),
                    s.isin(*NIGHT_SLOTS).cast("int").alias("is_night"),
                    s.isin(*RUSH_HOUR_SLOTS).cast("int").alias("is_rush_hour"),
                    F.coalesce(F.col("location_volume"), F.lit(0.0)).alias("location_volume")))


def predict_levels(model: PipelineModel, requests: DataFrame) -> DataFrame:
    scored = with_label_names(model, model.transform(requests))
    return scored.select("location", "slot_no", "known_location", "predicted_level")
