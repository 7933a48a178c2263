"""Boosted trees against ``pyspark.ml``'s own, and what fitting them costs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from roadlens.operators import models as ML
from roadlens.operators.boosting import BoostedTrees
from roadlens.session import run_dir


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up points of three classes that overlap; one input never changes.
    rng = np.random.default_rng(5)
    points = [(i, int(a), float(b), 1.0, float((a + b + rng.integers(0, 4)) // 5))
              for i, (a, b) in enumerate(zip(rng.integers(0, 8, 400), rng.integers(0, 6, 400)))]
    return spark.createDataFrame(points, "id int, a int, b double, same double, y double").cache()


def test_same_predictions_as_spark(rows):
    inputs = ["a", "b", "same"]
    theirs = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), OneVsRest(
        featuresCol="features", labelCol="y", parallelism=3,
        classifier=GBTClassifier(featuresCol="features", labelCol="label", maxIter=6, maxDepth=3))]).fit(rows)
    ours = BoostedTrees(inputCols=inputs, labelCol="y", maxIter=6, maxDepth=3).fit(rows)
    want, got = (model.transform(rows).orderBy("id").collect() for model in (theirs, ours))
    assert [r.prediction for r in got] == [r.prediction for r in want]
    assert np.array([r.rawPrediction for r in got]) == pytest.approx(np.array([r.rawPrediction.toArray() for r in want]), rel=1e-6)
    assert len({r.prediction for r in got}) == 3


def test_rounds_start_no_jobs(spark, rows):
    found = (rows.withColumnsRenamed({"a": "slot_no", "b": "location_volume"})
             .select("*", F.col("y").cast("string").alias("label"), *[F.lit(0).alias(c) for c in ML.CONGESTION_FEATURES[1:-1]]))
    context = spark.sparkContext
    context.setJobGroup("boosting", "one fit")
    model = ML.boosted_classifier().fit(found)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("boosting")) < 30
    path = run_dir(spark, "test_boosting")
    model.write().save(path)
    again = PipelineModel.load(path)
    assert again.transform(found).orderBy("id").collect() == model.transform(found).orderBy("id").collect()
