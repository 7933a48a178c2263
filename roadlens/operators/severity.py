"""How severe an incident was, told from its circumstances.

All inputs are categories, so reports with the same circumstances and severity are one
weighted training row: the training set grows with the combinations, not with the reports.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, StringIndexerModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.semantics import safe_div
from roadlens.operators.incidents import SEVERITIES, current_reports
from roadlens.operators.models import hash_split
from roadlens.operators.tidy import strip

CIRCUMSTANCES = ["state", "mode", "road_category", "vehicle_type", "month", "slot"]


def severity_rows(reports: DataFrame) -> DataFrame:
    """``incident_id``, ``severity`` (null if not one of the four), the circumstances and ``is_train`` of current reports.

    Null is a circumstance of its own, ``unknown``; known ones start with ``=``.  Whether a
    report trains the model or tests it follows from its id.
    """
    current = current_reports(reports, columns=["severity", "occurred_time", *CIRCUMSTANCES[:4]])
    labels = F.create_map(*[F.lit(x) for name in SEVERITIES for x in (name.lower(), name)])

    def category(value: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("unknown"))

    values = {"state": F.lower(strip(F.col("state"))), "month": F.month("occurred_time"),
              "slot": F.floor(F.hour("occurred_time") / 3)}
    return hash_split(current.select(
        "incident_id", F.element_at(labels, F.lower(strip(F.col("severity")))).alias("severity"),
        *[category(values.get(c, F.col(c))).alias(c) for c in CIRCUMSTANCES]), ["incident_id"])


def fit_severity(rows: DataFrame) -> PipelineModel:
    """A multinomial logistic model of the labelled training rows.

    Circumstances that it never saw count as none of the known ones.
    """
    weighted = (rows.where(F.col("is_train") & F.col("severity").isNotNull())
                .groupBy("severity", *CIRCUMSTANCES).agg(F.count(F.lit(1)).cast("double").alias("reports")))
    if weighted.isEmpty():
        raise ValueError("no report for training has a known severity")
    indexed, encoded = [f"{c}_index" for c in CIRCUMSTANCES], [f"{c}_code" for c in CIRCUMSTANCES]
    return Pipeline(stages=[
        StringIndexerModel.from_labels(SEVERITIES, inputCol="severity", outputCol="label", handleInvalid="keep"),
        StringIndexer(inputCols=CIRCUMSTANCES, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(weightCol="reports", family="multinomial", regParam=1e-4, maxIter=60),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=[*SEVERITIES, SEVERITIES[-1]]),
    ]).fit(weighted)


def predicted_severity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the severity ``predicted`` from their circumstances."""
    return model.transform(rows).select(*rows.columns, "predicted")


def severity_report(scored: DataFrame) -> DataFrame:
    """Per severity: labelled and test reports, and precision, recall and F1 on the test reports (null where undefined)."""
    spark = scored.sparkSession
    names = spark.createDataFrame([(name,) for name in SEVERITIES], "severity string")
    tested = ~F.col("is_train")
    pairs = (scored.where(F.col("severity").isNotNull()).groupBy("severity", "predicted")
             .agg(F.count(F.lit(1)).alias("reports"), F.count_if(tested).alias("test_reports")))
    actual = pairs.groupBy("severity").agg(F.sum("reports").alias("reports"), F.sum("test_reports").alias("test_reports"), F.sum(
        F.when(F.col("severity") == F.col("predicted"), F.col("test_reports")).otherwise(0)).alias("right"))
    guessed = pairs.groupBy(F.col("predicted").alias("severity")).agg(F.sum("test_reports").alias("guessed"))
    precision, recall = safe_div(F.col("right"), F.col("guessed")), safe_div(F.col("right"), F.col("test_reports"))
    counted = names.join(actual, "severity", "left").join(guessed, "severity", "left").fillna(0)
    return (counted.select("severity", "reports", "test_reports", precision.alias("precision"), recall.alias("recall"))
            .withColumn("f1", safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))
