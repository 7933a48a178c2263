"""Training job of the severity classifier, which also fills in missing severities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import severity as SV
from roadlens.session import run_dir
from roadlens.sources.tables import read_table


def severity_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the model on the incident log, judge it per severity and fill in what is missing.

    Writes under ``out`` (default: a new run folder): rows/ (the inputs), model/,
    predictions/ (``incident_id`` and ``predicted`` of every unlabelled report) and report/,
    which is returned.
    """
    out = out or run_dir(spark, "severity_classifier")
    SV.severity_rows(read_table(spark, root, "incident_log")).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    model = SV.fit_severity(rows)
    model.write().save(f"{out}/model")
    (SV.predicted_severity(model, rows.where("severity IS NULL")).select("incident_id", "predicted")
     .write.parquet(f"{out}/predictions"))
    SV.severity_report(SV.predicted_severity(model, rows.where("severity IS NOT NULL"))).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
