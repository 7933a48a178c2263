"""The severity classifier; all reports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roadlens.operators.incidents import SEVERITIES, current_reports
from roadlens.operators.severity import fit_severity, predicted_severity, severity_report, severity_rows
from roadlens.plans.severity import severity_classifier
from roadlens.sources.tables import SCHEMAS, read_table

BY_VEHICLE = {"Lorry": "Fatal", "Moped": "Grievous", None: "Minor", "Car": "Non-Injury"}


def reports(spark, rows):
    schema = SCHEMAS["incident_log"]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_severity_that_the_vehicle_decides(spark):
    pick, rows = random.Random(5), []
    for i in range(2000):
        vehicle = pick.choice(list(BY_VEHICLE))
        written = pick.choice([str.upper, str.lower, " {} ".format])(BY_VEHICLE[vehicle])
        rows.append({"incident_id": i, "reported_time": dt.datetime(2021, 1, 1), "vehicle_type": vehicle,
                     "state": pick.choice(["Norland", "norland ", None]), "mode": pick.choice(["Road", "Railway"]),
                     "occurred_time": pick.choice([None, dt.datetime(2020, 5, 1, pick.randrange(24))]),
                     "severity": pick.choice([written, written, written, None, "unclear"])})
    labelled = severity_rows(reports(spark, rows))
    model = fit_severity(labelled)
    scored = predicted_severity(model, labelled).collect()
    assert all(r.predicted == BY_VEHICLE[None if r.vehicle_type == "unknown" else r.vehicle_type[1:]] for r in scored)
    report = {r.severity: r for r in severity_report(predicted_severity(model, labelled)).collect()}
    assert list(sorted(report)) == sorted(SEVERITIES)
    assert sum(r.reports for r in report.values()) == sum(r.severity is not None for r in scored)
    assert all(r.precision == r.recall == r.f1 == 1 and 0.15 * r.reports < r.test_reports < 0.35 * r.reports for r in report.values())
    unseen = reports(spark, [{"incident_id": 1, "reported_time": dt.datetime(2021, 1, 1), "vehicle_type": "Tram"}])
    assert predicted_severity(model, severity_rows(unseen)).first().predicted in SEVERITIES


def test_undefined_figures_are_null(spark):
    scored = spark.createDataFrame([("Fatal", "Minor", False), ("Minor", "Minor", False), ("Grievous", "Minor", True)],
                                   "severity string, predicted string, is_train boolean")
    got = {r.severity: tuple(r)[1:] for r in severity_report(scored).collect()}
    assert got == {"Fatal": (1, 1, None, 0.0, None), "Minor": (1, 1, 0.5, 1.0, pytest.approx(2 / 3)),
                   "Grievous": (1, 0, None, None, None), "Non-Injury": (0, 0, None, None, None)}


def test_no_known_severity(spark):
    with pytest.raises(ValueError, match="known severity"):
        fit_severity(severity_rows(reports(spark, [{"incident_id": 1, "reported_time": dt.datetime(2021, 1, 1)}])))


def test_job_saves_model_and_predictions(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "job")
    report = severity_classifier(spark, tiny_dir, out).collect()
    current = current_reports(read_table(spark, tiny_dir, "incident_log"))
    known = F.lower(F.trim("severity")).isin([name.lower() for name in SEVERITIES])
    missing = current.where(~F.coalesce(known, F.lit(False))).count()
    predictions = spark.read.parquet(f"{out}/predictions")
    assert predictions.count() == missing and predictions.where(F.col("predicted").isin(SEVERITIES)).count() == missing
    assert sum(r.reports for r in report) + missing == current.count()
    again = predicted_severity(PipelineModel.load(f"{out}/model"), spark.read.parquet(f"{out}/rows"))
    assert again.join(predictions.withColumnRenamed("predicted", "saved"), "incident_id").where("predicted != saved").count() == 0
