"""Own files, cleaned reports, place names and forecasts on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from roadlens.functions.semantics import parse_day
from roadlens.operators import models as ML
from roadlens.operators.incidents import assessed_reports
from roadlens.operators.reconcile import location_crosswalk
from roadlens.operators.timeseries import forecast_features
from roadlens.plans import base, etl, jobs, models
from roadlens.sources import store
from roadlens.sources.tables import SCHEMAS, read_table


def test_text_dates(spark):
    cases = {"2021-03-09": dt.date(2021, 3, 9), " 09/03/2021 ": dt.date(2021, 3, 9), "09-mAr-2021": dt.date(2021, 3, 9),
             "2021-02-30": None, "31/04/2021": None, "09-Mrz-2021": None, "9/3/2021": None, "soon": None, "": None, None: None}
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    got = {r.text: r.day for r in rows.select("text", parse_day(rows.text).alias("day")).collect()}
    assert got == cases


def test_assessed_reports(spark):
    early, late = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
    rows = [dict(incident_id=1, reported_time=early, occurred_time=early, state="Old", accidents=-1),
            dict(incident_id=1, reported_time=late, occurred_time=early, state="  New ", accidents=1, severity=" FATAL "),
            dict(incident_id=2, reported_time=late, incident_date="05-Feb-2022", state=" ", injured=-2, severity="bad"),
            dict(incident_id=3, reported_time=late, incident_date="yesterday", state="New")]
    schema = SCHEMAS["incident_log"]
    got = {r.incident_id: r for r in assessed_reports(
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows + rows], schema)).collect()}
    assert (got[1].event_date, got[1].location, got[1].severity, got[1].problems) == (dt.date(2022, 1, 1), "new", "Fatal", [])
    assert (got[2].event_date, got[2].severity, got[2].problems) == (dt.date(2022, 2, 5), None, ["no location", "negative count"])
    assert got[3].problems == ["no date"] and len(got) == 3


def test_clean_and_quarantined_reports_are_all_reports(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "reports")
    every = jobs.clean_incident_reports(spark, tiny_dir, out)
    assert every.count() == read_table(spark, tiny_dir, "incident_log").select("incident_id").distinct().count()
    assert store.read_current(spark, out, "clean").where("size(problems) > 0").isEmpty()
    assert store.read_current(spark, out, "quarantine").where("size(problems) = 0").isEmpty()


def test_nearest_place_names(spark):
    names = lambda *labels: spark.createDataFrame([(x,) for x in labels], "place string")
    got = location_crosswalk(names("Arlen", "Borlen", "Total", None), {"log": names(" ARLEN", "ARLEN", "Corlen", "Borlen", "", None, "Sub-total")})
    assert sorted(map(tuple, got.collect())) == [("log", "ARLEN", 2, "Arlen", 0), ("log", "Corlen", 1, "Borlen", 1)]
    assert location_crosswalk(names(), {"log": names("X")}).first()[2:] == (1, None, None)


def test_roles_follow_the_file(spark, tmp_path, tiny_dir):
    for name in etl.INPUT_TABLES:
        table = read_table(spark, tiny_dir, name).limit(3)
        (table.withColumnRenamed("accidents", "wrecks") if name == "incident_log" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    columns = {r.column for r in etl.detect_roles(spark, str(tmp_path)).where("table = 'incident_log'").collect()}
    assert "wrecks" in columns and "accidents" not in columns


def test_backtest_never_sees_the_year_it_forecasts(spark, tiny_dir, tmp_path):
    got = models.forecast_backtest(spark, tiny_dir, out=str(tmp_path / "back"))
    assert {r["count"] for r in got.groupBy("location").count().collect()} == {12}
    errors = {r.method: r for r in spark.read.parquet(str(tmp_path / "back" / "errors")).collect()}
    assert set(errors) == {"naive", "linear", "forest"} and all(0 <= r.mae <= r.rmse for r in errors.values())
    assert got.where("actual is null or naive is null or linear is null or forest is null").isEmpty()


def test_forest_forecast_of_twelve_months_starts_like_that_of_three(spark, tiny_dir):
    grid = base.month_grid(spark, tiny_dir)
    rows = ML.forecast_rows(forecast_features(grid))
    model = ML.fit(ML.forest_pipeline(), rows)
    long, short = (sorted(map(tuple, ML.recursive_forecast(model, grid, steps).collect())) for steps in (12, 3))
    assert [r for r in long if r[1] <= 3] == short and len(long) == 4 * len(short)
    low, high = rows.where("is_train").selectExpr("min(label)", "max(label)").first()
    assert all(low - 0.5 <= r[4] <= high + 0.5 for r in long)


def test_congestion_importance(spark, tiny_dir):
    first = models.congestion_importance(spark, tiny_dir).collect()
    assert [r["rank"] for r in first] == list(range(1, 8)) and sum(r.importance for r in first) == pytest.approx(1)
    assert models.congestion_importance(spark, tiny_dir).collect() == first
