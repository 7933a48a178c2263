"""Uploads of any format with foreign column names; all tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from roadlens.operators import upload as U
from roadlens.plans import jobs
from roadlens.sources.tables import read_table

PLACES = ["Norland", "Sudland", "Ost Isle"]


@pytest.fixture(scope="module")
def log(spark):
    pick, rows = random.Random(3), []
    for i in range(400):
        day = dt.datetime(2021, 1, 1, 7, 30) + dt.timedelta(days=pick.randrange(300))
        rows.append((f"{i:03d}", day if i % 9 else None, pick.choice(["Norland", "SUDLAND ", "Ost Isle", None]),
                     pick.choice([1, 1, 2, 40, None]), pick.choice(['say "hi"; bye\nnow', " spaced ", "ü, x", ""])))
    return spark.createDataFrame(rows, "nr string, wann timestamp, wo string, cases int, note string")


@pytest.mark.parametrize("job", [jobs.upload_analysis])
def test_the_upload_is_read_once(spark, tiny_dir, monkeypatch, job):
    """After the first copy, no plan reads the uploaded file again."""
    plan = job(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "incident_log.parquet" not in plan and "description" not in plan


def test_cube_holds_every_row(spark, tiny_dir):
    log = read_table(spark, tiny_dir, "incident_log")
    cube, found = U.daily_cube(log, U.Roles.detect(log))
    assert cube.agg(found.number()).first()[0] == log.count()
