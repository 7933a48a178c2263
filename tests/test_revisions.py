"""Counts under corrections that move and remove reports; all reports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens.operators.revisions import CELL, COUNTS
from roadlens.plans import incident_mart
from roadlens.sources import store
from roadlens.sources.tables import SCHEMAS
from roadlens.streaming import incidents as S

START = dt.datetime(2021, 3, 1)


@pytest.fixture(scope="module")
def versions():
    """Rows of 60 reports, sent up to five times in ten days: moved, removed, brought back, repeated."""
    pick, rows = random.Random(7), []
    for report in range(60):
        for sent in sorted(pick.sample(range(10 * 24), pick.randint(1, 5))):
            row = {"incident_id": report, "reported_time": START + dt.timedelta(hours=sent),
                   "occurred_time": pick.choice([None, *[START - dt.timedelta(hours=h) for h in (2, 9, 400)]]),
                   "state": pick.choice(["Norland", " norland ", "Sudland", "", None]),
                   "accidents": pick.choice([None, 1, 2]), "deaths": pick.randint(0, 2)}
            rows += [row] * pick.randint(1, 2)
    return rows


def table(spark, rows):
    schema = SCHEMAS["incident_log"]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def counted(rows) -> dict:
    """Reports, accidents and deaths by cell, from the latest version of each report."""
    latest = {row["incident_id"]: row for row in sorted(rows, key=lambda row: row["reported_time"])}
    cells = {}
    for row in latest.values():
        place, at = (row["state"] or "").strip().lower(), row["occurred_time"]
        if place and at:
            cells.setdefault((place, at.date().replace(day=1), at.hour // 3), Counter()).update(
                reports=1, accidents=row["accidents"] or 0, deaths=row["deaths"])
    return {cell: (c["reports"], c["accidents"], c["deaths"]) for cell, c in cells.items()}


def stored(mart) -> dict:
    rows = mart.select(*CELL, "reports", *COUNTS).collect()
    assert len({tuple(r[c] for c in CELL) for r in rows}) == len(rows)
    return {tuple(r[c] for c in CELL): (r.reports, r.accidents, r.deaths) for r in rows}


def test_mart_equals_a_fresh_one_after_every_day(spark, versions, tmp_path, monkeypatch):
    monkeypatch.setattr(incident_mart, "MOST_PARTS", 3)
    out = str(tmp_path / "mart")
    for day in range(10):
        start = START + dt.timedelta(days=day)
        arrived = [row for row in versions if start <= row["reported_time"] < start + dt.timedelta(days=1)]
        mart = incident_mart.refresh_incident_mart(spark, table(spark, arrived), out)
        assert stored(mart) == counted([row for row in versions if row["reported_time"] < start + dt.timedelta(days=1)])
        if day % 4 == 3:
            assert stored(incident_mart.refresh_incident_mart(spark, table(spark, arrived), out)) == stored(mart)
    again = incident_mart.refresh_incident_mart(spark, table(spark, versions), out)
    assert stored(again) == counted(versions)
    at_once = incident_mart.refresh_incident_mart(spark, table(spark, versions), str(tmp_path / "other"))
    assert stored(at_once) == counted(versions)


def test_failed_day_leaves_the_last_mart(spark, versions, tmp_path):
    out = str(tmp_path / "mart")
    first, rest = versions[:50], versions[50:]
    incident_mart.refresh_incident_mart(spark, table(spark, first), out)
    broken = table(spark, rest).withColumn("deaths", F.raise_error(F.lit("unreadable")).cast("int"))
    with pytest.raises(Exception, match="unreadable"):
        incident_mart.refresh_incident_mart(spark, broken, out)
    assert stored(store.read_current(spark, out, "mart")) == counted(first)
    assert stored(incident_mart.refresh_incident_mart(spark, table(spark, rest), out)) == counted(versions)


@pytest.mark.parametrize("files", [1, 4])
def test_streamed_counts_don_t_depend_on_the_batches(spark, versions, tmp_path, files):
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    rows = list(versions)
    random.Random(files).shuffle(rows)
    for part in range(files):
        table(spark, rows[part::files]).coalesce(1).write.mode("append").parquet(source)
    shares = spark.createDataFrame([(slot, 0.125) for slot in range(8)], "slot_no int, share double")
    S.start_slot_anomalies(S.incident_stream(spark, source, max_files_per_trigger=1), shares, target,
                           str(tmp_path / "checkpoint")).awaitTermination()
    reports = Counter()
    for (place, _, slot), (n, *_) in counted(versions).items():
        reports[place, slot] += n
    totals = Counter()
    for (place, _), n in reports.items():
        totals[place] += n
    want = {}
    for place, total in totals.items():
        for slot in range(8):
            off = round((reports[place, slot] - total / 8) / (total / 8) * 100, 2)
            if off > 100 or off < -50:
                want[place, slot] = reports[place, slot], total / 8, off
    got = {(r.location, r.slot_no): (r.reports, r.expected, r.deviation) for r in S.read_slot_anomalies(spark, target).collect()}
    assert got == want and want


def test_stream_without_reports(spark, tmp_path):
    assert S.read_slot_anomalies(spark, str(tmp_path)).collect() == []
