"""Writing jobs, streams and approximate queries: round trips, restarts and error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadlens.operators.incidents import current_reports
from roadlens.plans import base, etl, incidents, jobs
from roadlens.session import run_dir
from roadlens.sources import store
from roadlens.sources.tables import read_table
from roadlens.streaming import incidents as S


def test_failed_publish_keeps_the_previous_version(spark, tiny_dir):
    out = run_dir(spark, "store_test")
    first = {r.table: r.rows for r in jobs.batch_etl(spark, tiny_dir, out).collect()}
    broken = {"slot_fact": base.slot_fact(spark, tiny_dir),
              "month_fact": base.month_fact(spark, tiny_dir).withColumn("x", F.raise_error(F.lit("boom")))}
    with pytest.raises(Exception):
        store.write_set(spark, out, broken)
    current = {r.table: r.rows for r in store.current_manifest(spark, out).collect()}
    assert current == first
    assert store.read_current(spark, out, "month_fact").count() == first["month_fact"]


def test_batch_etl_rerun_replaces_with_same_content(spark, tiny_dir):
    out = run_dir(spark, "etl_rerun")
    jobs.batch_etl(spark, tiny_dir, out)
    a = store.read_current(spark, out, "severity_fact")
    jobs.batch_etl(spark, tiny_dir, out)
    b = store.read_current(spark, out, "severity_fact")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert b.count() == base.severity_fact(spark, tiny_dir).count()


def test_mart_export_writes_headed_text_and_json(spark, tiny_dir):
    out = run_dir(spark, "mart_test")
    jobs.mart_export(spark, tiny_dir, out)
    counts = {r.table: r.rows for r in jobs.mart_export(spark, tiny_dir, out).collect()}     # a rerun replaces the files
    assert set(counts) == {"fact_time", "fact_month", "dim_location", "agg_location", "agg_slot", "agg_month", "kpi"}
    assert {name: spark.read.csv(f"{out}/{name}", header=True).count() for name in counts} == counts
    assert "risk_category" in spark.read.csv(f"{out}/dim_location", header=True).columns
    kpi = spark.read.json(f"{out}/kpi_json")
    assert kpi.count() == 1 and "peak_month" in kpi.columns


def test_stream_ingest_resumes_without_loss_or_double_counting(spark, tiny_dir):
    folder = run_dir(spark, "ingest_restart")
    log = read_table(spark, tiny_dir, "incident_log")
    src = f"{folder}/source"
    first, second = log.where(F.col("reported_time") < "2021-01-01"), log.where(F.col("reported_time") >= "2021-01-01")
    first.repartition(3).write.mode("append").parquet(src)
    S.start_ingest(S.incident_stream(spark, src, max_files_per_trigger=1), f"{folder}/store",
                   f"{folder}/checkpoint").awaitTermination()
    first_done = S.compact_ingested(spark, f"{folder}/store")
    assert first_done >= 0
    # More files arrive after the stop; the restarted stream picks up only those.
    second.repartition(3).write.mode("append").parquet(src)
    S.start_ingest(S.incident_stream(spark, src, max_files_per_trigger=2), f"{folder}/store",
                   f"{folder}/checkpoint").awaitTermination()
    want = current_reports(log)
    got = S.read_ingested(spark, f"{folder}/store")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert S.compact_ingested(spark, f"{folder}/store") > first_done
    got = S.read_ingested(spark, f"{folder}/store")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_slot_counts_restart_gives_same_counts(spark, tiny_dir):
    folder = run_dir(spark, "counts_restart")
    log = read_table(spark, tiny_dir, "incident_log")
    src = f"{folder}/source"
    log.where(F.col("reported_time") < "2021-06-01").repartition(2).write.mode("append").parquet(src)
    S.start_slot_counts(S.incident_stream(spark, src), f"{folder}/store", f"{folder}/checkpoint").awaitTermination()
    log.where(F.col("reported_time") >= "2021-06-01").repartition(2).write.mode("append").parquet(src)
    S.start_slot_counts(S.incident_stream(spark, src), f"{folder}/store", f"{folder}/checkpoint").awaitTermination()
    got = {r.window_start: r.reports for r in S.read_slot_counts(spark, f"{folder}/store").collect()}
    want = {r.w: r.n for r in log.where(F.col("occurred_time").isNotNull())
            .groupBy(F.window("occurred_time", "3 hours")["start"].alias("w"))
            .agg(F.countDistinct("incident_id").alias("n")).collect()}
    assert got == want


def test_merging_arrival_days_is_idempotent_and_order_free(spark, tiny_dir):
    log = read_table(spark, tiny_dir, "incident_log")
    days = [r.d.isoformat() for r in log.select(F.to_date("reported_time").alias("d")).distinct()
            .orderBy("d").limit(6).collect()]
    one_by_one = run_dir(spark, "merge_days")
    jobs.merge_arrival_days(spark, tiny_dir, days, one_by_one)
    jobs.merge_arrival_days(spark, tiny_dir, days[2:4], one_by_one)  # a rerun of two days
    at_once = run_dir(spark, "merge_all")
    arrived = log.where(F.to_date("reported_time").cast("string").isin(days))
    jobs.merge_reports_into_store(spark, arrived, at_once)
    a = store.read_current(spark, one_by_one, "current_reports")
    b = store.read_current(spark, at_once, "current_reports")
    want = current_reports(arrived)
    for got in (a, b):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_approx_quartiles_within_rank_error(spark, sf_dir):
    got = {r.slot_no: r for r in incidents.approx_quartiles(spark, sf_dir).collect()}
    fact = base.slot_fact(spark, sf_dir).where(~F.lower("location").contains("total"))
    values = {}
    for r in fact.select("slot_no", "accidents").collect():
        values.setdefault(r.slot_no, []).append(r.accidents)
    for slot, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, v in ((0.25, got[slot].p25), (0.5, got[slot].p50), (0.75, got[slot].p75)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks, "returned value must be a value of the slot"
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_bounds(spark, sf_dir):
    got = {r.column: r.distinct_estimate for r in etl.approx_distinct_profile(spark, sf_dir).collect()}
    log = read_table(spark, sf_dir, "incident_log")
    exact = log.agg(*[F.countDistinct(c).alias(c) for c in log.columns]).first()
    for c in log.columns:
        if exact[c] < 100:
            assert got[c] == exact[c]
        else:
            assert math.isclose(got[c], exact[c], rel_tol=0.05)


def test_upload_analysis_document(spark, sf_dir):
    doc = jobs.upload_analysis(spark, sf_dir).first()
    assert doc.validity.is_valid and doc.dataset_type == "traffic_accidents"
    assert doc.roles.date == "occurred_time" and doc.roles.location == "state"
    assert len(doc.months) <= 12 and len(doc.top_locations) <= 10
    assert [r.level for r in doc.activity_levels] and len(doc.forecast) in (0, 3)
    assert {r.rule for r in doc.recommendations}
