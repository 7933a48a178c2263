"""Named streaming queries: run the stream over the incident log until it is drained.

Each run gets its own checkpoint and output folder under the shared work folder, so
the result reflects the whole table; restarting a stopped run with the same folders
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import facts
from roadlens.plans import base
from roadlens.session import run_dir
from roadlens.sources.tables import table_path
from roadlens.streaming import incidents as S


def incident_files(root: str) -> str:
    """Glob naming the incident-log file(s) of a data folder as a stream source."""
    return table_path(root, "incident_log").replace(".parquet", "[.]parquet")


def stream_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Current reports after streaming the whole incident log through the upsert sink."""
    folder = folder or run_dir(spark, "stream_ingest")
    S.start_ingest(S.incident_stream(spark, incident_files(root)), f"{folder}/store",
                   f"{folder}/checkpoint").awaitTermination()
    return S.read_ingested(spark, f"{folder}/store")


def stream_slot_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Distinct reports per 3-hour event-time window after the stream drains."""
    folder = folder or run_dir(spark, "stream_slot_counts")
    S.start_slot_counts(S.incident_stream(spark, incident_files(root)), f"{folder}/store",
                        f"{folder}/checkpoint").awaitTermination()
    return S.read_slot_counts(spark, f"{folder}/store")


def stream_slot_anomalies(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Location-slot report counts deviating from the published slot shares."""
    folder = folder or run_dir(spark, "stream_slot_anomalies")
    baseline = S.slot_share_baseline(facts.location_slot(base.slot_fact(spark, root)))
    S.start_slot_anomalies(S.incident_stream(spark, incident_files(root)), baseline, f"{folder}/store",
                           f"{folder}/checkpoint").awaitTermination()
    return S.read_slot_anomalies(spark, f"{folder}/store")
