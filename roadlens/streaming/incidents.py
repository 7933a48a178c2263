"""Structured Streaming over arriving incident-report files.

Every sink is a ``foreachBatch`` that overwrites one folder per micro-batch id, so a
batch replayed after a failure or restart replaces its own output instead of adding
to it; the checkpoint records which batches are done.  Results are resolved from
the batch folders:

* ingest: per report id the latest version over all batches (a max-by merge);
* slot counts: per window the count of the latest batch that updated it (update
  mode emits running totals);
* slot anomalies: each batch stores the versions of reports that it brought and the
  counts of all cells after it, so a correction moves its report to another cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.semantics import round_half_even, safe_div, with_scalars
from roadlens.operators.incidents import current_reports
from roadlens.operators.revisions import add_changes, cell_changes, new_versions, placed_reports
from roadlens.session import use_utc
from roadlens.sources.store import exists
from roadlens.sources.tables import SCHEMAS

WINDOW = "3 hours"
WATERMARK = "180 days"


def incident_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving incident-report files (parquet) under ``path`` with the declared schema."""
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS["incident_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _batch_writer(target: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    return write


def _run(stream: DataFrame, mode: str, target: str, checkpoint: str, transform,
         available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(target, transform)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert arriving reports: each batch stores its latest version per report id."""
    return _run(stream, "append", target, checkpoint, current_reports, available_now)


def _stored(spark: SparkSession, target: str, schema) -> DataFrame:
    """Every stored micro-batch with its id as the ``batch`` partition column."""
    return spark.read.option("basePath", target).schema(schema).parquet(f"{target}/batch=*")


def _batches(spark: SparkSession, target: str, after: int = -1) -> DataFrame:
    schema = T.StructType(SCHEMAS["incident_log"].fields + [T.StructField("batch", T.LongType())])
    return _stored(spark, target, schema).where(F.col("batch") > after).drop("batch")


def _latest_snapshot(spark: SparkSession, target: str) -> int:
    """Highest batch id folded into a published snapshot, or -1."""
    if not exists(spark, f"{target}/snapshots/_published"):
        return -1
    marks = spark.read.schema("upto bigint").json(f"{target}/snapshots/_published/*")
    row = marks.agg(F.max("upto").alias("upto")).first()
    return -1 if row is None or row["upto"] is None else int(row["upto"])


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Current reports: the newest snapshot merged with every batch stored after it."""
    upto = _latest_snapshot(spark, target)
    newer = _batches(spark, target, upto)
    if upto < 0:
        return current_reports(newer)
    snapshot = spark.read.schema(SCHEMAS["incident_log"]).parquet(f"{target}/snapshots/upto={upto}")
    return current_reports(snapshot.unionByName(newer))


def compact_ingested(spark: SparkSession, target: str) -> int:
    """Fold every stored batch into a new snapshot of the current reports.

    Reads then touch one snapshot plus the batches written since, instead of every
    batch ever written.  The snapshot is published (a marker written after it) only
    once complete, so a failed compaction leaves reads on the previous snapshot.
    Returns the highest batch id folded in.
    """
    schema = T.StructType(SCHEMAS["incident_log"].fields + [T.StructField("batch", T.LongType())])
    upto = _stored(spark, target, schema).agg(F.max("batch").alias("b")).first()["b"]
    if upto is None or upto <= _latest_snapshot(spark, target):
        return _latest_snapshot(spark, target)
    current = read_ingested(spark, target)
    current.write.mode("overwrite").parquet(f"{target}/snapshots/upto={upto}")
    spark.createDataFrame([(int(upto),)], "upto bigint").coalesce(1).write.mode("overwrite") \
        .json(f"{target}/snapshots/_published/upto={upto}")
    return int(upto)


def slot_window_counts(stream: DataFrame) -> DataFrame:
    """Distinct report ids per 3-hour event-time window (UTC), watermarked."""
    return (stream.where(F.col("occurred_time").isNotNull())
            .withColumn("window_start", F.window("occurred_time", WINDOW)["start"])
            .withWatermark("window_start", WATERMARK)
            .dropDuplicates(["incident_id", "window_start"])
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("reports")))


def start_slot_counts(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain window counts; each batch stores the windows it updated with their totals."""
    return _run(slot_window_counts(stream), "update", target, checkpoint, lambda b: b, available_now)


def read_slot_counts(spark: SparkSession, target: str) -> DataFrame:
    """Per window the total emitted by the latest batch that updated it."""
    stored = _stored(spark, target, "window_start timestamp, reports bigint, batch bigint")
    return (stored.groupBy("window_start").agg(F.max_by("reports", "batch").alias("reports"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 3 HOURS")).alias("window_end"),
                    F.col("reports").cast("bigint")))


def start_slot_anomalies(stream: DataFrame, baseline: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep current reports per location and slot, set against the shares of ``baseline`` in every batch.

    The sink keeps what it needs in ``target``: a replayed batch reads the batches before it and
    replaces its own folders.  The lookup reads the ids of all stored versions, so a trigger
    should bring many reports at a time.
    """
    spark = baseline.sparkSession
    shares = spark.createDataFrame(baseline.collect(), baseline.schema)    # eight rows

    def write(batch: DataFrame, batch_id: int) -> None:
        session, counts = batch.sparkSession, None
        versions, path = placed_reports(batch), f"{target}/versions"
        schema = T.StructType([*versions.schema.fields, T.StructField("previous", versions.schema["cell"].dataType)])
        known = None
        if batch_id > 0:
            stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
            known = _stored(session, path, stored).where(F.col("batch") < batch_id)
            counts = session.read.parquet(f"{target}/cells/batch={batch_id - 1}")
        new_versions(versions, known).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        by = ["location", "slot_no"]
        changes = cell_changes(session.read.schema(schema).parquet(f"{path}/batch={batch_id}"), *by)
        (slot_deviations(add_changes(counts, changes, by), shares)
         .write.mode("overwrite").parquet(f"{target}/cells/batch={batch_id}"))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()


def slot_deviations(counts: DataFrame, shares: DataFrame) -> DataFrame:
    """All eight slots of every location with a report: counts, and how far reports lie from the location's total x slot share."""
    kept = ["reports", "accidents", "injured", "deaths"]
    by_slot = F.map_from_entries(F.collect_list(F.struct("slot_no", F.struct(*kept))))
    cells = (counts.groupBy("location").agg(by_slot.alias("cells"), F.sum("reports").alias("total"))
             .join(F.broadcast(shares)))
    expected = F.col("total") * F.col("share")
    return (cells.select("location", "slot_no", *[F.coalesce(F.col("cells")[F.col("slot_no")][c], F.lit(0)).alias(c) for c in kept],
                         expected.alias("expected"))
            .withColumn("deviation", round_half_even(
                safe_div(F.col("reports") - F.col("expected"), F.col("expected")) * 100.0, 2)))


def read_slot_anomalies(spark: SparkSession, target: str, high: float = 100.0, low: float = -50.0) -> DataFrame:
    """Cells that deviate strongly after the latest batch."""
    cells = "location string, slot_no int, reports bigint, expected double, deviation double"
    if not exists(spark, f"{target}/cells"):
        return spark.createDataFrame([], cells)
    stored = _stored(spark, f"{target}/cells", f"{cells}, batch bigint")
    latest = stored.agg(F.max("batch")).first()[0]
    return (stored.where((F.col("batch") == latest) & ((F.col("deviation") > high) | (F.col("deviation") < low)))
            .drop("batch"))


def slot_share_baseline(location_slot: DataFrame) -> DataFrame:
    """share(s) = national slot total / sum of all slots (unrounded), eight rows."""
    totals = location_slot.groupBy("slot_no").agg(F.sum("accidents").alias("_t"))
    grand = totals.agg(F.sum("_t").alias("_g"))
    return with_scalars(totals, grand).select("slot_no", safe_div(F.col("_t"), F.col("_g")).alias("share"))
