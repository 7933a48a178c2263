"""Session construction and the shared work folder.

Jobs that write tables or stream checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, object store); it is read from the session and never invented there.  Only a
local-mode session without the setting gets a fresh temporary folder, which is what
tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "roadlens", extra: dict | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Session with the settings every roadlens job assumes (UTC, AQE, no UI).

    ``rocksdb_state`` keeps streaming state (the report-id deduplication of the
    window counts holds every id seen within the 180-day watermark) in RocksDB off
    the JVM heap, which is what a long-running stream over the full report volume
    needs; small local runs are faster with the default in-memory store.
    """
    extra = dict(extra or {})
    if rocksdb_state:
        extra.setdefault("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder (and the
    setting is recorded on the session); any other session must name it.
    """
    current = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set: name a shared folder for tables and checkpoints")
    # The setting is fixed at startup; a running local context takes the folder directly.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def use_utc(spark: SparkSession) -> None:
    """Interpret timestamps in UTC: hours, dates, months and windows of event times.

    Incident times are instants and every calendar rule of the analyses is stated in
    UTC, so a session started with another time zone is switched before any plan on
    timestamps is built (the zone is fixed into expressions when they are analysed).
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the roadlens package importable by Python workers (once per application).

    Operators that run Python inside tasks (``applyInPandas``, ``mapInPandas``) need
    it there.  Only local-mode sessions are handled here (the zip is built in a local
    temporary folder); a cluster deployment ships the package with ``--py-files``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadlens-pkg-"), "roadlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared work folder."""
    return f"{shared_dir(spark)}/roadlens/{job}/run-{uuid.uuid4().hex}"
