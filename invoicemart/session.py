"""Session helpers: a tuned SparkSession for local runs and the shared state folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC dates and adaptive execution (runtime re-planning,
# partition coalescing, skew-join splitting). Invoice lines take about 8 bytes each in a file and
# 200 in a sort, so tasks are given less of a file or a shuffle than Spark's defaults.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "invoicemart",
    shared_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults, for scripts and tests.

    ``shared_dir`` is the folder for stored tables and checkpoints, which the driver and
    all executors must reach; jobs that only read need none.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", os.environ.get("INVOICEMART_DRIVER_MEMORY", "8g"))
    )
    if shared_dir:
        builder = builder.config("spark.checkpoint.dir", shared_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the settings the jobs need on a session the caller created."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def state_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints: the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "this job stores tables: start the session with spark.checkpoint.dir set to a folder "
            "that the driver and all executors share"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared state root for one run of ``job``."""
    return f"{state_root(spark)}/invoicemart/{job}-{uuid.uuid4().hex[:12]}"


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A fingerprint of the files under ``paths`` by name, size and time of change; none is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "-".join(map(str, found))


def job_dir(spark: SparkSession, job: str, data_dir: str, fixed_inputs: tuple[str, ...] = ()) -> str:
    """The lasting folder of ``job`` for the inputs in ``data_dir``; a later run finds it again.

    What a job keeps may rest on tables that it takes as fixed. With these in
    ``fixed_inputs``, new data in one of them leads to a new folder and a fresh start.
    """
    source = data_dir.rstrip("/")
    if fixed_inputs:
        source += input_version(spark, [f"{source}/{table}.parquet" for table in fixed_inputs])
    place = hashlib.md5(source.encode()).hexdigest()[:12]
    return f"{state_root(spark)}/invoicemart/{job}/{place}"
