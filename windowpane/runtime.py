"""Session helpers: the shared working folder and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Variant values built while parsing keep the last of repeated JSON keys, as
# JSON readers commonly do, instead of failing the row.
_PARSE_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_session(spark: SparkSession) -> None:
    """Apply the SQL settings that payload parsing depends on."""
    for key, value in _PARSE_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder, taken from ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream checkpoints and output
    tables below it, so it must be visible to every executor.  Only a local
    session without the setting gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder that all "
                "executors share before running windowpane jobs on a cluster")
        root = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="windowpane-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/windowpane/{job}-{uuid.uuid4().hex[:12]}"


def write_step(rows: DataFrame, folder: str) -> DataFrame:
    """Write one step of a job to a new folder and read it from there.

    Spark removes the step's shuffle files once it is written, instead of
    keeping them until the driver happens to collect its garbage.
    """
    spark = rows.sparkSession
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.parquet(folder)
