"""Names shared by every operator and the shared work folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# The three readings, in the fixed order every model and report uses.
FEATURES = ("humidity", "noise_level", "temperature")

# Key of the readings table: one reading per station and record time.
READING_KEY = ("station_id", "record_time")

# Columns of the readings log, in stored order.
READING_COLUMNS = (
    "station_id",
    "record_time",
    "humidity",
    "noise_level",
    "temperature",
    "is_outlier",
    "model_version",
    "batch_id",
)

# Earlier name of model_version in snapshots and backups.
LEGACY_VERSION_COLUMN = "mlflow_id"


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is read from the session (`spark.checkpoint.dir`); a job never picks a
    machine-local folder by itself.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session shares the local disk with its executors.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationwatch-"))
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
