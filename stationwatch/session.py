"""Session helpers: ship this package to the Python workers, in batches that suit texts."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import SparkSession

from stationwatch.config import new_work_path

_SHIPPED: set[str] = set()
# Each task holds a batch several times, in Spark and in Python. Spark's own 64 MB are too many for long texts.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make `stationwatch` importable by every Python worker of the session.

    The UDFs and broadcast model objects refer to this package, so executors
    need it. A zip of the package is written once per session under the shared
    folder and added with `addPyFile`; when the package is already installed
    on the workers this is harmless. Unless the session sets a size for the batches
    that workers get, it is lowered to 8 MB.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, "8m")
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = new_work_path(spark, "python-package")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    elif "://" in folder or folder.startswith(("hdfs:", "s3a:", "gs:", "abfss:")):
        # A cluster file system: the package is expected to be installed on
        # the workers (for example with --py-files at submit time).
        _SHIPPED.add(app)
        return
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "stationwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
