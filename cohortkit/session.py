"""Spark session helpers: a configured session and a shared working folder.

Jobs that cut lineage or keep incremental state write to the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_spark(master: str | None = None, app_name: str = "cohortkit",
              shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings every job here relies on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder (``spark.checkpoint.dir``).

    Where the setting is missing and Spark runs in local mode, a fresh
    temporary folder is created and registered; on a cluster the setting must
    be given, because a machine-local folder would not survive an executor loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="cohortkit-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``cohortkit`` importable in Python workers (once per application).

    Operators that run Python inside tasks (Arrow-batched map functions) call
    this; the package is zipped on the driver and distributed by Spark.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    import cohortkit

    package_dir = os.path.dirname(os.path.abspath(cohortkit.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cohortkit-pkg-"), "cohortkit.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
