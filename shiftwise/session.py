"""Spark session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job wants. AQE re-plans shuffles at run time (coalescing small
# partitions, splitting skewed join partitions); a UTC session keeps the
# zone-free timestamps of landed data stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming aggregate state (absences grow with the calendar) lives in
    # RocksDB, which keeps it off the JVM heap and spills to local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shiftwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the job defaults; ``master`` is only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, landed files and job tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach; without it a job there fails. In a local run a
    fresh local folder is made and registered as the checkpoint folder.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="shiftwise-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not context.getCheckpointDir():
        # DataFrame.checkpoint() writes to the context's folder; name the same one.
        context.setCheckpointDir(current)
    return current.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder, for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
