"""Spark session settings and the shared work folder.

The settings matter more than they look for this workload: change logs are small per key but
skewed (one listing can hold a large share of all changes), so adaptive execution must be on to
coalesce tiny shuffle partitions and split skewed join partitions at run time. Time handling is
pinned to UTC because every window in the library is a UTC calendar window.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lotstream", **conf: str) -> SparkSession:
    """A session with the library's settings; ``conf`` overrides or adds options."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting names storage every executor can reach, and the library keeps all
    of its intermediate tables, stream checkpoints and landing zones under it. Only when it is
    unset on a local master does the library create a folder of its own and register it; a
    cluster without the setting is an error, because executors don't share their own disks.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    alone = context.master == "local" or context.master.startswith("local[")
    if not (folder or context.getCheckpointDir() or alone):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="lotstream-"))
    return (folder or context.getCheckpointDir()).rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of one job."""
    path = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
