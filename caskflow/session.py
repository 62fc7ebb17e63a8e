"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "caskflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    On a cluster the master, memory and checkpoint folder come from the submit
    configuration; locally (tests, benchmarks) pass ``master='local[8]'``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it. Only a local session, as in
    tests, may leave it unset; a fresh local folder is then made and recorded in the session.
    On a cluster, executors could not share such a folder, so an unset one is an error.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        value = tempfile.mkdtemp(prefix="caskflow-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with the os module."""
    return path[len("file:"):] if path.startswith("file:") else path


def join_path(base: str, *parts: str) -> str:
    """Join storage path segments with '/', whatever the file system."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])

