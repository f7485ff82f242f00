"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock time, adaptive execution with skew
# handling and partition coalescing, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeshore",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    On a cluster, leave ``master`` unset so the launcher decides; pass
    ``shuffle_partitions`` sized so one shuffle partition fits an executor core
    (roughly input bytes / 128 MB), or keep AQE's coalescing to size them at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one. Only when nothing is configured, as in local tests, a fresh
    private folder is created and registered as the checkpoint folder. On a cluster,
    where executors could not read it, an unset folder raises ValueError.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
    local = tempfile.mkdtemp(prefix="lakeshore-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


def stable_output_dir(spark: SparkSession, name: str, *identity: str) -> str:
    """A folder that stays the same across runs for the same ``name`` and inputs, so a
    rerun replaces (or, partition by partition, refreshes) the earlier output."""
    import hashlib

    tag = hashlib.sha1("\x00".join(identity).encode()).hexdigest()[:12] if identity else "default"
    return f"{checkpoint_root(spark)}/tables/{name}-{tag}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open local test output."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
