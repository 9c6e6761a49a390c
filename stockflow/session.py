"""Spark session defaults and the shared folder the jobs write their layers to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. AQE coalesces small shuffles and splits skewed
# join partitions at run time; the UTC time zone keeps DATE arithmetic stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings for a large cluster with ``total_cores`` executor cores.

    Shuffles start with about three partitions per core and AQE coalesces
    them towards 128 MB each, so neither small nor huge stages need tuning;
    a shuffle partition five times the median and over 256 MB counts as
    skewed and is split on joins; scans split files into 256 MB pieces. The
    broadcast limit stays at Spark's own size-checked threshold.
    """
    partitions = str(max(3 * total_cores, 200))
    return {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
    }


def build_session(
    app_name: str = "stockflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="stockflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """Layer root for the tables built from the feeds in ``source_dir``.

    Each source folder gets its own root under the shared folder, so two data
    sets never overwrite each other's layers.
    """
    key = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(key.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/lake-{digest}"
