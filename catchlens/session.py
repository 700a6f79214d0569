"""Spark session settings and the shared working folder.

The library itself never creates a session for a cluster job: callers pass
theirs in. ``local_session`` exists for tests, notebooks and the command line.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library relies on; cluster sessions should carry
# them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "catchlens") -> SparkSession:
    """A local session with the library's settings, for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and must be on
    shared storage; a cluster session without it is an error. Only a local
    session that names none (a local run or a test) gets a fresh local folder.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage for checkpoints and job output"
            )
        root = tempfile.mkdtemp(prefix="catchlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([root, *parts])


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A path under the checkpoint folder that no earlier run has used."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex}")


def source_tag(source_dir: str) -> str:
    """A short stable tag for a source folder, to keep per-source state apart."""
    import hashlib

    where = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(where.encode()).hexdigest()[:12]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
