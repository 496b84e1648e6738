"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins at runtime from measured shuffle sizes
# (broadcasting a side only when its measured size is under the threshold) and splits skewed
# shuffle partitions; case-insensitive resolution matches how the raw exports name columns.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.caseSensitive": "false",
}


def local_session(app_name: str = "kpiflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC clock)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that write intermediate or published tables without an explicit output path put them
    under this folder, so that every executor sees them and they survive executor loss.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the whole cluster "
            "or pass explicit output paths"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is configured."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_dir(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    return "/".join([checkpoint_dir(spark), "kpiflow", *parts])


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Default output folder of a job reading the raw tables under ``root``: a folder under the
    shared working folder, one per input folder, so that reruns on the same input replace their
    own output and never mix with another input's."""
    key = hashlib.sha1(os.path.abspath(root).encode() if "://" not in root else root.encode()).hexdigest()[:12]
    return work_path(spark, *parts, key)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared working folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])
