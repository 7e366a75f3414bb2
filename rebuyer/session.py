"""Session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast
# conversion behind a measured size, skew-join splitting, partition
# coalescing), ANSI-safe arithmetic through try_divide, and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app: str = "rebuyer", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this is storage every executor can reach, and it must be
    set. Only a local-mode session without one gets a fresh folder of its
    own under the system temporary folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts, uuid.uuid4().hex[:12])


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def scale_settings(
    total_bytes: int,
    split_bytes: int = 512 << 20,
    shuffle_bytes: int = 1 << 30,
    min_partitions: int = 8,
    max_partitions: int = 100_000,
) -> dict[str, str]:
    """Runtime SQL settings sized to the input: scan splits of
    ``split_bytes`` and about one shuffle partition per ``shuffle_bytes`` of
    input, capped at ``max_partitions`` so the number of shuffle blocks
    (map tasks x reduce partitions) stays manageable. Every shuffle is
    partially aggregated first, so reduce partitions receive much less than
    their share of the input; adaptive execution coalesces small partitions
    and splits skewed ones above five times the median."""
    partitions = min(max_partitions, max(min_partitions, -(-total_bytes // shuffle_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
    }


def apply_scale_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Measure the input folder and set :func:`scale_settings` on the
    session; returns what was set."""
    settings = scale_settings(input_bytes(spark, data_dir))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
