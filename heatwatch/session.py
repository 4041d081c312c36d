"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs.  Payload decoding keeps the last value of a
# repeated JSON key, as the devices' JSON library does; the session clock is
# UTC so that rendered timestamps match the stored keys.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


def ensure_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings that decoding and time keys depend on."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "heatwatch",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create a session configured for the jobs (AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Payload decoding is CPU-bound per byte: let adaptive coalescing keep
        # small shuffles spread over the cores instead of merging them into one task.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
        # Live rollups keep one state row per bucket; RocksDB holds it on local
        # disk (with a changelog in the checkpoint) rather than in executor memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**REQUIRED_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return ensure_settings(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  Only a
    local session without it gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        root = checkpoint if checkpoint else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="heatwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def stored_file(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, None if there is none; works for any
    path that Spark can read, with or without a scheme."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(hadoop_path) if files.exists(hadoop_path) else None


def is_single_file(spark: SparkSession, path: str) -> bool:
    status = stored_file(spark, path)
    return status is not None and status.isFile()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
