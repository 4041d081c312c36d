"""Replay-safe folder tables written one batch at a time.

Each batch lands in its own ``batch_id=<n>`` partition, written with dynamic
partition overwrite, so writing batch ``n`` again (a replayed micro-batch or a
re-run after a failure) replaces exactly what that batch wrote before and
never duplicates it.  Readers of earlier work filter on ``batch_id < n``,
which Spark prunes to the matching folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.session import stored_file

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, sort_within: list[str] | None = None,
                cluster_by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` of the folder table at ``path``.

    ``cluster_by`` range-partitions and sorts the batch on those columns
    before writing: each file then covers a contiguous run of their values, so
    Parquet min/max statistics let filters on the first column skip files and
    row groups, while a batch still writes one file per task (no small files
    per value).  A value holding most of the batch is split across tasks by
    the later columns.
    """
    out = df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
    if cluster_by:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(tasks, *cluster_by).sortWithinPartitions(*cluster_by)
    elif sort_within:
        out = out.sortWithinPartitions(*sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN).parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether any batch with rows has been written to the folder table at ``path``."""
    if stored_file(spark, path) is None:
        return False
    folder = spark._jvm.org.apache.hadoop.fs.Path(path, BATCH_COLUMN + "=*")
    return bool(folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder))


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything written to the folder table at ``path``; without any batch, no rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop(BATCH_COLUMN)


def read_batches(spark: SparkSession, path: str, before: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame | None:
    """All batches of a folder table (only those below ``before`` if given);
    None when nothing has been written yet.  ``schema`` fixes the column types,
    partition columns included (``batch_id`` is added when missing)."""
    if not exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        if BATCH_COLUMN not in schema.fieldNames():
            schema = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(int(before)))
    return df


# Batches after which a growing table is summed up anew.
SNAPSHOT_EVERY = 10


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def read_current(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame | None:
    """What the batches of a folder table (below ``before`` if given) amount to: the latest snapshot
    and the batches after it; None when nothing has been written yet."""
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    snapshot, folder = -1, spark._jvm.org.apache.hadoop.fs.Path(_snapshots(path), BATCH_COLUMN + "=*")
    for status in folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder) or []:
        told = int(status.getPath().getName().partition("=")[2])
        if before is None or told < before:
            snapshot = max(snapshot, told)
    changes = read_batches(spark, path, before, schema)
    if snapshot < 0:
        return changes
    summed = read_batches(spark, _snapshots(path), schema=schema).where(F.col(BATCH_COLUMN) == snapshot)
    return summed if changes is None else summed.unionByName(changes.where(F.col(BATCH_COLUMN) > snapshot))


def sum_up(spark: SparkSession, path: str, batch_id: int, schema: T.StructType | str,
           merge: Callable[[DataFrame], DataFrame], every: int = SNAPSHOT_EVERY) -> None:
    """After each ``every`` batches, store what ``merge`` makes of all batches so far as a snapshot.

    Readers then skip the batches that it covers.  A snapshot appears as a whole or not at all, so after a
    stop meanwhile they go on from the one before.
    """
    if (batch_id + 1) % every == 0:
        current = read_current(spark, path, schema, before=batch_id + 1)
        if current is not None:
            write_batch(merge(current).drop(BATCH_COLUMN), _snapshots(path), batch_id)
