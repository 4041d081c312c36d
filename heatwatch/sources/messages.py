"""Message-log readers (batch and streaming) with an explicit schema.

A log holds ``source_partition, source_offset, received_at, payload``; a
record is identified by its position ``(source_partition, source_offset)``
and a record delivered twice repeats the whole row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from heatwatch.schemas import MESSAGE_KEY, MESSAGE_LOG_SCHEMA
from heatwatch.session import is_single_file


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed message log (Parquet file or folder)."""
    return spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(path)


def read_message_stream(spark: SparkSession, path: str | DataFrame,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed message log with the schema given up front.

    ``path`` may be a folder that files are added to, or a single Parquet
    file; a single file is streamed by watching its folder with a filter on
    its name.  A stream that has the message-log layout already, such as a
    topic's, is taken as it is.
    """
    if isinstance(path, DataFrame):
        return path.select(*MESSAGE_LOG_SCHEMA.names)
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record position; redelivered copies collapse into one.

    Copies repeat the whole row, so grouping on all four columns keeps one per
    position.  This plans as a partial hash aggregate before the shuffle: the
    copies of a record that sit in one input split collapse map-side, so even
    a record redelivered a great many times sends at most one row per split
    across the network, and the decoding that follows runs in the reduce
    stage of that single shuffle.
    """
    return log.dropDuplicates(MESSAGE_KEY + ["received_at", "payload"])
