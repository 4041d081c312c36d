"""Topics that join streaming jobs: one job publishes messages, others read them as they arrive.

A message keeps the log position and time of the reading it came from, whatever it passes through.  So a
reader recognises a message that a repeated batch published again, and time keys stay those of the reading.
Both kinds of topic have ``read`` and ``publish``; a job takes whichever it is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.schemas import ARRIVAL_ORDER, MESSAGE_LOG_SCHEMA
from heatwatch.sources import batches
from heatwatch.sources.kafka import read_topic_stream, write_topic


@dataclass(frozen=True)
class FolderTopic:
    """Messages in a folder of Parquet files, which every executor and the driver can reach."""

    path: str

    def read(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """All messages, then those that arrive."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
        # A repeated batch replaces its files.  A reader that has not reached the old ones yet passes over
        # them and finds the same messages in the new ones.
        reader = (spark.readStream.schema(MESSAGE_LOG_SCHEMA)
                  .option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.path)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Add a batch.  Files in the order of their names hold each key's messages in the order of arrival."""
        rows = messages.select("key", *ARRIVAL_ORDER, F.col("payload").cast("binary").alias("payload"))
        batches.write_batch(rows, self.path, batch_id, cluster_by=["key", *ARRIVAL_ORDER])


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of a Kafka cluster; needs Spark's Kafka connector."""

    servers: str
    name: str

    def read(self, spark: SparkSession, max_offsets_per_trigger: int | None = None) -> DataFrame:
        return read_topic_stream(spark, self.servers, self.name, max_offsets_per_trigger)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Send a batch.  The messages of one key go to one partition of the topic, so one task sends them."""
        write_topic(messages.repartition("key").sortWithinPartitions(*ARRIVAL_ORDER), self.servers, self.name)
