"""Kafka topics as message logs.

A Kafka record carries ``partition``, ``offset``, ``timestamp`` and ``value``.
These map one to one onto the message-log layout the jobs read
(``source_partition, source_offset, received_at, payload``), so every job runs
on a topic as it does on a landed log.  Reading or writing a topic needs
Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Record headers with the position and time (microseconds) of the reading that a message came from.
ORIGIN_HEADERS = ["source_partition", "source_offset", "received_at"]


def _origin(name: str) -> Column:
    """An origin header's number; NULL when the record lacks it."""
    found = F.filter("headers", lambda header: header["key"] == name)
    return F.try_element_at(found, F.lit(1))["value"].cast("string").try_cast("long")


def as_message_log(records: DataFrame) -> DataFrame:
    """Kafka source rows as the message-log layout.

    A message that another job published keeps the position and time of its reading, which its headers tell.
    """
    partition, offset, time = F.col("partition"), F.col("offset"), F.col("timestamp").cast("timestamp")
    if "headers" in records.columns:
        told = [_origin(name) for name in ORIGIN_HEADERS]
        partition, offset = F.coalesce(told[0], partition), F.coalesce(told[1], offset)
        time = F.coalesce(F.timestamp_micros(told[2]), time)
    return records.select(
        partition.cast("int").alias("source_partition"),
        offset.cast("long").alias("source_offset"),
        time.alias("received_at"),
        F.col("value").cast("binary").alias("payload"),
    )


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic as a message log, from the earliest retained offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("includeHeaders", "true")
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return as_message_log(reader.load())


def as_topic_records(messages: DataFrame, key: str | None = "key", value: str = "payload") -> DataFrame:
    """Rows to publish: ``key`` (text, may be absent), ``value`` as bytes, and the reading's origin as headers."""
    cols = [F.col(value).cast("binary").alias("value")]
    if set(ORIGIN_HEADERS) <= set(messages.columns):
        origin = {**{name: F.col(name) for name in ORIGIN_HEADERS}, "received_at": F.unix_micros("received_at")}
        cols.append(F.array(*(
            F.struct(F.lit(name).alias("key"), told.cast("string").cast("binary").alias("value"))
            for name, told in origin.items())).alias("headers"))
    if key is not None and key in messages.columns:
        cols.insert(0, F.col(key).cast("binary").alias("key"))
    return messages.select(*cols)


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of messages (for example inside ``foreachBatch``)."""
    (as_topic_records(messages).write.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
