"""Kafka records map onto the message-log layout and back (no broker needed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heatwatch.operators import ingest
from heatwatch.schemas import MESSAGE_LOG_SCHEMA
from heatwatch.sources.kafka import as_message_log, as_topic_records
from heatwatch.sources.messages import distinct_records
from heatwatch.streaming.jobs import StreamFolders, relay_stream


def test_topic_rows_decode_like_landed_logs(spark):
    ts = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    # made-up records shaped like the Kafka source's rows
    rows = [(None, b'{"location":"F","temperature":30,"humidity":70}', "raw", 3, 17, ts, 0),
            (None, b"{bad", "raw", 3, 18, ts, 0)]
    kafka_rows = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    log = as_message_log(kafka_rows)
    assert log.schema == MESSAGE_LOG_SCHEMA
    reasons = {r.source_offset: r.reason for r in ingest.reject_raw(distinct_records(log)).collect()}
    assert reasons == {18: "unreadable"}
    encoded = ingest.encode_readings(distinct_records(log)).withColumn("key", F.lit("F"))
    out = as_topic_records(encoded).collect()
    assert out[0].key == b"F" and b'"warning_level":2' in out[0].value


def test_jobs_read_a_stream_of_topic_records(spark, scratch):
    # made-up records in the layout of a topic
    schema = "partition int, offset long, timestamp timestamp, value binary"
    rows = [(0, i, dt.datetime(2024, 11, 15, 12, i), b"not a reading") for i in range(3)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/topic")
    folders = StreamFolders(f"{scratch}/job")
    relay_stream(spark, as_message_log(spark.readStream.schema(schema).parquet(f"{scratch}/topic")), folders)
    assert spark.read.parquet(folders.path("rejects")).count() == 3
