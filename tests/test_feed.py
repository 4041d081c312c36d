"""The live feed: stages side by side, stopped and restarted, lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from heatwatch.plans import jobs
from heatwatch.schemas import FACT_COLUMNS, FACT_SCHEMA, MESSAGE_LOG_SCHEMA
from heatwatch.sources import batches, ledger
from heatwatch.sources.kafka import as_message_log, as_topic_records
from heatwatch.sources.warehouse import scan_facts, table_path
from heatwatch.streaming import jobs as streams
from heatwatch.streaming.feed import LiveFeed
from tests.compare import assert_same_rows

BASE = dt.datetime(2024, 6, 1)


def _arrive(spark, log: str, numbers) -> None:
    """Land made-up raw readings in a log that a feed is reading."""
    rows = []
    for i in numbers:
        body = {"location": ["F", "M", "MZ"][i % 3], "temperature": 20 + i % 30, "humidity": 30 + i % 60}
        payload = b"{broken" if i % 10 == 7 else json.dumps({} if i % 10 == 8 else body).encode()
        rows.append((i % 2, i, BASE + dt.timedelta(minutes=i), payload))
    spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).coalesce(2).write.mode("append").parquet(log)


def test_stages_stop_and_restart_without_loss_or_repeats(spark, scratch):
    log = os.path.join(scratch, "log")
    _arrive(spark, log, range(20))
    existing = spark.createDataFrame([(41, "F", 1.0, 2.0, 3.0, dt.date(2024, 1, 1), "00:00:00", 0)], FACT_SCHEMA)
    feed = LiveFeed(spark, log, existing, os.path.join(scratch, "feed"), trigger_seconds=1)
    running = feed.start()
    assert sorted(running) == ["enrich", "load", "relay"] and all(query.isActive for query in running.values())
    feed.drain()
    for i, stage in enumerate(("relay", "enrich", "load")):
        feed.stop(stage)
        _arrive(spark, log, [*range(20 + 20 * i, 40 + 20 * i), *range(5 + i, 15)])  # the latter are delivered again
        for other in {"relay", "enrich", "load"} - {stage}:
            feed.running[other].processAllAvailable()
        feed.start(stage)
        feed.drain()
    feed.stop()
    again = LiveFeed(spark, log, existing, os.path.join(scratch, "feed"), trigger_seconds=1)  # as after a crash
    again.start()
    _arrive(spark, log, [80, 81, 3, 3])
    again.drain()
    again.stop()
    good = [i for i in range(82) if i % 10 not in (7, 8)]
    facts = again.fact_table().collect()
    assert sorted(row.id for row in facts) == [41, *range(42, 42 + len(good))]
    minutes = sorted((row.date_id, row.time_id) for row in facts if row.id > 41)
    stamps = [BASE + dt.timedelta(minutes=i) for i in good]
    assert minutes == [(stamp.date(), f"{stamp:%H:%M}:00") for stamp in stamps]
    reasons = {stage: sorted(row.reason for row in again.rejects(stage).collect()) for stage in ("relay", "enrich", "load")}
    assert reasons == {"relay": ["unreadable"] * 8, "enrich": ["missing_field"] * 8, "load": []}


@pytest.mark.parametrize("job", [streams.relay_stream, streams.enrich_stream])
def test_published_texts_are_written_once(spark, scratch, job):
    """A topic may read the messages several times, as for sorting; that must not decode the payloads again."""
    log = os.path.join(scratch, "log")
    _arrive(spark, log, range(10))
    published = []

    class Topic:
        def publish(self, messages, batch_id):
            last_step = messages._jdf.queryExecution().optimizedPlan().simpleString(1000)
            published.append((last_step, messages.count()))

    job(spark, log, streams.StreamFolders(os.path.join(scratch, "job")), into=Topic())
    assert [count for _, count in published] == [9 if job is streams.relay_stream else 8]
    assert "json" not in published[0][0]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feed_loads_what_the_direct_job_loads(spark, request, folder):
    data = request.getfixturevalue(folder)
    fed = jobs.live_feed(spark, data)
    assert fed.columns == FACT_COLUMNS
    top = scan_facts(spark, table_path(data, "weather_data")).agg(F.max("id")).first()[0]
    new = [tuple(row)[1:] for row in fed.where(F.col("id") > top).collect()]
    direct = jobs.stream_ingest_warehouse(spark, data).where(F.col("id") > top)
    assert_same_rows(new, [tuple(row)[1:] for row in direct.collect()])
    assert fed.count() == fed.select("id").distinct().count()


def test_published_records_keep_the_origin_of_their_reading(spark):
    # a made-up message, sent to a topic and read back at another position
    sent = as_topic_records(spark.createDataFrame([(3, 17, BASE, "F", "{}")], "source_partition int, source_offset long, received_at timestamp, key string, payload string"))
    record = sent.withColumns({"partition": F.lit(0), "offset": F.lit(99), "timestamp": F.current_timestamp()})
    assert tuple(as_message_log(record).first()) == (3, 17, BASE, b"{}")
    own = as_message_log(record.withColumn("headers", F.lit(None).cast(record.schema["headers"].dataType))).first()
    assert (own.source_partition, own.source_offset) == (0, 99)


def test_ledger_grows_with_gaps_and_not_with_records(spark):
    offsets = [*range(0, 3000), *range(5000, 20000), 30000, 30001]
    batch = spark.createDataFrame([(0, i) for i in offsets[::2]] + [(1, 7)], "source_partition int, source_offset long")
    rest = spark.createDataFrame([(0, i) for i in offsets[1::2]], "source_partition int, source_offset long")
    merged = ledger.merged_ranges(ledger.handled_ranges(batch).unionByName(ledger.handled_ranges(rest)))
    assert merged.count() <= 4 + 20000 // ledger.SPAN + 1
    asked = spark.createDataFrame([(p, i) for p in (0, 1) for i in (7, 2999, 3000, 4999, 5000, 4096, 19999, 30001, 30002)], batch.schema)
    left = {tuple(row) for row in ledger.not_handled(asked, merged).collect()}
    assert left == {(0, 3000), (0, 4999), (0, 4096), (0, 30002)} | {(1, i) for i in (2999, 3000, 4999, 5000, 4096, 19999, 30001, 30002)}


def test_snapshots_stand_for_the_batches_they_cover(spark, scratch):
    path, schema = os.path.join(scratch, "table"), "k LONG"
    for batch in range(7):
        batches.write_batch(spark.range(batch, batch + 1).toDF("k"), path, batch)
        batches.sum_up(spark, path, batch, schema, lambda df: df.agg(F.sum("k").alias("k")), every=3)
    assert sorted(row.k for row in batches.read_current(spark, path, schema).collect()) == [6, 15]
    assert sorted(row.k for row in batches.read_current(spark, path, schema, before=5).collect()) == [3, 3, 4]
    assert sorted(row.k for row in batches.read_current(spark, path, schema, before=2).collect()) == [0, 1]
