"""Streaming jobs: stream equals batch, restarts and replays add nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from heatwatch.operators import rollups, star
from heatwatch.operators.conditions import current_conditions
from heatwatch.plans import jobs
from heatwatch.schemas import FACT_SCHEMA, MESSAGE_LOG_SCHEMA
from heatwatch.sources.warehouse import open_warehouse, scan_facts, table_path
from heatwatch.streaming import jobs as streams
from tests.compare import assert_same_rows


def _enriched_payload(i: int) -> bytes:
    # made-up enriched reading number i
    return json.dumps({
        "location": ["F", "M", "MZ"][i % 3], "temperature": 20 + i % 15, "humidity": 40 + i % 50,
        "feels_like_temperature": 20.5 + i % 15, "warning_level": i % 6,
        "time_id": f"{i % 24:02d}:{i % 60:02d}:00", "date_id": "2024-06-01",
    }).encode()


def _write_log(spark, folder: str, name: str, start: int, count: int) -> None:
    base = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(i % 4, i, base + dt.timedelta(seconds=i), _enriched_payload(i)) for i in range(start, start + count)]
    df = spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, "_staging", name))
    staged = os.path.join(folder, "_staging", name)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, "log", f"{name}.parquet"))


def test_load_stream_batches_restart_and_new_file(spark, scratch):
    os.makedirs(os.path.join(scratch, "log"))
    for name, start, count in [("a", 0, 100), ("b", 100, 100), ("c", 200, 50)]:
        _write_log(spark, scratch, name, start, count)
    folders = streams.StreamFolders(os.path.join(scratch, "job"))
    log = os.path.join(scratch, "log")
    streams.load_stream(spark, log, None, folders, max_files_per_trigger=1)
    facts = streams.fact_table(spark, None, folders)
    assert facts.count() == 250 and facts.select("id").distinct().count() == 250
    assert sorted(r.id for r in facts.collect()) == list(range(1, 251))
    streams.load_stream(spark, log, None, folders, max_files_per_trigger=1)
    assert streams.fact_table(spark, None, folders).count() == 250
    _write_log(spark, scratch, "d", 250, 10)
    streams.load_stream(spark, log, None, folders, max_files_per_trigger=1)
    facts = streams.fact_table(spark, None, folders)
    assert facts.count() == 260 and facts.select("id").distinct().count() == 260


def test_replayed_batch_adds_nothing(spark, scratch):
    os.makedirs(os.path.join(scratch, "log"))
    _write_log(spark, scratch, "a", 0, 40)
    folders = streams.StreamFolders(os.path.join(scratch, "job"))
    handle = streams.load_handler(folders, 0, jobs.ingest.classify_enriched,
                                   jobs.ingest.classified_fact_rows, jobs.ingest.rejected_records)
    batch = spark.read.parquet(os.path.join(scratch, "log"))
    handle(batch, 0)
    first = sorted(tuple(r) for r in streams.appended_facts(spark, folders).collect())
    handle(batch, 0)
    again = sorted(tuple(r) for r in streams.appended_facts(spark, folders).collect())
    assert first == again and len(first) == 40
    handle(batch.union(batch), 1)  # the same records redelivered in a later batch
    assert streams.appended_facts(spark, folders).count() == 40


def test_enrich_stream_equals_batch(spark, small_dir):
    streamed = jobs.stream_enrich(spark, small_dir)
    batch = jobs.encode_readings(spark, small_dir)
    a = {(r.source_partition, r.source_offset): json.loads(r.payload) for r in streamed.collect()}
    b = {(r.source_partition, r.source_offset): json.loads(r.payload) for r in batch.collect()}
    assert a.keys() == b.keys()
    from tests.oracle import same_json
    assert all(same_json(a[k], b[k]) for k in a)


def test_ingest_stream_equals_enrich_then_load(spark, small_dir):
    direct = jobs.stream_ingest_warehouse(spark, small_dir)
    existing = scan_facts(spark, table_path(small_dir, "weather_data"))
    new = direct.join(existing.select("id"), "id", "left_anti")
    readings = jobs.ingest.loadable_readings(jobs.raw_records(spark, small_dir))
    assert new.count() == readings.count()
    cols = ["location_id", "temperature", "humidity", "feels_like_temperature", "date_id", "time_id", "warning_level"]
    assert_same_rows([tuple(r) for r in new.select(*cols).collect()],
                     [tuple(r) for r in readings.select(*cols).collect()])


def test_live_tables_equal_batch(spark, small_dir):
    wh = open_warehouse(spark, small_dir)
    joined = star.star_join(wh)
    live = jobs.stream_current_conditions(spark, small_dir)
    assert_same_rows([tuple(r) for r in live.collect()],
                     [tuple(r) for r in current_conditions(joined).collect()])
    live_hour = jobs.stream_rollup_hour(spark, small_dir)
    batch_hour = rollups.bucket_means(star.drop_incomplete(joined), "hour", extra_keys=("date_id",),
                                      with_label=False)
    assert_same_rows([tuple(r) for r in live_hour.collect()], [tuple(r) for r in batch_hour.collect()])
    live_month = jobs.stream_rollup_month(spark, small_dir)
    batch_month = rollups.bucket_means(star.drop_incomplete(joined), "month")
    assert_same_rows([tuple(r) for r in live_month.collect()], [tuple(r) for r in batch_month.collect()])
    day = jobs.stream_rollup_day(spark, small_dir).where(
        F.col("label").isin("2024-11-15", "2025-1-15") | (F.col("year") == 2024) & (F.col("month") == 12))
    period = jobs.rollup_day(spark, small_dir).where(
        F.col("label").isin("2024-11-15", "2025-1-15") | (F.col("year") == 2024) & (F.col("month") == 12))
    assert_same_rows([tuple(r) for r in day.collect()], [tuple(r) for r in period.collect()])


def test_relay_stream_equals_batch(spark, small_dir):
    streamed = {(r.source_partition, r.source_offset): r for r in jobs.relay_payloads(spark, small_dir).collect()}
    forwarded, _ = jobs.ingest.relay(jobs.raw_records(spark, small_dir))
    batch = {(r.source_partition, r.source_offset): r for r in forwarded.collect()}
    assert streamed.keys() == batch.keys()
    from tests.oracle import same_json
    for k, r in streamed.items():
        assert r.received_at == batch[k].received_at
        assert same_json(json.loads(r.payload), json.loads(batch[k].payload))


def test_read_streams_equal_batch_decoding(spark, small_dir):
    raw = [tuple(r) for r in jobs.read_raw_stream(spark, small_dir).collect()]
    assert_same_rows(raw, [tuple(r) for r in jobs.decode_readings(spark, small_dir).collect()])
    enriched = jobs.read_enriched_stream(spark, small_dir)
    assert enriched.columns == ["source_partition", "source_offset", "received_at", "location", "temperature",
                                "humidity", "feels_like_temperature", "warning_level", "time_id", "date_id"]
    batch = jobs.ingest.decode_enriched(jobs.enriched_records(spark, small_dir))
    assert_same_rows([tuple(r) for r in enriched.collect()], [tuple(r) for r in batch.collect()])


def test_keyed_messages_in_arrival_order(spark, small_dir):
    import pyarrow.parquet as pq
    out = jobs.write_json_stream(spark, small_dir)
    assert out.count() == jobs.encode_readings(spark, small_dir).count()
    seen = {}
    for path in sorted(p.replace("file://", "") for p in out.inputFiles()):
        t = pq.read_table(path, columns=["key", "received_at", "source_partition", "source_offset"])
        for row in zip(*[t.column(c).to_pylist() for c in t.column_names]):
            key, arrival = row[0], row[1:]
            if key in seen:
                assert seen[key] <= arrival, key
            seen[key] = arrival


def test_live_conditions_survive_restart_and_ignore_lower_ids(spark, small_dir, scratch):
    wh = open_warehouse(spark, small_dir)
    facts = scan_facts(spark, table_path(small_dir, "weather_data"))
    feed = os.path.join(scratch, "facts")
    newest = facts.agg(F.max("id")).first()[0]
    # the newer half arrives first; the older half, with lower ids, arrives later
    facts.where(F.col("id") > newest // 2).coalesce(1).write.parquet(os.path.join(feed, "part=1"))
    folders = streams.StreamFolders(os.path.join(scratch, "job"))
    first = streams.current_conditions_stream(spark, feed, wh, folders)
    again = streams.current_conditions_stream(spark, feed, wh, folders)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    facts.where(F.col("id") <= newest // 2).coalesce(1).write.parquet(os.path.join(feed, "part=2"))
    later = streams.current_conditions_stream(spark, feed, wh, folders)
    expected = current_conditions(star.star_join(wh))
    assert_same_rows([tuple(r) for r in later.collect()], [tuple(r) for r in expected.collect()])


def _raw_payload(i: int) -> bytes:
    # made-up raw reading number i
    return json.dumps({"location": ["F", "M", "MZ"][i % 3], "temperature": 20 + i % 30,
                       "humidity": 30 + i % 60}).encode()


def _write_raw(spark, folder: str, name: str, rows) -> None:
    df = spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).coalesce(1)
    staged = os.path.join(folder, "_staging", name)
    df.write.mode("overwrite").parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, "log", f"{name}.parquet"))


def test_redelivered_records_are_forwarded_once(spark, scratch):
    os.makedirs(os.path.join(scratch, "log"))
    base = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(i % 2, i, base + dt.timedelta(minutes=i), _raw_payload(i)) for i in range(30)]
    rows[7] = (rows[7][0], rows[7][1], rows[7][2], b"{broken")  # made-up unreadable body
    _write_raw(spark, scratch, "a", rows[:20])
    _write_raw(spark, scratch, "b", rows[20:] + rows[15:18] + rows[7:8])  # copies of earlier records
    log = os.path.join(scratch, "log")
    enrich = streams.StreamFolders(os.path.join(scratch, "enrich"))
    streams.enrich_stream(spark, log, enrich, max_files_per_trigger=1)
    out = spark.read.parquet(enrich.path("enriched"))
    assert out.count() == 29 and out.select("source_partition", "source_offset").distinct().count() == 29
    assert spark.read.parquet(enrich.path("rejects")).count() == 1
    assert out.select("batch_id").distinct().count() == 2
    relay = streams.StreamFolders(os.path.join(scratch, "relay"))
    streams.relay_stream(spark, log, relay, max_files_per_trigger=1)
    assert spark.read.parquet(relay.path("forwarded")).count() == 29
    assert spark.read.parquet(relay.path("rejects")).count() == 1
    streams.relay_stream(spark, log, relay, max_files_per_trigger=1)
    assert spark.read.parquet(relay.path("forwarded")).count() == 29


def test_a_date_in_the_future_closes_no_hour(spark, small_dir, scratch):
    wh = open_warehouse(spark, small_dir)
    feed, folders = os.path.join(scratch, "facts"), streams.StreamFolders(os.path.join(scratch, "job"))

    def add(part: int, day: str, hours) -> None:
        # made-up readings of one station
        rows = [(i, "F", 20.0 + h, 50.0, 20.0, dt.date.fromisoformat(day), f"{h:02d}:00:00", 0) for i, h in enumerate(hours)]
        spark.createDataFrame(rows, FACT_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"part={part}"))

    add(1, "9999-12-31", [5])
    streams.hourly_rollup_watermarked(spark, feed, wh, folders)
    add(2, "2025-06-01", range(12))
    streams.hourly_rollup_watermarked(spark, feed, wh, folders)
    add(3, "2025-06-01", [1])  # too late: its hour is closed
    add(4, "2025-06-02", [0])
    out = streams.hourly_rollup_watermarked(spark, feed, wh, folders).where("date_id = '2025-06-01'")
    assert sorted((r.hour, r.temperature) for r in out.collect()) == [(h, 20.0 + h) for h in range(12)]
