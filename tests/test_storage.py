"""Jobs on tables that are named by a URI, that hold nothing to accept, or that change between queries."""

from __future__ import annotations

import os
import shutil

from heatwatch.plans import jobs
from heatwatch.schemas import MESSAGE_LOG_SCHEMA
from heatwatch.session import new_work_dir


def test_streams_and_loads_run_on_uris(spark, small_dir, monkeypatch):
    expected = jobs.relay_payloads(spark, small_dir).count(), jobs.append_facts(spark, small_dir).count()
    monkeypatch.setattr(jobs, "new_work_dir", lambda *of: f"file://{new_work_dir(*of)}")
    uri = f"file://{small_dir}"
    assert (jobs.relay_payloads(spark, uri).count(), jobs.append_facts(spark, uri).count()) == expected


def test_logs_without_accepted_records_give_no_rows(spark, scratch):
    # A made-up log: one record that no job accepts.
    row = spark.sql("SELECT 0 source_partition, 0L source_offset, timestamp'2025-01-01' received_at, binary('{bad') payload")
    for name in ("raw_messages", "enriched_messages"):
        row.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.relay_payloads, jobs.stream_enrich, jobs.write_json_stream, jobs.read_enriched_stream):
        assert job(spark, scratch).count() == 0
    assert jobs.read_raw_stream(spark, scratch).count() == 1


def test_empty_log_gives_no_rows(spark, scratch):
    spark.createDataFrame([], MESSAGE_LOG_SCHEMA).write.parquet(os.path.join(scratch, "raw_messages.parquet"))
    assert jobs.read_raw_stream(spark, scratch).count() == 0


def test_the_busiest_station_follows_the_facts(spark, small_dir, scratch):
    for name in os.listdir(small_dir):
        if name.startswith(("location_", "date_", "time_", "warning_")):
            shutil.copy(os.path.join(small_dir, name), scratch)
    facts = spark.read.parquet(os.path.join(small_dir, "weather_data.parquet"))
    stations = [r.location_id for r in facts.groupBy("location_id").count().orderBy("count", ascending=False).limit(2).collect()]
    path, names = os.path.join(scratch, "weather_data.parquet"), []
    for station in stations:
        facts.where(facts.location_id == station).write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        names.append(jobs.location_lookup(spark, scratch).first().location_name)
    assert names[0] != names[1]
    facts.limit(20).selectExpr("id", "'nowhere' location_id", *facts.columns[2:]).write.mode("overwrite").parquet(path)
    assert jobs.location_history(spark, scratch).count() == 0
