"""Sequential ids and the append-only batch load."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from heatwatch.operators.ids import assign_ids, highest_id
from heatwatch.plans import jobs
from heatwatch.sources import batches


def test_ids_follow_arrival_without_gaps(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # made-up arrivals: times repeat, so ties fall back to partition then offset
    rows = [(p, o, base + dt.timedelta(seconds=(o * 7 + p) % 50)) for p in range(4) for o in range(60)]
    df = spark.createDataFrame(rows, "source_partition int, source_offset long, received_at timestamp")
    got = assign_ids(df.repartition(5), 1000).collect()
    expected = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    by_id = sorted(got, key=lambda r: r.id)
    assert [r.id for r in by_id] == list(range(1001, 1001 + len(rows)))
    assert [(r.source_partition, r.source_offset) for r in by_id] == [(p, o) for p, o, _ in expected]


def test_assign_ids_continue_warehouse(spark, small_dir):
    ids = jobs.assign_ids(spark, small_dir)
    top = duckdb.sql(f"SELECT max(id) FROM read_parquet('{small_dir}/weather_data.parquet')").fetchall()[0][0]
    facts = jobs.fact_rows(spark, small_dir)
    n = facts.count()
    agg = ids.agg(F.min("id"), F.max("id"), F.countDistinct("id"), F.count("*")).first()
    assert tuple(agg) == (top + 1, top + n, n, n)
    arrival = (jobs.ingest.fact_rows(jobs.enriched_records(spark, small_dir))
               .join(ids, ["source_partition", "source_offset"])
               .orderBy("received_at", "source_partition", "source_offset").select("id").collect())
    assert [r.id for r in arrival] == list(range(top + 1, top + n + 1))


def test_append_is_idempotent(spark, small_dir, scratch):
    target = jobs.load_enriched(spark, small_dir, scratch)
    first = jobs.loaded_fact_table(spark, small_dir, target)
    n_existing = duckdb.sql(f"SELECT count(*) FROM read_parquet('{small_dir}/weather_data.parquet')").fetchall()[0][0]
    n_new = jobs.fact_rows(spark, small_dir).count()
    assert first.count() == n_existing + n_new
    assert first.select("id").distinct().count() == n_existing + n_new
    jobs.load_enriched(spark, small_dir, target)
    second = jobs.loaded_fact_table(spark, small_dir, target)
    assert second.count() == first.count()
    assert highest_id(second) == highest_id(first)
    rejects = batches.read_batches(spark, f"{target}/rejects")
    assert rejects.count() == jobs.reject_enriched_messages(spark, small_dir).count()


@pytest.mark.parametrize("stopped_at", ["facts", "rejects", "progress", "positions"])
def test_repeated_load_leaves_no_gap(spark, small_dir, scratch, monkeypatch, stopped_at):
    """A load that fails at any of its writes can be repeated: ids have no gaps or repeats."""
    write = batches.write_batch

    def failing(df, path, *args, **kwargs):
        if path.endswith(stopped_at):
            raise OSError("made-up failure")
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(batches, "write_batch", failing)
    with pytest.raises(OSError):
        jobs.load_enriched(spark, small_dir, scratch)
    monkeypatch.setattr(batches, "write_batch", write)
    jobs.load_enriched(spark, small_dir, scratch)
    top = highest_id(jobs.scan_warehouse(spark, small_dir))
    ids = batches.read_batches(spark, f"{scratch}/facts").agg(F.min("id"), F.max("id"), F.countDistinct("id"), F.count("*")).first()
    n = jobs.fact_rows(spark, small_dir).count()
    assert tuple(ids) == (top + 1, top + n, n, n)
