"""The hourly archive and the recovery of lost readings."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from heatwatch.operators import archive, conditions, ingest, rollups, star
from heatwatch.operators.ids import assign_ids, highest_id
from heatwatch.plans import history as histories
from heatwatch.plans import jobs
from heatwatch.plans.history import ArchivedHistory
from heatwatch.schemas import FACT_COLUMNS, HISTORY_COLUMNS, METRICS
from heatwatch.sources.warehouse import open_warehouse
from tests.compare import assert_same_rows

BEFORE = "2025-01-01"


@pytest.fixture(params=["small_dir", "odd_dir"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def _rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _assert_same_by_key(actual: list[tuple], expected: list[tuple], key: int) -> None:
    """Equal rows; the first ``key`` columns tell them apart."""
    assert_same_rows(*(sorted(rows, key=lambda row: row[:key]) for rows in (actual, expected)), ordered=True)


def _archived(wh) -> tuple[list[tuple], set[int]]:
    """The archive's rows and the ids that go, from plain-Python loops over all joined rows."""
    joined, latest = defaultdict(list), {}
    for row in star.star_join(wh).collect():
        joined[row.id].append(row)
        if row.location_name is not None:
            latest[row.location_name] = max(row.id, latest.get(row.location_name, row.id))
    hours, gone = defaultdict(list), set()
    for id, rows in joined.items():
        complete = all(v is not None and v == v for row in rows for v in (row[c] for c in HISTORY_COLUMNS))
        if complete and id not in latest.values() and rows[0].date_id.isoformat() < BEFORE:
            gone.add(id)
            for row in rows:
                hours[row.location_name, row.date_id, row.hour].append([row[m] for m in METRICS])
    return [(*key, len(v), *(math.fsum(c) / len(v) for c in zip(*v))) for key, v in hours.items()], gone


def test_archive_holds_old_complete_readings(spark, data, scratch):
    wh = open_warehouse(spark, data)
    expected, gone = _archived(wh)
    assert len(gone) > 1000
    _assert_same_by_key(_rows(jobs.archive_history(spark, data).select("location_name", "date_id", "hour", "readings", *METRICS)), expected, 3)
    history = ArchivedHistory(spark, scratch)
    history.move(wh, BEFORE)
    remaining = history.facts(wh.facts)
    _assert_same_by_key(_rows(remaining), [row for row in _rows(wh.facts) if row[0] not in gone], 1)
    after = replace(wh, facts=remaining)
    before, now = star.star_join(wh), star.star_join(after)
    assert_same_rows(_rows(conditions.current_conditions(now)), _rows(conditions.current_conditions(before)))
    ranges = {"hour": {"day": "2024-07-15"}, "day": {"start": "2024-11-15", "end": "2025-01-15"}, "month": {"start": "2024-11-15"}, "year": {}}
    for grain, chosen in ranges.items():
        chart = archive.chart(after, history.archive(), grain, **chosen)
        whole = rollups.rollup(before, grain, **chosen)
        assert chart.columns == whole.columns
        assert_same_rows(_rows(chart), _rows(whole), ordered=True)


def test_archive_in_steps_and_after_stops(spark, small_dir, scratch, monkeypatch):
    wh = open_warehouse(spark, small_dir)
    expected, gone = _archived(wh)
    top = highest_id(wh.facts)
    history = ArchivedHistory(spark, scratch)
    history.move(replace(wh, facts=wh.facts.where(F.col("id") <= top // 3)), "2024-05-01")

    write = histories.batches.write_batch
    for stop_at in ("archive", "facts", "done"):  # a step that stops before one of its writes
        def stopping(df, path, *args, **kw):
            if os.path.basename(path) == stop_at:
                raise OSError("stopped")
            write(df, path, *args, **kw)
        monkeypatch.setattr(histories.batches, "write_batch", stopping)
        with pytest.raises(OSError):
            history.move(wh, "2024-09-01")
    monkeypatch.undo()
    for before in ("2024-09-01", BEFORE, BEFORE):
        history.move(wh, before)
    _assert_same_by_key(_rows(archive.with_means(history.archive()).select("location_name", "date_id", "hour", "readings", *METRICS)), expected, 3)
    assert {r.id for r in history.facts(wh.facts).select("id").collect()} == {r.id for r in wh.facts.select("id").collect()} - gone


def test_nothing_to_archive(spark, small_dir, scratch):
    wh = open_warehouse(spark, small_dir)
    history = ArchivedHistory(spark, scratch)
    history.move(replace(wh, facts=wh.facts.limit(0)), BEFORE)
    assert history.archive().count() == 0
    assert history.facts(wh.facts).count() == wh.facts.count()


def _reading(row) -> tuple:
    """What tells readings apart; NaN equals NaN and 0.0 equals -0.0."""
    plain = lambda v: "nan" if v is not None and math.isnan(v) else v if v is None else v + 0.0
    return row.location_id, plain(row.temperature), plain(row.humidity), row.date_id, row.time_id


def test_recovery_appends_what_was_lost(spark, data, scratch):
    # stands for a loader that was down on the first three days of each month
    stored = jobs.scan_warehouse(spark, data)
    logged = ingest.loadable_readings(jobs.raw_records(spark, data)).persist()
    loaded = assign_ids(logged.where(F.dayofmonth("date_id") > 3), highest_id(stored)).select(*FACT_COLUMNS)
    facts = stored.unionByName(loaded).persist()
    missing = Counter(map(_reading, logged.collect()))
    missing.subtract(Counter(map(_reading, facts.collect())))
    found = jobs.recover_lost_readings(spark, data, facts, scratch).collect()
    assert Counter(map(_reading, found)) == +missing and found
    assert len({r.id for r in found}) == len(found) and min(r.id for r in found) > highest_id(facts)
    derived = {_reading(r): (r.feels_like_temperature, r.warning_level) for r in logged.collect()}
    assert_same_rows([(r.feels_like_temperature, r.warning_level) for r in found], [derived[_reading(r)] for r in found], ordered=True)
    assert jobs.recover_lost_readings(spark, data, facts, scratch).count() == 0
    logged.unpersist(), facts.unpersist()
