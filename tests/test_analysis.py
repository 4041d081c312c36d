"""Outages, heat waves, alerts, forecasts and repair against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from heatwatch.operators import star
from heatwatch.operators.forecast import forecast_temperature
from heatwatch.operators.heatwaves import heat_waves
from heatwatch.operators.outages import sensor_outages
from heatwatch.plans import jobs
from heatwatch.schemas import FACT_COLUMNS
from heatwatch.sources.topics import FolderTopic
from heatwatch.sources.warehouse import open_warehouse, scan_facts, table_path
from heatwatch.streaming import jobs as streams
from heatwatch.streaming.alerts import alert_stream, alerts
from tests.compare import assert_same_rows
from tests.oracle import raw_reason

DAY = 86_400_000_000


@pytest.fixture(params=["small_dir", "odd_dir"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def _rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


# ---------------------------------------------------------------- outages

def _outages(readings: list[tuple], end: int, longest: int) -> list[tuple]:
    times = defaultdict(set)
    for sensor, time in readings:
        times[sensor].add(time)
    out = []
    for sensor, known in times.items():
        ordered = sorted(known)
        for a, b in zip(ordered, [*ordered[1:], None]):
            length = (end if b is None else b) - a
            if length > longest:
                out.append((sensor, a, b, length // 1_000_000))
    return out


def _in_micros(outages):
    return outages.select("location", F.unix_micros("silent_from"), F.unix_micros("silent_until"), "silent_seconds")


def test_sensor_outages(spark, data):
    log = spark.read.parquet(table_path(data, "raw_messages")).select(F.unix_micros("received_at"), "payload").collect()
    readings = []
    for time, payload in log:
        reason, value = raw_reason(payload)
        if reason is None and isinstance(value.get("location"), str):
            readings.append((value["location"], time))
    expected = _outages(readings, max(time for time, _ in log), DAY)
    assert expected
    assert_same_rows(_rows(_in_micros(jobs.sensor_outages(spark, data))), expected)


def test_outages_at_the_edges_of_slots(spark):
    # made-up reading times around multiples of the silence allowed, some before 1970
    times = [-25, -15, -5, 4, 5, 15, 26, 27, 36, 47]
    readings = [("s", t * 1_000_000) for t in times] + [("s", 47_000_001), ("one", 0), (None, 3)]
    df = spark.createDataFrame(readings, "location string, micros long").withColumn("received_at", F.timestamp_micros("micros"))
    expected = _outages([r for r in readings if r[0]], 60_000_000, 10_000_000)
    assert sorted(_rows(_in_micros(sensor_outages(df, 60_000_000, 10)))) == sorted(expected)
    assert sensor_outages(df.limit(0), None, 10).count() == 0


# -------------------------------------------------------------- heat waves

def test_heat_waves(spark, data):
    joined = star.star_join(open_warehouse(spark, data))
    days = defaultdict(list)
    for name, day, level, felt in _rows(joined.select("location_name", "date_id", "warning_level", "feels_like_temperature")):
        if name is not None and felt is not None and not math.isnan(felt):
            days[name, day].append((level, felt))
    warm = {key: values for key, values in days.items() if max(values)[0] >= 1}
    expected = []
    for name, day in warm:
        if (name, day - dt.timedelta(1)) not in warm:
            last, values = day, []
            while (name, last) in warm:
                values += warm[name, last]
                last += dt.timedelta(1)
            expected.append((name, day, last - dt.timedelta(1), (last - day).days, max(v[0] for v in values), max(v[1] for v in values)))
    assert len(expected) > 100
    assert_same_rows(_rows(heat_waves(joined)), expected)


# ------------------------------------------------------------------ alerts

def _alerts(joined) -> list[tuple]:
    texts, history = {}, defaultdict(dict)
    for name, id, day, time, level, text in _rows(joined.select("location_name", "id", "date_id", "time_id", "warning_level", "warning_text")):
        texts[level] = text
        if name is not None:
            history[name][id] = (day, time, level)
    out = []
    for name, rows in history.items():
        stood = 0
        for id, (day, time, level) in sorted(rows.items()):
            if level != stood:
                out.append((name, id, day, time, stood, level, texts[level]))
            stood = level
    return out


def test_alerts_do_not_depend_on_how_the_stream_is_cut(spark, data, scratch):
    wh = open_warehouse(spark, data)
    expected = _alerts(star.star_join(wh))
    assert_same_rows(_rows(jobs.stream_warning_alerts(spark, data)), expected)
    feed, folders = os.path.join(scratch, "facts"), streams.StreamFolders(os.path.join(scratch, "job"))
    top = wh.facts.agg(F.max("id")).first()[0]
    topic = FolderTopic(os.path.join(scratch, "topic"))
    published = streams.StreamFolders(os.path.join(scratch, "published"))
    for low, high in ((0, 0.1), (0.1, 0.11), (0.11, 0.7), (0.7, 1)):
        part = wh.facts.where((F.col("id") > low * top) & (F.col("id") <= high * top))
        part.coalesce(1).write.mode("append").parquet(feed)
        alert_stream(spark, feed, wh, folders)
        alert_stream(spark, feed, wh, folders)  # a restart adds nothing
        alert_stream(spark, feed, wh, published, into=topic)
    assert_same_rows(_rows(alerts(spark, folders)), expected)
    told = spark.read.parquet(topic.path).select("key", "source_offset", F.get_json_object(F.col("payload").cast("string"), "$.warning_level").cast("int"))
    assert sorted(_rows(told)) == sorted((name, id, level) for name, id, *_, level, _ in expected)


# ---------------------------------------------------------------- forecast

def test_forecast_beats_the_plain_one(spark, data):
    joined = star.star_join(open_warehouse(spark, data)).persist()
    first = dt.date(2025, 12, 1)
    forecast = {(name, day, hour): t for name, day, hour, t in _rows(jobs.forecast_temperature(spark, data))}
    known = [r for r in _rows(joined.select("location_name", "date_id", "hour", "temperature")) if r[3] is not None and math.isfinite(r[3])]
    learned = [r for r in known if r[0] is not None and r[1] < first]
    assert len(forecast) == len({r[0] for r in learned}) * 30 * 24 and all(map(math.isfinite, forecast.values()))
    by_hour = defaultdict(list)
    for _, day, hour, t in learned:
        if day >= first - dt.timedelta(30):
            by_hour[hour].append(t)
    plain = {hour: sum(values) / len(values) for hour, values in by_hour.items()}
    errors = [(abs(t - forecast[name, day, hour]), abs(t - plain[hour]))
              for name, day, hour, t in known if (name, day, hour) in forecast]
    assert len(errors) > 1000
    assert sum(e for e, _ in errors) <= 0.75 * sum(e for _, e in errors)
    later = joined.withColumn("temperature", F.when(F.col("date_id") >= F.lit(first), F.lit(1e6)).otherwise(F.col("temperature")))
    again = {tuple(r)[:3]: r.temperature for r in forecast_temperature(later, "2025-12-01").collect()}
    assert again.keys() == forecast.keys() and all(math.isclose(again[k], forecast[k], abs_tol=1e-6) for k in again)
    joined.unpersist()


def test_forecast_from_little_history(spark):
    # made-up readings of three days, one of them a sensor fault
    rows = [("a", dt.date(2025, 5, day), hour, 20.0 + hour / 10) for day in (1, 2, 3) for hour in range(24)] + [("b", dt.date(2025, 5, 1), 3, 1e308)]
    df = spark.createDataFrame(rows, "location_name string, date_id date, hour int, temperature double")
    found = forecast_temperature(df, "2025-05-04").collect()
    assert len(found) == 2 * 30 * 24 and all(0 < r.temperature < 45 for r in found if r.location_name == "a")
    assert all(math.isfinite(r.temperature) for r in found)
    assert forecast_temperature(df, "2020-01-01").count() == 0


# ------------------------------------------------------------------ repair

def _plain(value):
    """Equal for values that count as equal: NaN is NaN, 0.0 is -0.0."""
    return "nan" if isinstance(value, float) and math.isnan(value) else value + 0.0 if isinstance(value, float) else value


def test_repair(spark, data):
    wh = open_warehouse(spark, data)
    codes = {row.location_id for row in wh.locations.collect()}
    minutes = {row.time_id for row in wh.times.collect()}
    upper = lambda code: re.sub("[a-z]", lambda m: m[0].upper(), code.strip(" "))
    kept, changed = {}, 0
    for row in sorted(map(tuple, wh.facts.collect())):
        new = list(row)
        if row[1] is not None and row[1] not in codes:
            fits = {code for code in codes if upper(code) == upper(row[1])}
            new[1] = fits.pop() if len(fits) == 1 else row[1]
        spelt = re.fullmatch(r"([0-9]{1,2}):([0-9]{2}):([0-9]{2})", row[6] or "")
        if row[6] not in minutes and spelt and int(spelt[1]) < 24 and int(spelt[2]) < 60 and int(spelt[3]) < 60:
            minute = f"{int(spelt[1]):02d}:{spelt[2]}:00"
            new[6] = minute if minute in minutes else row[6]
        first = kept.setdefault(tuple(map(_plain, new[1:])), tuple(new)) == tuple(new)
        changed += tuple(map(str, new)) != tuple(map(str, row)) or not first
    repaired, log = jobs.repair_facts(spark, data)
    assert repaired.columns == FACT_COLUMNS
    assert_same_rows(_rows(repaired), [*kept.values()])
    stored = {row[0]: tuple(map(_plain, row)) for row in _rows(wh.facts)}
    logged = log.collect()
    assert len(logged) == len({row.id for row in logged}) > 0
    assert all(tuple(map(_plain, row[:8])) == stored[row.id] and row.reasons for row in logged)
    removed = {row.id for row in logged if "stored_again" in row.reasons}
    assert removed == stored.keys() - {row[0] for row in kept.values()}
    again, nothing = jobs.repair_facts(spark, data, repaired)
    assert nothing.count() == 0 and again.count() == repaired.count()
    assert again.exceptAll(repaired).count() == 0


def test_repaired_table_keeps_the_rest(spark, small_dir):
    before, after = scan_facts(spark, table_path(small_dir, "weather_data")), jobs.repair_warehouse(spark, small_dir)
    assert after.join(before, "id", "left_anti").count() == 0
