"""Sensor faults, sensor comparison and heat areas against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from heatwatch.operators import star
from heatwatch.operators.comparison import compare_sensors
from heatwatch.operators.faults import suspect_readings
from heatwatch.operators.groups import linked_groups
from heatwatch.operators.heatareas import heat_wave_areas
from heatwatch.plans import jobs
from heatwatch.sources.warehouse import open_warehouse
from tests.compare import assert_same_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def _rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _suspects(facts: list[tuple], difference: float) -> list[tuple]:
    days = defaultdict(list)
    for _, _, day, t, _ in facts:
        if t is not None and math.isfinite(t):
            days[day].append(t)
    medians = {day: statistics.median(values) for day, values in days.items()}
    out = []
    for id, sensor, day, t, level in facts:
        if day is not None and t is not None and not math.isnan(t):
            median = medians.get(day)
            if math.isinf(t) or abs(t - median) > difference:
                out.append((id, sensor, day, t, median, level))
    return out


def test_suspect_readings(spark, data):
    facts = _rows(jobs.scan_warehouse(spark, data).select("id", "location_id", "date_id", "temperature", "warning_level"))
    expected = _suspects(facts, 30.0)
    assert expected
    assert_same_rows(_rows(jobs.suspect_readings(spark, data)), expected)


def test_medians_of_made_up_days(spark):
    nan, inf = math.nan, math.inf
    days = [[1.0], [1.0, 2.0], [0.001, 0.002, 0.003, 0.004], [5.0] * 7 + [90.0], [inf], [nan, None], [-inf, 1e300, -3.0], [-0.0, 0.0, 50.0, -50.0]]
    rows = [(day * 10 + i, "s", dt.date(2025, 1, 1 + day), t, 0) for day, values in enumerate(days) for i, t in enumerate(values)]
    rows.append((999, "s", None, inf, 0))
    df = spark.createDataFrame(rows, "id long, location_id string, date_id date, temperature double, warning_level int")
    for difference in (0.0001, 30.0):
        assert_same_rows(_rows(suspect_readings(df, difference)), _suspects(rows, difference))
    assert suspect_readings(df.limit(0), 1.0).count() == 0


def _least_squares(readings: list[tuple]) -> list[tuple]:
    """The same model, solved as one dense system."""
    groups = [sorted({r[i] for r in readings}) for i in range(3)]
    place = [{value: sum(map(len, groups[:i])) + 1 + j for j, value in enumerate(group)} for i, group in enumerate(groups)]
    size = 1 + sum(map(len, groups))
    square, right = np.diag(np.r_[0.0, np.ones(size - 1)]), np.zeros(size)
    seen = defaultdict(int)
    for *keys, t in readings:
        at = [0, *(place[i][key] for i, key in enumerate(keys))]
        square[np.ix_(at, at)] += 1
        right[at] += t
        seen[keys[0]] += 1
    x = np.linalg.solve(square, right)
    return [(sensor, n, float(x[0] + x[place[0][sensor]])) for sensor, n in seen.items()]


def test_compare_sensors(spark, data):
    wh, readings = open_warehouse(spark, data), {}
    sensors = dict(_rows(wh.facts.select("id", "location_id")))
    for id, day, hour, t in _rows(star.star_join(wh).select("id", "date_id", "hour", "temperature")):
        if t is not None and math.isfinite(t):
            readings[id] = sensors[id], day, hour, t
    expected = _least_squares(list(readings.values()))
    found = {r.location_id: r for r in jobs.compare_sensors(spark, data).collect()}
    assert len(found) == len(expected) > 100
    for sensor, n, adjusted in expected:
        assert found[sensor].readings == n and math.isclose(found[sensor].adjusted_temperature, adjusted, abs_tol=1e-8)


def test_compare_few_sensors(spark):
    # made-up readings: "warm" measured on the hot day only
    day = [dt.date(2025, 7, 1), dt.date(2025, 7, 2)]
    rows = [("a", day[0], h, 10.0 + h / 4) for h in range(24)] * 3 + [("a", day[1], h, 30.0 + h / 4) for h in range(24)] + [("warm", day[1], 12, 33.0)] * 40
    for part in (rows, rows[:1]):
        df = spark.createDataFrame(part, "location_id string, date_id date, hour int, temperature double")
        for found, expected in zip(sorted(_rows(compare_sensors(df))), sorted(_least_squares(part))):
            assert found[:2] == expected[:2] and math.isclose(found[2], expected[2], abs_tol=1e-9)
    assert compare_sensors(df.limit(0)).count() == 0


def _areas(joined: list[tuple], places: dict[str, tuple], distance: float) -> list[tuple]:
    felt, warm = {}, set()
    for name, day, level, value in joined:
        if name is not None and value is not None and not math.isnan(value):
            felt[name, day] = max(value, felt.get((name, day), -math.inf))
            if level >= 1:
                warm.add((name, day))

    def near(a: str, b: str) -> bool:
        spots = [*places[a], *places[b]]
        if any(v is None or math.isnan(v) for v in spots):
            return False
        lat, lon, lat2, lon2 = map(math.radians, spots)
        h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
        return 2 * 6371 * math.asin(min(1.0, math.sqrt(h))) <= distance

    names = {name for name, _ in warm}
    around = {a: [b for b in names if near(a, b)] for a in names}
    out, left = [], set(warm)
    while left:
        area = [left.pop()]
        for name, day in area:
            for other in [(b, day) for b in around[name]] + [(name, day + dt.timedelta(d)) for d in (-1, 1)]:
                if other in left:
                    left.remove(other)
                    area.append(other)
        start, first = min((day, name.encode()) for name, day in area)
        out.append((start, first.decode(), max(day for _, day in area), len({n for n, _ in area}), len(area), max(felt[a] for a in area)))
    return out


@pytest.mark.parametrize("distance", [50.0, 0.0, 200.0])
def test_heat_wave_areas(spark, data, distance):
    wh = open_warehouse(spark, data)
    joined = star.star_join(wh)
    places = {name: spot for name, *spot in _rows(star.first_location_per_name(wh.locations))}
    expected = _areas(_rows(joined.select("location_name", "date_id", "warning_level", "feels_like_temperature")), places, distance)
    assert len(expected) > 10
    assert_same_rows(_rows(heat_wave_areas(joined, wh.locations, distance)), expected)


def test_areas_over_the_date_line_and_the_pole(spark):
    # made-up stations; "lost" has no coordinates
    spots = [("w", "West", 0.0, 179.9), ("e", "East", 0.0, -179.9), ("p", "Pole", 89.9, 0.0), ("q", "Beyond", 89.9, 180.0), ("x", "Lost", None, 3.0)]
    locations = spark.createDataFrame(spots, "location_id string, location_name string, latitude double, longtitude double")
    rows = [(name, dt.date(2025, 7, 1), 2, 33.0) for _, name, *_ in spots] + [("East", dt.date(2025, 7, 2), 3, 40.0), ("Lost", dt.date(2025, 7, 3), 1, 30.0)]
    joined = spark.createDataFrame(rows, "location_name string, date_id date, warning_level int, feels_like_temperature double")
    expected = _areas(rows, {name: spot for _, name, *spot in spots}, 50.0)
    assert len(expected) == 4
    assert_same_rows(_rows(heat_wave_areas(joined, locations, 50.0)), expected)
    assert heat_wave_areas(joined.limit(0), locations, 50.0).count() == 0


def test_linked_groups_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(12)] + [(100, i) for i in range(101, 150)] + [(i, 999) for i in range(200, 250)] + [(7, 7), (3, 2), (500, 500)]
    groups = defaultdict(set)
    for node, group in _rows(linked_groups(spark.createDataFrame(links, "a long, b long"))):
        groups[group].add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(13)), list(range(100, 150)), [*range(200, 250), 999]]
