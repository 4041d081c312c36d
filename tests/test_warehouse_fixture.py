"""A hand-computed warehouse: shared minutes, means of raw rows, label order,
year rollover, incomplete rows, orphan keys and highest-id-is-oldest."""

from __future__ import annotations

import datetime as dt

import pytest

from heatwatch.operators import conditions, rollups, star
from heatwatch.schemas import DATE_SCHEMA, FACT_SCHEMA, LOCATION_SCHEMA, TIME_SCHEMA, WARNING_SCHEMA
from heatwatch.sources.warehouse import Warehouse

D = dt.date

# Made-up stations, readings and texts for the test.
LOCATIONS = [("F", "Frankfurt", 50.11, 8.68), ("M", "Munich", 48.14, 11.58), ("MZ", "Mainz", 50.0, 8.27)]
WARNINGS = [(0, "No warning"), (1, "Caution"), (2, "Extreme caution"), (3, "Danger"),
            (4, "Extreme danger"), (5, "Beyond scale")]
TIMES = [("09:05:00", 9, 5), ("09:30:00", 9, 30), ("10:00:00", 10, 0), ("00:00:00", 0, 0), ("23:59:00", 23, 59)]
DATES = [(D(2024, 11, 30), 2024, 11, 30, "November", "Saturday"),
         (D(2024, 12, 31), 2024, 12, 31, "December", "Tuesday"),
         (D(2025, 1, 1), 2025, 1, 1, "January", "Wednesday")]
# id, location, temperature, humidity, feels_like (= temperature), date, time, level
FACTS = [
    (1, "F", 10.0, 30.0, 10.0, D(2024, 12, 31), "09:05:00", 0),
    (2, "F", 20.0, 50.0, 20.0, D(2024, 12, 31), "09:05:00", 0),
    (3, "F", 24.0, 70.0, 24.0, D(2024, 12, 31), "09:30:00", 0),
    (4, "F", 30.0, 20.0, 30.0, D(2024, 12, 31), "10:00:00", 1),
    (5, "F", 6.0, 80.0, 6.0, D(2025, 1, 1), "00:00:00", 0),
    (6, "F", 40.0, None, 40.0, D(2024, 12, 31), "10:00:00", 3),
    (7, "M", 35.0, 10.0, 35.0, D(2024, 12, 31), "09:05:00", 2),
    (8, "X", 15.0, 10.0, 15.0, D(2024, 12, 31), "09:05:00", 0),
    (9, "F", 2.0, 90.0, 2.0, D(2024, 11, 30), "23:59:00", 0),
]


@pytest.fixture(scope="module")
def joined(spark):
    wh = Warehouse(
        facts=spark.createDataFrame(FACTS, FACT_SCHEMA),
        locations=spark.createDataFrame(LOCATIONS, LOCATION_SCHEMA),
        dates=spark.createDataFrame(DATES, DATE_SCHEMA),
        times=spark.createDataFrame(TIMES, TIME_SCHEMA),
        warnings=spark.createDataFrame(WARNINGS, WARNING_SCHEMA),
    )
    return star.star_join(wh)


def _frankfurt(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.where("location_name = 'Frankfurt'").collect()]


def test_history_in_id_order(joined):
    assert [r.id for r in star.location_history(joined, "Frankfurt").collect()] == [1, 2, 3, 4, 5, 6, 9]
    assert star.location_history(joined, "Mainz").count() == 0


def test_current_conditions_take_highest_id(joined):
    rows = {r.location_name: r for r in conditions.current_conditions(joined).collect()}
    assert set(rows) == {"Frankfurt", "Munich"}
    f = rows["Frankfurt"]
    assert (f.id, f.temperature, f.humidity, f.warning_text) == (9, 2.0, 90, "No warning")


def test_daily_rollups(joined):
    minute = rollups.rollup(joined, "minute", day="2024-12-31")
    assert _frankfurt(minute, "label", "temperature", "humidity") == [
        ("9:5", 15.0, 40.0), ("9:30", 24.0, 70.0), ("10:0", 30.0, 20.0)]
    hour = rollups.rollup(joined, "hour", day="2024-12-31")
    assert _frankfurt(hour, "hour", "temperature", "humidity") == [(9, 18.0, 50.0), (10, 30.0, 20.0)]


def test_period_rollups(joined):
    args = dict(start="2024-12-31", end="2025-01-01")
    assert _frankfurt(rollups.rollup(joined, "day", **args), "label", "temperature", "humidity") == [
        ("2024-12-31", 21.0, 42.5), ("2025-1-1", 6.0, 80.0)]
    assert _frankfurt(rollups.rollup(joined, "month", **args), "label", "temperature", "humidity") == [
        ("2024-12", 21.0, 42.5), ("2025-1", 6.0, 80.0)]
    assert _frankfurt(rollups.rollup(joined, "year", **args), "year", "temperature", "humidity") == [
        (2024, 21.0, 42.5), (2025, 6.0, 80.0)]


def test_whole_history_as_shipped(joined):
    day = rollups.rollup(joined, "day", drop_incomplete_rows=False)
    assert _frankfurt(day, "label", "temperature", "humidity") == [
        ("2024-11-30", 2.0, 90.0), ("2024-12-31", 24.8, 42.5), ("2025-1-1", 6.0, 80.0)]
    year = rollups.rollup(joined, "year", drop_incomplete_rows=False)
    assert _frankfurt(year, "year", "temperature", "humidity") == [(2024, 21.0, 52.0), (2025, 6.0, 80.0)]


def test_unknown_grain_is_an_error(joined):
    with pytest.raises(ValueError):
        rollups.rollup(joined, "week")


def test_orphans(spark, joined):
    wh = Warehouse(
        facts=spark.createDataFrame(FACTS, FACT_SCHEMA),
        locations=spark.createDataFrame(LOCATIONS, LOCATION_SCHEMA),
        dates=spark.createDataFrame(DATES, DATE_SCHEMA),
        times=spark.createDataFrame(TIMES, TIME_SCHEMA),
        warnings=spark.createDataFrame(WARNINGS, WARNING_SCHEMA),
    )
    orphans = [tuple(r) for r in star.orphan_facts(wh).collect()]
    assert orphans == [(8, True, False, False, False)]
    assert joined.count() + len(orphans) == len(FACTS)


def test_results_do_not_depend_on_partitioning(spark, joined):
    base = [tuple(r) for r in rollups.rollup(joined, "day", drop_incomplete_rows=False).collect()]
    for n in (1, 3, 7):
        again = [tuple(r) for r in rollups.rollup(joined.repartition(n), "day", drop_incomplete_rows=False).collect()]
        assert again == base
