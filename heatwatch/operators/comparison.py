"""Sensors compared as if all had measured on the same days and hours.

Each temperature is taken as a general level plus what its sensor, its day and its hour of the day add.  These
numbers minimise the squared rests plus the squares of all additions.  Spark counts and sums the readings.  The
sensors' part of the equations stays on the executors, one row per sensor; only the unknowns of days and hours,
as many as the calendar has, are on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.operators.star import bounded_broadcasts
from heatwatch.session import checkpoint_root
from heatwatch.sources.warehouse import Warehouse

# The unknowns are found once a step changes the equations' rest by less than this part of the first one.
PRECISION, MOST_STEPS = 1e-13, 200


def comparable_readings(wh: Warehouse) -> DataFrame:
    """Sensor, day, hour and temperature of each fact row with a finite temperature that joins all dimensions, once each."""
    known = [wh.locations.select("location_id").distinct(), wh.dates.select("date_id").distinct(),
             wh.warnings.select("warning_level").distinct(), wh.times.groupBy("time_id").agg(F.min("hour").alias("hour"))]
    locations, dates, warnings, times = bounded_broadcasts(known)
    value = F.col("temperature")
    facts = wh.facts.where(~F.isnan(value) & (F.abs(value) < float("inf")))
    facts = facts.join(locations, "location_id", "left_semi").join(dates, "date_id", "left_semi")
    return facts.join(warnings, "warning_level", "left_semi").join(times, "time_id").select("location_id", "date_id", "hour", "temperature")


def _sensor_rests(batch: pa.RecordBatch, unknowns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What each sensor of a batch adds, given the other unknowns, and its counts: owner, key and count."""
    row = {name: batch.column(name) for name in batch.schema.names}
    owner = np.repeat(np.arange(batch.num_rows), np.diff(row["keys"].offsets.to_numpy()))
    keys, counts = (row[c].flatten().to_numpy(zero_copy_only=False) for c in ("keys", "counts"))
    explained = np.bincount(owner, counts * unknowns[keys], batch.num_rows)
    added = (row["total"].to_numpy() - explained) / (row["readings"].to_numpy() + 1)
    return added, owner, keys, counts


def _sensor_part(sensors: DataFrame, unknowns: np.ndarray) -> np.ndarray:
    """Sum over all sensors of their counts times what they add."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros(len(unknowns))
        for batch in batches:
            added, owner, keys, counts = _sensor_rests(batch, unknowns)
            part += np.bincount(keys, counts * added[owner], len(part))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(part))), pa.array(part)], names=["key", "part"])

    parts = sensors.mapInArrow(work, "key long, part double").groupBy("key").agg(F.sum("part")).collect()
    whole = np.zeros(len(unknowns))
    for key, part in parts:
        whole[key] = part
    return whole


def compare_sensors(readings: DataFrame) -> DataFrame:
    """``location_id``, its number of ``readings`` and ``adjusted_temperature``: the general level plus what the sensor adds.

    ``readings`` is what ``comparable_readings`` returns.  The result doesn't depend on the rows' order, and a sensor with
    few readings is drawn towards the general level.
    """
    spark = readings.sparkSession
    checkpoint_root(spark)
    cells = readings.groupBy("location_id", "date_id", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")).checkpoint()
    by_time = cells.groupBy("date_id", "hour").agg(F.sum("n"), F.sum("total")).collect()  # at most 24 rows for each day of the calendar
    if not by_time:
        return spark.createDataFrame([], "location_id string, readings long, adjusted_temperature double")
    days, hours = sorted({r[0] for r in by_time}), sorted({r[1] for r in by_time})
    # Unknowns: the level, one for each hour, one for each day.
    n_first, place = 1 + len(hours), {key: i + 1 for i, key in enumerate([*hours, *days])}
    counts, totals = np.zeros((len(days), n_first)), np.zeros((len(days), n_first))
    for day, hour, n, total in by_time:
        for column in (0, place[hour]):
            counts[place[day] - n_first, column] += n
            totals[place[day] - n_first, column] += total
    mean = totals[:, 0].sum() / counts[:, 0].sum()
    totals -= mean * counts

    first = np.diag(counts.sum(axis=0) + np.r_[0.0, np.ones(len(hours))])
    first[0, 1:] = first[1:, 0] = counts[:, 1:].sum(axis=0)
    per_day = counts[:, 0] + 1
    inner = first - counts.T @ (counts / per_day[:, None])

    def times_and_days(x: np.ndarray) -> np.ndarray:
        return np.r_[first @ x[:n_first] + counts.T @ x[n_first:], counts @ x[:n_first] + per_day * x[n_first:]]

    def without_sensors(rest: np.ndarray) -> np.ndarray:
        """The exact solution if sensors added nothing, which is close to that with them."""
        head = np.linalg.solve(inner, rest[:n_first] - counts.T @ (rest[n_first:] / per_day))
        return np.r_[head, (rest[n_first:] - counts @ head) / per_day]

    keys = spark.createDataFrame([(0, None, None)] + [(place[h], h, None) for h in hours] + [(place[d], None, d) for d in days],
                                 "key int, hour int, date_id date")
    one = F.lit(None)
    split = cells.select("location_id", "n", (F.col("total") - mean * F.col("n")).alias("total"), F.explode(F.array(
        F.struct(one.cast("int").alias("hour"), one.cast("date").alias("date_id")), F.struct("hour", one.cast("date").alias("date_id")),
        F.struct(one.cast("int").alias("hour"), "date_id"))).alias("of"))
    split = split.groupBy("location_id", "of").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    split = split.join(F.broadcast(keys), F.col("of.hour").eqNullSafe(keys["hour"]) & F.col("of.date_id").eqNullSafe(keys["date_id"]))
    whole = F.col("key") == 0
    # One row per sensor, with at most one entry for each hour and each day of the calendar.
    sensors = split.groupBy("location_id").agg(
        F.max(F.when(whole, F.col("n"))).alias("readings"), F.max(F.when(whole, split["total"])).alias("total"),
        F.collect_list(F.struct("key", "n")).alias("entries"),
    ).select("location_id", "readings", "total", F.col("entries.key").alias("keys"), F.col("entries.n").alias("counts")).checkpoint()

    # Conjugate gradients; each step is one pass over the sensors' rows.
    x = np.zeros(n_first + len(days))
    from_nothing = _sensor_part(sensors, x)
    rest = np.r_[totals.sum(axis=0), totals[:, 0]] - from_nothing
    towards = step = without_sensors(rest)
    size = start = rest @ towards
    for _ in range(MOST_STEPS):
        if size <= PRECISION**2 * start:
            break
        image = times_and_days(step) + _sensor_part(sensors, step) - from_nothing
        length = size / (step @ image)
        x, rest = x + length * step, rest - length * image
        towards = without_sensors(rest)
        size, before = rest @ towards, size
        step = towards + size / before * step

    def adjusted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = _sensor_rests(batch, x)[0]
            yield pa.RecordBatch.from_arrays([batch.column("location_id"), batch.column("readings"), pa.array(mean + x[0] + added)],
                                             names=["location_id", "readings", "adjusted_temperature"])

    return sensors.mapInArrow(adjusted, "location_id string, readings long, adjusted_temperature double")
