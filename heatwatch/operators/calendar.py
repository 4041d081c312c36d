"""Builders for the calendar and minute-of-day dimensions of a new warehouse.

The warehouse's date and time dimensions are plain calendars: one row per
day with its year, month, day and English month and weekday names, and one
row per minute of the day keyed ``HH:MM:00``.  Both are generated by Spark
from a range, so no rows pass through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.schemas import DATE_SCHEMA, TIME_SCHEMA


def date_dimension(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    first = dt.date.fromisoformat(str(start))
    last = dt.date.fromisoformat(str(end))
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    out = spark.range(max(days, 0)).select(d.alias("date_id")).select(
        "date_id",
        F.year("date_id").alias("year"),
        F.month("date_id").alias("month"),
        F.dayofmonth("date_id").alias("day"),
        F.date_format("date_id", "MMMM").alias("month_name"),
        F.date_format("date_id", "EEEE").alias("day_name"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in DATE_SCHEMA.fields])


def time_dimension(spark: SparkSession) -> DataFrame:
    """One row per minute of the day, ``00:00:00`` to ``23:59:00``."""
    minute = F.col("id").cast("int")
    out = spark.range(24 * 60).select(
        F.format_string("%02d:%02d:00", F.floor(minute / 60).cast("int"), minute % 60).alias("time_id"),
        F.floor(minute / 60).cast("int").alias("hour"),
        (minute % 60).alias("minute"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in TIME_SCHEMA.fields])
