"""Heat waves: runs of consecutive days on which a location had a heat warning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def warning_days(joined: DataFrame) -> DataFrame:
    """Location names and days with at least one reading at warning level 1 or higher.

    Readings without a feels-like temperature don't count.  ``peak_warning_level`` and
    ``peak_feels_like_temperature`` are the day's highest values.
    """
    felt = F.col("feels_like_temperature")
    return (
        joined.where(F.col("location_name").isNotNull() & felt.isNotNull() & ~F.isnan(felt))
        .groupBy("location_name", "date_id")
        .agg(F.max("warning_level").alias("peak_warning_level"), F.max(felt).alias("peak_feels_like_temperature"))
        .where("peak_warning_level >= 1")
    )


def heat_waves(joined: DataFrame) -> DataFrame:
    """One row per location name and longest run of warning days, with its length and peaks.

    A day without a warning, or without readings, ends a run.  Only the days are sorted, one row for each
    name and day, never the readings.
    """
    by_day = Window.partitionBy("location_name").orderBy("date_id")
    # Within a run, the day number grows as the rank does.
    runs = warning_days(joined).withColumn("run", F.unix_date("date_id") - F.row_number().over(by_day))
    return runs.groupBy("location_name", "run").agg(
        F.min("date_id").alias("start_date"), F.max("date_id").alias("end_date"), F.count("date_id").cast("int").alias("days"),
        F.max("peak_warning_level").alias("peak_warning_level"),
        F.max("peak_feels_like_temperature").alias("peak_feels_like_temperature"),
    ).drop("run")
