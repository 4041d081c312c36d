"""Readings that the log holds and the fact table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two readings are the same if these are equal; the other fact fields follow from them.
READING = ["location_id", "temperature", "humidity", "date_id", "time_id"]


def lost_readings(logged: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows of ``logged`` (fact fields without an id) that ``facts`` lacks.

    If the log holds a reading n times and the table m times, it comes back n - m times, or not at all if m is
    larger.  NULL equals NULL, NaN equals NaN and 0.0 equals -0.0.  Both sides are counted by value before the one shuffle, so a
    reading repeated very many times costs no more than others.
    """
    derived = ["feels_like_temperature", "warning_level"]
    days = logged.agg(F.min("date_id"), F.max("date_id")).first()
    stored = facts.where(F.col("date_id").between(*map(F.lit, days)) | F.col("date_id").isNull())
    both = logged.select(*READING, *derived, F.lit(1).alias("lost")).unionAll(
        stored.select(*READING, *(F.lit(None).cast(logged.schema[c].dataType).alias(c) for c in derived), F.lit(-1)))
    counted = both.groupBy(*READING).agg(F.sum("lost").alias("lost"), *(F.max(c).alias(c) for c in derived))
    return counted.where("lost > 0").withColumn("copy", F.explode(F.expr("sequence(1L, lost)"))).drop("lost")
