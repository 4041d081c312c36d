"""Sensor outages: stretches of time in which a sensor delivered no valid reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sensor_outages(readings: DataFrame, log_end: int | None, longest_silence: int) -> DataFrame:
    """Silences of more than ``longest_silence`` seconds, by sensor.

    ``readings`` holds ``location`` (the sensor's text) and ``received_at`` of valid readings;
    ``log_end`` is the time up to which the log reaches, in microseconds.  A sensor that is silent at that
    time has an outage without an end.

    Time is cut into slots as long as the silence allowed.  No outage lies within a slot, so each sensor's
    first and last reading of a slot tell all of them.  These come from a hash aggregate, and what is sorted
    by time has one row per sensor and slot, however busy the sensor is.
    """
    span = longest_silence * 1_000_000
    time = F.unix_micros("received_at")
    slots = readings.where(F.col("location").isNotNull() & F.col("received_at").isNotNull()).groupBy(
        "location", (time - F.pmod(time, F.lit(span))).alias("slot")
    ).agg(F.min("received_at").alias("first"), F.max("received_at").alias("silent_from"))
    following = F.lead("first").over(Window.partitionBy("location").orderBy("slot"))
    silences = slots.withColumn("silent_until", following)
    until = F.coalesce(F.unix_micros("silent_until"), F.lit(log_end).cast("long"))
    return silences.withColumn("length", until - F.unix_micros("silent_from")).where(F.col("length") > span).select(
        "location", "silent_from", "silent_until", F.expr("length div 1000000").alias("silent_seconds"))
