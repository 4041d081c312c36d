"""Day and minute keys are truncated, for any instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heatwatch.functions.timekeys import date_key, time_key

EPOCH = dt.datetime(1970, 1, 1)


def test_last_and_first_microseconds_of_days(spark):
    days = ["1901-03-01", "1969-12-31", "1970-01-01", "2024-02-29", "2329-06-01", "2900-12-31", "9998-12-31"]
    stamps = [dt.datetime.fromisoformat(day) + dt.timedelta(days=1, microseconds=step) for day in days for step in (-1, 0, 59_999_999)]
    micros = [(stamp - EPOCH) // dt.timedelta(microseconds=1) for stamp in stamps]
    rows = spark.createDataFrame([(m,) for m in micros], "m long").select("m", F.timestamp_micros("m").alias("ts"))
    found = {row.m: (row.day, row.minute) for row in rows.select("m", date_key("ts").alias("day"), time_key("ts").alias("minute")).collect()}
    assert found == {m: (stamp.date(), f"{stamp:%H:%M}:00") for m, stamp in zip(micros, stamps)}
