"""Generated calendar and minute dimensions agree with a stored warehouse's rows."""

from __future__ import annotations

import os

from heatwatch.operators.calendar import date_dimension, time_dimension


def test_calendar_matches_stored_dates(spark, small_dir):
    stored = spark.read.parquet(os.path.join(small_dir, "date_dimension.parquet"))
    built = date_dimension(spark, "2024-01-01", "2025-12-31")
    assert built.count() == 731
    common = stored.join(built.select("date_id"), "date_id")
    assert common.count() == stored.where("date_id <= DATE'2025-12-31'").count()
    assert stored.select(*built.columns).exceptAll(built).where("date_id <= DATE'2025-12-31'").count() == 0


def test_minutes_match_stored_times(spark, small_dir):
    stored = spark.read.parquet(os.path.join(small_dir, "time_dimension.parquet"))
    built = time_dimension(spark)
    assert built.count() == 1440
    assert built.exceptAll(stored.select(*built.columns)).count() == 0
    first_last = [tuple(r) for r in built.orderBy("time_id").collect()[::1439]]
    assert first_last == [("00:00:00", 0, 0), ("23:59:00", 23, 59)]
