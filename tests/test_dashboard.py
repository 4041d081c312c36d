"""One dashboard refresh equals the standalone jobs for the same location and days."""

from __future__ import annotations

from pyspark.sql import functions as F

from heatwatch.operators import star
from heatwatch.plans import jobs
from heatwatch.plans.dashboard import refresh
from heatwatch.sources.warehouse import open_warehouse
from tests.compare import assert_same_rows


def test_panels_equal_their_jobs(spark, small_dir):
    wh = open_warehouse(spark, small_dir)
    name = star.busiest_location_name(wh)
    panels = refresh(wh, name, jobs.REPORT_DAY, jobs.REPORT_AS_OF)
    assert panels.catalog.count() == jobs.location_catalog(spark, small_dir).count()
    assert [tuple(r) for r in panels.lookup.collect()] == [tuple(r) for r in jobs.location_lookup(spark, small_dir).collect()]
    daily = jobs.rollup_hour(spark, small_dir).where(F.col("location_name") == name)
    assert_same_rows([tuple(r) for r in panels.daily_chart.collect()], [tuple(r) for r in daily.collect()], ordered=True)
    period = jobs.rollup_day_last_30_days(spark, small_dir).where(F.col("location_name") == name)
    assert_same_rows([tuple(r) for r in panels.period_chart.collect()], [tuple(r) for r in period.collect()], ordered=True)
    now = jobs.current_conditions(spark, small_dir).where(F.col("location_name") == name)
    assert_same_rows([tuple(r) for r in panels.current.collect()], [tuple(r) for r in now.collect()])
    table = jobs.dashboard_refresh(spark, small_dir)
    counts = {r.panel: r["count"] for r in table.groupBy("panel").count().collect()}
    assert counts["catalog"] == panels.catalog.count() and counts["current"] == 1
