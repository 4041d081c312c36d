"""Physical plans: built-in expressions only, broadcast dimensions, pushed filters."""

from __future__ import annotations

import contextlib
import io

from heatwatch.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_evaluation(spark, small_dir):
    for name in ["encode_readings", "reject_enriched_messages", "rollup_day", "current_conditions_display",
                 "location_overview", "orphan_facts"]:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_dimensions_are_broadcast(spark, small_dir):
    plan = _plan(jobs.star_join(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_day_filter_reaches_the_fact_scan(spark, small_dir):
    text = _formatted(jobs.rollup_hour(spark, small_dir, day="2025-07-15"))
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters" in scan and "date_id" in scan.split("PushedFilters")[1].split("\n")[0]


def test_rollup_reads_only_needed_columns(spark, small_dir):
    text = _formatted(jobs.rollup_year_all_history(spark, small_dir))
    fact_scan = [block for block in text.split("\n\n") if "weather_data.parquet" in block][0]
    read_schema = [line for line in fact_scan.splitlines() if line.startswith("ReadSchema")][0]
    fields = [f.split(":")[0] for f in read_schema.split("struct<")[1].rstrip(">").split(",")]
    assert "id" not in fields and "temperature" in fields


def test_single_shuffle_before_decoding(spark, small_dir):
    plan = _plan(jobs.encode_readings(spark, small_dir))
    assert plan.count("Exchange") == 1


def test_time_keys_do_not_read_payloads(spark, small_dir):
    assert "payload" not in _plan(jobs.time_keys(spark, small_dir))
