"""Heat index and warning bands: boundary cases and laws."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatwatch.functions.heat import heat_index, warning_level
from tests.oracle import heat, level

NAN = float("nan")

# (temperature, humidity, feels_like, level): guards, band edges, NULL and NaN.
BOUNDARIES = [
    (30.0, 39.0, 30.0, 1),
    (30.0, 40.0, 29.68916505556, 1),
    (26.99, 80.0, 26.99, 0),
    (27.0, 80.0, 29.74020606172, 1),
    (27.0, 40.0, 26.86317311956, 0),
    (30.0, 70.0, 35.03801755552, 2),
    (32.0, 70.0, 40.40927367952, 3),
    (38.0, 60.0, 54.96106970176, 4),
    (40.0, 60.0, 62.64334157776, 5),
    (60.0, 99.0, 334.68651164433, 5),
    (66.0, 40.0, 162.48476863156, 5),
    (66.01, 40.0, 66.01, 5),
    (-5.0, 90.0, -5.0, 0),
    (35.0, 0.6, 35.0, 2),
    (None, 50.0, None, None),
    (30.0, None, None, None),
    (NAN, 50.0, NAN, 5),
    (20.0, NAN, 20.0, 0),
]


def _eval(spark, rows):
    df = spark.createDataFrame(rows, "t double, h double")
    out = df.select(heat_index("t", "h").alias("f")).select("f", warning_level("f").alias("w"))
    return out.collect()


def test_boundaries(spark):
    got = _eval(spark, [(t, h) for t, h, _, _ in BOUNDARIES])
    for (t, h, f, w), row in zip(BOUNDARIES, got):
        if f is None:
            assert row.f is None and row.w is None
        elif math.isnan(f):
            assert math.isnan(row.f) and row.w == w
        else:
            assert row.f == pytest.approx(f, abs=1e-9), (t, h)
            assert row.w == w, (t, h)


def test_band_edges(spark):
    df = spark.createDataFrame([(x,) for x in [27.0, 32.0, 39.0, 51.0, 58.0, 27.01, 32.01,
                                              39.01, 51.01, 58.01, float("inf"), NAN]], "f double")
    got = [r.w for r in df.select(warning_level("f").alias("w")).collect()]
    assert got == [0, 1, 2, 3, 4, 1, 2, 3, 4, 5, 5, 5]


temps = st.floats(min_value=-60, max_value=100, allow_nan=False)
hums = st.floats(min_value=0, max_value=120, allow_nan=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(temps, hums), min_size=1, max_size=40))
def test_matches_plain_formula(spark, pairs):
    got = _eval(spark, pairs)
    for (t, h), row in zip(pairs, got):
        assert row.f == pytest.approx(heat(t, h), rel=1e-12, abs=1e-12)
        assert row.w == level(row.f)
        if h < 40 or t < 27 or t > 66:
            assert row.f == t


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-100, max_value=400, allow_nan=False), min_size=2, max_size=40))
def test_level_never_decreases(spark, values):
    values = sorted(values)
    df = spark.createDataFrame([(v,) for v in values], "f double")
    got = [r.w for r in df.select(warning_level("f").alias("w")).collect()]
    assert got == sorted(got)


def test_no_python_in_plan(spark):
    df = spark.range(10).select(heat_index(F.col("id").cast("double"), F.lit(50.0)).alias("f"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
