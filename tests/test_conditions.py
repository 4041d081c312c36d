"""Display texts of current conditions, against Python's own float spelling."""

from __future__ import annotations

import pytest

from heatwatch.plans import jobs


def _text(x, unit):
    if x is None:
        return None
    return repr(float(x)) + unit


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_display_texts(spark, request, folder):
    data = request.getfixturevalue(folder)
    conditions = {r.location_name: r for r in jobs.current_conditions(spark, data).collect()}
    shown = jobs.current_conditions_display(spark, data).collect()
    assert len(shown) == len(conditions)
    for r in shown:
        c = conditions[r.location_name]
        assert r.temperature_text == _text(c.temperature, "°C")
        assert r.feels_like_text == _text(c.feels_like_temperature, "°C")
        assert r.humidity_text == (None if c.humidity is None else f"{c.humidity}%")
        assert r.warning_text == c.warning_text


def test_shortest_spelling(spark):
    from heatwatch.operators.conditions import shortest_decimal
    values = [23.45, -5.0, 29.689165055560005, 0.1 + 0.2, 100.0, -0.0, 1e-3, 12345.678901234567, 1e-4, 1.2345678901234567e-4,
              1e-5, 1.5e-19, 1.25e-20, -9.87e-300, 9999999999999998.0, 1e16, 1.7976931348623157e308,
              float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(shortest_decimal(df.x).alias("t")).collect()]
    assert got == [repr(v) for v in values]
