"""Every job that has reference SQL returns what DuckDB returns for it,
on the regular tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from heatwatch.plans import jobs
from heatwatch.plans.reference_sql import reference_sql
from tests import duck
from tests.compare import assert_same_rows

SQL = reference_sql()

# Jobs whose row order is part of their result.
ORDERED = {
    "location_history", "rollup_minute", "rollup_hour", "rollup_day", "rollup_month",
    "rollup_year", "rollup_day_all_history", "rollup_month_all_history",
    "rollup_year_all_history", "rollup_day_last_30_days", "select_series", "daily_hour_chart",
}


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data)
    expected = duck.run(data, SQL[name])
    actual = _rows(df)
    if name == "location_history":
        # rows sharing an id may come in any order: compare ids in order, rows as a multiset
        assert [r[0] for r in actual] == [r[0] for r in expected]
        assert_same_rows(actual, expected)
    else:
        assert_same_rows(actual, expected, ordered=name in ORDERED)
