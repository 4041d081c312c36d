"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each query's SQL is its own file ``sql/<query>.sql`` beside this module, over
views named after the tables.  Files starting with ``_`` are shared fragments
substituted for ``{complete}`` (no NULL or NaN in any history column) and
``{busiest_name}`` (name of the station with the most readings); ``{star}``
stands for the star join.  The test suite runs them in DuckDB and compares
with the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Live tables whose final content equals a batch job's result over all rows read.
SAME_AS = {"stream_current_conditions": "current_conditions"}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
        return f.read().strip()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``sql/<name>.sql`` file."""
    fragments = {
        "{star}": _strip_comments(_read("star_join.sql")),
        "{complete}": _read("_complete.sql"),
        "{busiest_name}": _read("_busiest_name.sql"),
    }
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        if fn.endswith(".sql") and not fn.startswith("_"):
            sql = _read(fn)
            for key, text in fragments.items():
                sql = sql.replace(key, text)
            out[fn[:-4]] = sql
    for live, batch in SAME_AS.items():
        out[live] = out[batch]
    return out
