"""Run reference SQL in DuckDB over the Parquet tables of one folder."""

from __future__ import annotations

import os

import duckdb

TABLES = [
    "raw_messages", "enriched_messages", "weather_data", "location_dimension",
    "date_dimension", "time_dimension", "warning_dimension",
]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run(folder: str, sql: str) -> list[tuple]:
    con = connect(folder)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
