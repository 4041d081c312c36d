"""Warehouse tables: the fact table and its four dimensions, stored as Parquet.

Tables live side by side in one folder as ``<name>.parquet``.  Readers select
the stored columns by name, so extra columns written by loaders (record
positions, load batch) never leak into dashboard queries.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heatwatch.schemas import (
    DATE_SCHEMA, FACT_COLUMNS, LOCATION_SCHEMA, TIME_SCHEMA, WARNING_SCHEMA,
)

FACT_TABLE = "weather_data"
LOCATION_TABLE = "location_dimension"
DATE_TABLE = "date_dimension"
TIME_TABLE = "time_dimension"
WARNING_TABLE = "warning_dimension"
RAW_LOG = "raw_messages"
ENRICHED_LOG = "enriched_messages"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def scan_facts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The fact table with its stored schema: all eight columns, nothing filtered."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths).select(*FACT_COLUMNS)


def _dimension(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.parquet(path).select(*[f.name for f in schema.fields])


@dataclass(frozen=True)
class Warehouse:
    """The star schema: one fact table and four dimensions."""

    facts: DataFrame
    locations: DataFrame
    dates: DataFrame
    times: DataFrame
    warnings: DataFrame


def open_warehouse(spark: SparkSession, folder: str, facts: DataFrame | None = None) -> Warehouse:
    """Open the star schema stored in ``folder``; ``facts`` overrides the fact table."""
    return Warehouse(
        facts=facts if facts is not None else scan_facts(spark, table_path(folder, FACT_TABLE)),
        locations=_dimension(spark, table_path(folder, LOCATION_TABLE), LOCATION_SCHEMA),
        dates=_dimension(spark, table_path(folder, DATE_TABLE), DATE_SCHEMA),
        times=_dimension(spark, table_path(folder, TIME_TABLE), TIME_SCHEMA),
        warnings=_dimension(spark, table_path(folder, WARNING_TABLE), WARNING_SCHEMA),
    )
