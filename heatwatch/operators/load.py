"""Loading enriched readings into the append-only fact table.

New rows get ids that continue the table's sequence in arrival order.  Loaded
rows keep their log position, and a record whose position is already in the
table is never loaded again, so re-running a load or replaying a batch adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.operators.ids import assign_ids
from heatwatch.schemas import FACT_COLUMNS, FACT_SCHEMA, MESSAGE_KEY

LINEAGE_COLUMNS = MESSAGE_KEY

# Stored layout of appended fact rows: the fact columns plus the record position.
LOADED_FACT_SCHEMA = T.StructType([
    *FACT_SCHEMA.fields,
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
])

# Appended facts are clustered by day (then id) within each load batch, so
# dashboard date filters skip files and row groups by their statistics.
FACT_CLUSTERING = ["date_id", "id"]


def not_yet_seen(records: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Records whose position is not in ``seen``.

    Only the position columns of ``seen`` are read, and only at or above the
    smallest offset ``records`` holds in each log partition: offsets grow with
    arrival, so the filter (one range per log partition, a handful of rows
    computed first) lets Parquet statistics skip older files.
    """
    if seen is None:
        return records
    lows = records.groupBy("source_partition").agg(F.min("source_offset").alias("low")).collect()
    if not lows:
        return records
    ranges = [
        (F.col("source_partition") == F.lit(r["source_partition"])) & (F.col("source_offset") >= F.lit(r["low"]))
        if r["source_partition"] is not None else F.col("source_partition").isNull()
        for r in lows
    ]
    wanted = ranges[0]
    for r in ranges[1:]:
        wanted = wanted | r
    positions = seen.select(*MESSAGE_KEY).where(wanted)
    return records.join(positions, MESSAGE_KEY, "left_anti")


def numbered_facts(rows: DataFrame, after: int) -> DataFrame:
    """Fact rows (with positions) numbered after ``after`` in arrival order."""
    numbered = assign_ids(rows, after)
    return numbered.select(*FACT_COLUMNS, *LINEAGE_COLUMNS)
