"""Which records of a message log a job has handled, kept as ranges of offsets.

A ledger row says that all offsets from ``low`` to ``high`` of a log partition are handled.  Ranges
end at multiples of ``SPAN`` offsets, so that they can be merged and looked up by many tasks even where one
log partition has most records.  The ledger grows with the gaps between handled offsets, and with one row
for each ``SPAN`` of them, not with the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets that one range covers at most.
SPAN = 4096

LEDGER_SCHEMA = "source_partition INT, span LONG, low LONG, high LONG"


def _span(offset: str) -> Column:
    return F.floor(F.col(offset) / SPAN)


def handled_ranges(records: DataFrame) -> DataFrame:
    """The positions of ``records`` as ranges."""
    in_order = Window.partitionBy("source_partition", "span").orderBy("source_offset")
    # Neighbouring offsets differ from their rank by the same number.
    placed = records.select("source_partition", "source_offset", _span("source_offset").alias("span"))
    placed = placed.withColumn("run", F.col("source_offset") - F.dense_rank().over(in_order))
    return placed.groupBy("source_partition", "span", "run").agg(
        F.min("source_offset").alias("low"), F.max("source_offset").alias("high")).drop("run")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    in_order = Window.partitionBy("source_partition", "span").orderBy("low", "high")
    before = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("low") > before + 1, F.lit(True)).cast("int"))
    numbered = starts.withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("source_partition", "span", "run").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).drop("run")


def not_handled(records: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """Those of ``records`` whose position is in none of ``ranges``."""
    if ranges is None:
        return records
    told = ranges.select(F.col("source_partition").alias("_partition"), F.col("span").alias("_span"), "low", "high")
    return records.join(
        told, (F.col("source_partition") == F.col("_partition")) & (_span("source_offset") == F.col("_span"))
        & F.col("source_offset").between(F.col("low"), F.col("high")), "left_anti")
