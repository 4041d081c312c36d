"""Sequential fact ids that follow arrival order, assigned without a single-task sort.

The rows are range-partitioned and sorted on the arrival order, tagged with
their partition and position, and materialised with a reliable checkpoint (so
the partitioning is fixed, and survives executor loss).  The input is
persisted while this runs: the range partitioner samples it and the
checkpoint writes it, and neither should recompute the rows' lineage.  Per-partition row
counts - one row per partition - are prefix-summed into offsets and joined
back.  Every step is distributed; only the counts table is small.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.schemas import ARRIVAL_ORDER
from heatwatch.session import checkpoint_root


def highest_id(facts: DataFrame | None) -> int:
    """Highest ``id`` of a fact table, 0 when it is empty or absent."""
    if facts is None:
        return 0
    top = facts.agg(F.max("id").alias("top")).first()["top"]
    return int(top) if top is not None else 0


def assign_ids(rows: DataFrame, after: int, order: list[str] | None = None,
               id_column: str = "id") -> DataFrame:
    """Number ``rows`` ``after + 1, after + 2, ...`` in ``order`` (default arrival
    order: received_at, source_partition, source_offset), with no gaps."""
    order = order or ARRIVAL_ORDER
    checkpoint_root(rows.sparkSession)
    source = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = (
            source.orderBy(*order)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        source.unpersist()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition: the prefix sum runs over a handful of rows.
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_column,
        F.lit(after) + F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1),
    )
    return numbered.drop("_part", "_pos", "_first", "_offset")
