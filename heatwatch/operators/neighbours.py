"""Each row's predecessor within its group, also where one group has most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, group: str, order: str, value: str, part: Column) -> DataFrame:
    """Add ``previous``: ``value`` of the row before, by ``order`` within ``group``; NULL for a group's first.

    ``part`` cuts groups into stretches and grows with ``order``.  Rows are sorted within a stretch only; the
    first row of each takes over the last value of the stretch before.  ``value`` has no NULL.
    """
    cut = rows.withColumn("_part", part)
    ends = cut.groupBy(group, "_part").agg(F.max_by(value, order).alias("_end"))
    ends = ends.select(group, "_part", F.lag("_end").over(Window.partitionBy(group).orderBy("_part")).alias("_before"))
    inside = F.lag(value).over(Window.partitionBy(group, "_part").orderBy(order))
    told = cut.withColumn("_inside", inside).join(ends, [group, "_part"])
    return told.withColumn("previous", F.coalesce("_inside", "_before")).drop("_part", "_inside", "_before")
