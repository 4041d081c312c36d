"""Stored readings that no weather explains: far from what the whole network measured on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.operators.star import bounded_broadcast
from heatwatch.session import checkpoint_root

# Temperatures are first counted in steps of this many parts of a degree.
STEPS_PER_DEGREE = 100


def daily_medians(facts: DataFrame) -> DataFrame:
    """``date_id`` and ``day_median``, the exact median of the day's finite temperatures.

    Readings are counted by value before they are shuffled.  Counts by steps of a hundredth of a degree tell which
    steps hold the middle values; only the values within those steps are then put in order.
    """
    value = F.col("temperature")
    counts = (
        facts.where(F.col("date_id").isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
        .groupBy("date_id", "temperature").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("step", F.floor(value * STEPS_PER_DEGREE))
    )
    day = Window.partitionBy("date_id")
    steps = counts.groupBy("date_id", "step").agg(F.sum("n").alias("in_step"))
    steps = steps.withColumns({"before": F.sum("in_step").over(day.orderBy("step")) - F.col("in_step"), "total": F.sum("in_step").over(day)})
    # Places of the two middle values, counted from 0; the same place if the number of values is odd.
    steps = steps.withColumns({"low": F.expr("(total - 1) div 2"), "high": F.expr("total div 2")})
    steps = steps.where("before <= high and before + in_step > low").drop("in_step", "total")
    inside = Window.partitionBy("date_id", "step").orderBy("temperature")
    placed = counts.join(steps, ["date_id", "step"]).withColumn("end", F.col("before") + F.sum("n").over(inside))

    def at(place: str):
        return F.max(F.when((F.col("end") > F.col(place)) & (F.col("end") - F.col("n") <= F.col(place)), value))

    return placed.groupBy("date_id").agg((at("low") / 2 + at("high") / 2).alias("day_median"))


def suspect_readings(facts: DataFrame, difference: float) -> DataFrame:
    """Readings more than ``difference`` degrees from their day's median, and infinite ones.

    Missing temperatures (NULL, NaN) are not suspect.  A day with infinite temperatures only has no median.
    """
    checkpoint_root(facts.sparkSession)
    medians = daily_medians(facts).checkpoint()
    value = F.col("temperature")
    told = facts.where(F.col("date_id").isNotNull() & ~F.isnan(value)).join(bounded_broadcast(medians), "date_id", "left")
    far = (F.abs(value) == float("inf")) | (F.abs(value - F.col("day_median")) > difference)
    return told.where(far).select("id", "location_id", "date_id", "temperature", "day_median", "warning_level")
