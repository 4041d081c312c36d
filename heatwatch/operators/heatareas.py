"""Heat across the map: warning days of neighbouring locations, joined to areas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.operators.groups import linked_groups
from heatwatch.operators.heatwaves import warning_days
from heatwatch.operators.star import bounded_broadcast, first_location_per_name
from heatwatch.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0


def _places(locations: DataFrame, chord: float) -> DataFrame:
    """Names with their point on a sphere of radius 1 and its cube of space; any two points of a cube are within ``chord``."""
    side = max(chord / math.sqrt(3) * (1 - 1e-9), 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longtitude")
    points = first_location_per_name(locations).select(
        "location_name", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    placed = points.where(" and ".join(f"{c} is not null and not isnan({c})" for c in "xyz"))
    return placed.withColumn("cube", F.struct(*(F.floor(F.col(c) / side).alias(c) for c in "xyz")))


def _near_pairs(places: DataFrame, chord: float) -> DataFrame:
    """Pairs of names (a, b) of different cubes that are at most ``chord`` apart.  Grows with the registry, not with the readings."""
    steps = F.array(*(F.lit(i) for i in range(-2, 3)))
    around = places
    for c in "xyz":
        around = around.withColumn(f"d{c}", F.explode(steps))
    around = around.select(
        F.col("location_name").alias("a"), *(F.col(c).alias(f"a{c}") for c in "xyz"), F.col("cube").alias("own"),
        F.struct(*((F.col(f"cube.{c}") + F.col(f"d{c}")).alias(c) for c in "xyz")).alias("cube")).where("own < cube")
    apart = sum(((F.col(c) - F.col(f"a{c}")) ** 2 for c in "xyz"), F.lit(0.0))
    return around.join(places, "cube").where(apart <= chord**2).select("a", F.col("location_name").alias("b"))


def heat_wave_areas(joined: DataFrame, locations: DataFrame, distance_km: float) -> DataFrame:
    """One row per area: warning days linked by consecutive days of a name, or by the same day at names at most ``distance_km`` apart.

    Runs of consecutive days are joined first, so that only they are linked further.  All names of one small cube
    of space are near each other and linked to one of them; pairs are only looked at between cubes.
    A name without coordinates is near no other.
    """
    checkpoint_root(joined.sparkSession)
    by_day = Window.partitionBy("location_name").orderBy("date_id")
    run = F.unix_date("date_id") - F.row_number().over(by_day)
    days = warning_days(joined).withColumn("run", run)
    days = days.withColumn("run", F.struct("location_name", "run")).select(
        "location_name", "date_id", "run", F.col("peak_feels_like_temperature").alias("peak")).checkpoint()

    chord = 2 * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    places = _places(locations, chord).checkpoint()
    in_cubes = days.join(bounded_broadcast(places.select("location_name", "cube")), "location_name")
    same_cube = in_cubes.select(F.col("run").alias("a"), F.min("run").over(Window.partitionBy("date_id", "cube")).alias("b"))
    near = bounded_broadcast(_near_pairs(places, chord).checkpoint())
    between = days.select(F.col("location_name").alias("a"), "date_id", F.col("run").alias("run_a")).join(near, "a")
    between = between.join(days.select(F.col("location_name").alias("b"), "date_id", "run"), ["b", "date_id"])
    groups = linked_groups(same_cube.unionAll(between.select("run_a", "run")))

    areas = days.join(groups.withColumnRenamed("node", "run"), "run", "left").withColumn("area", F.coalesce("group", "run"))
    # By area and name first, so that names are counted without gathering an area's days.
    named = areas.groupBy("area", "location_name").agg(
        F.min("date_id").alias("start"), F.max("date_id").alias("end"), F.count(F.lit(1)).alias("days"), F.max("peak").alias("peak"))
    return named.groupBy("area").agg(
        F.min(F.struct("start", "location_name")).alias("first"), F.max("end").alias("end_date"), F.count(F.lit(1)).alias("locations"),
        F.sum("days").alias("warning_days"), F.max("peak").alias("peak_feels_like_temperature"),
    ).select(F.col("first.start").alias("start_date"), F.col("first.location_name").alias("first_location"), "end_date", "locations",
             "warning_days", "peak_feels_like_temperature")
