"""Hourly temperature forecasts from the stored reading history.

Temperature is taken as a yearly and a daily wave that all locations share, plus what each location is
warmer or colder.  Least squares needs only sums over the readings.  One aggregation by location name
gives them all; their total, one row, is solved on the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.session import checkpoint_root

DAYS_OF_A_YEAR = 365.25
# Waves fitted to the year and to the day: a base wave and its multiples.
YEARLY_WAVES, DAILY_WAVES = 2, 1
# Readings of evidence against a wave.  They keep waves flat that a short history cannot tell apart.
WAVE_PRIOR = 10.0
# A location's difference is believed by half once it has so many readings.
LOCATION_PRIOR = 50
# Values beyond these are sensor faults; they count as the bound.
COLDEST, HOTTEST = -90.0, 60.0


def _waves(days: Column, hour: Column) -> list[Column]:
    """The model's terms: a constant, then the waves at a number of days from the first forecast."""
    year, day = days * (2 * math.pi / DAYS_OF_A_YEAR), hour * (2 * math.pi / 24)
    angles = [year * k for k in range(1, YEARLY_WAVES + 1)] + [day * k for k in range(1, DAILY_WAVES + 1)]
    return [F.lit(1.0), *(wave(angle) for angle in angles for wave in (F.cos, F.sin))]


def forecast_temperature(joined: DataFrame, first_day: str, days: int = 30) -> DataFrame:
    """Temperature expected for each location name, day and hour from ``first_day`` on.

    Learns from joined readings dated before ``first_day`` that have a location name and a finite temperature;
    names without any get no forecast.  Stations that share a name are one location.
    """
    start = F.to_date(F.lit(str(first_day)))
    value = F.col("temperature")
    learned = joined.where(
        (F.col("date_id") < start) & F.col("location_name").isNotNull() & (F.abs(value) < float("inf")) & ~F.isnan(value))
    terms = _waves(F.datediff("date_id", start), F.col("hour"))
    n = len(terms)
    learned = learned.select(
        "location_name", F.least(F.greatest(value, F.lit(COLDEST)), F.lit(HOTTEST)).alias("y"),
        *(term.alias(f"x{i}") for i, term in enumerate(terms)))
    # Sums of each term, of the products of two terms, and of their products with the temperature.
    products = [(f"x{i}", f"x{j}") for i in range(n) for j in range(i, n)] + [(f"x{i}", "y") for i in range(n)]
    checkpoint_root(joined.sparkSession)
    sums = learned.groupBy("location_name").agg(*(F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in products)).checkpoint()
    total = sums.agg(*(F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in products)).first().asDict()
    if total["x0_x0"] is None:
        weights = np.zeros(n)
    else:
        square = np.array([[total[f"x{min(i, j)}_x{max(i, j)}"] for j in range(n)] for i in range(n)])
        square += np.diag([0.0] + [WAVE_PRIOR] * (n - 1))
        weights = np.linalg.solve(square, [total[f"x{i}_y"] for i in range(n)])

    def fitted(columns: list[Column]) -> Column:
        return sum((F.lit(float(w)) * c for w, c in zip(weights, columns)), F.lit(0.0))

    rest = F.col("x0_y") - fitted([F.col(f"x0_x{i}") for i in range(n)])
    names = sums.select("location_name", (rest / (F.col("x0_x0") + LOCATION_PRIOR)).alias("warmer"))
    ahead = names.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    ahead = ahead.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return ahead.select(
        "location_name", F.date_add(start, F.col("ahead")).alias("date_id"), "hour",
        (fitted(_waves(F.col("ahead"), F.col("hour"))) + F.col("warmer")).alias("temperature"))
