"""Repair of the fact table: keys that miss their dimension by spelling only, and rows stored twice."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.operators.star import bounded_broadcast
from heatwatch.schemas import FACT_COLUMNS

# An hour of one or two digits, minutes and seconds.
_TIME_OF_DAY = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

STATION_SPELLING, TIME_SPELLING, STORED_AGAIN = "station_spelling", "time_spelling", "stored_again"


def _plain_code(code: Column) -> Column:
    """A station code without surrounding spaces, with A-Z in upper case."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)


def _minute(time: Column) -> Column:
    """The minute that a time of day spells, as HH:MM:00; other texts as they are."""
    padded = F.lpad(time, 8, "0")
    return F.when(time.rlike(_TIME_OF_DAY), F.concat(F.substring(padded, 1, 6), F.lit("00"))).otherwise(time)


def _mended(facts: DataFrame, keys: DataFrame, key: str, plain) -> DataFrame:
    """Add ``new_<key>``: the dimension's key that ``key`` means, or ``key`` if it matches already or none fits."""
    forms = keys.where(F.col(key).isNotNull()).groupBy(plain(F.col(key)).alias("_form")).agg(F.collect_set(key).alias("_keys"))
    told = facts.join(bounded_broadcast(forms), plain(F.col(key)) == F.col("_form"), "left")
    known = F.array_contains("_keys", F.col(key))
    mended = F.when(~known & (F.size("_keys") == 1), F.col("_keys")[0])
    if key == "time_id":  # the minute itself, if the dimension has it
        mended = F.when(~known & F.array_contains("_keys", F.col("_form")), F.col("_form"))
    return told.withColumn(f"new_{key}", F.coalesce(mended, key)).drop("_form", "_keys")


def repair_facts(facts: DataFrame, locations: DataFrame, times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired fact table, and every changed row as it was with the ``reasons``.

    A ``location_id`` without a station becomes the one registered code that differs from it by spaces around
    and by case only.  A ``time_id`` that the time dimension lacks becomes the minute it spells.  Then, of rows
    that are equal but for their id, the one with the lowest id stays.  Everything else stays as stored.
    """
    mended = _mended(_mended(facts.select(*FACT_COLUMNS), locations, "location_id", _plain_code), times, "time_id", _minute)
    measures = ["temperature", "humidity", "feels_like_temperature"]
    # Grouping takes NaN as equal to NaN and 0.0 to -0.0; the kept row's own values are returned.
    kept = mended.groupBy(F.col("new_location_id").alias("location_id"), *(F.col(c).alias(f"_{c}") for c in measures),
                          "date_id", F.col("new_time_id").alias("time_id"), "warning_level")
    kept = kept.agg(F.min("id").alias("id"), *(F.min_by(c, "id").alias(c) for c in measures)).select(*FACT_COLUMNS)
    flagged = mended.join(kept.select("id", F.lit(True).alias("stays")), "id", "left")
    reasons = F.array_compact(F.array(
        F.when(~F.col("location_id").eqNullSafe(F.col("new_location_id")), STATION_SPELLING),
        F.when(~F.col("time_id").eqNullSafe(F.col("new_time_id")), TIME_SPELLING),
        F.when(F.col("stays").isNull(), STORED_AGAIN)))
    changes = flagged.select(*FACT_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)
    return kept, changes
