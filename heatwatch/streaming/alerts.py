"""Warning alerts: a message whenever the heat warning shown for a location changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heatwatch.operators.neighbours import with_previous
from heatwatch.sources import batches
from heatwatch.sources.warehouse import Warehouse
from heatwatch.streaming import jobs as streams

ALERTS, LEVELS = "alerts", "levels"
ALERT_SCHEMA = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("date_id", T.DateType()),
    T.StructField("time_id", T.StringType()),
    T.StructField("previous_warning_level", T.IntegerType()),
    T.StructField("warning_level", T.IntegerType()),
    T.StructField("warning_text", T.StringType()),
])
LEVEL_SCHEMA = "location_name STRING, id LONG, warning_level INT"

# Ids of one location that are sorted together.
ID_STRETCH = 1 << 20


def level_changes(joined: DataFrame, levels: DataFrame | None) -> DataFrame:
    """Joined readings at which a location name's warning level changes, in the order of their ids.

    ``levels`` has the level each name stood at before; other names stood at 0.
    """
    rows = joined.where(F.col("location_name").isNotNull()).dropDuplicates(["location_name", "id"])
    told = with_previous(rows, "location_name", "id", "warning_level", F.floor(F.col("id") / ID_STRETCH))
    before = F.lit(0)
    if levels is not None:
        told = told.join(levels.select("location_name", F.col("warning_level").alias("_stood")), "location_name", "left")
        before = F.coalesce("_stood", before)
    return told.withColumn("previous_warning_level", F.coalesce("previous", before)).where(
        "previous_warning_level <> warning_level")


def _latest_levels(levels: DataFrame) -> DataFrame:
    return levels.groupBy("location_name").agg(F.max_by("warning_level", "id").alias("warning_level"), F.max("id").alias("id"))


def _messages(changes: DataFrame) -> DataFrame:
    """Alerts as messages, keyed by location name; the reading's id is their position."""
    minutes = F.col("hour").cast("long") * 60 + F.col("minute")
    return changes.select(
        F.col("location_name").alias("key"), F.lit(0).alias("source_partition"), F.col("id").alias("source_offset"),
        F.timestamp_seconds(F.unix_date("date_id").cast("long") * 86400 + minutes * 60).alias("received_at"),
        F.to_json(F.struct(*ALERT_SCHEMA.names)).alias("payload"))


def alert_stream(spark: SparkSession, facts_path: str, wh: Warehouse, folders: streams.StreamFolders,
                 into: streams.Topic | None = None, available_now: bool = True,
                 max_files_per_trigger: int | None = None, **kw) -> StreamingQuery:
    """Follow the fact table and write an alert for each change of a location name's warning.

    Alerts go to the topic ``into`` as JSON messages, or else to the table ``alerts``.  Between batches the job
    keeps one row per location name, its last level.  Where the stream is cut into batches changes nothing,
    and a batch that runs again replaces its own alerts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, path = batch.sparkSession, folders.path(LEVELS)
        joined = streams.joined_stream(batch, wh).persist()
        stood = batches.read_current(session, path, LEVEL_SCHEMA, before=batch_id)
        changes = level_changes(joined, None if stood is None else _latest_levels(stood))
        if into is None:
            batches.write_batch(changes.select(*ALERT_SCHEMA.names), folders.path(ALERTS), batch_id,
                                cluster_by=["location_name", "id"])
        else:
            into.publish(_messages(changes), batch_id)
        levels = joined.where(F.col("location_name").isNotNull()).select("location_name", "id", "warning_level")
        batches.write_batch(_latest_levels(levels).select("location_name", "id", "warning_level"), path, batch_id)
        batches.sum_up(session, path, batch_id, LEVEL_SCHEMA, _latest_levels)
        joined.unpersist()

    facts = streams.read_fact_stream(spark, facts_path, max_files_per_trigger)
    return streams.run_batches(facts, folders, handle, available_now, **kw)


def alerts(spark: SparkSession, folders: streams.StreamFolders) -> DataFrame:
    """All alerts written so far."""
    return batches.read_output(spark, folders.path(ALERTS), ALERT_SCHEMA)
