"""Streaming jobs over the message logs and the fact table.

Multi-output jobs (forwarded plus rejected records, facts plus rejects) run
as ``foreachBatch`` micro-batches that write replay-safe batch partitions
(``heatwatch.sources.batches``).  Each micro-batch

* collapses redelivered copies within the batch,
* drops records whose position an earlier batch already handled (an
  anti-join on the ledger of handled offset ranges), and
* writes every output of batch ``n`` with dynamic partition overwrite, so a
  replayed batch rewrites the same rows instead of adding them.

Stream checkpoints live under the caller's folder; a restart on the same
checkpoint resumes after the last committed batch.  Records are never dropped
for arriving late.

Live dashboard tables (current conditions, rollups) are stateful streaming
aggregations joined to static dimensions.  They emit changed rows in update
mode into a change table; readers take each key's row from the latest batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heatwatch.operators import ingest
from heatwatch.operators.conditions import whole_percent
from heatwatch.operators.ids import highest_id
from heatwatch.operators.load import FACT_CLUSTERING, LOADED_FACT_SCHEMA, numbered_facts
from heatwatch.operators.rollups import bucket_means, grain_of
from heatwatch.operators.star import drop_incomplete, star_join
from heatwatch.schemas import FACT_COLUMNS, FACT_SCHEMA, HISTORY_COLUMNS, METRICS
from heatwatch.session import is_single_file
from heatwatch.sources import batches
from heatwatch.sources.ledger import LEDGER_SCHEMA, handled_ranges, merged_ranges, not_handled
from heatwatch.sources.messages import distinct_records, read_message_stream
from heatwatch.sources.topics import FolderTopic, KafkaTopic
from heatwatch.sources.warehouse import Warehouse

# The dashboard refreshed every 300 seconds; live tables refresh at least as often.
DEFAULT_TRIGGER_SECONDS = 300

Topic = FolderTopic | KafkaTopic

POSITIONS = "positions"
REJECTS = "rejects"


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its checkpoint and outputs."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def _trigger(writer, available_now: bool, seconds: int):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{seconds} seconds")


def run_batches(stream: DataFrame, folders: StreamFolders,
                handle: Callable[[DataFrame, int], None], available_now: bool = True,
                trigger_seconds: int = DEFAULT_TRIGGER_SECONDS, wait: bool = True):
    """Run ``handle(batch_df, batch_id)`` on every micro-batch of ``stream``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", folders.checkpoint)
    query = _trigger(writer, available_now, trigger_seconds).start()
    if wait:
        query.awaitTermination()
    return query


def fresh_records(batch: DataFrame, folders: StreamFolders, batch_id: int) -> DataFrame:
    """Distinct records of a micro-batch that no earlier batch handled."""
    handled = batches.read_current(batch.sparkSession, folders.path(POSITIONS), LEDGER_SCHEMA, before=batch_id)
    return not_handled(distinct_records(batch), handled)


def _record_positions(records: DataFrame, folders: StreamFolders, batch_id: int) -> None:
    path = folders.path(POSITIONS)
    batches.write_batch(handled_ranges(records), path, batch_id)
    batches.sum_up(records.sparkSession, path, batch_id, LEDGER_SCHEMA, merged_ranges)


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist()


# ------------------------------------------------------------------ relay

def relay_stream(spark: SparkSession, raw_path: str | DataFrame, folders: StreamFolders,
                 available_now: bool = True, into: Topic | None = None, **kw) -> StreamingQuery:
    """Forward readable raw payloads, re-serialised, to the topic ``into`` (keyed by
    location) or else to ``forwarded``; set unreadable records aside in ``rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        handled = _persisted(ingest.relayed_messages(fresh_records(batch, folders, batch_id)))
        forwarded = ingest.sent_messages(handled)
        if into is None:
            batches.write_batch(forwarded, folders.path("forwarded"), batch_id)
        else:
            into.publish(forwarded, batch_id)
        batches.write_batch(ingest.rejected_records(handled), folders.path(REJECTS), batch_id)
        _record_positions(handled, folders, batch_id)
        handled.unpersist()

    return run_batches(read_message_stream(spark, raw_path, kw.pop("max_files_per_trigger", None)),
                       folders, handle, available_now, **kw)


# ------------------------------------------------------------- enrichment

def enrich_stream(spark: SparkSession, raw_path: str | DataFrame, folders: StreamFolders,
                  available_now: bool = True, keyed: bool = False, into: Topic | None = None,
                  **kw) -> StreamingQuery:
    """Raw readings in, enriched JSON messages out (to the topic ``into`` or else to
    ``enriched``), invalid records to ``rejects`` with their reason.

    With ``keyed`` the output is clustered by ``key`` (the location text) and
    sorted by arrival within each key: reading a batch's part files in name
    order yields every key's messages in arrival order.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        handled = _persisted(ingest.enriched_messages(fresh_records(batch, folders, batch_id)))
        out = ingest.sent_messages(handled)
        if into is not None:
            into.publish(out, batch_id)
        elif keyed:
            # Range-partitioned on key then arrival: part files hold consecutive key
            # ranges in order, and a key with most of the batch is split into
            # consecutive arrival ranges instead of landing in one task.
            batches.write_batch(out, folders.path("enriched"), batch_id,
                                cluster_by=["key", "received_at", "source_partition", "source_offset"])
        else:
            batches.write_batch(out, folders.path("enriched"), batch_id)
        batches.write_batch(ingest.rejected_records(handled), folders.path(REJECTS), batch_id)
        _record_positions(handled, folders, batch_id)
        handled.unpersist()

    return run_batches(read_message_stream(spark, raw_path, kw.pop("max_files_per_trigger", None)),
                       folders, handle, available_now, **kw)


# ---------------------------------------------------------------- decoding

def decode_stream(spark: SparkSession, log_path: str | DataFrame, folders: StreamFolders,
                  enriched_log: bool = False, available_now: bool = True, **kw) -> StreamingQuery:
    """Decode each record of a log once into ``decoded``.

    Raw logs give every record with a ``valid`` flag; enriched logs give the
    loadable messages only (the rest go to ``rejects``).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = _persisted(fresh_records(batch, folders, batch_id))
        if enriched_log:
            classified = _persisted(ingest.classify_enriched(records))
            batches.write_batch(ingest.loadable_messages(classified), folders.path("decoded"), batch_id)
            batches.write_batch(ingest.rejected_records(classified), folders.path(REJECTS), batch_id)
            classified.unpersist()
        else:
            batches.write_batch(ingest.decode_readings(records), folders.path("decoded"), batch_id)
        _record_positions(records, folders, batch_id)
        records.unpersist()

    return run_batches(read_message_stream(spark, log_path, kw.pop("max_files_per_trigger", None)),
                       folders, handle, available_now, **kw)


# ----------------------------------------------------------------- loading

def load_handler(folders: StreamFolders, base_top_id: int,
                  classify: Callable[[DataFrame], DataFrame],
                  to_rows: Callable[[DataFrame], DataFrame],
                  to_rejects: Callable[[DataFrame], DataFrame]):
    """foreachBatch body that appends numbered fact rows and rejects.

    ``classify`` parses and validates the batch's records once; ``to_rows``
    and ``to_rejects`` derive the fact fields and the rejects from that.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = _persisted(classify(fresh_records(batch, folders, batch_id)))
        earlier = batches.read_batches(spark, folders.path("progress"), before=batch_id)
        after = base_top_id
        if earlier is not None:
            top = earlier.agg(F.max("last_id").alias("t")).first()["t"]
            after = max(after, int(top)) if top is not None else after
        facts = numbered_facts(to_rows(classified), after)
        # ids are after + 1 .. after + n, so the batch's last id is known without reading it back
        last = after + facts.count()
        batches.write_batch(facts, folders.path("facts"), batch_id,
                            cluster_by=FACT_CLUSTERING)
        progress = spark.range(1).select(F.lit(last).cast("long").alias("last_id"))
        batches.write_batch(to_rejects(classified), folders.path(REJECTS), batch_id)
        batches.write_batch(progress, folders.path("progress"), batch_id)
        _record_positions(classified, folders, batch_id)
        classified.unpersist()

    return handle


def load_stream(spark: SparkSession, enriched_path: str | DataFrame, existing_facts: DataFrame | None,
                folders: StreamFolders, available_now: bool = True, **kw) -> StreamingQuery:
    """Enriched messages in, fact rows appended to ``facts``, bad records to ``rejects``.

    New ids continue after the highest id of ``existing_facts`` and of earlier
    batches, and within a batch follow arrival order.
    """
    handle = load_handler(folders, highest_id(existing_facts), ingest.classify_enriched,
                           ingest.classified_fact_rows, ingest.rejected_records)
    return run_batches(read_message_stream(spark, enriched_path, kw.pop("max_files_per_trigger", None)),
                       folders, handle, available_now, **kw)


def ingest_stream(spark: SparkSession, raw_path: str | DataFrame, existing_facts: DataFrame | None,
                  folders: StreamFolders, available_now: bool = True, **kw) -> StreamingQuery:
    """Raw readings straight to fact rows: decode, enrich, number and append,
    skipping the enriched topic."""
    handle = load_handler(
        folders, highest_id(existing_facts), ingest.classify_raw,
        lambda classified: ingest.loadable_readings(None, classified),
        lambda classified: ingest.raw_load_rejects(None, classified))
    return run_batches(read_message_stream(spark, raw_path, kw.pop("max_files_per_trigger", None)),
                       folders, handle, available_now, **kw)


def appended_facts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Fact rows a load job appended so far (the eight stored columns)."""
    written = batches.read_batches(spark, folders.path("facts"), schema=LOADED_FACT_SCHEMA)
    if written is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return written.select(*FACT_COLUMNS)


def fact_table(spark: SparkSession, existing_facts: DataFrame | None, folders: StreamFolders) -> DataFrame:
    """The fact table after loading: existing rows plus appended rows."""
    new = appended_facts(spark, folders)
    return new if existing_facts is None else existing_facts.select(*FACT_COLUMNS).unionByName(new)


# ------------------------------------------------------ live dashboard tables

def read_fact_stream(spark: SparkSession, facts_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The fact table read as a stream of appended rows."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(spark, facts_path):
        reader = reader.option("pathGlobFilter", os.path.basename(facts_path))
        facts_path = os.path.dirname(facts_path)
    return reader.parquet(facts_path).select(*FACT_COLUMNS)


def joined_stream(facts: DataFrame, wh: Warehouse) -> DataFrame:
    """Stream-static star join: the streaming facts joined to the warehouse's
    static dimensions exactly as ``star_join`` does (size-checked broadcasts)."""
    return star_join(replace(wh, facts=facts))


def _changes_sink(folders: StreamFolders, name: str, keys: list[str], schema: T.StructType):
    path = folders.path(name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch, path, batch_id)
        batches.sum_up(batch.sparkSession, path, batch_id, schema, lambda changes: _latest(changes, keys, schema))
    return handle


def _run_update(aggregated: DataFrame, folders: StreamFolders, name: str, keys: list[str],
                schema: T.StructType, available_now: bool, trigger_seconds: int) -> None:
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(_changes_sink(folders, name, keys, schema))
              .option("checkpointLocation", folders.path(f"_checkpoint_{name}")))
    _trigger(writer, available_now, trigger_seconds).start().awaitTermination()


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current content of a change table: each key's row from its latest batch.
    Only the last snapshot and the changes after it are read."""
    changes = batches.read_current(spark, path, schema)
    return spark.createDataFrame([], schema) if changes is None else _latest(changes, keys, schema)


def _latest(changes: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(batches.BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


CONDITIONS_SCHEMA = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("feels_like_temperature", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("warning_level", T.IntegerType()),
    T.StructField("warning_text", T.StringType()),
    T.StructField("date_id", T.DateType()),
    T.StructField("time_id", T.StringType()),
])


def current_conditions_stream(spark: SparkSession, facts_path: str, wh: Warehouse,
                              folders: StreamFolders, available_now: bool = True,
                              trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> DataFrame:
    """Maintain each location name's latest reading (highest id) as a table.

    State is one row per location name.  A later row with a lower id never
    replaces the current one.
    """
    joined = joined_stream(read_fact_stream(spark, facts_path), wh)
    values = [c for c in CONDITIONS_SCHEMA.fieldNames() if c != "location_name"]
    latest = (
        joined.where(F.col("location_name").isNotNull())
        .withColumn("humidity", whole_percent(F.col("humidity")))
        .groupBy("location_name")
        .agg(F.max_by(F.struct(*values), F.col("id")).alias("_v"))
        .select("location_name", *[F.col(f"_v.{v}").alias(v) for v in values])
    )
    keys = ["location_name"]
    _run_update(latest, folders, "current_conditions", keys, CONDITIONS_SCHEMA, available_now, trigger_seconds)
    return latest_per_key(spark, folders.path("current_conditions"), keys, CONDITIONS_SCHEMA)


def rollup_schema(grain: str, per_day: bool) -> T.StructType:
    g = grain_of(grain)
    fields = [T.StructField("location_name", T.StringType())]
    if per_day:
        fields.append(T.StructField("date_id", T.DateType()))
    fields += [T.StructField(k, T.IntegerType()) for k in g.keys]
    if g.label_separator is not None and not per_day:
        fields.append(T.StructField("label", T.StringType()))
    fields += [T.StructField(m, T.DoubleType()) for m in METRICS]
    return T.StructType(fields)


def rollup_stream(spark: SparkSession, facts_path: str, wh: Warehouse, grain: str,
                  folders: StreamFolders, available_now: bool = True,
                  trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> DataFrame:
    """Maintain per-bucket means of complete joined readings as a table.

    Minute and hour buckets are kept per ``date_id``; every bucket reflects
    all its rows however late they arrive, so state grows with the number of
    buckets (see ``hourly_rollup_watermarked`` for bounded state).
    """
    per_day = grain in ("minute", "hour")
    joined = drop_incomplete(joined_stream(read_fact_stream(spark, facts_path), wh), HISTORY_COLUMNS)
    extra = ("date_id",) if per_day else ()
    means = bucket_means(joined, grain, extra_keys=extra, with_label=not per_day, ordered=False)
    name = f"rollup_{grain}"
    schema = rollup_schema(grain, per_day)
    keys = ["location_name", *extra, *grain_of(grain).keys]
    _run_update(means, folders, name, keys, schema, available_now, trigger_seconds)
    return latest_per_key(spark, folders.path(name), keys, schema)


def hourly_rollup_watermarked(spark: SparkSession, facts_path: str, wh: Warehouse,
                              folders: StreamFolders, lateness: str = "2 hours",
                              available_now: bool = True,
                              trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> DataFrame:
    """Hourly means with bounded state.

    The reading time is its ``date_id`` plus hour and minute.  A bucket is
    emitted once, when the watermark (latest reading time minus ``lateness``)
    passes its end; rows for a closed bucket are dropped.  Rows dated in the
    future are left out, as one of them would close every other bucket.  Output
    goes to an append-only file table.
    """
    joined = drop_incomplete(joined_stream(read_fact_stream(spark, facts_path), wh), HISTORY_COLUMNS)
    stamped = joined.withColumn(
        "reading_time",
        F.timestamp_seconds(
            F.unix_date("date_id").cast("long") * 86400
            + F.col("hour").cast("long") * 3600 + F.col("minute").cast("long") * 60),
    ).where(F.col("reading_time") <= F.current_timestamp())
    hourly = (
        stamped.withWatermark("reading_time", lateness)
        .groupBy("location_name", F.window("reading_time", "1 hour"))
        .agg(*[F.avg(m).alias(m) for m in METRICS])
        .select(
            "location_name",
            F.to_date(F.col("window.start")).alias("date_id"),
            F.hour(F.col("window.start")).alias("hour"),
            *METRICS,
        )
    )
    out = folders.path("rollup_hour_watermarked")
    writer = (hourly.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", folders.path("_checkpoint_watermarked"))
              .option("path", out))
    _trigger(writer, available_now, trigger_seconds).start().awaitTermination()
    return spark.read.schema(rollup_schema("hour", True)).parquet(out)
