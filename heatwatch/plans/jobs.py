"""Runnable jobs over a folder of tables.

Every job takes ``(spark, data_dir, **parameters)``: ``data_dir`` holds the
message logs and the star schema as ``<name>.parquet``.  Jobs that write
(streams, loads) put their checkpoints and outputs in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote.

Report parameters default to the values below; the dashboard itself uses
today (``day=None`` in the operators).  Where a job needs a location name
and none is given, it takes the name of the station with the most readings,
which is the location the page shows first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.timekeys import date_key, time_key
from heatwatch.operators import (
    archive, comparison, conditions, faults, forecast, heatareas, heatwaves, ingest, outages, recovery, repair, rollups, star,
)
from heatwatch.operators.ids import assign_ids as number_rows
from heatwatch.operators.ids import highest_id
from heatwatch.operators.load import FACT_CLUSTERING, LOADED_FACT_SCHEMA, not_yet_seen, numbered_facts
from heatwatch.plans.history import ArchivedHistory
from heatwatch.schemas import FACT_COLUMNS, FACT_SCHEMA
from heatwatch.session import ensure_settings, new_work_dir
from heatwatch.sources import batches
from heatwatch.sources.messages import distinct_records, read_message_log
from heatwatch.sources.warehouse import (
    ENRICHED_LOG, FACT_TABLE, RAW_LOG, open_warehouse, scan_facts, table_path,
)
from heatwatch.streaming import jobs as streams
from heatwatch.streaming.alerts import alert_stream, alerts
from heatwatch.streaming.feed import LiveFeed

# Default report parameters.
REPORT_DAY = "2025-07-15"
REPORT_PERIOD = ("2024-11-15", "2025-01-15")
REPORT_AS_OF = "2025-12-31"
FORECAST_FROM = "2025-12-01"
ARCHIVE_BEFORE = "2025-01-01"


def _session(spark: SparkSession) -> SparkSession:
    return ensure_settings(spark)


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the raw message log (one per log position)."""
    return distinct_records(read_message_log(_session(spark), table_path(data_dir, RAW_LOG)))


def enriched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the enriched message log (one per log position)."""
    return distinct_records(read_message_log(_session(spark), table_path(data_dir, ENRICHED_LOG)))


def _warehouse(spark: SparkSession, data_dir: str):
    return open_warehouse(_session(spark), data_dir)


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_join(_warehouse(spark, data_dir))


def _name_or_busiest(wh, name):
    return name if name is not None else star.busiest_location_name(wh)


# ------------------------------------------------------------------ ingest

def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading and validity flag for every distinct raw record."""
    return ingest.decode_readings(raw_records(spark, data_dir))


def reject_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that cannot be enriched, with the first failing reason."""
    return ingest.reject_raw(raw_records(spark, data_dir))


def heat_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feels-like temperature of every valid raw reading."""
    return ingest.enrich_readings(raw_records(spark, data_dir)).select(
        "source_partition", "source_offset", "temperature", "humidity", "feels_like_temperature")


def warning_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat warning level of every valid raw reading."""
    return ingest.enrich_readings(raw_records(spark, data_dir)).select(
        "source_partition", "source_offset", "feels_like_temperature", "warning_level")


def time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-day and minute keys of every distinct raw record (UTC)."""
    # Copies of a record share its position and time, so the payload is never read.
    log = read_message_log(_session(spark), table_path(data_dir, RAW_LOG))
    return log.select("source_partition", "source_offset", "received_at").distinct().select(
        "source_partition", "source_offset",
        date_key("received_at").alias("date_id"), time_key("received_at").alias("time_id"))


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched typed rows of every valid raw reading."""
    return ingest.enrich_readings(raw_records(spark, data_dir))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched JSON message text of every valid raw reading."""
    return ingest.encode_readings(raw_records(spark, data_dir))


def reject_enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records that cannot become fact rows, with the first reason."""
    return ingest.reject_enriched(enriched_records(spark, data_dir))


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven fact fields of every loadable enriched record."""
    return ingest.fact_rows(enriched_records(spark, data_dir)).drop("received_at")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids continuing the warehouse sequence for every new fact row, in arrival order."""
    spark = _session(spark)
    after = highest_id(scan_facts(spark, table_path(data_dir, FACT_TABLE)))
    rows = ingest.fact_rows(enriched_records(spark, data_dir)).select(
        "source_partition", "source_offset", "received_at")
    return number_rows(rows, after).select("source_partition", "source_offset", "id")


def ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per message log and outcome: how many distinct records each log
    holds, how many are accepted and how many are set aside for each reason."""
    raw = ingest.classify_raw(raw_records(spark, data_dir)).select(
        F.lit(RAW_LOG).alias("log"), F.col("_reason"))
    enriched = ingest.classify_enriched(enriched_records(spark, data_dir)).select(
        F.lit(ENRICHED_LOG).alias("log"), F.col("_reason"))
    outcome = F.coalesce(F.col("_reason"), F.lit("accepted")).alias("outcome")
    return (raw.unionByName(enriched).groupBy("log", outcome)
            .agg(F.count(F.lit(1)).alias("records"))
            .orderBy("log", "outcome"))


def sensor_outages(spark: SparkSession, data_dir: str, longest_silence: int = 86_400) -> DataFrame:
    """When each sensor stopped delivering valid readings for more than ``longest_silence`` seconds."""
    log = read_message_log(_session(spark), table_path(data_dir, RAW_LOG))
    end = log.agg(F.max(F.unix_micros("received_at"))).first()[0]
    # A record delivered again repeats its time, so copies can stay in.
    return outages.sensor_outages(ingest.decode_readings(log).where("valid"), end, longest_silence)


# ------------------------------------------------------------------- loads

def load_enriched(spark: SparkSession, data_dir: str, target: str | None = None) -> str:
    """Batch load of the enriched log into an append-only fact table folder.

    Writes the new rows (with their log positions) and the rejected records
    under ``target`` (a fresh folder by default) and returns ``target``.  A
    second run over the same input finds every position loaded and adds
    nothing.  A load that stopped before its last write is replaced by the next
    one, which gives its rows the same ids.
    """
    spark = _session(spark)
    target = target or new_work_dir(spark, "append_facts")
    existing = scan_facts(spark, table_path(data_dir, FACT_TABLE))
    records = enriched_records(spark, data_dir)
    handled = batches.read_batches(spark, f"{target}/positions")
    fresh = not_yet_seen(records, handled).persist()
    classified = ingest.classify_enriched(fresh).persist()
    load_id = 0 if handled is None else int(handled.agg(F.max(batches.BATCH_COLUMN)).first()[0]) + 1
    after = highest_id(existing)
    if load_id:
        progress = batches.read_batches(spark, f"{target}/progress", before=load_id)
        after = max(after, int(progress.agg(F.max("last_id")).first()[0]))
    facts = numbered_facts(ingest.classified_fact_rows(classified), after)
    last = after + facts.count()
    batches.write_batch(facts, f"{target}/facts", load_id, cluster_by=FACT_CLUSTERING)
    batches.write_batch(ingest.rejected_records(classified), f"{target}/rejects", load_id)
    batches.write_batch(spark.range(1).select(F.lit(last).cast("long").alias("last_id")), f"{target}/progress", load_id)
    batches.write_batch(fresh.select("source_partition", "source_offset"), f"{target}/positions", load_id)
    classified.unpersist()
    fresh.unpersist()
    return target


def loaded_fact_table(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Existing facts plus the rows a load appended under ``target``."""
    existing = scan_facts(spark, table_path(data_dir, FACT_TABLE))
    loaded = batches.read_batches(spark, f"{target}/facts", schema=LOADED_FACT_SCHEMA)
    if loaded is None:
        return existing
    return existing.unionByName(loaded.select(*FACT_COLUMNS))


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after a batch load of the whole enriched log."""
    target = load_enriched(spark, data_dir)
    return loaded_fact_table(spark, data_dir, target)


def repair_facts(spark: SparkSession, data_dir: str, facts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write a repaired copy of the fact table, and a log of the changed rows as they were; returns both."""
    wh = open_warehouse(_session(spark), data_dir, facts)
    target = new_work_dir(spark, "repair")
    kept, changes = repair.repair_facts(wh.facts, wh.locations, wh.times)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept.repartitionByRange(parts, *FACT_CLUSTERING).sortWithinPartitions(*FACT_CLUSTERING).write.parquet(f"{target}/facts")
    changes.write.parquet(f"{target}/changes")
    return scan_facts(spark, f"{target}/facts"), spark.read.parquet(f"{target}/changes")


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with misspelt keys mended and repeated readings removed."""
    return repair_facts(spark, data_dir)[0]


def recover_lost_readings(spark: SparkSession, data_dir: str, facts: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Append the readings of the raw log that the fact table lacks; returns the appended rows.

    They go to ``target`` (a fresh folder by default), which belongs to the fact table from then on: a second run
    with the same folder finds nothing to append.  ``facts`` overrides the stored fact table.
    """
    spark = _session(spark)
    target = target or new_work_dir(spark, "recovered")
    facts = facts if facts is not None else scan_facts(spark, table_path(data_dir, FACT_TABLE))
    earlier = batches.read_batches(spark, f"{target}/facts", schema=FACT_SCHEMA)
    run = 0
    if earlier is not None:
        run = int(earlier.agg(F.max(batches.BATCH_COLUMN)).first()[0]) + 1
        facts = facts.unionByName(earlier.select(*FACT_COLUMNS))
    logged = ingest.loadable_readings(raw_records(spark, data_dir)).persist()
    lost = number_rows(recovery.lost_readings(logged, facts), highest_id(facts), [*recovery.READING[-2:], *recovery.READING[:3], "copy"])
    batches.write_batch(lost.select(*FACT_COLUMNS), f"{target}/facts", run, cluster_by=FACT_CLUSTERING)
    logged.unpersist()
    appended = batches.read_batches(spark, f"{target}/facts", schema=FACT_SCHEMA)
    if appended is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return appended.where(F.col(batches.BATCH_COLUMN) == run).select(*FACT_COLUMNS)


def archive_history(spark: SparkSession, data_dir: str, before: str = ARCHIVE_BEFORE) -> DataFrame:
    """Move readings dated before ``before`` into an hourly archive; returns the archive."""
    history = ArchivedHistory(_session(spark), new_work_dir(spark, "history"))
    history.move(_warehouse(spark, data_dir), before)
    return archive.with_means(history.archive())


# ---------------------------------------------------------------- streams

# Columns of what the streams write.
_POSITION = "source_partition INT, source_offset BIGINT, received_at TIMESTAMP"
_READING = "location STRING, temperature DOUBLE, humidity DOUBLE"
_MESSAGES = f"{_POSITION}, payload STRING"


def _folders(spark: SparkSession, name: str) -> streams.StreamFolders:
    return streams.StreamFolders(new_work_dir(_session(spark), name))


def relay_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log and forward every readable payload, re-serialised."""
    folders = _folders(spark, "relay")
    streams.relay_stream(spark, table_path(data_dir, RAW_LOG), folders)
    return batches.read_output(spark, folders.path("forwarded"), _MESSAGES).select(
        "source_partition", "source_offset", "received_at", "payload")


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into enriched JSON messages (rejects set aside)."""
    folders = _folders(spark, "enrich")
    streams.enrich_stream(spark, table_path(data_dir, RAW_LOG), folders)
    return batches.read_output(spark, folders.path("enriched"), _MESSAGES).select(
        "source_partition", "source_offset", "payload")


def write_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream enriched messages keyed by location, in arrival order per key."""
    folders = _folders(spark, "publish")
    streams.enrich_stream(spark, table_path(data_dir, RAW_LOG), folders, keyed=True)
    return batches.read_output(spark, folders.path("enriched"), f"{_MESSAGES}, key STRING").select(
        "source_partition", "source_offset", "key", F.col("payload").alias("value"))


def read_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log and decode each record once."""
    folders = _folders(spark, "read_raw")
    streams.decode_stream(spark, table_path(data_dir, RAW_LOG), folders)
    return batches.read_output(
        spark, folders.path("decoded"), f"{_POSITION}, {_READING}, valid BOOLEAN")


def read_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the enriched log and decode each loadable record once."""
    folders = _folders(spark, "read_enriched")
    streams.decode_stream(spark, table_path(data_dir, ENRICHED_LOG), folders, enriched_log=True)
    return batches.read_output(
        spark, folders.path("decoded"),
        f"{_POSITION}, {_READING}, feels_like_temperature DOUBLE, warning_level INT, time_id STRING, date_id DATE")


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the enriched log into the fact table; returns the table after loading."""
    spark = _session(spark)
    folders = _folders(spark, "load")
    existing = scan_facts(spark, table_path(data_dir, FACT_TABLE))
    streams.load_stream(spark, table_path(data_dir, ENRICHED_LOG), existing, folders)
    return streams.fact_table(spark, existing, folders)


def stream_ingest_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log straight into the fact table; returns the table after loading."""
    spark = _session(spark)
    folders = _folders(spark, "ingest")
    existing = scan_facts(spark, table_path(data_dir, FACT_TABLE))
    streams.ingest_stream(spark, table_path(data_dir, RAW_LOG), existing, folders)
    return streams.fact_table(spark, existing, folders)


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run relay, enrichment and load side by side until the whole raw log has passed
    them; returns the fact table then."""
    spark = _session(spark)
    feed = LiveFeed(spark, table_path(data_dir, RAW_LOG), scan_facts(spark, table_path(data_dir, FACT_TABLE)),
                    new_work_dir(spark, "live_feed"), trigger_seconds=1)
    feed.start()
    try:
        feed.drain()
    finally:
        feed.stop()
    return feed.fact_table()


def stream_warning_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each change of the heat warning shown for a location name."""
    folders = _folders(spark, "alerts")
    alert_stream(spark, table_path(data_dir, FACT_TABLE), _warehouse(spark, data_dir), folders)
    return alerts(spark, folders)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live table of each location name's latest reading, fed by the fact table."""
    folders = _folders(spark, "live_conditions")
    return streams.current_conditions_stream(
        spark, table_path(data_dir, FACT_TABLE), _warehouse(spark, data_dir), folders)


def _live_rollup(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    folders = _folders(spark, f"live_{grain}")
    return streams.rollup_stream(
        spark, table_path(data_dir, FACT_TABLE), _warehouse(spark, data_dir), grain, folders)


def stream_rollup_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-minute means for every location name and day."""
    return _live_rollup(spark, data_dir, "minute")


def stream_rollup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-hour means for every location name and day."""
    return _live_rollup(spark, data_dir, "hour")


def stream_rollup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-day means for every location name."""
    return _live_rollup(spark, data_dir, "day")


def stream_rollup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-month means for every location name."""
    return _live_rollup(spark, data_dir, "month")


def stream_rollup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-year means for every location name."""
    return _live_rollup(spark, data_dir, "year")


def stream_rollup_hour_watermarked(spark: SparkSession, data_dir: str,
                                   lateness: str = "2 hours") -> DataFrame:
    """Hourly means with bounded state: buckets close ``lateness`` after the
    newest reading time and later rows are dropped."""
    folders = _folders(spark, "live_hour_watermarked")
    return streams.hourly_rollup_watermarked(
        spark, table_path(data_dir, FACT_TABLE), _warehouse(spark, data_dir), folders, lateness)


# --------------------------------------------------------------- warehouse

def scan_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with its stored schema."""
    return scan_facts(_session(spark), table_path(data_dir, FACT_TABLE))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to the four dimensions, eighteen history columns."""
    return _joined(spark, data_dir)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows the star join drops, with the failing lookups."""
    return star.orphan_facts(_warehouse(spark, data_dir))


def location_history(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """One location name's whole joined history in id order."""
    wh = _warehouse(spark, data_dir)
    return star.location_history(star.star_join(wh), _name_or_busiest(wh, name))


def location_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row's name and coordinates."""
    return star.location_catalog(_warehouse(spark, data_dir).locations)


def location_lookup(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Coordinates of the first registry row with the given name."""
    wh = _warehouse(spark, data_dir)
    return star.location_lookup(wh.locations, _name_or_busiest(wh, name))


def filter_day(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Joined readings of one day, all locations."""
    return star.filter_day(_joined(spark, data_dir), day)


def filter_period(spark: SparkSession, data_dir: str, start: str = REPORT_PERIOD[0],
                  end: str = REPORT_PERIOD[1]) -> DataFrame:
    """Joined readings of a date range, both ends included."""
    return star.filter_period(_joined(spark, data_dir), start, end)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined readings without NULL or NaN in any history column."""
    return star.drop_incomplete(_joined(spark, data_dir))


# ----------------------------------------------------------------- rollups

def rollup_minute(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Per-minute means of one day per location name."""
    return rollups.rollup(_joined(spark, data_dir), "minute", day=day)


def rollup_hour(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Per-hour means of one day per location name."""
    return rollups.rollup(_joined(spark, data_dir), "hour", day=day)


def rollup_day(spark: SparkSession, data_dir: str, start: str = REPORT_PERIOD[0],
               end: str = REPORT_PERIOD[1]) -> DataFrame:
    """Per-day means over a date range per location name."""
    return rollups.rollup(_joined(spark, data_dir), "day", start=start, end=end)


def rollup_month(spark: SparkSession, data_dir: str, start: str = REPORT_PERIOD[0],
                 end: str = REPORT_PERIOD[1]) -> DataFrame:
    """Per-month means over a date range per location name."""
    return rollups.rollup(_joined(spark, data_dir), "month", start=start, end=end)


def rollup_year(spark: SparkSession, data_dir: str, start: str = REPORT_PERIOD[0],
                end: str = REPORT_PERIOD[1]) -> DataFrame:
    """Per-year means over a date range per location name."""
    return rollups.rollup(_joined(spark, data_dir), "year", start=start, end=end)


def rollup_day_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day means over all history, each mean skipping its own missing values."""
    return rollups.rollup(_joined(spark, data_dir), "day", drop_incomplete_rows=False)


def rollup_month_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month means over all history, each mean skipping its own missing values."""
    return rollups.rollup(_joined(spark, data_dir), "month", drop_incomplete_rows=False)


def rollup_year_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year means over all history, each mean skipping its own missing values."""
    return rollups.rollup(_joined(spark, data_dir), "year", drop_incomplete_rows=False)


def rollup_day_last_30_days(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per-day means over the 31 days ending on ``as_of``."""
    return rollups.last_days(_joined(spark, data_dir), as_of)


def select_series(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                  temperature: bool = True, feels_like: bool = False,
                  humidity: bool = True) -> DataFrame:
    """The hourly rollup with only the shown series, under display names."""
    hourly = rollups.rollup(_joined(spark, data_dir), "hour", day=day)
    return rollups.select_series(hourly, temperature, feels_like, humidity)


def daily_hour_chart(spark: SparkSession, data_dir: str, name: str | None = None,
                     day: str = REPORT_DAY) -> DataFrame:
    """One location name's hourly means on one day (the default daily chart)."""
    wh = _warehouse(spark, data_dir)
    name = _name_or_busiest(wh, name)
    history = star.star_join(wh).where(F.col("location_name") == F.lit(name))
    hourly = rollups.rollup(history, "hour", day=day)
    return hourly.select("hour", "temperature", "feels_like_temperature", "humidity")


def latest_day(spark: SparkSession, data_dir: str, name: str | None = None):
    """The latest day with joined readings for a location name (default: the
    busiest station's name); None when it has none."""
    wh = _warehouse(spark, data_dir)
    name = _name_or_busiest(wh, name)
    day = (star.star_join(wh).where(F.col("location_name") == F.lit(name))
           .agg(F.max("date_id").alias("day")).first()["day"])
    return day.isoformat() if day is not None else None


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days with a heat warning, per location name."""
    return heatwaves.heat_waves(_joined(spark, data_dir))


def forecast_temperature(spark: SparkSession, data_dir: str, first_day: str = FORECAST_FROM) -> DataFrame:
    """Hourly temperatures expected for each location name in the 30 days from ``first_day`` on."""
    return forecast.forecast_temperature(_joined(spark, data_dir), first_day)


def heat_wave_areas(spark: SparkSession, data_dir: str, distance_km: float = 50.0) -> DataFrame:
    """Spells of heat across the map, joined from warning days at most ``distance_km`` apart."""
    wh = _warehouse(spark, data_dir)
    return heatareas.heat_wave_areas(star.star_join(wh), wh.locations, distance_km)


def suspect_readings(spark: SparkSession, data_dir: str, difference: float = 30.0) -> DataFrame:
    """Readings more than ``difference`` degrees from what the whole network measured that day."""
    return faults.suspect_readings(scan_facts(_session(spark), table_path(data_dir, FACT_TABLE)), difference)


def compare_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How warm each sensor reads, adjusted for the days and hours on which it measured."""
    return comparison.compare_sensors(comparison.comparable_readings(_warehouse(spark, data_dir)))


# -------------------------------------------------------------- conditions

def _conditions(spark: SparkSession, data_dir: str):
    wh = _warehouse(spark, data_dir)
    return wh, conditions.current_conditions(star.star_join(wh), wh.locations)


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per location name."""
    return _conditions(spark, data_dir)[1]


def current_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning of the latest reading per location name."""
    wh = _warehouse(spark, data_dir)
    return conditions.current_warning(star.star_join(wh), wh.locations)


def current_conditions_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current conditions as display texts with units."""
    return conditions.current_conditions_display(_conditions(spark, data_dir)[1])


def location_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued name with coordinates and current conditions."""
    wh, now = _conditions(spark, data_dir)
    return conditions.location_overview(wh.locations, now)


def dashboard_refresh(spark: SparkSession, data_dir: str, name: str | None = None,
                      day: str = REPORT_DAY, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One dashboard refresh: every panel recomputed, returned as one long table."""
    from heatwatch.plans.dashboard import refresh, panels_as_table
    wh = _warehouse(spark, data_dir)
    return panels_as_table(refresh(wh, _name_or_busiest(wh, name), day, as_of))
