"""Decoding, validation, enrichment and re-encoding of sensor messages.

All steps are narrow (row-wise) Column expressions, so they fuse into one
codegen stage after the single de-duplicating shuffle, and they work the same
on batch and streaming DataFrames.

Parsing and classifying a payload are the costly steps, and each result is
used by many later expressions.  ``computed_once`` places such a value behind
a one-element ``explode``: Catalyst can neither inline it into every
reference nor push a filter on it below the generator, so every payload is
parsed and classified exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.functions import payload as P
from heatwatch.functions.heat import heat_index, warning_level
from heatwatch.functions.timekeys import date_key, time_key
from heatwatch.schemas import ENRICHED_FIELDS

# Reasons a record is set aside, in the order they are tested.
UNREADABLE = "unreadable"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` = ``value``, evaluated once per row however often it is used."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_parsed(log: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_value``: the payload's JSON value as VARIANT (NULL if unreadable)."""
    attempts = computed_once(log, "_attempts", P.parse_attempts(F.col(payload)))
    return computed_once(attempts, "_value", P.readable_value(F.col("_attempts"))).drop("_attempts")


# ---------------------------------------------------------------- raw readings

RAW_MEMBERS = ["location", "temperature", "humidity"]


def _raw_reason(value: Column, types: Column) -> Column:
    t, h = types["temperature"], types["humidity"]
    return (
        F.when(value.isNull(), F.lit(UNREADABLE))
        .when(t.isNull() | h.isNull(),
              F.when(P.is_object(value), F.lit(MISSING_FIELD)).otherwise(F.lit(NOT_OBJECT)))
        .when(P.type_is_null(t) | P.type_is_null(h), F.lit(MISSING_FIELD))
        .when(~(P.type_is_number(t) & P.type_is_number(h)), F.lit(WRONG_TYPE))
    )


def classify_raw(log: DataFrame) -> DataFrame:
    """Parse raw records and add ``_types`` (JSON types of location,
    temperature and humidity) and ``_reason`` (NULL for a valid reading).

    A valid reading is a JSON object whose temperature and humidity are both
    numbers (NaN and ±Infinity included).  The location is optional.
    """
    parsed = computed_once(with_parsed(log), "_types", P.member_types(F.col("_value"), RAW_MEMBERS))
    return computed_once(parsed, "_reason", _raw_reason(F.col("_value"), F.col("_types")))


def reading_columns(value: Column) -> list[Column]:
    """location (text or NULL), temperature and humidity of a classified raw record."""
    loc = P.field(value, "location")
    return [
        F.when(P.type_is_text(F.col("_types.location")), P.as_text(loc)).alias("location"),
        P.as_double(P.field(value, "temperature")).alias("temperature"),
        P.as_double(P.field(value, "humidity")).alias("humidity"),
    ]


def decode_readings(records: DataFrame) -> DataFrame:
    """Typed reading per record plus a ``valid`` flag.

    ``records`` are distinct raw records.  Invalid rows keep their position
    and time with NULL location, temperature and humidity.
    """
    c = classify_raw(records)
    valid = F.col("_reason").isNull()
    location, temperature, humidity = reading_columns(F.col("_value"))
    return c.select(
        "source_partition", "source_offset", "received_at",
        F.when(valid, location).alias("location"),
        F.when(valid, temperature).alias("temperature"),
        F.when(valid, humidity).alias("humidity"),
        valid.alias("valid"),
    )


def reject_raw(records: DataFrame) -> DataFrame:
    """Raw records that cannot be enriched, with the first failing reason."""
    return rejected_records(classify_raw(records))


def enrich(readings: DataFrame, clock: Column | str = "received_at") -> DataFrame:
    """Add feels_like_temperature, warning_level, date_id and time_id.

    ``readings`` holds ``temperature`` and ``humidity``; ``clock`` is the
    instant the keys are taken from (both keys from the same instant, UTC).
    """
    ts = F.col(clock) if isinstance(clock, str) else clock
    return (
        readings
        .withColumn("feels_like_temperature", heat_index("temperature", "humidity"))
        .withColumns({
            "warning_level": warning_level("feels_like_temperature"),
            "date_id": date_key(ts),
            "time_id": time_key(ts),
        })
    )


def valid_readings(records: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Valid raw readings, keeping the parsed payload in ``_value``.

    Pass ``classified`` (``classify_raw`` output) to reuse an existing classification.
    """
    c = classified if classified is not None else classify_raw(records)
    return c.where(F.col("_reason").isNull()).select(
        "source_partition", "source_offset", "received_at", "payload", "_value", "_types",
        *reading_columns(F.col("_value")))


def enrich_readings(records: DataFrame) -> DataFrame:
    """Enriched typed rows for every valid raw reading."""
    return enrich(valid_readings(records)).select(
        "source_partition", "source_offset", "location", "temperature", "humidity",
        "feels_like_temperature", "warning_level", "date_id", "time_id")


def enriched_message_text(enriched: DataFrame) -> Column:
    """JSON text of the enriched message: every original key kept, the four
    enrichment keys set, non-finite numbers written as bare tokens."""
    text = P.object_with(P.writable_value(F.col("_value"), F.col("payload")), {
        "feels_like_temperature": P.number_text(F.col("feels_like_temperature")),
        "warning_level": F.col("warning_level").cast("string"),
        "time_id": P.plain_text(F.col("time_id")),
        "date_id": P.plain_text(F.col("date_id")),
    })
    return P.bare_nonfinite(text, F.col("payload"))


def encode_readings(records: DataFrame) -> DataFrame:
    """Enriched JSON message per valid raw reading."""
    enriched = enrich(valid_readings(records))
    return enriched.select(
        "source_partition", "source_offset",
        enriched_message_text(enriched).alias("payload"))


def enriched_messages(records: DataFrame) -> DataFrame:
    """Every raw record with its ``_reason`` and, for a valid reading, the ``message``
    (enriched JSON text) and its ``key`` (the location text).

    Holds texts only, so it is cheap to persist and to write from several times.
    """
    classified = classify_raw(records)
    valid = F.col("_reason").isNull()
    enriched = enrich(classified.select("*", *reading_columns(F.col("_value"))))
    return enriched.select(
        "source_partition", "source_offset", "received_at", "payload", "_reason",
        F.when(valid, F.col("location")).alias("key"),
        F.when(valid, enriched_message_text(enriched)).alias("message"))


def relayed_messages(records: DataFrame) -> DataFrame:
    """Every record with its ``_reason`` (NULL if readable) and, if readable, the ``message``
    (the payload, re-serialised) and its ``key`` (the location text)."""
    value, payload = F.col("_value"), F.col("payload")
    readable = value.isNotNull()
    return with_parsed(records).select(
        "source_partition", "source_offset", "received_at", "payload",
        F.when(~readable, F.lit(UNREADABLE)).alias("_reason"),
        P.as_text(P.field(value, "location")).alias("key"),
        F.when(readable, P.bare_nonfinite(F.to_json(P.writable_value(value, payload)), payload)).alias("message"))


def sent_messages(handled: DataFrame) -> DataFrame:
    """The messages of ``relayed_messages`` or ``enriched_messages``, without the records set aside."""
    return handled.where(F.col("_reason").isNull()).select(
        "source_partition", "source_offset", "received_at", "key", F.col("message").alias("payload"))


def relay(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into forwarded (readable JSON, re-serialised) and set aside.

    Returns ``(forwarded, unreadable)``; nothing beyond readability is checked.
    """
    handled = relayed_messages(records)
    return sent_messages(handled), rejected_records(handled)


# ------------------------------------------------------------ enriched messages

def _enriched_reason(value: Column, types: Column) -> Column:
    t = {name: types[name] for name in ENRICHED_FIELDS}
    missing = None
    for c in t.values():
        missing = c.isNull() if missing is None else (missing | c.isNull())

    def ok(name: str, test: Column) -> Column:
        return P.type_is_null(t[name]) | test

    member = {name: P.field(value, name) for name in ("warning_level", "date_id")}
    date_text = P.as_text(member["date_id"])
    good_date = (
        P.type_is_text(t["date_id"]) & date_text.rlike(_DATE_TEXT)
        & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull()
    )
    fits_int = F.try_variant_get(member["warning_level"], "$", "int").isNotNull()
    well_typed = (
        ok("location", P.type_is_text(t["location"]))
        & ok("time_id", P.type_is_text(t["time_id"]))
        & ok("temperature", P.type_is_number(t["temperature"]))
        & ok("humidity", P.type_is_number(t["humidity"]))
        & ok("feels_like_temperature", P.type_is_number(t["feels_like_temperature"]))
        & ok("warning_level", P.type_is_integer(t["warning_level"]) & fits_int)
        & ok("date_id", good_date)
    )
    return (
        F.when(value.isNull(), F.lit(UNREADABLE))
        .when(missing, F.when(P.is_object(value), F.lit(MISSING_FIELD)).otherwise(F.lit(NOT_OBJECT)))
        .when(~well_typed, F.lit(WRONG_TYPE))
    )


def classify_enriched(log: DataFrame) -> DataFrame:
    """Parse enriched records and add ``_types`` and ``_reason`` (NULL when loadable)."""
    parsed = computed_once(with_parsed(log), "_types", P.member_types(F.col("_value"), ENRICHED_FIELDS))
    return computed_once(parsed, "_reason", _enriched_reason(F.col("_value"), F.col("_types")))


def _enriched_columns(value: Column) -> dict[str, Column]:
    f = {name: P.field(value, name) for name in ENRICHED_FIELDS}
    return {
        "location": P.as_text(f["location"]),
        "temperature": P.as_double(f["temperature"]),
        "humidity": P.as_double(f["humidity"]),
        "feels_like_temperature": P.as_double(f["feels_like_temperature"]),
        "warning_level": F.try_variant_get(f["warning_level"], "$", "int"),
        "time_id": P.as_text(f["time_id"]),
        "date_id": F.try_to_date(P.as_text(f["date_id"]), "yyyy-MM-dd"),
    }


def loadable_messages(classified: DataFrame) -> DataFrame:
    """Typed rows of the loadable records of ``classify_enriched`` output."""
    cols = _enriched_columns(F.col("_value"))
    return classified.where(F.col("_reason").isNull()).select(
        "source_partition", "source_offset", "received_at",
        *[cols[name].alias(name) for name in
          ["location", "temperature", "humidity", "feels_like_temperature",
           "warning_level", "time_id", "date_id"]])


def rejected_records(classified: DataFrame) -> DataFrame:
    """Records of a classified log that were set aside, with their reason."""
    return classified.where(F.col("_reason").isNotNull()).select(
        "source_partition", "source_offset", "received_at", "payload",
        F.col("_reason").alias("reason"))


def decode_enriched(records: DataFrame) -> DataFrame:
    """Loadable enriched messages as typed rows (message field names)."""
    return loadable_messages(classify_enriched(records))


def reject_enriched(records: DataFrame) -> DataFrame:
    """Enriched records that cannot become fact rows, with the first reason."""
    return rejected_records(classify_enriched(records))


def to_fact_fields(messages: DataFrame) -> DataFrame:
    """The seven fact fields of decoded messages, ``location`` renamed ``location_id``."""
    return messages.select(
        "source_partition", "source_offset",
        F.col("location").alias("location_id"),
        "temperature", "humidity", "feels_like_temperature",
        "date_id", "time_id", "warning_level",
        *[c for c in ["received_at"] if c in messages.columns],
    )


def fact_rows(records: DataFrame) -> DataFrame:
    """Fact-row fields for every loadable enriched record."""
    return to_fact_fields(decode_enriched(records))


def classified_fact_rows(classified: DataFrame) -> DataFrame:
    """Fact-row fields of a classified enriched log."""
    return to_fact_fields(loadable_messages(classified))


def loadable_readings(records: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Enriched raw readings whose payload holds a ``location`` key with text or
    null, as fact fields with arrival columns; the loader needs the key.

    Pass ``classified`` (``classify_raw`` output) to reuse an existing classification.
    """
    c = classified if classified is not None else classify_raw(records)
    loc = F.col("_types.location")
    c = c.where(F.col("_reason").isNull() & (P.type_is_text(loc) | P.type_is_null(loc))).select(
        "source_partition", "source_offset", "received_at", *reading_columns(F.col("_value")))
    return to_fact_fields(enrich(c))


def raw_load_rejects(records: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Raw records a direct raw-to-warehouse load sets aside, with a reason:
    the enrichment reasons, or ``missing_field``/``wrong_type`` for the location."""
    c = classified if classified is not None else classify_raw(records)
    loc = F.col("_types.location")
    reason = F.coalesce(
        F.col("_reason"),
        F.when(loc.isNull(), F.lit(MISSING_FIELD))
        .when(~(P.type_is_text(loc) | P.type_is_null(loc)), F.lit(WRONG_TYPE)))
    return c.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "source_partition", "source_offset", "received_at", "payload", "reason")
