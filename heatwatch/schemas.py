"""Schemas of the message logs, the fact table and the four dimensions."""

from pyspark.sql import types as T

# Mean-able measurements, in the order the dashboard charts them.
METRICS = ["temperature", "feels_like_temperature", "humidity"]

# Columns of one joined reading, in the order the dashboard history shows them.
HISTORY_COLUMNS = [
    "id", "temperature", "humidity", "feels_like_temperature",
    "location_name", "latitude", "longtitude",
    "date_id", "year", "month", "day", "month_name", "day_name",
    "time_id", "hour", "minute",
    "warning_level", "warning_text",
]

# Both message logs (raw and enriched) land with this layout: the log position,
# the producer's timestamp and the undecoded body.
MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

MESSAGE_KEY = ["source_partition", "source_offset"]

# Arrival order of messages: producer time, then log position.
ARRIVAL_ORDER = ["received_at", "source_partition", "source_offset"]

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("feels_like_temperature", T.DoubleType()),
    T.StructField("date_id", T.DateType()),
    T.StructField("time_id", T.StringType()),
    T.StructField("warning_level", T.IntegerType()),
])

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

LOCATION_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longtitude", T.DoubleType()),
])

DATE_SCHEMA = T.StructType([
    T.StructField("date_id", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day_name", T.StringType()),
])

TIME_SCHEMA = T.StructType([
    T.StructField("time_id", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
])

WARNING_SCHEMA = T.StructType([
    T.StructField("warning_level", T.IntegerType()),
    T.StructField("warning_text", T.StringType()),
])

# The seven fields an enriched message must carry to become a fact row.
ENRICHED_FIELDS = [
    "location", "temperature", "humidity", "feels_like_temperature",
    "warning_level", "time_id", "date_id",
]
