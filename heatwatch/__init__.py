"""heatwatch: weather-sensor analytics on Apache Spark.

Sensor payloads arrive as JSON messages on a raw log, are decoded, enriched with a
heat index and a six-step heat warning level, loaded into a star-schema warehouse
and summarised for a dashboard: current conditions per location and minute, hour,
day, month and year means.  Every job is a Spark DataFrame plan; the same
transforms serve batch and Structured Streaming.
"""

from heatwatch.schemas import HISTORY_COLUMNS, METRICS

__all__ = ["HISTORY_COLUMNS", "METRICS"]
