"""The live feed: relay, enrichment and load running side by side until stopped.

Three streaming queries are joined by topics.  Each reads what the one before published, keeps its own
checkpoint, ledger and rejects, and can be stopped and started again by itself:

    readings -> relay -> payloads -> enrich -> messages -> load -> facts

A stage that is down only delays the readings.  They wait in the topic before it, and after a restart
each of them is handled once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatwatch.sources import batches
from heatwatch.sources.topics import FolderTopic
from heatwatch.streaming import jobs as streams

STAGES = ("relay", "enrich", "load")

_REJECTS = "source_partition INT, source_offset BIGINT, received_at TIMESTAMP, payload BINARY, reason STRING"


class LiveFeed:
    """Carries readings from a message log or topic to the fact table, for as long as it runs.

    ``readings`` is a message-log folder, a topic, or a function that opens a stream in the message-log
    layout.  ``payloads`` and ``messages`` are the topics between the stages; by default folders under
    ``root``, where checkpoints, rejects and new facts lie too.  ``existing`` is the fact table that the
    new rows' ids continue.  A new feed with the same arguments goes on where the last one stopped.
    Readings are loaded at most ``trigger_seconds`` after they reach a stage, however few they are.
    """

    def __init__(self, spark: SparkSession, readings: str | streams.Topic | Callable[[], DataFrame],
                 existing: DataFrame | None, root: str, payloads: streams.Topic | None = None,
                 messages: streams.Topic | None = None,
                 trigger_seconds: int = streams.DEFAULT_TRIGGER_SECONDS) -> None:
        self.spark, self.readings, self.existing = spark, readings, existing
        self.folders = {name: streams.StreamFolders(os.path.join(root, name)) for name in STAGES}
        self.payloads = payloads or FolderTopic(os.path.join(root, "payloads"))
        self.messages = messages or FolderTopic(os.path.join(root, "messages"))
        self.options = {"available_now": False, "trigger_seconds": trigger_seconds, "wait": False}
        self.running: dict[str, StreamingQuery] = {}

    def _source(self) -> str | DataFrame:
        if isinstance(self.readings, str):
            return self.readings
        return self.readings() if callable(self.readings) else self.readings.read(self.spark)

    def start(self, *stages: str) -> dict[str, StreamingQuery]:
        """Start the named stages, by default all that don't run, and return all running queries."""
        for name in stages or STAGES:
            query = self.running.get(name)
            if query is not None and query.isActive:
                continue
            if name == "relay":
                query = streams.relay_stream(
                    self.spark, self._source(), self.folders[name], into=self.payloads, **self.options)
            elif name == "enrich":
                query = streams.enrich_stream(
                    self.spark, self.payloads.read(self.spark), self.folders[name], into=self.messages, **self.options)
            else:
                query = streams.load_stream(
                    self.spark, self.messages.read(self.spark), self.existing, self.folders[name], **self.options)
            self.running[name] = query
        return dict(self.running)

    def stop(self, *stages: str) -> None:
        """Stop the named stages, by default all.  What they had not finished is done after a restart."""
        for name in stages or STAGES:
            query = self.running.pop(name, None)
            if query is not None:
                query.stop()

    def drain(self) -> None:
        """Wait until everything that has arrived so far has passed all stages."""
        for name in STAGES:
            self.running[name].processAllAvailable()

    def await_termination(self) -> None:
        """Block until a stage stops; an error in it is raised here."""
        self.spark.streams.awaitAnyTermination()

    def fact_table(self) -> DataFrame:
        """The existing facts and the rows loaded so far."""
        return streams.fact_table(self.spark, self.existing, self.folders["load"])

    def rejects(self, stage: str) -> DataFrame:
        """Records that a stage set aside, each with the reason."""
        return batches.read_output(self.spark, self.folders[stage].path(streams.REJECTS), _REJECTS)
