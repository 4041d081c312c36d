"""The fact table kept small: old readings move into an hourly archive, step by step."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.operators import archive
from heatwatch.operators.ids import highest_id
from heatwatch.operators.load import FACT_CLUSTERING
from heatwatch.schemas import FACT_COLUMNS, FACT_SCHEMA
from heatwatch.sources import batches
from heatwatch.sources.warehouse import Warehouse


class ArchivedHistory:
    """An archive and the facts that remain beside it, in the folder ``path``.

    Each step writes both anew under its own number, and then, as its last write, that it is done.  Readers take the last step
    that is done, so a step that stopped on the way counts for nothing and is written over by the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _last(self) -> tuple[int, int]:
        """Number of the last step that is done (-1: none), and the highest fact id that it has seen."""
        done = batches.read_batches(self.spark, f"{self.path}/done")
        row = None if done is None else done.orderBy(F.desc(batches.BATCH_COLUMN)).first()
        return (-1, 0) if row is None else (row[batches.BATCH_COLUMN], row["last_id"])

    def _of_step(self, name: str, step: int, schema) -> DataFrame:
        # A step that leaves no row writes no folder.
        if step < 0 or not batches.exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], schema)
        return batches.read_batches(self.spark, f"{self.path}/{name}").where(F.col(batches.BATCH_COLUMN) == step).drop(batches.BATCH_COLUMN)

    def archive(self) -> DataFrame:
        """Counts and sums of each location name, day and hour."""
        return self._of_step("archive", self._last()[0], archive.ARCHIVE_SCHEMA)

    def facts(self, table: DataFrame) -> DataFrame:
        """The fact table without archived rows: what the last step left, and the rows of ``table`` that came after it."""
        step, seen = self._last()
        if step < 0:
            return table.select(*FACT_COLUMNS)
        return self._of_step("facts", step, FACT_SCHEMA).select(*FACT_COLUMNS).unionByName(table.where(F.col("id") > seen).select(*FACT_COLUMNS))

    def move(self, wh: Warehouse, before: str) -> None:
        """Archive the readings dated before ``before``.

        ``wh.facts`` is the table that loads append to.  Ids grow with each load, so rows that an earlier step has seen are
        left out, whether or not they were deleted there since.
        """
        step, seen = self._last()
        current = replace(wh, facts=self.facts(wh.facts))
        top = max(seen, highest_id(wh.facts))
        flagged = archive.archivable(current, before).persist()
        hours = archive.archived_hours(wh, flagged.where("archived").drop("archived"))
        batches.write_batch(archive.merged(self.archive().unionByName(hours)), f"{self.path}/archive", step + 1, cluster_by=["date_id", "location_name"])
        batches.write_batch(flagged.where("not archived").drop("archived"), f"{self.path}/facts", step + 1, cluster_by=FACT_CLUSTERING)
        done = self.spark.range(1).select(F.lit(top).cast("long").alias("last_id"))
        batches.write_batch(done, f"{self.path}/done", step + 1)
        flagged.unpersist()
