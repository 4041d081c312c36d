"""Intermediate tables in the shared folder, and connected components of large graphs."""

from __future__ import annotations

import time
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.blocks import bound_batches
from heatwatch.session import new_work_dir


#: Folders of the tables that `stored` wrote in this process, for as long as the tables are in use.
_written: dict[int, tuple[weakref.ref, str]] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df`, written to the shared folder and read again.

    Later steps then start from files that every executor can read, whichever executors are lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    bound_batches(spark)
    df.write.mode("overwrite").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[id(table)] = weakref.ref(table, lambda _, key=id(table): _written.pop(key, None)), path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` wrote, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(id(table))[1])
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which would fill the executors' disks.

    It does so once the driver's JVM has collected their plans. Those stay in use for a moment after a
    step's end, while its last events are handled.
    """
    for _ in range(2):  # what only the plans referred to goes in the second round
        time.sleep(1.5)
        spark.sparkContext._jvm.System.gc()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node of `edges` (a, b) is either a centre or has one edge only, to its centre."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionAll(edges.select("b", F.lit(0)))
    counts = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("up").alias("n"))
    return counts.agg(F.count_if(F.expr("ups > 0 and n > 1"))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node it can reach) for every node of `edges` (a, b).

    Alternates two steps until all components are stars: each node's larger neighbours are linked to the
    smallest node around it, then its smaller neighbours are. Every step keeps the components, has
    at most as many edges as before and shrinks the distances, so a few rounds suffice. All of it
    is grouping and joining by node; no component is ever gathered in one place.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored(edges, "edges")
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("b", "least").unionAll(small.select("a", "least")).toDF("a", "b").where("a <> b").distinct()
        before, edges = edges, stored(small, "edges")
        discard(before)
    pairs = edges.toDF("node", "component")
    return pairs.unionAll(pairs.select("component", "component")).distinct()
