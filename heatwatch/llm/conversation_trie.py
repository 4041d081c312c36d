"""Conversations as a trie of shared beginnings, with totals for every beginning.

Conversations that start with the same turns share a node for each of them, so a training run or a
serving cache has to read those turns once only. For each node the trie tells how many conversations
share it and how much that saves below it.

Totals travel from the deepest nodes up. Paths are dealt out to shards by conversation, so a beginning
that most conversations share is in all shards and overloads none. Each shard sorts its nodes by falling
depth and sends each node's totals forward to its parent through a priority queue that spills to disk.
Conversations of more than `BAND` turns are cut into several shards; what lies below a shard's
lowest turn is handed on to that turn. In the end each node adds up what the shards found for it.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.llm.components import stored

#: Turns of a conversation that one shard holds.
BAND = 1024
#: Messages to parents that a queue keeps in memory.
QUEUED = 500_000
#: Conversation ids that are joined into one text before they are hashed in order.
JOINED_IDS = 50_000
#: Turns with one number are ordered by role, then by so many characters of their text, then by its digest.
TEXT_ORDER = 100


class SpillingQueue:
    """A priority queue of tuples that writes sorted runs to an unnamed file when it grows too long."""

    def __init__(self, most: int = QUEUED) -> None:
        self.most, self.heap, self.runs = most, [], []

    def push(self, item: tuple) -> None:
        heappush(self.heap, (item, -1))
        if len(self.heap) > self.most + len(self.runs):
            self._spill()

    def _spill(self) -> None:
        run = sorted(item for item, source in self.heap if source < 0)
        file = tempfile.TemporaryFile()  # has no name, and goes with the task
        for low in range(0, len(run), 1000):
            pickle.dump(run[low : low + 1000], file)
        file.seek(0)
        self.heap = [entry for entry in self.heap if entry[1] >= 0]  # the first of each earlier run
        heapify(self.heap)
        self.runs.append(self._read(file))
        self._advance(len(self.runs) - 1)

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _advance(self, run: int) -> None:
        item = next(self.runs[run], None)
        if item is not None:
            heappush(self.heap, (item, run))

    def first(self) -> tuple | None:
        return self.heap[0][0] if self.heap else None

    def pop(self) -> tuple:
        item, run = heappop(self.heap)
        if run >= 0:
            self._advance(run)
        return item


def send_forward(rows: Iterable[tuple], band: int = BAND, most: int = QUEUED) -> Iterator[tuple]:
    """Totals of each node of a shard: key (-depth, k1, k2), children, leaves and saved characters.

    `rows` are (key, parent's k1 and k2, children, leaves, saved), sorted by key; a node may have several.
    Every node's parent follows it, up to the shard's upper edge.
    """
    queue = SpillingQueue(most)

    def finish(key: tuple, parent: tuple, children: int, leaves: int, saved: int) -> tuple:
        while (first := queue.first()) and first[:3] == key:
            _, _, _, more_children, more_leaves, more_saved = queue.pop()
            children, leaves, saved = children + more_children, leaves + more_leaves, saved + more_saved
        if key[0] % band:
            queue.push((key[0] + 1, *parent, 0, leaves, saved))
        return key, children, leaves, saved

    node = None
    for key, parent, children, leaves, saved in rows:
        if node and node[0] == key:
            node = key, parent, node[2] + children, node[3] + leaves, node[4] + saved
        else:
            if node:
                yield finish(*node)
            node = key, parent, children, leaves, saved
    if node:
        yield finish(*node)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """`conv_id`, `depth` (from 1), `turn_key` (a digest of role and text) and `n_chars` of every turn.

    Turns follow each other by `turn`, null first, and those with one number by role and text; null roles
    and texts are empty. Repeated rows are turns of their own. Rows without a conversation are left out.
    The order comes from one sort of all turns, so a conversation may be longer than a task can take.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, TEXT_ORDER).alias("beginning"),
        digest.alias("turn_key"), F.length(text).cast("long").alias("n_chars"))
    order = ["conv_id", "turn", "role", "beginning", "turn_key"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = placed.select("conv_id", "turn_key", "n_chars", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    placed = stored(placed, "ordered-turns")
    runs = placed.groupBy("part", "conv_id").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    depth = (F.col("at") - F.col("first") + F.col("before") + 1).cast("long")
    return placed.join(runs, ["part", "conv_id"]).select("conv_id", depth.alias("depth"), "turn_key", "n_chars")


def _band(band: int) -> Column:
    return F.floor(F.col("depth") / band)


def _paths(turns: DataFrame, conversations: DataFrame, band: int) -> DataFrame:
    """A row for each conversation and depth, the root's included, with the keys of its node and parent.

    A node's key joins the hashes of all turns above it, each hashed with its depth, by exclusive or. So
    parts of a conversation can be joined separately, whatever its length.
    """
    rows = turns.unionByName(conversations.select("conv_id", F.lit(0).cast("long").alias("depth")), allowMissingColumns=True)
    own = [F.when(F.col("depth") > 0, F.xxhash64(F.lit(i), "depth", "turn_key")).otherwise(F.lit(0)) for i in (1, 2)]
    rows = rows.withColumns({"t1": own[0], "t2": own[1], "band": _band(band), "n_chars": F.coalesce("n_chars", F.lit(0))})
    totals = rows.groupBy("conv_id", "band").agg(F.bit_xor("t1").alias("b1"), F.bit_xor("t2").alias("b2"), F.max("depth").alias("last"))
    above = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("conv_id", "band", *(F.coalesce(F.bit_xor(b).over(above), F.lit(0)).alias(b) for b in ("b1", "b2")),
                           F.max("last").over(Window.partitionBy("conv_id")).alias("last"))
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth")
    keys = {f"k{i}": F.col(f"b{i}").bitwiseXOR(F.bit_xor(f"t{i}").over(so_far)) for i in (1, 2)}
    rows = rows.join(totals, ["conv_id", "band"]).withColumns(keys)
    return rows.select("conv_id", "depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("t1")).alias("p1"),
                       F.col("k2").bitwiseXOR(F.col("t2")).alias("p2"), "n_chars", (F.col("depth") == F.col("last")).alias("ends"))


def _ends(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids in ascending order, joined by commas.

    Ids are sorted and joined into longer texts by many tasks; the digest then reads few rows per node.
    """
    rows = paths.where("ends").select("k1", "k2", "conv_id")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["k1", "k2", "conv_id"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, node, ids, out = ["k1", "k2", "first_id", "ids"], None, [], []

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names=names)

        for batch in batches:
            for k1, k2, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if node != (k1, k2) or len(ids) == JOINED_IDS:
                    if ids:
                        out.append((*node, ids[0], ",".join(map(str, ids))))
                    node, ids = (k1, k2), []
                ids.append(conv)
            if len(out) > JOINED_IDS // 10:
                yield table()
                out = []
        if ids:
            out.append((*node, ids[0], ",".join(map(str, ids))))
        if out:
            yield table()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, out = None, None, []
        for batch in batches:
            for k1, k2, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if node == (k1, k2):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (k1, k2), hashlib.sha256(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names=["k1", "k2", "ends_sha256"])
                out = []
        if node:
            yield pa.RecordBatch.from_arrays([[node[0]], [node[1]], [state.hexdigest()]], names=["k1", "k2", "ends_sha256"])

    joined = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(join, "k1 long, k2 long, first_id long, ids string")
    joined = joined.repartition(parts, "k1", "k2").sortWithinPartitions("k1", "k2", "first_id")
    return joined.mapInArrow(digest, "k1 long, k2 long, ends_sha256 string")


def _totals(paths: DataFrame, nodes: DataFrame, band: int) -> DataFrame:
    """Children, leaves and saved characters of each node's subtree, keyed by k1 and k2."""
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = {"leaves": F.col("leaf").cast("long"), "saved": (F.col("n_convs") - 1) * F.col("n_chars")}
    # A node counts where its smallest conversation is, so once only. Its parent has a row there too.
    own = nodes.withColumns(value | {"children": F.lit(0), "band": _band(band)})
    child = own.where("depth > 0").select(
        "conv_id", (F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"),
        F.lit(1).alias("children"), F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    columns = ["conv_id", "depth", "k1", "k2", "p1", "p2", "children", "leaves", "saved"]

    # What a conversation's lower shards hold counts for its last turn in the shard above.
    edges = paths.where((F.col("depth") > 0) & (F.col("depth") % band == 0)).withColumn("band", _band(band))
    below = own.groupBy("conv_id", "band").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).where("band > 0")
    # A band in which the conversation owns no node still passes on what is below it.
    below = edges.select("conv_id", "band", "depth", "p1", "p2").join(below, ["conv_id", "band"], "left").na.fill(0, ["leaves", "saved"])
    rest = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    below = below.select("conv_id", (F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"),
                         F.lit(0).alias("children"), F.sum("leaves").over(rest).alias("leaves"), F.sum("saved").over(rest).alias("saved"))

    rows = paths.select(columns[:6]).unionByName(own.select(columns), allowMissingColumns=True)
    rows = rows.unionByName(child, allowMissingColumns=True).unionByName(below, allowMissingColumns=True)
    rows = rows.na.fill(0, ["children", "leaves", "saved"]).withColumns({"level": -F.col("depth"), "band": _band(band)})
    # The last of a node's rows is one that tells its parent.
    shards = rows.repartition(parts, "conv_id", "band").sortWithinPartitions("level", "k1", "k2", F.col("p1").asc_nulls_first())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> Iterator[tuple]:
            for batch in batches:
                for level, k1, k2, p1, p2, *values in zip(*(column.to_pylist() for column in batch.columns)):
                    yield (level, k1, k2), (p1, p2), *values

        out = []
        for (_, k1, k2), *values in send_forward(told(), band):
            out.append((k1, k2, *values))
            if len(out) == 100_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names=names)

    names = ["k1", "k2", "children", "leaves", "saved"]
    found = shards.select("level", "k1", "k2", "p1", "p2", "children", "leaves", "saved").mapInArrow(run, ", ".join(f"{name} long" for name in names))
    return found.groupBy("k1", "k2").agg(F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def trie_nodes(turns: DataFrame, conversations: DataFrame, band: int = BAND) -> DataFrame:
    """One row for each distinct beginning of the conversations whose turns `numbered_turns` lists.

    `conversations` has their ids (`conv_id`, each once), also of those without any turn; all start at
    the root, depth 0. A node is named by its smallest member, the conversation with the smallest id that
    starts with it, and its depth. `saved_tokens` adds up, over the subtree, each node's further members
    times the characters of its last turn. `ends_sha256` is the digest of the ids of conversations that end there.
    `band` turns of a conversation go to one shard. Without conversations there are no nodes.
    """
    paths = stored(_paths(turns, conversations, band), "trie-paths")
    nodes = paths.groupBy("k1", "k2").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("p1").alias("p1"), F.min("p2").alias("p2"),
        F.count("conv_id").alias("n_convs"), F.max("n_chars").alias("n_chars"), F.every("ends").alias("leaf"))
    nodes = stored(nodes, "trie-nodes")
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, ["p1", "p2"], "left")
    named = named.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    found = named.join(_totals(paths, nodes, band), ["k1", "k2"]).join(_ends(paths), ["k1", "k2"], "left")
    none = F.sha2(F.lit("").cast("binary"), 256)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", none).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of a table of turns (`conv_id, turn, role, text`); see `numbered_turns` and `trie_nodes`.

    Other columns are ignored.
    """
    known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return trie_nodes(numbered_turns(conversations), known)
