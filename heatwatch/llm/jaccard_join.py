"""Links between documents that share most of their five-word shingles, and the groups they form.

Two sets link when their intersection holds at least 75 % of their union. The join is exact:

1. Documents with equal sets collapse into one node.
2. Two sets that link share one of the first few shingles of each, in any order that all sets keep
   (a quarter of each set suffices). Rare shingles come first, so hardly any unrelated sets meet.
   What stands before the first shared one is in one set only. So its place bounds how large the
   other set may be, and edited copies with too many words of their own drop out before any pair forms.
3. Where such a key has several nodes, all are first held against the one with the least before the
   key, the nearest to what they have in common.
4. What this leaves in different groups meets under its keys in tiles of similar size. Keys that many such
   sets have would make too many pairs. Their sets take new ones instead, now with the shingles in the order
   of how many of these sets have them. So a passage that many texts share brings none of them together.
5. A pair must pass a bound from the bit counts of its hashed bitmaps before the exact
   intersection of its sorted sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.llm.blocks import Worker, blocks, free_name, light, per_document, quoted
from heatwatch.llm.components import connected_components, discard, release_shuffles, stored
from heatwatch.llm.words import mixed, sequence_hashes, words_of

#: Words in a shingle, and the least intersection of two linked sets in percent of their union.
SHINGLE, SIMILAR = 5, 75
#: One document in so many tells which shingles are common; the most common are remembered.
#: They decide the order of keys, never a link.
ORDER_SHARE, COMMON_SHINGLES = 16, 400_000
#: Sets that meet pair by pair under one key at most; where more have it, they take rarer keys.
CROWD = 64
#: Sets whose sizes differ by more than this factor cannot link, so tiles are as wide.
BAND = float(np.log(100 / SIMILAR))

FEATURES = T.StructType().add("n_shingles", "long").add("node", "long").add("bitmap", "binary")
COMMON = np.uint64(1 << 63)


def shingle_sets(texts: pa.Array, common: np.ndarray | None = None) -> list[np.ndarray]:
    """Each text's distinct shingles as a sorted array of hashes; `common` ones come last, the rarest first.

    A text of fewer than five words has its whole sequence as its only shingle, an empty one has none.
    """
    words = words_of(texts, lower=True)
    hashes, counts, first = words.hashes(), words.counts, words.first
    runs = sequence_hashes(hashes, SHINGLE) >> np.uint64(1)
    if common is not None and len(common):
        ranks = np.argsort(common)
        at = np.minimum(np.searchsorted(common[ranks], runs), len(common) - 1)
        known = common[ranks][at] == runs
        place = ranks[at[known]].astype(np.uint64)
        runs[known] = COMMON | place << np.uint64(44) | runs[known] & np.uint64((1 << 44) - 1)
    out = []
    for n, at in zip(counts.tolist(), first.tolist()):
        if n >= SHINGLE:
            out.append(np.unique(runs[at : at + n - SHINGLE + 1]))
        else:
            out.append(sequence_hashes(hashes[at : at + n], n) >> np.uint64(1) if n else runs[:0])
    return out


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle's hash, in twice as many bits as the set has members, as a power of two."""
    width = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def may_link(n_a: int, a: np.ndarray, n_b: int, b: np.ndarray) -> bool:
    """Whether the bitmaps leave room for a link: a bit that only one set has is a member that the other lacks."""
    width = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(x.reshape(-1, width), axis=0) for x in (a, b))
    most = min(n_a - int(np.bitwise_count(a & ~b).sum()), n_b - int(np.bitwise_count(b & ~a).sum()))
    return 100 * most >= SIMILAR * (n_a + n_b - most)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= SIMILAR * (len(a) + len(b) - both)


def node_of(shingles: np.ndarray) -> int | None:
    """A number that equal sets have in common."""
    if not len(shingles):
        return None
    return int(mixed(np.add.reduce(mixed(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _features(common: np.ndarray) -> Worker:
    def work(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, common)
        bits = [bitmap(s).tobytes() if len(s) else None for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(map(node_of, sets), pa.int64()), pa.array(bits, pa.binary())]

    return work


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that several documents of a sample share, from the least common to the most."""
    sample = texts.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(ORDER_SHARE)) == 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch.column(0)):
                sets = shingle_sets(batch.column(0).slice(low, high - low))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["shingle"])

    found = sample.select("text").where("text is not null").mapInArrow(light(run), "shingle long").groupBy("shingle").count().where("count > 2")
    top = found.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow().column(0)
    return top.to_numpy()[::-1].astype(np.int64).view(np.uint64)


def _keys(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """The first shingles of each set as keys, of which two sets that link share one at least.

    `reach` is the size of the largest set that may link if this key is the first shared one: with
    i shingles before it, 7 * (n - i) must be at least 3 * (n + other). It falls with i, so a pair
    that is out of reach at its first shared key is so at all others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch.column(0)):
                sets = {node_of(s): s for s in shingle_sets(batch.column(0).slice(low, high - low), common) if len(s)}
                if sets:
                    first = [s[: len(s) - -(-SIMILAR * len(s) // 100) + 1] for s in sets.values()]
                    many = [*map(len, first)]
                    nodes, sizes = np.repeat(np.array([*sets], np.int64), many), np.repeat([*map(len, sets.values())], many)
                    before = np.concatenate([*map(np.arange, many)])
                    reach = (100 * sizes - (100 + SIMILAR) * before) // SIMILAR
                    columns = [np.concatenate(first).view(np.int64), nodes, sizes, reach]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["key", "node", "n_shingles", "reach"])

    return texts.select("text").where("text is not null").mapInArrow(light(run), "key long, node long, n_shingles long, reach long")


def _rarest_keys(texts: DataFrame) -> DataFrame:
    """Keys as those of `_keys`, for the sets of `texts` (node, text), with the rarest shingles first.

    A shingle's rank is the number of these sets that have it. Those that only one has are no keys, so only
    the others are brought back to their sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(low, high - low))
                sizes = np.array([*map(len, sets)])
                nodes = batch.column(0).slice(low, high - low).to_numpy()
                columns = [np.concatenate(sets).view(np.int64), np.repeat(nodes, sizes), np.repeat(sizes, sizes)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["key", "node", "n_shingles"])

    pairs = texts.select("node", "text").mapInArrow(light(run), "key long, node long, n_shingles long")
    owners = pairs.groupBy("key").agg(F.count("key").alias("owners")).where("owners > 1")
    own = Window.partitionBy("node")
    shared = pairs.join(owners, "key").withColumns({
        "shared": F.count("key").over(own), "rank": F.row_number().over(own.orderBy("owners", "key"))})
    before = shared.withColumn("before", F.col("n_shingles") - F.col("shared") + F.col("rank") - 1)
    first = before.where(f"before <= n_shingles - ceil({SIMILAR} * n_shingles / 100)")
    reach = F.expr(f"(100 * n_shingles - {100 + SIMILAR} * before) div {SIMILAR}")
    return first.select("key", "node", "n_shingles", reach.alias("reach"))


def _linked_pairs(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b) that link: first by size, then by the bound of their bitmaps, then exactly."""
    sides = [nodes.select(*(F.col(c).alias(f"{c}_{side}") for c in ("node", "n_shingles", "bitmap"))) for side in "ab"]
    sized = pairs.join(sides[0], F.col("a") == F.col("node_a")).join(sides[1], F.col("b") == F.col("node_b"))
    sized = sized.where("100 * least(n_shingles_a, n_shingles_b) >= 75 * greatest(n_shingles_a, n_shingles_b)")

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(2, 6)))
            fits = [may_link(n, np.frombuffer(x, np.uint64), m, np.frombuffer(y, np.uint64)) for n, x, m, y in rows]
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch.column(3)):
                part = batch.slice(low, high - low)
                left = part.column(2).dictionary_encode()  # one node often stands in many pairs
                a, b = shingle_sets(left.dictionary), shingle_sets(part.column(3))
                fits = [linked(a[i], s) for i, s in zip(left.indices.to_pylist(), b)]
                yield part.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))

    likely = sized.select("a", "b", "n_shingles_a", "bitmap_a", "n_shingles_b", "bitmap_b").mapInArrow(light(bound), "a long, b long")
    told = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return told.select("a", "b", "text_a", "text_b").mapInArrow(light(exact), "a long, b long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, n_shingles and component_id (the smallest id that links lead to) for each row of `docs`.

    A null text is empty; an empty text links with nothing and is its own component. Rows that
    repeat are in one component. A null id stays null and takes no part in finding the smallest; a
    component without any other id has a null id. Other columns are ignored.
    """
    texts = docs.select(F.col(quoted(id_col)).alias("doc_id"), F.col(quoted(text_col)).cast("string").alias("text"))
    texts = texts.withColumn("print", F.xxhash64("text"))
    common = common_shingles(texts)
    signed = stored(per_document(texts, "text", lambda: _features(common), FEATURES, ["doc_id", "print"]), "shingle-sets")

    keys = _keys(texts, common)
    shared = keys.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.min("n_shingles").alias("least"), F.max("reach").alias("most"),
        F.max_by("node", F.col("reach") / F.col("n_shingles")).alias("leader"),
    ).where("low < high")
    members = keys.join(shared, "key").where("reach >= least and n_shingles <= most")
    members = stored(members.select("key", "node", "n_shingles", "reach", "leader").distinct(), "shared-keys")
    release_shuffles(docs.sparkSession)

    # One document stands for each node; its id beside the node spreads the copies of a text.
    nodes = signed.join(members.select("node").distinct(), "node", "left_semi")
    chosen = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = stored(nodes.join(chosen, (nodes.node == chosen.node) & nodes.doc_id.eqNullSafe(chosen.doc_id), "left_semi").dropDuplicates(["node"]), "nodes")
    told = texts.join(nodes.select("print", F.col("doc_id").alias("of"), "node"), "print").where(F.col("doc_id").eqNullSafe(F.col("of")))
    node_texts = stored(told.select("node", "text").dropDuplicates(["node"]), "node-texts")
    release_shuffles(docs.sparkSession)

    stars = members.where("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = stored(_linked_pairs(stars, nodes, node_texts), "links")
    groups = connected_components(links)

    rest = members.where("node <> leader").drop("leader").join(groups, "node", "left")
    rest = rest.withColumn("component", F.coalesce("component", "node"))
    mixed_keys = rest.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("key").alias("sets")).where("x < y")
    rest = stored(rest.join(mixed_keys.select("key", "sets"), "key"), "keys-apart")
    crowded = stored(rest.where(f"sets > {CROWD}").select("node", "component").distinct(), "crowded-nodes")
    discard(members, links)
    release_shuffles(docs.sparkSession)
    rarest = _rarest_keys(node_texts.join(crowded.select("node"), "node", "left_semi")).join(crowded, "node")
    columns = ["key", "node", "n_shingles", "reach", "component", F.floor(F.log("n_shingles") / BAND).alias("band")]
    tiles = stored(rest.where(f"sets <= {CROWD}").select(columns).unionAll(rarest.select(columns)), "tiles")
    near = tiles.toDF("key", "b", "size_b", "reach_b", "other", "band")
    near = near.withColumn("band", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)))
    pairs = tiles.join(near, ["key", "band"]).where("node < b and component <> other and n_shingles <= reach_b and size_b <= reach")
    pairs = pairs.select(F.col("node").alias("a"), "b").distinct()
    more = stored(_linked_pairs(pairs, nodes, node_texts), "links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionAll(more))
    discard(nodes, node_texts, rest, crowded, tiles, more)

    placed = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return placed.join(smallest, "component", "left").select(F.col("doc_id").alias(id_col), "n_shingles", own.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that have the smallest id of their group. Rows with a null id stay."""
    found = similar_groups(docs, id_col, text_col).where(F.col(quoted(id_col)) != F.col("component_id"))
    later = found.select(F.col(quoted(id_col)).alias(free_name(docs.columns, "later_copy"))).distinct()
    return docs.join(later, F.col(quoted(id_col)) == F.col(later.columns[0]), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and group of every document."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
