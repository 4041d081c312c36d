"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Vectors are split in two halves, each with a codebook of its own; a pair of codewords is a cell. For a
query, the best possible score in a cell is the sum of two half scores: the half's product with the
codeword, and its length times the codeword's radius. A heap visits the cells by falling sums. The search
ends once no cell that is left can change the rows asked for, so its results are exact.

Rows are dealt out to blocks by a hash of their id. Each block of queries meets each block of rows, and the
best of all blocks are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.llm.components import stored

#: A component x becomes floor(SCALE * x), so that scores are whole numbers.
SCALE = 256
#: Codewords of each half, and the rows (chosen by a hash of their id) from which they are learnt.
CODEWORDS, CODEBOOK_ROWS = 8, 20_000
#: Most rows, and most anchors, in a block; small tables have smaller blocks, for the sake of more tasks.
BLOCK, SMALL_BLOCK = 65_536, 8_192
#: Rows that a search scores at once.
STEP = 2_048


def codebook(points: np.ndarray, size: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """Centres of `points` by Lloyd's algorithm, starting from points at even distances along their sum."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centres = points[np.argsort(points.sum(axis=1), kind="stable")[np.linspace(0, len(points) - 1, size).astype(int)]].astype(float)
    for _ in range(rounds):
        code = nearest(points, centres)
        counts = np.bincount(code, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, code, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class Cells:
    """Rows of one block, sorted into the cells of two codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> None:
        self.half, self.books = books[0].shape[1], books
        codes, self.radii = [], []
        for part, book in zip((vectors[:, : self.half], vectors[:, self.half :]), books):
            code = nearest(part, book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.sqrt(((part - book[code]) ** 2).sum(axis=1)))
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()
        self.longest = np.sqrt((vectors**2).sum(axis=1).max(initial=0))
        self.short = self.vectors.astype(np.float32)

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows and their scores in steps, each with the best score that any later row can have."""
        parts = query[: self.half], query[self.half :]
        best = [book @ part + np.sqrt(part @ part) * radius for part, book, radius in zip(parts, self.books, self.radii)]
        orders = [np.argsort(-b) for b in best]
        (first, second), (codes, others) = [b[o].tolist() for b, o in zip(best, orders)], [o.tolist() for o in orders]
        most = self.longest * np.sqrt(query @ query)
        slack = 1e-6 * (1 + most)  # for rounding in the bounds
        # Whole numbers below 2**24 are exact in 32 bits, which takes half the time.
        vectors, query = (self.short, query.astype(np.float32)) if most < 1 << 24 else (self.vectors, query)
        heap, spans, rows = [(-first[0] - second[0], 0, 0)], [], 0
        while heap:
            _, i, j = heappop(heap)
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if not j and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = codes[i] * len(second) + others[j]
            low, high = self.starts[cell], self.starts[cell + 1]
            if low < high:
                spans.append(np.arange(low, high))
                rows += high - low
            if spans and (rows >= STEP or not heap):
                at = np.concatenate(spans)
                yield at, vectors[at] @ query, slack - heap[0][0] if heap else -np.inf
                spans, rows = [], 0

    def best(self, at: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first `n` rows by falling score, then by id."""
        if len(at) > n:
            order = np.lexsort((self.ids[at], -scores))[:n]
            at, scores = at[order], scores[order]
        return at, scores

    def positives(self, anchor: int, label: int, query: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The best rows of the anchor's label, itself left out."""
        top, values = np.empty(0, int), np.empty(0)
        for at, scores, rest in self.visit(query):
            fits = scores >= (values.min() if len(top) == n else -np.inf)
            fits &= (self.labels[at] == label) & (self.ids[at] != anchor)
            top, values = self.best(np.append(top, at[fits]), np.append(values, scores[fits]), n)
            if len(top) == n and values.min() > rest:
                break
        return top, values

    def negatives(self, label: int, query: np.ndarray, windows: list[tuple[float, float]], n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the best rows in it that have another label."""
        found = [(np.empty(0, int), np.empty(0))] * len(windows)
        least, most = min(low for low, _ in windows), max(high for _, high in windows)
        for at, scores, rest in self.visit(query):
            fits = np.flatnonzero((scores >= least) & (scores <= most))
            fits = fits[self.labels[at[fits]] != label]
            at, scores, certain = at[fits], scores[fits], True
            for i, (low, high) in enumerate(windows):
                fits = (scores >= low) & (scores <= high)
                top, values = found[i] = self.best(np.append(found[i][0], at[fits]), np.append(found[i][1], scores[fits]), n)
                certain &= rest < low or len(top) == n and values.min() > rest
            if certain:
                break
        return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, width).astype(float)


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """Usable rows with their scaled vectors as bytes, and the number of components."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & finite)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), x.alias("vector"))
    width = max(2, rows.agg(F.max(F.size("vector"))).first()[0] or 0)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch.column(2):
                whole = np.zeros(width, np.float32)
                given = np.asarray(vector.values, float)
                whole[: len(given)] = np.floor(SCALE * given)
                out.append(whole.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], names=["id", "label", "vector"])

    rows = rows.mapInArrow(scaled, "id long, label long, vector binary")
    one = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return stored(one.select("id", "row.*"), "whole-vectors"), width


def _blocks(n: int, parts: int) -> int:
    return max(-(-n // BLOCK), min(parts, -(-n // SMALL_BLOCK)), 1)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """For each anchor and each of its best `positives`, the best `negatives` within a window of scores.

    A score is the inner product with the anchor, of whole numbers; it is exact up to 2**53. Positives are the
    best other rows of the anchor's label. Negatives have another label and at least `window[0]` and at most
    `window[1]` percent of the positive's score. Higher scores come first, then smaller ids. `is_anchor` is a
    condition on `id_col`.

    Rows with a null id, label, vector or component, or with one that is not finite, take no part. Shorter
    vectors count as if zeros followed. Of rows with one id, that with the smallest label and vector counts.
    A positive without negatives, and a table without anchors, give no rows; other columns are ignored.
    """
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, width = _whole_vectors(vectors, id_col, vector_col, label_col)
    anchors = rows.withColumnRenamed("id", id_col).where(is_anchor).withColumnRenamed(id_col, "id")
    n_rows, n_anchors = rows.count(), anchors.count()
    row_blocks, anchor_blocks = _blocks(n_rows, parts), max(1, -(-n_anchors // BLOCK))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(CODEBOOK_ROWS).select("vector").toArrow().column(0)
    points = _matrix(sample, width)
    books = codebook(points[:, : width // 2]), codebook(points[:, width // 2 :])

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for each of the blocks that it has to meet."""
        met = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select("*", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own), met.alias(other)).groupBy("rows", "anchors")

    def cells(table: pa.Table) -> Cells:
        return Cells(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], width), books)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor_id", "positive_id", "positive_score")}
        if len(left) and len(right):
            index = cells(right)
            for anchor, label, query in zip(left["id"].to_pylist(), left["label"].to_pylist(), _matrix(left["vector"], width)):
                at, scores = index.positives(anchor, label, query, positives)
                out["anchor_id"] += [anchor] * len(at)
                out["positive_id"] += index.ids[at].tolist()
                out["positive_score"] += scores.astype(int).tolist()
        return pa.table({name: pa.array(column, pa.int64()) for name, column in out.items()})

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}
        if len(left) and len(right):
            index = cells(right)
            given = (left[name].to_pylist() for name in ("id", "label", "positives"))
            for anchor, label, pairs, query in zip(*given, _matrix(left["vector"], width)):
                windows = [(window[0] * p["positive_score"] / 100, window[1] * p["positive_score"] / 100) for p in pairs]
                for pair, (at, scores) in zip(pairs, index.negatives(label, query, windows, negatives)):
                    for name, value in (("anchor_id", anchor), *pair.items()):
                        out[name] += [value] * len(at)
                    out["negative_id"] += index.ids[at].tolist()
                    out["negative_score"] += scores.astype(int).tolist()
        return pa.table({name: pa.array(column, pa.int64()) for name, column in out.items()})

    def ranked(df: DataFrame, keys: list[str], value: str, n: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(f"{value}_score"), f"{value}_id"))
        return df.withColumn("rank", place).where(F.col("rank") <= n)

    row_side = dealt(rows, "rows", row_blocks, "anchors", anchor_blocks)
    found = dealt(anchors, "anchors", anchor_blocks, "rows", row_blocks).cogroup(row_side).applyInArrow(
        find_positives, "anchor_id long, positive_id long, positive_score long")
    best = ranked(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    told = stored(anchors.join(best, "id"), "anchors-with-positives")
    found = dealt(told, "anchors", anchor_blocks, "rows", row_blocks).cogroup(row_side).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = ranked(found, ["anchor_id", "positive_id"], "negative", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
