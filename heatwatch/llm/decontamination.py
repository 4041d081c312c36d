"""Search for benchmark items in training documents: rare word sequences lead to places that alignment then scores.

Each item's rarer three-word sequences are its seeds. Where two seeds of an item stand in a document at
about the distance they have in the item, Smith-Waterman alignment scores the item against the words
there. Changed, added or missing words lower the score little, so edited copies are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.llm.blocks import Worker, blocks, light, per_document, quoted, text_results
from heatwatch.llm.words import WHITE_SPACE, sequence_hashes, shingles, words_of

#: Words in a seed, and the share of an item's sequences that are seeds, the rarest first.
SEED, RARER = 3, 0.75
#: Points for a matching word, a changed one, and one that is added or missing.
MATCH, CHANGE, GAP = 2, -1, -1
#: Least score of a copy, as a share of the score that the item has against itself.
LEAST_SCORE = 0.5
#: Item bytes that are searched for at once. More items take more passes over the documents.
ITEM_BYTES = 4 << 20

#: Words are letters and digits in any case, so that punctuation doesn't hide a copy.
SEPARATORS = WHITE_SPACE.copy()
SEPARATORS[[b for b in range(128) if not chr(b).isalnum()]] = True

FOUND = T.StructType().add("copies", T.ArrayType(T.StructType().add("item_id", "long").add("score", "double").add("first_word", "long")))


@dataclass
class Items:
    """Words of some benchmark items as hashes, and where each seed stands in them."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray  # hashes, sorted; one that several items have stands there as often
    item: np.ndarray  # of each seed
    offset: np.ndarray  # of each seed in its item

    def __post_init__(self) -> None:
        self.likely = np.zeros(1 << 22, bool)  # a quick test that lets few other sequences through
        self.likely[self.seeds >> np.uint64(42)] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a hash's place and a seed with that hash."""
        at = np.flatnonzero(self.likely[hashes >> np.uint64(42)])
        low, high = (np.searchsorted(self.seeds, hashes[at], side=s) for s in ("left", "right"))
        n = high - low
        return np.repeat(at, n), np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def read_items(ids: list[int], texts: list[str]) -> Items:
    words = words_of(pa.array(texts, pa.string()), SEPARATORS, lower=True)
    parts = np.split(words.hashes(), words.first[1:-1])
    runs = [sequence_hashes(p, SEED) for p in parts]
    seeds = np.concatenate([np.empty(0, np.uint64), *runs])
    order = np.argsort(seeds, kind="stable")
    item = np.repeat(np.arange(len(parts)), [*map(len, runs)])
    offset = np.concatenate([np.empty(0, np.int64), *(np.arange(len(r)) for r in runs)])
    return Items(ids, parts, seeds[order], item[order], offset[order])


def rarer_seeds(docs: DataFrame, items: Items, text_col: str) -> Items:
    """`items` with the rarer part of their sequences only, by their number in all of `docs`.

    Rarity is a matter of each item by itself: one that stands in many documents keeps its seeds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(items.seeds), np.int64)
        for batch in batches:
            for low, high in blocks(batch.column(0)):
                runs, _ = shingles(words_of(batch.column(0).slice(low, high - low), SEPARATORS, lower=True), SEED)
                counts += np.bincount(items.hits(runs)[1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["seed", "n"])

    text = F.col(quoted(text_col)).cast("string").alias("text")
    found = docs.select(text).where("text is not null").mapInArrow(light(run), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(items.seeds), np.int64)
    for row in found.toLocalIterator():  # at most a number for each sequence of these items
        counts[row.seed] = row.n
    order = np.lexsort((counts, items.item))
    sizes = np.bincount(items.item, minlength=len(items.ids))
    last = np.cumsum(sizes) - sizes + np.ceil(sizes * RARER).astype(np.int64) - 1
    limit = np.array([counts[order[k]] if n else 0 for k, n in zip(last.tolist(), sizes.tolist())])
    keep = counts <= limit[items.item]
    return Items(items.ids, items.words, items.seeds[keep], items.item[keep], items.offset[keep])


def alignment_score(item: np.ndarray, place: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's score against itself."""
    steps = -GAP * np.arange(len(place) + 1)
    row, best = np.zeros(len(place) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(place == word, MATCH, CHANGE))
        row = np.maximum.accumulate(new + steps) - steps  # words that only the document has
        best = max(best, int(row.max()))
    return best / (MATCH * max(len(item), 1))


def _worker(items: Items, least: float) -> Worker:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64())]))

    def work(texts: pa.Array) -> list[pa.Array]:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        words = words_of(texts, SEPARATORS, lower=True)
        hashes = words.hashes()
        at, seed = items.hits(sequence_hashes(hashes, SEED))
        whole = words.text[at] == words.text[at + SEED - 1]
        at, seed = at[whole], seed[whole]
        text, item = words.text[at], items.item[seed]
        begin = at - items.offset[seed]  # where the item would start
        order = np.lexsort((begin, item, text))
        text, item, begin = text[order], item[order], begin[order]
        sizes = np.array([len(w) for w in items.words] or [0])
        # Hits of one item in one text whose starts differ by a fifth of the item at most are one place.
        slack = np.maximum(sizes // 5, 3)
        new = np.flatnonzero(np.r_[True, (np.diff(text) > 0) | (np.diff(item) != 0) | (np.diff(begin) > slack[item[1:]])][: len(text)])
        ends = np.r_[new[1:], len(text)]
        for a, b in zip(new.tolist(), ends.tolist()):
            t, i = int(text[a]), int(item[a])
            if b - a < 2 and sizes[i] > SEED + 1:
                continue
            low = max(int(begin[a] - slack[i]), int(words.first[t]))
            high = min(int(begin[b - 1] + sizes[i] + slack[i]), int(words.first[t + 1]))
            score = alignment_score(items.words[i], hashes[low:high])
            if score >= least:
                out[t].append({"item_id": items.ids[i], "score": score, "first_word": max(int(begin[a]), int(words.first[t])) - int(words.first[t])})
        return [pa.array(out, kind)]

    return work


def item_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[Items]:
    """The benchmark's items in blocks of bounded size; rows without an id or text are passed over."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text")).dropna().distinct()
    for row in rows.toLocalIterator():
        if size > ITEM_BYTES:
            yield read_items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
    if ids:
        yield read_items(ids, texts)


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """`id_col`, item_id, score (0 to 1) and first_word for each place where a document holds an item.

    Null texts hold nothing; items of fewer than three words are never found. Repeated rows are
    searched each by itself; a null id stays. Other columns are ignored.
    """
    parts = []
    for items in item_blocks(benchmark):
        items = rarer_seeds(docs, items, text_col)
        found = per_document(docs, text_col, lambda items=items: _worker(items, least), FOUND, [id_col])
        parts.append(found.select(quoted(id_col), F.inline("copies")))
    if not parts:
        return docs.select(quoted(id_col)).limit(0).selectExpr("*", "0L AS item_id", "0D AS score", "0L AS first_word")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns."""
    columns = [quoted(c) for c in docs.columns]
    for items in item_blocks(benchmark):
        items = rarer_seeds(docs, items, text_col)
        found, into = text_results(docs, text_col, lambda items=items: _worker(items, least), FOUND, docs.columns)
        docs = found.where(F.size(f"{into}.copies") == 0).select(*columns)
    return docs


def document_benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_copies(docs, benchmark)
