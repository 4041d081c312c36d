"""Token counts by byte-pair merging with a heap over a linked list of symbols."""

from __future__ import annotations

import os
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.llm.blocks import Worker, per_document
from heatwatch.llm.vocabulary import Recent, Vocabulary, kept, read_vocabulary

#: Chunks, and as many words, whose counts a process remembers.
REMEMBERED = 800_000

FIELDS = T.StructType().add("n_bytes", "long").add("n_tokens", "long")


def merge_table(vocabulary: Vocabulary) -> tuple[dict[int, int], list[int]]:
    """Rank of each pair of token ids that may merge (the first id shifted by 32 bits), and the id each rank makes."""
    ids, ranks = vocabulary.ids, {}
    for rank, (left, right) in enumerate(vocabulary.merges):
        ranks.setdefault(ids[left] << 32 | ids[right], rank)
    return ranks, [ids[left + right] for left, right in vocabulary.merges]


def count_tokens(symbols: Sequence[int], ranks: dict[int, int], makes: list[int]) -> int:
    """Tokens of a word: its first symbols less the merges made, lowest rank first, then leftmost.

    A heap orders the pairs that may merge; a linked list (`before`, `after`) joins the symbols that are left.
    """
    n, never = len(symbols), len(makes)
    parts, before, after = list(symbols), list(range(-1, n - 1)), list(range(1, n + 1))
    rank_of = [ranks.get(a << 32 | b, never) for a, b in zip(parts, parts[1:])] + [never]  # of the pair that starts here
    heap = [rank * n + i for i, rank in enumerate(rank_of) if rank < never]
    heapify(heap)
    merges = 0
    while heap:
        rank, i = divmod(heappop(heap), n)
        if rank_of[i] != rank:
            continue  # one of the two has merged with another neighbour meanwhile
        merges += 1
        j = after[i]
        after[i] = k = after[j]
        parts[i], rank_of[i], rank_of[j] = makes[rank], never, never
        if k < n:
            before[k] = i
            rank_of[i] = new = ranks.get(parts[i] << 32 | parts[k], never)
            if new < never:
                heappush(heap, new * n + i)
        h = before[i]
        if h >= 0:
            rank_of[h] = new = ranks.get(parts[h] << 32 | parts[i], never)
            if new < never:
                heappush(heap, new * n + h)
    return n - merges


class TokenCounter:
    """Counts the tokens of texts, remembering the chunks and words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.ranks, self.makes = merge_table(vocabulary)
        self.chunks = Recent(REMEMBERED, self._chunk)
        self.words = Recent(REMEMBERED, self._word)

    def _word(self, word: str) -> int:
        return count_tokens(self.vocabulary.first_ids(word), self.ranks, self.makes)

    def _chunk(self, chunk: str) -> int:
        if chunk in self.vocabulary.specials:
            return 1
        return sum([self.words[word] for word in self.vocabulary.words(chunk)])

    def count(self, text: str) -> int:
        self.chunks.tidy()
        self.words.tidy()
        return sum(map(self.chunks.__getitem__, self.vocabulary.chunks(text)))


def token_counts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, n_bytes (UTF-8) and n_tokens of every text, without begin, end or added special tokens.

    A null text is empty and has no tokens. Repeated rows and null ids stay as they are; other
    columns are ignored. A special string inside a text is one token.
    """

    def start() -> Worker:
        count = kept(TokenCounter, vocabulary).count

        def work(texts: pa.Array) -> list[pa.Array]:
            counts = [count(text) for text in texts.to_pylist()]
            return [pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())]

        return work

    return per_document(docs, text_col, start, FIELDS, [id_col])


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context of `limit` tokens."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = token_counts(docs, read_vocabulary(folder / "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
