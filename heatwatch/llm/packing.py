"""Packing of tokenized documents into training sequences of one length, with little padding.

Documents longer than a window are first cut into full windows. What is left of them, and all shorter
documents, go largest first into the open window with the least room that still takes them. A segment
tree over the room left finds that window.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tiktoken import Encoding
from tokenizers import Tokenizer

from heatwatch.llm.blocks import blocks, free_name, quoted
from heatwatch.llm.vocabulary import byte_symbols

#: Tokens of a sequence, and the id that ends each document.
WINDOW, END_ID = 2048, 1
#: Tokens that a task packs at once. Windows that did not fill up wait for the documents after them.
BUFFER_TOKENS = 1 << 22
#: A window is full enough when at most one token in so many is missing.
SPARE = 256

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: How byte-level vocabularies split texts into words, which never share a token.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level(path: str) -> dict:
    """The tokens of a byte-level tokenizer file as bytes, with their ids, and its special tokens.

    Merging by the ids of the merged tokens gives what the file's own merges give, as long as those are in
    the order of the ids and lead to every token. Other files are refused.
    """
    told = json.loads(Path(path).read_text(encoding="utf-8"))
    before, vocabulary = told["pre_tokenizer"], told["model"]["vocab"]
    special = {token["content"]: token["id"] for token in told["added_tokens"]}
    value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(map(value.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in told["model"]["merges"]]
    model = Tokenizer.from_file(path).model
    plain = before["type"] == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and told["normalizer"] is None
    if not plain or merged != sorted(merged) or any(len(model.tokenize(token)) != 1 for token in vocabulary if token not in special):
        raise ValueError(f"{path} is not a byte-level BPE vocabulary in the order of its merges")
    return {"mergeable_ranks": ranks, "special_tokens": special}


class OpenWindows:
    """Open windows by the room they have left; `tightest` finds the least room that is enough."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.by_room: list[list] = [[] for _ in range(self.leaves)]
        self.some = [False] * (2 * self.leaves)  # whether any window is below a node of the tree

    def put(self, room: int, pieces: list) -> None:
        self.by_room[room].append(pieces)
        node = room + self.leaves
        while node and not self.some[node]:
            self.some[node] = True
            node >>= 1

    def take(self, room: int) -> list:
        pieces = self.by_room[room].pop()
        if not self.by_room[room]:
            node = room + self.leaves
            self.some[node] = False
            while node > 1 and not self.some[node ^ 1]:
                node >>= 1
                self.some[node] = False
        return pieces

    def tightest(self, need: int) -> int | None:
        """The least room of an open window that is at least `need`."""
        node = need + self.leaves
        while not self.some[node]:
            while node & 1:  # nothing to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.some[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(pieces: list[tuple], window: int) -> Iterator[tuple[int, list[tuple]]]:
    """Windows of `pieces` (tuples that start with a length up to `window`) and the room left in each."""
    spaces = OpenWindows(window)
    for piece in sorted(pieces, key=lambda piece: -piece[0]):
        room = spaces.tightest(piece[0])
        held = [] if room is None else spaces.take(room)
        held.append(piece)
        spaces.put((window if room is None else room) - piece[0], held)
    for room, group in enumerate(spaces.by_room):
        for held in group:
            yield room, held


def end_to_end(pieces: list[tuple], window: int, all_of_it: bool) -> tuple[list[list[tuple]], list[tuple]]:
    """Lay `pieces` (length, document, start, ids) in a row and cut them into full windows.

    The rest comes back as pieces, or, with `all_of_it`, in windows whose lengths are powers of two,
    which need no padding.
    """
    total = sum(piece[0] for piece in pieces)
    sizes = [window] * (total // window)
    if all_of_it:
        sizes += [1 << i for i in reversed(range(window.bit_length())) if total % window >> i & 1]
    full, rest = [], iter(pieces)
    piece = next(rest, None)
    for size in sizes:
        held = []
        while size:
            n, doc, start, ids = piece
            cut = min(n, size)
            held.append((cut, doc, start, ids[: 4 * cut]))
            size -= cut
            piece = (n - cut, doc, start + cut, ids[4 * cut :]) if cut < n else next(rest, None)
        full.append(held)
    return full, ([piece] if piece else []) + list(rest)


def pack(documents: Iterator[tuple[object, bytes]], window: int = WINDOW, buffer: int = BUFFER_TOKENS) -> Iterator[list[tuple]]:
    """Windows of pieces (length, document, start, ids) that hold each id of `documents` (document, ids) once.

    Memory is bounded by `buffer` tokens and the longest document.
    """
    loose: list[tuple] = []
    waiting = 0

    def settled(last: bool) -> Iterator[list[tuple]]:
        nonlocal loose, waiting
        again = []
        for room, held in best_fit(loose, window):
            if room * SPARE <= window:
                yield held
            else:
                again += held
        waiting = sum(piece[0] for piece in again)
        if last or 2 * waiting > buffer:  # too many that don't fit each other: cut them
            full, again = end_to_end(again, window, last)
            yield from full
            waiting = sum(piece[0] for piece in again)
        loose = again

    for doc, ids in documents:
        n = len(ids) // 4
        whole = n - n % window
        for start in range(0, whole, window):
            yield [(window, doc, start, ids[4 * start : 4 * (start + window)])]
        if n > whole:
            loose.append((n - whole, doc, whole, ids[4 * whole :]))
            waiting += n - whole
        if waiting > buffer:
            yield from settled(False)
    yield from settled(True)


def packed_sequences(
    docs: DataFrame, tokenizer: str | Path, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most `window` tokens.

    A document is its text's token ids and `end_id`. `start` and `length` say which of its `doc_tokens`
    the piece has; `ids` holds them as little-endian 32-bit numbers. `offset` is the piece's place in
    sequence `sequence_id`. Each task packs the documents it reads, so nothing is shuffled, and a task that
    runs again gives the same sequences. A null or empty text has only its end. Rows that repeat are
    documents of their own, null ids stay null and other columns are ignored. No rows give no sequences.
    """
    path, vocabulary = str(tokenizer), byte_level(str(tokenizer))
    schema = T.StructType([docs.schema[id_col], *T._parse_datatype_string(PIECES).fields])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoding(path, pat_str=WORDS, **vocabulary).encode_to_numpy
        first = TaskContext.get().partitionId() << 40

        def documents() -> Iterator[tuple]:
            for batch in batches:
                for low, high in blocks(batch.column(1)):
                    part = batch.slice(low, high - low)
                    for doc, text in zip(part.column(0), part.column(1).to_pylist()):
                        ids = encode(text, allowed_special="all").astype("<u4").tobytes() + end
                        yield (doc.as_py(), len(ids) // 4), ids

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=schema.names)

        kinds = [id_type, *[pa.int64()] * 5, pa.binary()]
        rows, held = [], 0
        for number, pieces in enumerate(pack(documents(), window)):
            offset = 0
            for n, (doc, total), start, ids in pieces:
                rows.append((doc, start, n, total, first + number, offset, ids))
                offset += n
            held += offset
            if held > BUFFER_TOKENS // 4:
                yield table(rows)
                rows, held = [], 0
        if rows:
            yield table(rows)

    id_type = to_arrow_type(docs.schema[id_col].dataType)
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit("")).alias(free_name([id_col], "whole_text"))
    return docs.select(F.col(quoted(id_col)), text).mapInArrow(run, schema)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a checksum of its ids."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    packed = packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), folder / "byte_bpe_50k.json")
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
