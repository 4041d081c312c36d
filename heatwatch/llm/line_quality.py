"""Quality rules: a linear-chain conditional random field marks each line as content or boilerplate.

Line features (shape, symbols, repetition) give each line a score for either mark, the marks of
neighbouring lines influence each other, and Viterbi decoding finds the best marks of a whole
document. A document stays if enough of its words stand in content lines and it passes two base rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.llm.blocks import BLOCK_BYTES, Worker, blocks, per_document, quoted, text_results
from heatwatch.llm.samples import labelled_sample
from heatwatch.llm.words import mixed, sequence_hashes, span_hashes, words_of

SYMBOLS = b"#*$%&|<>"
#: Least words, most percent of words in repeated three-word windows, and least share of words in content lines.
LEAST_WORDS, MOST_REPEATED, LEAST_CONTENT = 50, 50, 0.5
#: Labelled documents that the field learns from, for each class.
TRAINING_DOCUMENTS = 1500

FIELDS = (
    T.StructType()
    .add("n_words", "long").add("word_chars", "long").add("n_symbols", "long").add("n_dup_lines", "long").add("n_repeat_words", "long")
    .add("content_share", "double").add("base_failed", "boolean").add("kept", "boolean")
)


def _byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SYMBOL, UPPER, DIGIT, BANG = _byte_class(SYMBOLS), _byte_class(bytes(range(65, 91))), _byte_class(b"0123456789"), _byte_class(b"!?")
#: Bins of each feature of a line: shares of its characters or words, and its length.
SHARES = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
LENGTHS = np.array([2, 4, 8, 16, 32, 64, 128])
N_FEATURES = 7
N_BINS = 8


@dataclass
class Lines:
    """Counts of a block's documents, and the features of their lines that hold a word."""

    counts: dict[str, np.ndarray]
    features: np.ndarray  # lines x features, each an index of a weight
    words: np.ndarray  # of each line
    first: np.ndarray  # index of each document's first line, and the number of lines


def repeated_words(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words stand in a run of three words that their text has more than once."""
    covered = np.zeros(len(hashes), bool)
    runs = sequence_hashes(hashes, 3)
    at = np.flatnonzero(text[: len(runs)] == text[2:][: len(runs)])
    keys = mixed(runs[at] + text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.flatnonzero(np.r_[same, False] | np.r_[False, same])]] if len(keys) else at
    for i in range(3):
        covered[twice + i] = True
    return covered


def read_lines(texts: pa.Array) -> Lines:
    words = words_of(texts)
    data, n_texts = words.data, len(texts)
    breaks = np.flatnonzero(data == 10)
    edges = np.union1d(np.r_[words.texts, breaks + 1], [])  # a line starts after a break or with its text
    edges = edges.astype(np.int64)
    line_of = np.searchsorted(edges, words.start, side="right") - 1  # of each word
    lines, of_word, n_words = np.unique(line_of, return_inverse=True, return_counts=True)
    start, end = edges[lines], edges[np.minimum(lines + 1, len(edges) - 1)]
    text = np.searchsorted(words.texts, start, side="right") - 1
    stop = end - ((end > start) & (data[np.maximum(end, 1) - 1] == 10)) if len(lines) else end
    first = np.searchsorted(text, np.arange(n_texts + 1))

    keys = mixed(span_hashes(data, start, stop) + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    again = np.ones(len(lines), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    repeated = repeated_words(words.hashes(), words.text)

    def sums(of: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(of, out=total[1:])
        return total[high] - total[low]

    symbol = SYMBOL[data]
    visible = (data & 0xC0 != 0x80) & (data > 0x20) | (data < 0x09) | (data > 0x0D) & (data < 0x20)
    chars = sums(visible, start, end)
    counts = {
        "n_words": words.counts,
        "word_chars": sums(visible, words.texts[:-1], words.texts[1:]),
        "n_symbols": sums(symbol, words.texts[:-1], words.texts[1:]),
        "n_dup_lines": np.bincount(text, again, n_texts).astype(np.int64),
        "n_repeat_words": np.bincount(words.text, repeated, n_texts).astype(np.int64),
    }
    share = lambda part, whole: np.searchsorted(SHARES, part / np.maximum(whole, 1), side="right")
    features = np.stack([
        share(sums(symbol, start, end), chars),
        share(sums(UPPER[data], start, end), chars),
        share(sums(DIGIT[data], start, end), chars),
        share(sums(BANG[data], start, end), chars),
        share(np.bincount(of_word, repeated, len(lines)), n_words),
        np.searchsorted(LENGTHS, n_words, side="right"),
        again.astype(np.int64),
    ], axis=1) + np.arange(N_FEATURES) * N_BINS
    return Lines(counts, features, n_words, first)


@dataclass
class LineField:
    """Weights of a linear-chain conditional random field with the marks 0 (boilerplate) and 1 (content)."""

    emission: np.ndarray  # feature bins x marks
    transition: np.ndarray  # mark of the line before x mark

    def scores(self, lines: Lines) -> np.ndarray:
        return self.emission[lines.features].sum(axis=1)

    def decode(self, lines: Lines) -> np.ndarray:
        """The best marks of each document's lines, found by Viterbi for all documents side by side."""
        scores, first = self.scores(lines), lines.first
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")  # the documents that still have lines come first
        longest = int(lengths.max(initial=0))
        active = np.searchsorted(-lengths[order], -np.arange(1, longest + 1), side="right")
        came = np.zeros((len(scores), 2), np.int8)
        best = np.zeros((len(lengths), 2))
        for t in range(longest):
            docs = order[: active[t]]
            at = first[docs] + t
            if t:
                paths = best[docs][:, :, None] + self.transition
                came[at] = paths.argmax(axis=1)
                best[docs] = paths.max(axis=1) + scores[at]
            else:
                best[docs] = scores[at]
        marks = np.zeros(len(scores), np.int8)
        state = best.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            docs = order[: active[t]]
            at = first[docs] + t
            marks[at] = state[docs]
            state[docs] = came[at, state[docs]]
        return marks


#: Without labelled documents every line is content, so that only the base rules decide.
UNTRAINED = LineField(np.tile([0.0, 1.0], (N_FEATURES * N_BINS, 1)), np.zeros((2, 2)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_line_field(texts: list[str], quality: np.ndarray, steps: int = 120, rate: float = 0.5, decay: float = 1e-3) -> LineField:
    """Fit the field by gradient ascent on its conditional likelihood.

    Labels exist for documents only, so each line carries its document's mark; lines that both
    kinds of documents have in common then get scores near zero. Each document weighs the same.
    """
    if len(np.unique(quality)) < 2:
        return UNTRAINED
    packed = pa.array(texts)
    parts = [read_lines(packed.slice(low, high - low)) for low, high in blocks(packed)]
    features = np.concatenate([p.features for p in parts])
    lengths = np.concatenate([np.diff(p.first) for p in parts])
    first = np.r_[0, np.cumsum(lengths)]
    has = np.flatnonzero(lengths)
    gold = np.repeat(quality, lengths)
    balance = 0.5 / np.maximum(np.bincount(quality, minlength=2), 1)
    weight = np.repeat(balance[quality] / np.maximum(lengths, 1), lengths)
    field = LineField(np.zeros((N_FEATURES * N_BINS, 2)), np.zeros((2, 2)))
    lines = Lines({}, features, lengths, first)
    speed_e, speed_t = np.full_like(field.emission, 1e-8), np.full_like(field.transition, 1e-8)
    last_t = int(lengths.max(initial=0))
    at_step = [first[d] + t for t in range(last_t) if len(d := has[lengths[has] > t])]
    for _ in range(steps):
        scores = field.scores(lines)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for at in at_step[1:]:
            forward[at] += _logsum(forward[at - 1][:, :, None] + field.transition, 1)
        for at in at_step[:0:-1]:
            backward[at - 1] = _logsum((backward[at] + scores[at])[:, None, :] + field.transition, 2)
        joint = forward + backward
        marks = np.exp(joint - _logsum(joint, 1)[:, None])
        rest = -marks * weight[:, None]
        rest[np.arange(len(gold)), gold] += weight
        slope = np.zeros_like(field.emission)
        for k in range(features.shape[1]):
            for mark in (0, 1):
                slope[:, mark] += np.bincount(features[:, k], rest[:, mark], len(slope))
        turns = np.zeros((2, 2))
        for at in at_step[1:]:
            pair = forward[at - 1][:, :, None] + field.transition + (scores[at] + backward[at])[:, None, :]
            pair = np.exp(pair - _logsum(joint[at], 1)[:, None, None])
            turns -= (pair * weight[at][:, None, None]).sum(axis=0)
            turns += np.bincount(gold[at - 1] * 2 + gold[at], weight[at], 4).reshape(2, 2)
        slope -= decay * field.emission
        turns -= decay * field.transition
        speed_e += slope**2
        speed_t += turns**2
        field.emission += rate * slope / np.sqrt(speed_e)
        field.transition += rate * turns / np.sqrt(speed_t)
    return field


def _worker(field: LineField) -> Worker:
    def work(texts: pa.Array) -> list[pa.Array]:
        lines = read_lines(texts)
        c = lines.counts
        n_words = c["n_words"]
        content = np.r_[0, np.cumsum(lines.words * field.decode(lines))]
        share = (content[lines.first[1:]] - content[lines.first[:-1]]) / np.maximum(n_words, 1)
        failed = (n_words < LEAST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEATED * n_words)
        return [*(pa.array(x, pa.int64()) for x in c.values()), pa.array(share), pa.array(failed), pa.array(~failed & (share >= LEAST_CONTENT))]

    return work


def line_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, the counts of the base rules, the share of words in content lines, and the verdict `kept`.

    A null or empty text has no words and fails the base rules. Repeated rows and null ids stay; other
    columns are ignored.
    """
    return per_document(docs, text_col, lambda: _worker(field), FIELDS, [id_col])


def keep_good_documents(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that pass, with all their columns."""
    found, into = text_results(docs, text_col, lambda: _worker(field), FIELDS, docs.columns)
    return found.where(F.col(f"{into}.kept")).select(*(quoted(c) for c in docs.columns))


def trained_field(spark: SparkSession, data_dir: str, per_class: int = TRAINING_DOCUMENTS) -> LineField:
    """The field fitted to at most `per_class` labelled documents of either quality."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return train_line_field(*labelled_sample(docs, labels, "quality", 2 * per_class, per_class=per_class))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, share of content and verdict for every document."""
    return line_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), trained_field(spark, data_dir))
