"""Toxicity: a bidirectional gated recurrent network with attention pooling over overlapping windows of a text.

A word enters as the sum of its own vector and the mean vector of its characters' trigrams, so that
forms never met in training still count. Both directions read each window, attention weighs their
states, and a text is as toxic as its worst window. Training and scoring use numpy alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.llm.blocks import Worker, blocks, per_document
from heatwatch.llm.decontamination import SEPARATORS
from heatwatch.llm.samples import held_out, labelled_sample
from heatwatch.llm.words import words_of

#: Words in a window and from one window's start to the next; sizes of word vectors and of each direction's state.
WINDOW, STEP, INPUT, STATE = 32, 24, 12, 8
#: Rows of the tables of word and trigram vectors, as a power of two.
BITS = 14
#: Labelled documents of each class to learn from.
TRAINING_DOCUMENTS = 1000

FIELDS = T.StructType().add("score", "double")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Windows:
    """Overlapping windows of a block's texts over its distinct words."""

    words: np.ndarray  # table row of each distinct word
    trigrams: np.ndarray  # table rows of the distinct words' trigrams, word by word
    first: np.ndarray  # of each distinct word in `trigrams`
    index: np.ndarray  # windows x WINDOW, distinct word or -1 beyond the text's end
    text: np.ndarray  # of each window

    def part(self, rows: np.ndarray) -> Windows:
        """Some of the windows, with their own words only."""
        used, index = np.unique(self.index[rows], return_inverse=True)
        beyond = int(len(used) > 0 and used[0] < 0)
        used = used[beyond:]
        size = np.diff(np.r_[self.first, len(self.trigrams)])[used]
        first = np.cumsum(size) - size
        place = np.repeat(self.first[used] - first, size) + np.arange(size.sum())
        return Windows(self.words[used], self.trigrams[place], first, index.reshape(-1, WINDOW) - beyond, self.text[rows])


def read_windows(texts: pa.Array) -> Windows:
    """All windows of the texts; every word is in one at least, a text without words has none."""
    words = words_of(texts, SEPARATORS, lower=True)
    hashes, at, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
    start, size = words.start[at], (words.end - words.start)[at]
    first = np.cumsum(size) - size
    inside = np.arange(size.sum()) - np.repeat(first, size)
    place = np.repeat(start, size) + inside
    data = words.data.astype(np.uint32)
    left = np.where(inside > 0, data[place - 1], 0) if len(place) else place
    right = np.where(inside < np.repeat(size, size) - 1, data[np.minimum(place + 1, len(data) - 1)], 0) if len(place) else place
    codes = (left << 16 | data[place] << 8 | right).astype(np.uint32) * np.uint32(2654435761)
    counts = words.counts
    n = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STEP), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    begin = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STEP
    index = words.first[text][:, None] + begin[:, None] + np.arange(WINDOW)
    beyond = index >= words.first[text + 1][:, None]
    index = np.where(beyond, -1, back[np.minimum(index, max(len(back) - 1, 0))] if len(back) else -1)
    return Windows((hashes >> np.uint64(64 - BITS)).astype(np.int64), (codes >> np.uint32(32 - BITS)).astype(np.int64), first, index, text)


@dataclass
class ToxicityModel:
    weights: dict[str, np.ndarray]
    memory: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def vectors(self, w: Windows) -> np.ndarray:
        """A vector for each distinct word, and zeros for what is beyond a text's end."""
        out = np.zeros((len(w.words) + 1, INPUT), np.float32)
        if len(w.words):
            size = np.diff(np.r_[w.first, len(w.trigrams)])
            out[:-1] = self.weights["word"][w.words] + np.add.reduceat(self.weights["trigram"][w.trigrams], w.first) / size[:, None]
        return out

    def _read(self, inputs: np.ndarray, index: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """States after each word in one direction. inputs: gates' inputs of each distinct word."""
        recur = self.weights[f"recur_{side}"]
        state = np.zeros((len(index), STATE), np.float32)
        states, steps = np.empty((WINDOW, len(index), STATE), np.float32), []
        for t in range(WINDOW) if side == "on" else range(WINDOW - 1, -1, -1):
            there = (index[:, t] >= 0)[:, None]
            x, h = inputs[index[:, t]], state @ recur
            gates = _sigmoid(x[:, : 2 * STATE] + h[:, : 2 * STATE])
            stay, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[:, 2 * STATE :] + reset * h[:, 2 * STATE :])
            after = np.where(there, new + stay * (state - new), state)
            if keep:
                steps.append((t, there, state, h[:, 2 * STATE :], stay, reset, new))
            states[t] = state = after
        return states, steps

    def forward(self, w: Windows, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Log-odds of each window, and what a backward pass needs."""
        p, vectors = self.weights, self.vectors(w)
        sides = [self._read(vectors @ p[f"in_{s}"] + p[f"bias_{s}"], w.index, s, keep) for s in ("on", "back")]
        states = np.concatenate([s for s, _ in sides], axis=2)
        pull = np.where((w.index >= 0).T, states @ p["attend"], -1e9)
        share = np.exp(pull - pull.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return pooled @ p["out"] + p["shift"], (vectors, sides, states, share, pooled)

    def backward(self, w: Windows, slope: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradients of all weights; `slope` is that of each window's log-odds."""
        p, (vectors, sides, states, share, pooled) = self.weights, kept
        g = {"out": pooled.T @ slope, "shift": slope.sum(keepdims=True)}
        d_pooled = slope[:, None] * p["out"]
        d_share = np.einsum("tbh,bh->tb", states, d_pooled)
        d_pull = share * (d_share - (share * d_share).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", d_pull, states)
        d_states = share[:, :, None] * d_pooled + d_pull[:, :, None] * p["attend"]
        d_vectors = np.zeros_like(vectors)
        for k, side in enumerate(("on", "back")):
            recur, d_recur = p[f"recur_{side}"], np.zeros_like(p[f"recur_{side}"])
            d_inputs, carry = np.zeros((len(vectors), 3 * STATE), np.float32), np.zeros((len(slope), STATE), np.float32)
            for t, there, state, h_new, stay, reset, new in reversed(sides[k][1]):
                carry = carry + d_states[t][:, k * STATE : (k + 1) * STATE]
                d_new = carry * (1 - stay) * (1 - new**2)
                d_x = np.concatenate([carry * (state - new) * stay * (1 - stay), d_new * h_new * reset * (1 - reset), d_new], axis=1) * there
                d_h = d_x.copy()
                d_h[:, 2 * STATE :] *= reset
                d_recur += state.T @ d_h
                carry = np.where(there, carry * stay, carry) + d_h @ recur.T
                np.add.at(d_inputs, w.index[:, t], d_x)
            g[f"recur_{side}"], g[f"bias_{side}"] = d_recur, d_inputs.sum(axis=0)
            g[f"in_{side}"] = vectors.T @ d_inputs
            d_vectors += d_inputs @ p[f"in_{side}"].T
        used = np.unique(w.index[w.index >= 0])
        size = np.diff(np.r_[w.first, len(w.trigrams)])[used]
        rows = np.repeat(w.first[used] - np.cumsum(size) + size, size) + np.arange(size.sum())
        g["word"], g["trigram"] = np.zeros_like(p["word"]), np.zeros_like(p["trigram"])
        np.add.at(g["word"], w.words[used], d_vectors[used])
        np.add.at(g["trigram"], w.trigrams[rows], np.repeat(d_vectors[used] / size[:, None], size, axis=0))
        return g

    def learn(self, w: Windows, toxic: np.ndarray, rate: float) -> None:
        odds, kept = self.forward(w, keep=True)
        for name, slope in self.backward(w, (_sigmoid(odds) - toxic).astype(np.float32) / len(toxic), kept).items():
            past = self.memory.setdefault(name, np.full_like(self.weights[name], 1e-7))
            rows = np.flatnonzero(slope.any(axis=1)) if name in ("word", "trigram") else slice(None)
            past[rows] += slope[rows] ** 2
            self.weights[name][rows] -= (rate * slope[rows] / np.sqrt(past[rows])).astype(np.float32)

    def odds(self, w: Windows, at_once: int = 8192) -> np.ndarray:
        if len(w.text) <= at_once:
            return self.forward(w)[0]
        parts = [self.forward(w.part(np.arange(i, min(i + at_once, len(w.text)))))[0] for i in range(0, len(w.text), at_once)]
        return np.concatenate([np.empty(0), *parts])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is toxic: that of its worst window, and 0 without words."""
        w = read_windows(texts)
        worst = np.zeros(len(texts))
        np.maximum.at(worst, w.text, _sigmoid(self.odds(w)))
        return worst


def untrained(seed: int = 0) -> ToxicityModel:
    random = np.random.default_rng(seed)
    normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
    weights = {"word": normal(1 << BITS, INPUT, scale=0.05), "trigram": normal(1 << BITS, INPUT, scale=0.3)}
    for side in ("on", "back"):
        weights |= {f"in_{side}": normal(INPUT, 3 * STATE, scale=0.4), f"recur_{side}": normal(STATE, 3 * STATE, scale=0.3), f"bias_{side}": np.zeros(3 * STATE, np.float32)}
    return ToxicityModel(weights | {"attend": normal(2 * STATE, scale=0.3), "out": normal(2 * STATE, scale=0.3), "shift": np.full(1, -2, np.float32)})


def train_toxicity_model(texts: list[str], toxic: np.ndarray, passes: int = 5, rate: float = 0.05) -> ToxicityModel:
    """Learn from labels of whole texts, of which a few words decide.

    In the first pass each window has its text's label. Then only the windows count that the
    model finds worst in each text: they make a text toxic, and they are what harmless texts must not have.
    """
    model, random = untrained(), np.random.default_rng(1)
    if len(np.unique(toxic)) < 2:
        model.weights["out"][:] = 0
        model.weights["shift"][:] = 4 if len(toxic) and toxic[0] else -4
        return model
    w = read_windows(pa.array(texts, pa.string()))
    for step in range(passes):
        if step < 1:
            chosen = np.flatnonzero(random.random(len(w.text)) < min(1, 50_000 / len(w.text)))
        else:
            odds = model.odds(w)
            order = np.lexsort((-odds, w.text))
            place = np.arange(len(order)) - np.searchsorted(w.text[order], w.text[order])
            chosen = order[place < np.where(toxic[w.text[order]] == 1, 1, 3)]
        random.shuffle(chosen)
        batch = min(max(len(chosen) // 80, 8), 256)  # few texts still make for enough steps
        for i in range(0, len(chosen), batch):
            rows = chosen[i : i + batch]
            model.learn(w.part(rows), toxic[w.text[rows]], rate)
    model.memory.clear()
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and score (0 to 1) of every text.

    A null text, or one without words, scores 0. Repeated rows and null ids stay; other columns are ignored.
    """

    def start() -> Worker:
        return lambda texts: [pa.array(model.score(texts))]

    return per_document(docs, text_col, start, FIELDS, [id_col])


def document_toxicity(spark: SparkSession, data_dir: str, per_class: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every document with a model that has learnt from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    apart = held_out("doc_id", 5, 0)
    model = train_toxicity_model(*labelled_sample(docs, labels, "toxic", 2 * per_class, leave_out=apart, per_class=per_class))
    return toxicity_scores(docs, model).select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
