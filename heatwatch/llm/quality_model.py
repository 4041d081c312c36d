"""Quality classifier: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.llm.blocks import Worker, blocks, per_document
from heatwatch.llm.samples import held_out, labelled_sample
from heatwatch.llm.words import sequence_hashes, words_of

#: Weights, as a power of two; most words in an n-gram; labelled documents to learn from; passes over them.
BITS, LONGEST, TRAINING_DOCUMENTS, PASSES = 18, 2, 8000, 2

FIELDS = T.StructType().add("score", "double")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight indices of all n-grams of the texts, text by text, and where each text's begin.

    Every word starts an n-gram of each length; those that would leave their text wrap into a hash of
    a shorter one, so each text has the same number of features for each of its words.
    """
    words = words_of(texts)
    hashes = words.hashes()
    found = np.empty((len(hashes), LONGEST), np.int64)
    found[:, 0] = hashes >> np.uint64(64 - BITS)
    for n in range(2, LONGEST + 1):
        runs = sequence_hashes(hashes, n)
        found[:, n - 1] = found[:, 0]
        whole = np.flatnonzero(words.text[: len(runs)] == words.text[n - 1 :][: len(runs)])
        found[whole, n - 1] = runs[whole] >> np.uint64(64 - BITS)
        again = whole[hashes[whole] == hashes[whole + 1]]
        found[again, n - 1] = n  # a word said twice is one n-gram, whatever the word
    return found.ravel(), words.first * LONGEST


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality: a sparse dot product of each text's n-gram shares and the weights."""
        index, first = features(texts)
        total = np.r_[0, np.cumsum(self.weights[index])]
        counts = np.diff(first)
        return 1 / (1 + np.exp(-np.clip((total[first[1:]] - total[first[:-1]]) / np.sqrt(np.maximum(counts, 1)) + self.bias, -35, 35)))


def train_quality_model(
    texts: list[str], quality: np.ndarray, alpha: float = 0.1, beta: float = 1.0, l1: float = 0.02, l2: float = 1.0
) -> QualityModel:
    """Learn one document after another; each weight has its own rate and stays 0 until it has proved useful.

    With no label but one, or none at all, the score is that label's smoothed share.
    """
    share = (quality.sum() + 1) / (len(quality) + 2)
    bias = float(np.log(share / (1 - share)))
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    rows = []
    packed = pa.array(texts, pa.string())
    for low, high in blocks(packed):
        index, first = features(packed.slice(low, high - low))
        for a, b in zip(first[:-1], first[1:]):
            at, counts = np.unique(index[a:b], return_counts=True)
            rows.append((at, counts / np.sqrt(max(b - a, 1))))

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(PASSES if len(np.unique(quality)) > 1 else 0):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w @ x + bias, -35, 35))) - quality[i]
            step = slope * x
            z[at] += step - (np.sqrt(n[at] + step**2) - np.sqrt(n[at])) / alpha * w
            n[at] += step**2
            bias -= 0.01 * slope
    return QualityModel(weights(np.arange(1 << BITS)), bias)


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and score (0 to 1, higher is better) of every text.

    A null or empty text has the score of a text about which nothing is known. Repeated rows and null
    ids stay; other columns are ignored.
    """

    def start() -> Worker:
        return lambda texts: [pa.array(model.score(texts))]

    return per_document(docs, text_col, start, FIELDS, [id_col])


def document_quality(spark: SparkSession, data_dir: str, training_documents: int = TRAINING_DOCUMENTS, least: float = 0.7) -> DataFrame:
    """Score every document with a model that has learnt from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    apart = held_out("doc_id", 4, 2)
    model = train_quality_model(*labelled_sample(docs, labels, "quality", training_documents, leave_out=apart))
    return quality_scores(docs, model).select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
