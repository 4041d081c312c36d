"""Hard negatives against a comparison of every anchor with all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatwatch.llm import hard_negatives as module
from heatwatch.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def made_up_vectors() -> list[tuple]:
    """Clustered vectors, many equal ones, and rows that take no part."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 10))
    rows = [(i, (centres[i % 6] / 3 + rng.normal(size=10) / 4).tolist(), int(rng.integers(0, 4)), "x") for i in range(900)]
    rows += [(i, [0.5] * 10, i % 2, "x") for i in range(900, 1200)]
    return rows + [(1200, None, 1, "x"), (1210, [1.0] * 9 + [math.nan], 1, "x"), (1220, [math.inf] * 10, 1, "x"), (1230, [None] * 10, 1, "x"),
                   (1240, [0.1] * 10, None, "x"), (None, [0.1] * 10, 1, "x"), (1250, [0.9, 0.8], 1, "x"), (1260, [], 2, "x"), (900, [0.5] * 10, 0, "x")]


def brute_force(rows: list[tuple]) -> set[tuple]:
    known = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector] + [0] * (10 - len(vector))
    ids, labels = np.array([*known]), np.array([label for label, _ in known.values()])
    vectors, out = np.array([vector for _, vector in known.values()]), set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[a] and p != a][:5]:
            fits = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out |= {(*map(int, (ids[a], ids[p])), rank + 1, *map(int, (ids[n], scores[p], scores[n]))) for rank, n in enumerate(fits[:3])}
    return out


@pytest.mark.parametrize("block", [module.BLOCK, 50])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rows = made_up_vectors()
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({*found}) and {tuple(row) for row in found} == brute_force(rows)


def test_empty_table_and_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame(made_up_vectors(), SCHEMA), F.lit(False)).count() == 0


def test_search_stops_early_where_clusters_allow_it():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(16, 8)) * 40, 500, axis=0) + rng.normal(size=(8000, 8))
    books = module.codebook(vectors[:, :4]), module.codebook(vectors[:, 4:])
    cells = module.Cells(np.arange(8000), np.zeros(8000, int), vectors, books)
    steps, visit = [], cells.visit
    cells.visit = lambda query: (steps.append(len(step[0])) or step for step in visit(query))
    at, scores = cells.positives(0, 0, vectors[0], 5)
    assert np.allclose(scores, np.sort(vectors[1:] @ vectors[0])[::-1][:5]) and sum(steps) < 4000
