"""Packed sequences hold each document's ids exactly once, with hardly any padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from heatwatch.llm.packing import OpenWindows, best_fit, pack, packed_sequences


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tightest_window_is_the_smallest_that_is_large_enough():
    rng, spaces, rooms = random.Random(2), OpenWindows(100), []
    for _ in range(2000):
        need = rng.randint(1, 100)
        assert spaces.tightest(need) == min((room for room in rooms if room >= need), default=None)
        if rooms and rng.random() < 0.5:
            spaces.take(rooms.pop(rng.randrange(len(rooms))))
        else:
            rooms.append(rng.randint(0, 100))
            spaces.put(rooms[-1], [])


def test_best_fit_decreasing_takes_the_tightest_window():
    windows = [(room, [size for size, in pieces]) for room, pieces in best_fit([(3,), (6,), (4,), (7,), (5,)], 10)]
    assert sorted(windows) == [(0, [6, 4]), (0, [7, 3]), (5, [5])]


@pytest.mark.parametrize("sizes", [[], [1], [1500] * 300, [3 * 2048], [9000, 1, 2047], "mixed"])
def test_every_id_is_packed_once(sizes):
    rng = random.Random(4)
    sizes = [rng.randint(1, 5000) for _ in range(500)] if sizes == "mixed" else sizes
    given = [np.arange(n, dtype="<u4").tobytes() for n in sizes]
    found, padding = defaultdict(list), 0
    for window in pack(enumerate(given), buffer=50_000):
        length = sum(n for n, *_ in window)
        assert 0 < length <= 2048
        padding += 0 if length & (length - 1) == 0 else 2048 - length
        for n, doc, start, ids in window:
            assert len(ids) == 4 * n
            found[doc].append((start, ids))
    assert [b"".join(ids for _, ids in sorted(found[i])) for i in range(len(given))] == given
    assert padding <= sum(sizes) / 200


def test_ids_are_the_librarys_and_places_have_no_gaps(spark, path):
    rng = random.Random(1)
    # Made-up texts: nothing, odd white space, special strings, a very long one.
    texts = [None, "", "a  b   c\n d \n e\n\n  f", "x<|endoftext|> y", "\0 a b", "it's 日本 é\x1c x　 y", "word " * 30_000]
    texts += ["".join(rng.choices("ab 's.\n1é\t", k=rng.randint(1, 300))) for _ in range(200)] + ["same"] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x")] * 2, "doc_id long, text string, ids string")
    rows = packed_sequences(docs, path).collect()
    library, pieces, places = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.start, bytes(row.ids)))
        places[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(pieces[i])), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1], text
    assert sum(len(ids) for _, ids in pieces[None]) == 2 * 4 * 3
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048


def test_empty_table(spark, path):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
