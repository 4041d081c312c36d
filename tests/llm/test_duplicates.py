"""Similarity groups and passage removal against brute force on rows made here."""

import random

import numpy as np
import pyarrow as pa
import pytest

from heatwatch.llm import repeated_passages
from heatwatch.llm.jaccard_join import _rarest_keys, similar_groups
from heatwatch.llm.repeated_passages import text_without_repeats, without_repeats

SCHEMA = "doc_id long, text string, component string, kept string"


def made_up_texts() -> list[str | None]:
    """Random words with exact copies, edited copies and a passage that many texts share."""
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyzuvw") + str(rng.randint(0, 99)) for _ in range(n)]
    passage, texts = words(20), [None, "", "one", "one", "Two words", "two  words"]
    for _ in range(25):
        base = words(rng.randint(5, 120))
        texts += [" ".join(base)] * rng.randint(1, 3)
        for edits in (1, 3, 9):
            edited = list(base)
            for _ in range(edits):
                edited[rng.randrange(len(edited))] = "new" + str(rng.randint(0, 999))
            texts.append(" ".join(edited))
        texts.append(" ".join(words(30) + passage + words(10)))
    return texts


def brute_groups(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_groups_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "lonely", "x", "y")], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert found.pop(None) == (1, None)
    assert [found[i] for i in range(len(texts))] == brute_groups(texts)


@pytest.mark.parametrize("sorted_bytes, sample", [(repeated_passages.SORTED_BYTES, 4000), (600, 4000), (600, 1)])
def test_removal_matches_brute_force(spark, monkeypatch, sorted_bytes, sample):
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", sorted_bytes)
    monkeypatch.setattr(repeated_passages, "SAMPLE", sample)
    texts = made_up_texts() + ["é" * 40, "x" + "é" * 40]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, texts[10], "x", "y")], SCHEMA)
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    seen: set[bytes] = set()
    assert found.pop(None)[0] == 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        assert found[i] == (len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone)), i
    assert text_without_repeats(docs).columns == docs.columns


def test_sorts_stay_small_however_many_segments_a_key_has(monkeypatch):
    sizes, sort = [], repeated_passages.earlier_factors
    monkeypatch.setattr(repeated_passages, "earlier_factors", lambda segments, docs: sizes.append(sum(map(len, segments))) or sort(segments, docs))
    keys = [1] * 3 + [2] * 500 + [3] * 3
    rows = pa.record_batch([pa.array(keys), pa.array([b"%084d" % i for i in range(506)]), pa.array(range(506))], names=["key", "segment", "doc"])
    found = pa.Table.from_batches(repeated_passages._earlier(1000, [])(rows.slice(i, 50) for i in range(0, 506, 50)))
    assert found["key"].to_pylist() == keys and max(sizes) <= 1000
    assert [text == "" for text in found["earlier"].to_pylist()] == [key == 2 for key in keys]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_groups(empty).count() == without_repeats(empty).count() == 0


def test_a_passage_that_many_texts_share_is_no_key(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(str(rng.randint(0, 10**9)) for _ in range(n))
    shared = words(12)
    texts = [(i, f"{words(30)} {shared} {words(30)}") for i in range(300)]
    texts += [(1000 + i, text.replace(" ", " x ", 1)) for i, text in texts[:3]]  # copies with one word more
    keys = _rarest_keys(spark.createDataFrame(texts, "node long, text string"))
    together = keys.groupBy("key").agg({"node": "collect_set"}).collect()
    assert {tuple(sorted(row[1])) for row in together if len(row[1]) > 1} == {(0, 1000), (1, 1001), (2, 1002)}


def test_a_short_phrase_of_many_texts_is_no_key_of_passages():
    rng = np.random.default_rng(3)
    phrase = rng.integers(97, 123, 40, np.uint8)
    data = np.concatenate([np.r_[rng.integers(97, 123, 60, np.uint8), phrase, rng.integers(97, 123, 60, np.uint8)] for _ in range(200)])
    texts = np.arange(0, len(data) + 1, 160)
    strings, counts = np.unique(repeated_passages._grams(data), return_counts=True)

    def most_texts_of_a_key(common):
        keys, _, _, text = repeated_passages.window_runs(data, texts, common)
        return np.unique(np.unique(np.c_[keys, text.astype(np.uint64)], axis=0)[:, 0], return_counts=True)[1].max()

    assert most_texts_of_a_key(None) > 20
    assert most_texts_of_a_key(repeated_passages.common_table(strings[counts > 2])) <= 2


def test_keys_of_many_windows_travel_in_few_rows():
    """Texts made up for the test: two share a passage, the third shares nothing."""
    rng = np.random.default_rng(5)
    passage, *own = ("".join(map(chr, rng.integers(97, 123, 4000))) for _ in range(4))
    texts = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array([own[0] + passage, passage + own[1], own[2]])], names=["print", "text"])
    none = np.empty(0, np.uint64)
    rows = pa.Table.from_batches([*repeated_passages._dealt_keys(none, none, 4)(iter([texts]))])
    assert rows.num_rows == 4
    found = pa.concat_tables([repeated_passages._shared_keys(rows.slice(i, 1)) for i in range(4)]).to_pydict()
    keys = repeated_passages.window_runs(np.frombuffer(passage.encode(), np.uint8), np.array([0, 4000]), repeated_passages.common_table(none))[0].view(np.int64)
    assert set(keys.tolist()) == set(found["key"]) and set(found["print"]) == {1, 2}
