"""Token counts and encodings against the tokenizers library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from heatwatch.llm.blocks import light
from heatwatch.llm.prefix_encoding import TextCoder, TrieEncoder, encoded_documents, encoding_digests
from heatwatch.llm.token_counts import token_counts
from heatwatch.llm.vocabulary import kept, read_vocabulary

# Made-up texts: odd characters, special strings, long runs, nothing.
TEXTS = [None, "", " \n", "The idea's THEIR thing.", "a<|endoftext|>b <|startoftext|>", "ΟΔΟΣ ΟΔΟΣ é é 日本 \x1c\x85x", "!" * 500, "ab" * 2000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_and_encodings_match_the_library(spark, path):
    choose = random.Random(1).choices
    texts = TEXTS + ["".join(choose("abtheinr  '.!1é日\n", k=40)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x")], "doc_id long, text string, n_tokens string")
    vocabulary, library = read_vocabulary(path), Tokenizer.from_file(path)
    counts = {r.doc_id: r for r in token_counts(docs, vocabulary).collect()}
    coded = {r.doc_id: r for r in encoding_digests(docs, vocabulary).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(counts) == len(coded) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (counts[i].n_bytes, counts[i].n_tokens) == (len((text or "").encode()), len(ids))
        assert coded[i].ids_sha256 == digest(" ".join(map(str, ids)))
        assert coded[i].decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_empty_table(spark, path):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary(path)).count() == 0


def test_a_word_is_encoded_token_by_token(path, monkeypatch):
    encoder, looked_up = TrieEncoder(read_vocabulary(path)), []
    choices = encoder._choices
    monkeypatch.setattr(encoder.choices, "make", lambda start: looked_up.append(start) or choices(start))
    tokens = encoder.encode(["international"])["international"]
    assert len(looked_up) < len("international") and "".join(tokens).startswith("international")


def test_a_chunk_is_looked_up_once_however_often_texts_have_it(path, monkeypatch):
    coder, asked, texts = TextCoder(read_vocabulary(path)), [], ["the idea, the  idea", "", " idea, the"]
    found = coder._chunks
    monkeypatch.setattr(coder, "_chunks", lambda wanted: asked.extend(wanted) or found(wanted))
    library = Tokenizer.from_file(path)
    assert coder.code(pa.array(texts)).to_pylist() == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(filter(None, asked)) == ["idea", "idea,", "the"]


def test_encoded_documents_hold_ids_and_decoded_texts(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    for row in encoded_documents(docs, read_vocabulary(path)).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_a_process_forgets_its_words_once_it_does_other_work(path):
    vocabulary = read_vocabulary(path)

    def encode(batches):
        coders.append(kept(TextCoder, vocabulary))
        yield from batches

    coders = []
    for work in (encode, encode, iter, encode):
        list(cloudpickle.loads(cloudpickle.dumps(light(work)))(iter([])) if work is iter else light(work)(iter([])))
    assert coders[0] is coders[1] is not coders[2]
