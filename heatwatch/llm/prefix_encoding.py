"""BPE encoding of distinct words by one walk over their trie, and decoding.

The encoding of a prefix that ends between two tokens is a prefix of the encoding. So a word has one
sequence of tokens only in which plain merging keeps all neighbours apart, and that is its encoding. It is
found token by token, the longest first; a token that leads nowhere gives way to a shorter one. Words
that share a prefix share the tokens that lie in it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from heatwatch.llm.blocks import Worker, bytes_of, per_document
from heatwatch.llm.vocabulary import Recent, Vocabulary, kept, read_vocabulary

#: Chunks, and as many words, that a process remembers; pairs of tokens and choices of the next one.
REMEMBERED, PAIRS, CHOICES = 400_000, 200_000, 60_000

#: Characters by which the next token is looked up; few tokens are longer.
AHEAD = 5

#: Stands for the mark at a word's end, as one character that no byte maps to.
END = "␂"

#: Between ids, and between decoded tokens; of a type whose arrays may exceed 2 GB.
SPACE = pa.scalar(" ", pa.large_string())

FIELDS = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("decoded", "string")
DIGESTS = T.StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")


class TrieEncoder:
    """Encodes sets of words with a vocabulary of ranked merges."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        mark = vocabulary.word_end
        short = lambda token: token.removesuffix(mark) + END * token.endswith(mark)
        #: What each token was merged from; a single symbol was merged from nothing.
        self.halves: dict[str, tuple[str, str]] = {}
        self.rank: dict[tuple[str, str], int] = {}
        self.made: dict[str, int] = {}
        for rank, (left, right) in enumerate(vocabulary.merges):
            left, right = short(left), short(right)
            if (left, right) not in self.rank:
                self.rank[left, right] = rank
        singles = [s + e for s in vocabulary.symbols for e in ("", END)]
        self.ids = {short(token): n for token, n in vocabulary.ids.items()}
        tokens = dict.fromkeys(singles)
        for pair in self.rank:  # in order of rank: both halves of a token come before it
            token = pair[0] + pair[1]
            if token not in tokens and pair[0] in tokens and pair[1] in tokens and self._apart(*pair, until=self.rank[pair]):
                tokens[token] = None
                self.halves[token], self.made[token] = pair, self.rank[pair]
        self.tokens = set(tokens)
        #: Lengths of the tokens of more than `AHEAD` characters, by their start.
        self.longer: dict[str, set[int]] = {}
        for token in tokens:
            if len(token) > AHEAD:
                self.longer.setdefault(token[:AHEAD], set()).add(len(token))
        self.choices = Recent(CHOICES, self._choices)
        self.pairs = Recent(PAIRS, lambda pair: self._apart(*pair))

    def _apart(self, left: str, right: str, until: int | None = None) -> bool:
        """Whether merging leaves `left` and `right` apart, up to the merge of rank `until` if given.

        Undo the merges inside both tokens, latest first. At each moment the two symbols at the
        border must not have a merge that would have come before the next one inside either token.
        """
        limit = until
        while True:
            joint = self.rank.get((left, right))
            if joint is not None and (limit is None or joint < limit):
                return False
            a, b = self.made.get(left, -1), self.made.get(right, -1)
            if a < 0 and b < 0:
                return True
            # Of merges with equal rank the left one comes first, so the right one is undone first.
            # A border merge of that same rank comes after the left token's merge and before the right one's.
            if a > b:
                limit, left = a, self.halves[left][1]
            else:
                limit, right = b + 1, self.halves[right][0]

    def _choices(self, start: str) -> tuple[tuple[int, ...], tuple[str, ...]]:
        """What a word may go on with, by its next characters: lengths of longer tokens, and tokens that lie in `start`."""
        fitting = tuple([start[:size] for size in range(len(start), 0, -1) if start[:size] in self.tokens])
        return tuple(sorted(self.longer.get(start, ()), reverse=True)), fitting

    def encode(self, words: Iterable[str]) -> dict[str, list[str]]:
        """Tokens of each distinct word.

        Sorted words visit their trie depth first: a word starts with those tokens of the one before it
        that lie in what both share.
        """
        spell = self.vocabulary.spelt
        self.pairs.tidy()
        self.choices.tidy()
        out: dict[str, list[str]] = {}
        found: list[str] = []
        for full, word in sorted([(spell(word) + END, word) for word in words if word]):
            at, shared = 0, 0
            for token in found:
                if not full.startswith(token, at):
                    break
                at += len(token)
                shared += 1
            # The last of the shared tokens may well be longer here.
            out[word] = found = self._completed(full, found[: max(0, shared - 1)]) or self._completed(full, [])
        return out

    def _completed(self, full: str, found: list[str]) -> list[str]:
        """The tokens of `full`, the first of which are `found`; none if no encoding starts with those."""
        tokens, choices, pairs = self.tokens, self.choices, self.pairs
        first, end, at = len(found), len(full), len("".join(found))
        last, most = found[-1] if found else "", end
        while at < end:
            sizes, fitting = choices[full[at : at + AHEAD]]
            if sizes:
                fitting = (*[token for size in sizes if (token := full[at : at + size]) in tokens and len(token) == size], *fitting)
            for token in fitting:
                if len(token) <= most and (not last or pairs[last, token]):
                    found.append(token)
                    last, most = token, end
                    at += len(token)
                    break
            else:  # the last token leads nowhere
                if len(found) == first:
                    return []
                most = len(found.pop()) - 1
                at -= most + 1
                last = found[-1] if found else ""
        return found


class TextCoder:
    """Encodes whole texts to ids, remembering the chunks and words it has met, and decodes those."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.trie = vocabulary, TrieEncoder(vocabulary)
        #: Each token's id as the four bytes that it takes in an array of ids.
        self.coded = {token: np.int32(n).tobytes() for token, n in (self.trie.ids | vocabulary.specials).items()}
        names = {n: token for token, n in (vocabulary.ids | vocabulary.specials).items()}
        #: What each id decodes to: its token's string, as this vocabulary has no decoder. Ids as decimals.
        self.names = pa.array([names.get(n, "") for n in range(max(names) + 1)], pa.large_string())
        self.decimals = pa.array([str(n) for n in range(len(self.names))], pa.large_string())
        self.chunks, self.words = Recent(REMEMBERED), Recent(REMEMBERED)

    def code(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. Each distinct chunk is looked up once, however often the texts have it."""
        parts = self.vocabulary.chunks_of(texts)
        distinct = parts.values.dictionary_encode()
        found = self._chunks(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, at = bytes_of(pa.array(found, pa.large_binary()).take(distinct.indices))
        return pa.ListArray.from_arrays(pa.array(at[parts.offsets] // 4, pa.int32()), pa.array(ids.view(np.int32)))

    def _chunks(self, wanted: list[str]) -> list[bytes]:
        """The ids of each of the distinct chunks `wanted`."""
        coded, chunks, words = self.coded, self.chunks, self.words
        chunks.tidy()
        words.tidy()
        chunks.update({special: coded[special] for special in self.vocabulary.specials})
        new = {chunk: self.vocabulary.words(chunk) for chunk in chunks.unknown(wanted)}
        found = self.trie.encode(words.unknown(set(chain.from_iterable(new.values()))))
        words.update({word: b"".join([coded[token] for token in tokens]) for word, tokens in found.items()})
        chunks.update({chunk: b"".join([words[word] for word in parts]) for chunk, parts in new.items()})
        return [chunks[chunk] for chunk in wanted]

    def decimal(self, ids: pa.ListArray) -> pa.Array:
        """The ids of each text as decimals, joined by spaces."""
        return _joined(ids, self.decimals)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text decoded from the ids of each text."""
        return _joined(ids, self.names)


def _joined(ids: pa.ListArray, strings: pa.Array) -> pa.Array:
    """The strings at the places `ids`, joined by spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, strings.take(ids.values)), SPACE)


def encoded_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, the token ids of every text and the text decoded from them.

    A null or empty text has no ids and decodes to an empty text. Repeated rows and null ids stay;
    other columns are ignored. A special string inside a text is one token.
    """

    def start() -> Worker:
        coder = kept(TextCoder, vocabulary)

        def work(texts: pa.Array) -> list[pa.Array]:
            ids = coder.code(texts)
            return [ids, coder.decode(ids).cast(pa.string())]

        return work

    return per_document(docs, text_col, start, FIELDS, [id_col])


def encoding_digests(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, number of tokens, and SHA-256 of the ids (decimals joined by spaces) and of the decoded text.

    The digests of what `encoded_documents` returns, taken where the texts are encoded, so that the
    ids themselves need not leave their task.
    """

    def start() -> Worker:
        coder = kept(TextCoder, vocabulary)
        digests = lambda texts: pa.array([hashlib.sha256(text).hexdigest() for text in texts.cast(pa.large_binary()).to_pylist()], pa.string())

        def work(texts: pa.Array) -> list[pa.Array]:
            ids = coder.code(texts)
            return [pc.list_value_length(ids).cast(pa.int64()), digests(coder.decimal(ids)), digests(coder.decode(ids))]

        return work

    return per_document(docs, text_col, start, DIGESTS, [id_col])


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encoding_digests(docs, read_vocabulary(folder / "word_bpe_49k.json"))
