"""Vocabulary files of byte-level BPE tokenizers with word ends, and how their texts split into words."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import filterfalse
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex

from heatwatch.llm.blocks import KEPT, USED

#: Characters that str.split() takes for white space although Unicode does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class Recent(dict):
    """A memory of results for the keys met most recently: never more than `most`, and at least half of them."""

    def __init__(self, most: int, make: Callable | None = None) -> None:
        super().__init__()
        self.most, self.make, self.earlier = most, make, {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def unknown(self, keys: Iterable) -> list:
        """Those of the keys without a result; the others count as met just now."""
        new = [*filterfalse(self.__contains__, keys)]
        if self.earlier:
            self.update({key: self.earlier[key] for key in filter(self.earlier.__contains__, new)})
            new = [*filterfalse(self.__contains__, new)]
        return new

    def tidy(self) -> None:
        """Forget the older half once the newer one is full."""
        if 2 * len(self) > self.most:
            self.earlier = dict(self)
            self.clear()


def kept(use: type, vocabulary: Vocabulary):
    """`use(vocabulary)`, made once in a process, so that later tasks find the words of earlier ones.

    The process forgets it at the first task that does other work.
    """
    known = KEPT.get(use)
    if known is None or known[0] != vocabulary.key:
        known = KEPT[use] = vocabulary.key, use(vocabulary)
    USED.add(use)
    return known[1]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@dataclass
class Vocabulary:
    """Token ids, merge ranks, special strings and the word pattern of one tokenizer file."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[str, int]
    pattern: str
    word_end: str
    symbols: list[str] = field(default_factory=byte_symbols)

    def __post_init__(self) -> None:
        self.inner = [self.ids[s] for s in self.symbols]
        self.final = [self.ids[s + self.word_end] for s in self.symbols]
        self._words = regex.compile(self.pattern)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

        #: Whether letters in a row are always one word.
        self._whole = r"|[\p{L}]+|" in self.pattern
        self._spelling = dict(enumerate(self.symbols))
        self.key = hash((len(self.ids), tuple(self.specials), self.pattern, *self.merges))

    def __reduce__(self):  # compiled patterns are made anew where the vocabulary arrives
        return Vocabulary, (self.ids, self.merges, self.specials, self.pattern, self.word_end)

    def chunks(self, text: str) -> Iterator[str]:
        """Parts of a text that never share a token: special strings, and what white space sets apart."""
        if self._special and "<" in text and self._special.search(text):
            for part in self._special.split(text):
                yield from [part] if part in self.specials else self.chunks(part)
        elif any(c in text for c in SEPARATORS):
            yield from regex.findall(r"\P{White_Space}+", text)
        else:
            yield from text.split()

    def chunks_of(self, texts: pa.Array) -> pa.ListArray:
        """The chunks of every text; an empty text may have an empty one."""
        if any(pc.any(pc.match_substring(texts, odd)).as_py() for odd in (*self.specials, *SEPARATORS)):
            return pa.array([[*self.chunks(text)] for text in texts.to_pylist()], pa.list_(pa.large_string()))
        return pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts)).cast(pa.list_(pa.large_string()))

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk that holds no special string, in lower case and normal form C."""
        if chunk.isascii():
            chunk = chunk.lower()
            return [chunk] if self._whole and chunk.isalpha() else self._words.findall(chunk)
        chunk = unicodedata.normalize("NFC", chunk)
        # Each character is lowered by itself: a sigma at a word's end has no form of its own.
        lowered = "".join(map(str.lower, chunk)) if "Σ" in chunk else chunk.lower()
        return [lowered] if self._whole and lowered.isalpha() else self._words.findall(lowered)

    def spelt(self, word: str) -> str:
        """The word's UTF-8 bytes as symbols."""
        return word.encode().decode("latin-1").translate(self._spelling)

    def first_ids(self, word: str) -> list[int]:
        """Ids of the word's first symbols: one for each UTF-8 byte, the last one marked as the word's end."""
        data = word.encode()
        first = [self.inner[b] for b in data]
        first[-1] = self.final[data[-1]]
        return first


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a tokenizer file that splits lower-case words, marks word ends and joins bytes by ranked merges."""
    told = json.loads(Path(path).read_text(encoding="utf-8"))
    model = told["model"]
    split = next(p for p in told["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    kinds = [step["type"] for step in told["normalizer"]["normalizers"]]
    if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"]:
        raise ValueError(f"{path} is not a lower-casing BPE vocabulary with word ends")
    return Vocabulary(
        ids=model["vocab"],
        merges=[tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]],
        specials={t["content"]: t["id"] for t in told["added_tokens"]},
        pattern=split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"),
        word_end=model["end_of_word_suffix"],
    )
