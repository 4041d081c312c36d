"""License scans: one automaton finds identifier tags and notice phrases, a parser evaluates license expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.llm.blocks import Worker, per_document

#: Phrases that name a license, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Further notices, and identifiers as they begin in license expressions.
NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "bsd license": "bsd", "isc license": "isc", "eclipse public license": "epl", "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "cc0", "dedicated to the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
IDENTIFIERS = {
    "agpl": "agpl", "apache": "apache", "bsd": "bsd", "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by",
    "cc0": "cc0", "epl": "epl", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "public-domain",
}
#: Words that a license expression may follow, and how they are written before one.
TAGS = {"spdx license identifier", "license", "licence", "licensed under"}
TAGGED = re.compile(r"""\b(?:(?P<field>(?<!-)licen[sc]e["']?[ \t]*[:=])|licensed[ \t]+under(?:[ \t]+(?:the|an?)\b)?)[ \t"'\[{]*""", re.IGNORECASE)
#: An identifier of a known license, and not merely a word that begins like one.
KNOWN = rf"(?:{'|'.join(sorted(IDENTIFIERS, key=len, reverse=True))})(?:v?\d|(?![a-z]))[\w.+:-]*"


def _expression(identifier: str) -> re.Pattern:
    """An expression that starts with a known license and goes on while `identifier` follows an operator."""
    return re.compile(rf"[( \t]*{KNOWN}[) \t]*(?:\b(?:or|and|with)\b[( \t]*(?:{identifier})[) \t]*)*", re.IGNORECASE)


#: In a field, any identifier may follow; in a sentence, "and" may lead on to other words.
IN_FIELD, IN_SENTENCE = _expression(r"[a-z0-9][\w.+:-]*"), _expression(rf"{KNOWN}|[\w.-]+-exception[\w.-]*")

#: How freely a text under each license may be reused.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9, "cc-by": 0.8, "mpl": 0.6, "epl": 0.6, "lgpl": 0.5,
    "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nd": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
#: An exception (`with`) takes away this part of a license's restrictions; unknown licenses count as such.
EXCEPTION, UNKNOWN = 0.5, 0.3

#: Binding strength of the operators.
OPERATORS = {"or": 1, "and": 2, "with": 3}

FIELDS = (
    T.StructType()
    .add("n_words", "long").add("n_base", "long").add("first_word", "long").add("last_word", "long")
    .add("base_labels", "string").add("labels", "string").add("score", "double")
)

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space; other characters stay.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def in_postfix(expression: str) -> list[str]:
    """A license expression's identifiers and operators in postfix order, by two stacks.

    Operators of equal strength group from the left. Unbalanced brackets are closed or ignored.
    """
    out: list[str] = []
    waiting: list[str] = []
    for token in re.findall(r"[A-Za-z0-9][\w.+:-]*|[()]", expression):
        word = token.lower()
        if word in OPERATORS:
            while waiting and waiting[-1] != "(" and OPERATORS[waiting[-1]] >= OPERATORS[word]:
                out.append(waiting.pop())
            waiting.append(word)
        elif token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if waiting:
                waiting.pop()
        else:
            out.append(word)
    return out + [w for w in reversed(waiting) if w != "("]


def label_of(identifier: str) -> str | None:
    return next((IDENTIFIERS[start] for start in sorted(IDENTIFIERS, key=len, reverse=True) if identifier.startswith(start)), None)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and freedom of an expression: `or` leaves the choice, `and` binds to both, `with` relaxes.

    None if it isn't a well-formed expression.
    """
    stack: list[tuple[set[str], float]] = []
    for token in in_postfix(expression):
        if token not in OPERATORS:
            label = label_of(token)
            stack.append(({label} if label else set(), FREEDOM[label] if label else UNKNOWN))
            continue
        if len(stack) < 2:
            return None
        (more, right), (labels, left) = stack.pop(), stack.pop()
        if token == "with":  # the right side names an exception, not a license
            stack.append((labels, 1 - (1 - left) * EXCEPTION))
        else:
            stack.append((labels | more, max(left, right) if token == "or" else min(left, right)))
    return stack[0] if len(stack) == 1 else None


def _automaton(phrases: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def tagged_expressions(text: str) -> list[str]:
    """The license expression after each identifier tag, on its line.

    What follows an SPDX tag is one as a whole. After the others, it has to start with a known license.
    """
    out = re.findall(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*?)[ \t]*(?:\*/|-->)?[ \t]*$", text, re.MULTILINE)
    for tag in TAGGED.finditer(text):
        found = (IN_FIELD if tag["field"] else IN_SENTENCE).match(text, tag.end())
        if found:
            out.append(found[0].strip().rstrip(".:"))
    return out


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """The fields of one text."""
    words = text.encode().translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "  # one character for each byte: phrases are plain ASCII
    places, base, labels, freedom, tagged = [], set(), set(), [], False
    counted = spaces = 0  # spaces before the last phrase found
    for end, phrase in automaton.iter(line):
        if phrase in PHRASES:
            start = end - len(phrase)
            spaces += line.count(" ", counted, start) - line.count(" ", start, counted)
            counted = start
            places.append(spaces - 1)
            base.add(PHRASES[phrase])
        if phrase in TAGS:
            tagged = True
        else:
            labels.add(label := PHRASES.get(phrase) or NOTICES[phrase])
            freedom.append(FREEDOM[label])
    for found in map(evaluate, tagged_expressions(text) if tagged else ()):
        if found:
            labels |= found[0]
            freedom.append(found[1])
    joined = lambda names: ",".join(sorted(names))
    return len(words), len(places), min(places, default=None), max(places, default=None), joined(base), joined(labels), min(freedom, default=0.0)


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, words, places of the named licenses, labels, and how freely the text may be reused (0 to 1).

    All notices of a text bind together, so the strictest gives the score; without any it is 0, as
    nothing allows reuse. `base_labels` come from `PHRASES` alone. A null text is empty: no words, null
    places, empty labels. Repeated rows and null ids stay; other columns are ignored.
    """

    def start() -> Worker:
        automaton = _automaton([*PHRASES, *NOTICES, *TAGS])

        def work(texts: pa.Array) -> list[pa.Array]:
            rows = [scan(text, automaton) for text in texts.to_pylist()]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]

        return work

    return per_document(docs, text_col, start, FIELDS, [id_col])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
