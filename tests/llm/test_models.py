"""Held-out accuracy of the classifiers, and rules, licenses, items and pages against known answers."""

import random

import numpy as np
import pyarrow as pa

from heatwatch.llm.decontamination import benchmark_copies, without_benchmark_copies
from heatwatch.llm.licenses import evaluate, license_scan
from heatwatch.llm.line_quality import UNTRAINED, line_quality, train_line_field
from heatwatch.llm.main_text import extract_main_text
from heatwatch.llm.quality_model import quality_scores, train_quality_model
from heatwatch.llm.toxicity import toxicity_scores, train_toxicity_model

RNG = random.Random(3)


def prose(n: int = 80) -> list[str]:
    """Made-up words, as no real text is needed."""
    return ["".join(RNG.choices(["ta", "lo", "mi", "ren", "so", "ku"], k=RNG.randint(1, 4))) for _ in range(n)]


def odd_rows(spark):
    return spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (2, "", 0.5), (None, "a b", 0.5)], "doc_id long, text string, score double")


def test_quality_model_tells_junk_from_prose(spark):
    texts = [" ".join(w + "%%%" * (i % 2) for w in prose()) for i in range(240)]
    good = np.array([1 - i % 2 for i in range(240)])
    model = train_quality_model(texts[:200], good[:200])
    assert ((model.score(pa.array(texts[200:])) >= 0.5) == good[200:]).mean() >= 0.95
    assert all(0 <= r.score <= 1 for r in quality_scores(odd_rows(spark), model).collect())


def test_toxicity_model_finds_one_word(spark):
    texts = [" ".join(w[:40] + ["grumbal" + RNG.choice(["ed", "ing", "s"])] * (i % 2) + w[40:]) for i in range(400) if (w := prose())]
    toxic = np.array([i % 2 for i in range(400)])
    model = train_toxicity_model(texts[:320], toxic[:320])
    assert ((model.score(pa.array(texts[320:])) >= 0.5) == toxic[320:]).mean() >= 0.95
    scores = {r.doc_id: r.score for r in toxicity_scores(odd_rows(spark), model).collect()}
    assert scores[1] == scores[2] == 0


def test_line_field_drops_boilerplate(spark):
    texts = ["\n".join(" | ".join(prose(12)) if i % 2 else " ".join(prose(12)) for _ in range(8)) for i in range(80)]
    field = train_line_field(texts[:60], np.array([1 - i % 2 for i in range(60)]))
    docs = spark.createDataFrame([*enumerate(texts[60:])], "doc_id long, text string")
    assert all(r.kept == (r.doc_id % 2 == 0) for r in line_quality(docs, field).collect())
    assert all(r.base_failed and not r.kept for r in line_quality(odd_rows(spark), UNTRAINED).collect())


def test_edited_benchmark_copies_are_found(spark):
    items = [" ".join(prose(40)) for _ in range(5)]
    edited = items[2].split()
    edited[7], edited[19], edited[30] = "new", "other", "word"
    docs = spark.createDataFrame([(1, " ".join(prose() + edited + prose())), (2, " ".join(prose())), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_copies(docs, benchmark).collect()] == [(1, 2)]
    assert sorted(r.doc_id for r in without_benchmark_copies(docs, benchmark).collect()) == [2, 3]
    assert benchmark_copies(docs, benchmark.limit(0)).count() == 0


def test_licenses(spark):
    rows = [(1, "Under the MIT License. The MIT\nlicense."), (2, "// SPDX-License-Identifier: Apache-2.0 OR GPL-2.0-only"), (3, None)]
    found = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 2, 5, "mit")
    assert (found[2].base_labels, found[2].labels, found[2].score) == ("", "apache,gpl", 0.9)
    assert (found[3].n_words, found[3].first_word, found[3].labels) == (0, None, "")
    assert evaluate("MIT AND (GPL-2.0 OR Apache-2.0)") == ({"mit", "gpl", "apache"}, 0.9) and evaluate("MIT OR") is None


def test_places_of_phrases_match_a_plain_search(spark):
    phrases = ["gnu general public license", "apache license", "cc by", "mit license"]
    choose = random.Random(7)
    texts = [choose.choice(" ,\n").join(choose.choices([*phrases, "MIT", "license", "cc", "by", "Gnu", "x"], k=choose.randint(0, 60))) for _ in range(100)]
    texts.append("the MIT license " * 100_000)  # long, and read once only
    found = {r.doc_id: r for r in license_scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = text.lower().replace(",", " ").split()
        places = [at for phrase in phrases for n in [phrase.count(" ") + 1] for at in range(len(words)) if " ".join(words[at : at + n]) == phrase]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert (found[i].first_word, found[i].last_word) == (min(places, default=None), max(places, default=None))


def test_license_expressions_after_other_tags(spark):
    texts = ["License: MIT OR Apache-2.0", 'license = "GPL-2.0-only"', '"license": "(MIT AND MPL-2.0)",', "Licensed under Apache-2.0.", "License: mitigated. Licensed under protest", "Licensed under MIT and free", "/* SPDX-License-Identifier: MIT */"]
    found = license_scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in found] == [("apache,mit", 0.9), ("gpl", 0.3), ("mit,mpl", 0.6), ("apache", 0.9), ("", 0.0), ("mit", 0.9), ("mit", 0.9)]


def test_main_text(spark):
    article = "<body><nav><ul><li>Menu</ul></nav><article><h1>A &amp;amp; b</h1><p>One<b>two</b>\n three<p>Four</article><footer>F</footer>"
    plain = "<body><div class=x>Same on all</div><div class=y>Text {}</div>"
    rows = [(1, "http://a.b/1", article), (2, None, None)] + [(i, f"http://c.d/{i}", plain.format(i)) for i in range(3, 7)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A &amp; b\nOnetwo three\nFour", 2: ""} | {i: f"Text {i}" for i in range(3, 7)}


def test_names_alone_remove_no_main_text(spark):
    wrapped = '<div class="page has-sidebar"><article><h2 id="related-work">Related work</h2><p id="cookies">Baking {0}</p><div class="ad">Buy</div></article><div class="sidebar">Links {0}</div></div>'
    plain = '<div class="page has-sidebar">Skip to text<div class="post">Post {0}</div><div class="related"><article>Teaser {0}</article></div><div class="ad">Buy</div></div>'
    rows = [(i, f"http://a.b/{i}", wrapped.format(i)) for i in range(3)] + [(i, f"http://c.d/{i}", plain.format(i)) for i in range(3, 6)]
    rows.append((6, "http://e.f/", wrapped.format(6).replace('<div class="ad">Buy</div>', "")))
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Related work\nBaking {i}" for i in (0, 1, 2, 6)} | {i: f"Post {i}\nTeaser {i}" for i in range(3, 6)}
