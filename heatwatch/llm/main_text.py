"""Main text of web pages by site style trees.

The pages of a site merge into one tree of styles: each node is a path of block elements with their
classes. A branch whose content varies from page to page matters; one that says the same everywhere is
part of the template. The entropy of what a node holds, over the pages that have it, measures that, and
nodes of low importance leave each page. Elements that state their role need no statistics: an
article matters, and menus and forms don't. A word in a class or id, such as "sidebar", only casts
doubt on a branch, as the whole page may stand in a "has-sidebar": importance decides there too.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.blocks import blocks, quoted

#: Elements that a reader sees as blocks of their own.
BLOCK = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3",
    "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that never hold main text.
ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "object", "select", "svg"}
#: Elements whose content isn't markup.
RAW = {"noscript", "script", "style", "template", "textarea", "title"}
#: Words that say the same in a role, and make a branch doubtful in a class or id.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "footer",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe",
}
#: Their ids are made from their words, so that links can lead there.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A new one of these ends an open one of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Nodes below this importance go.
LEAST_IMPORTANCE = 0.5
#: Groups that each site's pages are dealt into, so that a large site isn't one task.
SITE_PARTS = 64

OPENING = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*+)")
ATTRIBUTES = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Block(NamedTuple):
    """A text, the style whose importance speaks for it, and what the markup says about it."""

    style: str
    text: str
    in_article: bool
    #: Whether only statistics can tell if it matters.
    open: bool
    #: How many doubtful branches it stands in.
    doubts: int


class Element(NamedTuple):
    """An open element. `branch` is the doubtful branch of an article that it stands in, if any."""

    name: str = ""
    path: str = ""
    aside: bool = False
    in_article: bool = False
    branch: str = ""
    doubts: int = 0


def _words(names: str) -> set[str]:
    return {*re.split(r"[\W_]+", names)}


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those that the markup rules out.

    A missing end tag ends with its parent. An article's doubtful branch is judged as a whole.
    """
    out: list[Block] = []
    stack = [Element()]
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        top = stack[-1]
        if text and not top.aside:
            out.append(Block(top.branch or top.path, text, top.in_article, not top.in_article or bool(top.branch), top.doubts))

    at, quoting = 0, True
    while True:
        tag = OPENING.search(page, at)
        parts.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        if tag[2] is None:
            end = "-->" if tag[0] == "<!--" else ">"
            at = page.find(end, tag.end()) + len(end)
            if at < len(end):
                break
            continue
        name, inner = tag[2].lower(), ATTRIBUTES.match(page, tag.end()) if quoting else None
        if inner:
            at, attributes = inner.end(), inner[1]
        else:  # a quote stays open: from here on, a tag ends at the next bracket
            quoting, at = False, page.find(">", tag.end()) + 1
            if not at:
                break
            attributes = page[tag.end() : at - 1]
        if name in RAW and not tag[1]:
            closing = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif name == "br":
            parts.append(" ")
        elif name not in BLOCK and name not in ASIDE:
            continue
        elif tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            end_block()
            if depth:
                del stack[depth:]
        else:
            end_block()
            closes = CLOSES.get(name, set())
            while stack[-1].name == "p" or stack[-1].name in closes:
                stack.pop()
            _, path, aside, in_article, branch, doubts = stack[-1]
            found = [(kind.lower(), "".join(value).lower()) for kind, *value in NAMES.findall(attributes)]
            named = " ".join(value for _, value in found)
            path += f">{name}" + f".{'.'.join(sorted(named.split()))}" * bool(named)
            if name in ("article", "main"):
                in_article, branch = not aside, ""
            elif aside or name in ("body", "html") or name == "header" and in_article:
                pass  # the last is an article's own heading
            elif name in ASIDE or any(kind == "role" and ASIDE_NAMES & _words(value) for kind, value in found):
                aside = True
            elif named and name not in HEADINGS and ASIDE_NAMES & _words(named):
                branch, doubts = path if in_article else "", doubts + 1
            if name != "hr":
                stack.append(Element(name, path, aside, in_article, branch, doubts))
    end_block()
    return out


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, path, content) for each style whose role the markup leaves open, once a page."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held: dict[str, list[str]] = {}
            for block in page_blocks(page):
                if block.open:
                    held.setdefault(block.style, []).append(block.text)
            rows += [(host, path, _digest("\n".join(texts))) for path, texts in held.items()]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["host", "path", "content"])


def template_styles(pages: DataFrame) -> DataFrame:
    """(host, paths): the styles of each site whose content is much the same on its pages.

    Importance is the entropy of a node's content over the pages that have it, 0 if all agree and 1 if
    all differ. A style that one page alone has can't be judged and stays.
    """
    counts = pages.mapInArrow(_nodes, "host string, path string, content long").groupBy("host", "path", "content").count()
    sums = counts.groupBy("host", "path").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.log("count")).alias("s"))
    low = sums.where("n > 1").where((F.log("n") - F.col("s") / F.col("n")) / F.log("n") < LEAST_IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("path").alias("paths"))


def main_blocks(page: str, template: set[str]) -> list[str]:
    """The texts of a page that matter, given the site's template styles.

    A page with an article has its main text there. An article in a doubtful branch may be a mere
    teaser, so it only rules out blocks that are as doubtful as itself.
    """
    found = page_blocks(page)
    ruled_out = min((b.doubts for b in found if b.in_article), default=math.inf)
    return [b.text for b in found if (b.in_article or b.doubts < ruled_out) and not (b.open and b.style in template)]


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in blocks(batch.column(2)):
            part = batch.slice(low, high - low)
            texts = ["\n".join(main_blocks(page, set(paths or ()))) for page, paths in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each page (page_id, url, html).

    Character references are decoded once, white space inside a block becomes one space, and blocks
    are joined by line breaks. A null or empty page has an empty text. Pages without a readable host
    form a site of their own. Repeated rows and null ids stay; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    templates = template_styles(pages.select("host", "html")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
    parts = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SITE_PARTS)).cast("int"))
    found = parts.join(templates, ["host", "part"], "left").select("page_id", "url", "html", "paths")
    schema = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in pages.select("page_id", "url").schema)
    return found.mapInArrow(_main_text, f"{schema}, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
