"""Extract the main text of web pages as the best-scoring stretch of their tokens.

Words add to a stretch's score and tags take from it; the stretch with the
highest sum is the content. The weights come from pages that mark their content
themselves with one article or main element: how much more often words and each
tag stand outside of it than inside. Inside the stretch, parts that are no
content by their element or class (menus, adverts, forms, comments) are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from html import unescape
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.words import slices

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?![^\s/>])(?:[^\"'>]|\"[^\"]*\"|'[^']*')*?/>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|select)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^\"'>]|\"[^\"<]*\"|'[^'<]*')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that flow within a line; all others end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = {"article", "main"}
#: Elements that end an open one of these by starting, within the same list or table.
ENDS = {"li": {"li"}, "option": {"option"}, "tr": {"tr", "td", "th"}} | dict.fromkeys(["td", "th"], {"td", "th"}) | dict.fromkeys(["dt", "dd"], {"dt", "dd"})
LISTS = {"ul", "ol", "menu", "dl", "table"}
#: Elements that hold no content.
CLUTTER = set("head nav footer aside form menu dialog button".split())
#: Parts of a form that are no content, though the rest of it may be.
CONTROLS = {"label", "legend"}
#: A class, id or role of these words says the same.
CLUTTER_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion "
    "disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in a name and leave its meaning.
PLAIN_NAMES = set(
    "area bar block bottom box btn button buttons container global inner item items left links list main outer page post posts primary "
    "right secondary section site slot small text title top unit wrapper".split()
)
#: Clutter that has articles of its own: comments, and hints at other pages.
OTHER_ARTICLES = set("comment comments discussion disqus related replies reply".split())


@lru_cache(maxsize=10_000)
def named(name: str) -> str:
    """What a whole class, id or role says: "clutter", "others" (clutter with articles of its own), "header" or nothing."""
    words = {w for w in re.split(r"[^a-z]+", name.lower()) if w}
    telling = words - PLAIN_NAMES
    if telling == {"header"}:
        return "header"
    if not telling or not telling <= CLUTTER_NAMES:
        return ""
    return "others" if telling & OTHER_ARTICLES else "clutter"


class Place(NamedTuple):
    """Where in the page text stands.

    ``doubt`` counts the forms around it and the articles that opened inside
    clutter: such text is content if the page has little else.
    """

    clutter: bool = False
    others: bool = False
    content: bool = False
    form: bool = False
    doubt: int = 0


class Block(NamedTuple):
    """Text between two block boundaries, the tags before it, and where it stands."""

    text: str
    tags: list[str]
    clutter: bool
    content: bool


def blocks(html: str) -> list[Block]:
    """The page's blocks in order; one may have tags only."""
    found = _placed_blocks(html)
    words: Counter[int] = Counter()
    marked = set()
    for text, _, place in found:
        if text and not place.clutter:
            words[place.doubt] += len(text.split())
            if place.content:
                marked.add(place.doubt)
    # The least doubt at which there is a marked content or half of the words.
    trusted = total = 0
    for trusted in sorted(words):
        total += words[trusted]
        if trusted in marked or 2 * total >= sum(words.values()):
            break
    return [Block(text, tags, place.clutter or place.doubt > trusted, place.content) for text, tags, place in found]


def _placed_blocks(html: str) -> list[tuple[str, list[str], Place]]:
    out: list[tuple[str, list[str], Place]] = []
    stack: list[tuple[str, bool, Place]] = []  # open elements, whether each is clutter, and the place around it
    text: list[str] = []
    tags: list[str] = []
    place = Place()

    def end() -> None:
        nonlocal text, tags
        if text or tags:
            out.append((" ".join("".join(text).split()), tags, place))
            text, tags = [], []

    def close(depth: int) -> None:
        nonlocal place
        place = stack[depth][2]
        del stack[depth:]

    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            chunk = html[at : m.start()]
            text.append(unescape(chunk) if "&" in chunk else chunk)
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if name not in INLINE or (depth is not None and stack[depth][1]):
                end()
            if depth is not None:
                close(depth)
            continue
        if name in ENDS:
            inner = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in LISTS), -1) + 1
            depth = next((i for i in range(inner, len(stack)) if stack[i][0] in ENDS[name]), None)
            if depth is not None:
                end()
                close(depth)
        bad = name in CLUTTER or (not place.content and name == "header") or (place.form and name in CONTROLS)
        others = False
        if m[4] and name not in CONTENT and name != "body" and name != "html":
            says = {named(w) for n in NAMES.finditer(m[4]) for w in (n[1] or n[2] or n[3] or "").split()}
            others = "others" in says
            bad = bad or others or "clutter" in says or (not place.content and "header" in says)
        if name not in INLINE or bad:
            end()
            if stack and stack[-1][0] == "p":  # a new block ends an open paragraph
                close(len(stack) - 1)
        tags.append(name)
        if name not in VOID and (bad or name not in INLINE and name not in ("p", "li")):
            stack.append((name, bad, place))
            if name in CONTENT and (name == "main" or not place.others):
                place = place._replace(clutter=False, others=False, content=True, doubt=place.doubt + place.clutter)
            elif name in CONTENT:
                place = place._replace(content=True)
            elif name == "form" and not others:
                place = place._replace(form=True, doubt=place.doubt + 1)
            elif bad:
                place = place._replace(clutter=True, others=place.others or others)
    text.append(unescape(html[at:]))
    end()
    return out


#: Scores of tags without labelled pages: those of running text cost nothing, links most.
TAG_SCORES = dict.fromkeys("p br b i em strong span blockquote pre code h1 h2 h3 h4 h5 h6 article main".split(), 0.0) | {"a": -1.5}


class Weights(NamedTuple):
    """Score of a word inside and outside marked content, and of each tag (0 or less)."""

    word: float = 1.0
    outside: float = -1.0
    tags: dict[str, float] = TAG_SCORES
    other_tag: float = -0.5


def main_text(html: str | None, weights: Weights = Weights()) -> str:
    """Text of the best stretch of blocks, without clutter."""
    page = blocks(html or "")
    marked = any(b.content and b.text and not b.clutter for b in page)
    best, low, high, total, start = 0.0, 0, 0, 0.0, 0
    for i, b in enumerate(page):
        if b.clutter:
            continue
        word = weights.outside if marked and not b.content else weights.word
        total += word * len(b.text.split()) + sum(weights.tags.get(t, weights.other_tag) for t in b.tags)
        if total > best:
            best, low, high = total, start, i + 1
        if total < 0:
            total, start = 0.0, i + 1
    return " ".join(b.text for b in page[low:high] if b.text and not b.clutter)


def fit_weights(pages: DataFrame, max_pages: int = 2000) -> Weights:
    """Weights from about ``max_pages`` pages that mark their content with an article or main element.

    They are few numbers that more pages don't change; without such pages the defaults hold.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id", "html")
    every = marked.count() // max_pages + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                for b in blocks(html):
                    if not b.clutter:
                        found["", b.content] += len(b.text.split())
                        found.update((t, b.content) for t in b.tags)
        if found:
            yield pa.RecordBatch.from_pylist([{"token": t, "inside": i, "n": n} for (t, i), n in found.items()])

    sample = marked.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
    rows = sample.mapInArrow(count, "token string, inside boolean, n bigint").groupBy("token", "inside").agg(F.sum("n").alias("n")).collect()
    counts = {(r["token"], r["inside"]): r["n"] for r in rows}
    inside, outside = (sum(n for (_, i), n in counts.items() if i is side) + 1 for side in (True, False))
    odds = lambda t: math.log((counts.get((t, True), 0) + 1) / inside) - math.log((counts.get((t, False), 0) + 1) / outside)
    if not counts:
        return Weights()
    word = max(1.0, odds(""))
    return Weights(word, -word, TAG_SCORES | {t: min(0.0, max(-3.0, odds(t))) for t, _ in counts if t})


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one
    blank, blocks are joined by one. The text is empty for a null or empty
    page and for one without content. Repeated rows are treated alike; other
    columns are ignored.
    """
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array([main_text(h, weights) for h in part.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
