"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass labels a block by stop
words, length and share of link text; blocks in elements that never hold the article
(menus, forms, adverts, comments and so on) are boilerplate from the start.  Short blocks
stay undecided.  The second pass gives each the label of its nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent words of the languages the pages are in.
STOP_WORDS = frozenset("""
the of and to in a is that it for was with as be by on not he his but at are this have from or had an they which you
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
de la le et les des en un une que est pour qui dans du par plus pas au sur ne se ce il sont avec
el y los del las por con no su para al lo como más pero sus una o este sí porque esta entre cuando
""".split())

#: Elements whose text never belongs to the article.
OUTSIDE = frozenset("""head title nav footer aside form button select textarea option menu dialog script style template
noscript iframe object svg canvas audio video map""".split())

#: Elements that do not end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words in class, id or role that mark menus, sidebars, notices, adverts and comments.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?|disqus|replies|cookies?|consent|notice|alert|"
    r"sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|contentinfo|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|subscription|popup|modal|overlay|login|signup|search|pagination|pager|"
    r"toolbar|widget)(?:$|[\s_-])", re.I)

_ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)|"
    rf"<(/?)([a-z][^\s/>]*)({_ATTRIBUTES}|[^>]*)>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none", re.I)


@dataclass(frozen=True)
class BlockRules:
    """Limits of the first pass: lengths in characters, shares from 0 to 1."""

    short: int = 70
    stop_words: float = 0.2
    links: float = 0.5


@dataclass
class Block:
    text: str
    link_chars: int
    article: int
    outside: bool


#: Why a block is outside the article: a class, id or role around it, or an element or hidden part.
BY_NAME, FOR_SURE = 1, 2


def _is_outside(name: str, attributes: str, in_article: bool) -> int:
    """``FOR_SURE``, ``BY_NAME`` or 0."""
    if name in OUTSIDE or (name == "header" and not in_article):
        return FOR_SURE
    if not attributes or name in ("html", "body", "article", "main"):
        return 0
    if _HIDDEN.search(attributes):
        return FOR_SURE
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return BY_NAME if OUTSIDE_NAMES.search(names) else 0


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with white space and character references resolved."""
    blocks: list[Block] = []
    opened: list[tuple[str, int, int]] = []  # name, outside, number of the article around
    parts: list[str] = []
    links = 0
    articles = 0

    def close_block() -> None:
        nonlocal links, in_link
        in_link = False
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, outside, article = opened[-1] if opened else ("", 0, 0)
            blocks.append(Block(text, links, article, outside > 0))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        parts.append(text)
        if in_link:
            links += len(text)

    in_link = False
    at = 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            add(page[at: tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            # An anchor without an address is a mark in the text.
            in_link = not tag[2] and "href" in tag[4].lower()
        if name == "br":
            parts.append(" ")
        attributes = tag[4] if not tag[2] else ""
        _, outside, article = opened[-1] if opened else ("", 0, 0)
        hidden = not tag[2] and name not in VOID and _is_outside(name, attributes, article > 0)
        if name in INLINE and not hidden and not (tag[2] and any(name == o[0] for o in opened)):
            continue
        close_block()
        if tag[2]:
            if any(name == o[0] for o in opened):
                while opened.pop()[0] != name:
                    pass
        elif name not in VOID and name not in ("p", "li") or hidden:
            if name in ("article", "main") and not article:
                # A wrapper may be named after a sidebar beside the article.  Later articles in
                # such wrappers are comments and teasers.
                if outside == BY_NAME and (name == "main" or not articles):
                    outside = 0
                articles += 1
                article = articles
            opened.append((name, max(outside, hidden), article))
    add(page[at:])
    close_block()
    return blocks


def _first_pass(block: Block, rules: BlockRules) -> bool | None:
    """Whether a block is text, or None if it is too short to tell."""
    if block.outside or block.link_chars > rules.links * len(block.text):
        return False
    if len(block.text) < rules.short:
        return None
    words = block.text.lower().split()
    # Inside an article a long block without stop words is a table or a formula.
    return block.article > 0 or sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= rules.stop_words * len(words)


def _nearest(labels: list[bool | None]) -> list[tuple[int, bool] | None]:
    """Distance and label of the last decided block up to each place."""
    last, out = None, []
    for place, label in enumerate(labels):
        last = last if label is None else (place, label)
        out.append(last and (place - last[0], last[1]))
    return out


def label_blocks(blocks: list[Block], rules: BlockRules) -> list[bool]:
    """Which blocks are text.

    Undecided blocks look for neighbours in the same article, or outside all articles.  Of
    two equally near ones, text wins.  Without any, a block is text if in an article.
    """
    labels = [_first_pass(b, rules) for b in blocks]
    for article in {b.article for b, label in zip(blocks, labels) if label is None}:
        places = [i for i, b in enumerate(blocks) if b.article == article and not (article and b.outside)]
        own = [labels[i] for i in places]
        for i, before, after in zip(places, _nearest(own), reversed(_nearest(own[::-1]))):
            near = [x for x in (before, after) if x]
            if labels[i] is None:
                labels[i] = min(near, key=lambda x: (x[0], not x[1]))[1] if near else article > 0
    return [bool(label) for label in labels]


def main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """The article of a page, its blocks joined by empty lines; empty for null or no article."""
    blocks = page_blocks(page or "")
    return "\n\n".join(b.text for b, good in zip(blocks, label_blocks(blocks, rules)) if good)


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A null or empty page has an empty text.  Nothing is cut off, and repeated rows give
    equal results.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                texts = [main_text(page.as_py(), rules) for page in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return source.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
