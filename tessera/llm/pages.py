"""Main text of web pages by two-pass block rules.

The first pass cuts a page into blocks and decides those that are clear: long
blocks with many function words are text, blocks made of links or inside menus,
footers, adverts and the like are not.  On a page in a language whose function
words aren't known, long blocks with few links are text.  The name of a container
that holds nearly the whole page says nothing about its text, nor does an article
element that holds less than stands outside.  In the second pass the remaining, mostly
short blocks take the label of the nearest decided neighbour, with neighbours in
the same container counting as nearer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import table

LONG = 70  # characters
MANY_STOP_WORDS = 0.2
MANY_LINKS = 0.5
WHOLE_PAGE = 0.8  # share of the unlinked text from which a container's name doesn't count
KNOWN_LANGUAGE = 0.25  # least share of a page's long blocks, by words, that must have many stop words
_FAR = 1000  # distance added per container edge between two blocks

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Polish, Czech, Turkish, Russian and Ukrainian.
STOP_WORDS = frozenset(
    """
    the of and to in that is was for it with as his on be at by i this had not are but from or have an they which one you were
    der die das und in zu den von mit ist des im für auf sich ein eine dem nicht als auch es an werden aus er hat dass sie nach
    le la les de des et à un une en du est que dans qui pour sur pas au avec ce il par ne se plus sont
    el los las y del que en se por con para una su al lo como más pero sus no es
    il di che è per non sono della del dei delle nel alla con gli anche ha
    o os as do da dos das em um uma não com para mais foi ao pelo
    het een van dat op te zijn niet voor met aan er maar om ook naar bij
    och att det som på är av för den till inte har ett jag
    i w z na się nie że to jest do od przez po jak ale oraz dla był była było są tym tego który która które
    a v s se že je k pro ve ale jako jsou byl by
    ve bir bu için ile da çok daha olarak gibi olan
    и в не на что с он как это по но они к у из за то все так его от же для была было были
    і та що з до є й як про він вона
    """.split()
)
_SKIPPED = frozenset("script style noscript template iframe svg object select button textarea title head canvas audio video".split())
_CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table tr td th figure blockquote details dialog fieldset".split())
_BREAKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr caption figcaption summary address thead tbody tfoot legend".split())
_ENDED_BY = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
_BOILERPLATE = frozenset("nav footer aside dialog".split())
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disclaimer|footer|masthead|menu|nav\w*|newsletter"
    r"|notices?|pagination|popup|promo\w*|related|respond|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_TALK = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond)(?:$|[\s_-])", re.I)
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*+>", re.S)
_TAG_START = re.compile(r"<[/!?]?[a-zA-Z-]")
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff]")


class Place:
    """An open container, with its parent and a container further out, by which common ones are found quickly at any depth."""

    __slots__ = ("depth", "far", "parent")

    def __init__(self, parent: Place | None = None):
        self.parent, self.depth = parent or self, parent.depth + 1 if parent else 0
        even = parent and parent.depth - parent.far.depth == parent.far.depth - parent.far.far.depth
        self.far = parent.far.far if even else self.parent

    def apart(self, other: Place) -> int:
        """How many containers hold only one of the two places."""
        a, b = (self, other) if self.depth >= other.depth else (other, self)
        while a.depth > b.depth:
            a = a.far if a.far.depth >= b.depth else a.parent
        while a is not b:
            a, b = (a.far, b.far) if a.far is not b.far else (a.parent, b.parent)
        return self.depth + other.depth - 2 * a.depth


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    place: Place  # the innermost open container
    boilerplate: bool
    article: int  # number of the enclosing article or main element, or 0
    named: tuple[tuple[int, bool], ...] = ()  # open containers named like boilerplate, and whether like a discussion

    def __post_init__(self) -> None:
        # A sign of Chinese or Japanese says about as much as three letters.
        self.long = len(self.text) >= LONG or len(self.text) + 2 * len(_DENSE.findall(self.text)) >= LONG
        self.many_links = self.linked > MANY_LINKS * len(self.text)
        words = _WORD.findall(self.text.lower()) if self.long else []
        self.words = len(words)
        self.fluent = self.long and sum(w in STOP_WORDS for w in words) >= MANY_STOP_WORDS * len(words)

    def label(self, known_language: bool = True) -> bool | None:
        """True for text, False for boilerplate, None if it isn't clear."""
        if self.boilerplate or self.many_links:
            return False
        if self.fluent or (self.long and not known_language):
            return True
        return None


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _BOILERPLATE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
        if name == "role" and value.lower() in _ROLES:
            return True
    return False


def _boilerplate_name(tag: str, attributes: str) -> str | None:
    """The name that makes a container look like boilerplate, if it has one; forms look like it without."""
    if tag in ("html", "body", "main"):
        return None
    names = [value for name, value in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id") and _NAMES.search(value.strip("\"'"))]
    return " ".join(n.strip("\"'") for n in names) or ("form" if tag == "form" else None)


def blocks_of(html: str) -> Iterator[Block]:
    """The blocks of text of a page in order, with references decoded and white space joined."""
    page = Place()
    stack: list[tuple[str, Place, bool, int, tuple]] = []  # tag, place, boilerplate, article, named
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, number, at = 0, False, 0, 0

    def block() -> Block | None:
        text = " ".join(unescape("".join(parts)).split())
        _, place, boilerplate, article, named = stack[-1] if stack else ("", page, False, 0, ())
        return Block(text, linked, place, boilerplate, article, named) if text else None

    def close(tags: tuple[str, ...]) -> None:
        """Close the innermost container of these kinds and all inside it."""
        while True:
            tag = stack.pop()[0]
            opened[tag] -= 1
            if tag in tags:
                return

    # A tag or comment that begins behind the last '>' never ends; browsers drop it.
    last = html.rfind(">") + 1
    unended = _TAG_START.search(html, last)
    html = html[: unended.start()] if unended else html
    while at < len(html):
        found = _TAG.search(html, at, last)
        text = html[at : found.start() if found else len(html)]
        if text:
            parts.append(text)
            linked += len(" ".join(text.split())) if in_link else 0
        if not found:
            break
        at = found.end()
        if at == last and found[0].startswith("<!--") and not found[0].endswith("-->"):
            break
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in _SKIPPED and not closing and not attributes.endswith("/"):
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            if end or tag != "head":
                at = _head_end(html, at, end) if tag == "head" else (end.end() if end else len(html))
        if tag in _BREAKS:
            if done := block():
                yield done
            parts, linked = [], 0
            if tag in _CONTAINERS:
                if not closing:
                    number += 1
                    # A new row or cell ends the open one of the same table.
                    ends = _ENDED_BY.get(tag, ())
                    if any(opened[t] for t in ends) and (inner := next(s[0] for s in reversed(stack) if s[0] in ends or s[0] == "table")) != "table":
                        close((inner,))
                    _, place, inside, article, named = stack[-1] if stack else ("", page, False, 0, ())
                    boilerplate = inside or _is_boilerplate(tag, attributes, bool(article))
                    if name := _boilerplate_name(tag, attributes):
                        named = (*named, (number, bool(_TALK.search(name))))
                    opened[tag] += 1
                    stack.append((tag, Place(place), boilerplate, article or (number if tag in ("article", "main") else 0), named))
                elif opened[tag]:
                    close((tag,))
                in_link = False
    if done := block():
        yield done


def _head_end(html: str, at: int, end: re.Match | None) -> int:
    """Where the page's head ends; a body that opens first ends it too."""
    body = re.compile(r"<body\b", re.I).search(html, at)
    return body.start() if body and (not end or body.start() < end.start()) else end.end()


def _weigh_places(blocks: list[Block]) -> None:
    """Mark blocks as boilerplate by the names of their containers and by standing outside articles, unless most text would go.

    A discussion may well be longer than its article, so its name counts as long as there is running text elsewhere.
    """
    plain = [b for b in blocks if not b.boilerplate and not b.many_links]
    held, running = Counter(), Counter()
    for b in plain:
        for number in (0, *(n for n, _ in b.named)):
            held[number] += len(b.text)
            running[number] += len(b.text) if b.long else 0

    def counts(number: int, talk: bool) -> bool:
        return not running[number] or held[number] < WHOLE_PAGE * held[0] or (talk and running[number] < running[0])

    for b in blocks:
        b.boilerplate |= any(counts(*n) for n in b.named)
    plain = [b for b in plain if not b.boilerplate]
    in_articles = sum(len(b.text) for b in plain if b.article)
    if any(b.article and not b.boilerplate for b in blocks) and in_articles >= sum(len(b.text) for b in plain if b.long and not b.article):
        for b in blocks:
            b.boilerplate |= not b.article


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none."""
    blocks = list(blocks_of(html or ""))
    _weigh_places(blocks)
    running = [b for b in blocks if b.long and not b.boilerplate and not b.many_links]
    known = sum(b.words for b in running if b.fluent) >= KNOWN_LANGUAGE * sum(b.words for b in running)
    labels = [b.label(known) for b in blocks]
    return "\n\n".join(b.text for b, keep in zip(blocks, _inherit(blocks, labels), strict=True) if keep)


def _inherit(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest decided one.

    Only the closest decided block on either side can be nearest within its
    container.  Between equally near ones, text wins.  In an article without any
    decided block, short blocks are its text.
    """
    before, after = _closest(blocks, labels, 1), _closest(blocks, labels, -1)
    result = []
    for i, (b, label) in enumerate(zip(blocks, labels, strict=True)):
        if label is None:
            near = [(_distance(blocks, i, j), not labels[j]) for j in (before[i], after[i]) if j is not None]
            label = not min(near)[1] if near else bool(b.article) or len(b.text) >= LONG
        result.append(label)
    return result


def _closest(blocks: list[Block], labels: list[bool | None], step: int) -> list[int | None]:
    """For each block the closest decided one on one side.

    Inside an article only blocks of that article count that aren't boilerplate
    by place, and its lists of links only beside clear text.
    """
    with_text = {b.article for b, label in zip(blocks, labels, strict=True) if label}
    found: list[int | None] = [None] * len(blocks)
    last: dict[int, int] = {}
    for i in range(len(blocks))[::step]:
        found[i] = last.get(blocks[i].article)
        if labels[i] is not None and not (blocks[i].article and (blocks[i].boilerplate or blocks[i].article not in with_text)):
            last[blocks[i].article] = i
    return found


def _distance(blocks: list[Block], i: int, j: int) -> int:
    return abs(i - j) + _FAR * blocks[i].place.apart(blocks[j].place)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row; a null or empty page has an empty text.

    Whole pages are read, of any length.  Rows that repeat are extracted each on
    its own.  Other columns are not read; no rows give no rows.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    return pages.select("page_id", "url", extract("html").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages, with its length."""
    texts = extract_pages(table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
