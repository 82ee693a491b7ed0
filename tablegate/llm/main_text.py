"""The main text of web pages, by two passes over their blocks.

Markup is read once into blocks: runs of text between block-level tags.  The
first pass looks at each block alone: where it stands (an article, a menu, a
notice), its share of linked text, its length and its share of stop words.  Blocks
that are short or in between stay open.  In the second pass an open block takes the
label of its nearest decided neighbours, those in its own article first.

Articles and names are evidence, not proof: a story may stand outside the page's only
article element, or in a wrapper that is named after the sidebar it also holds.  On a
page in a language without listed stop words, length and links decide alone.

Reading a page takes time in line with its size, whatever tags or quotes it leaves open.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

# Elements whose content is never text of the page.
SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "audio", "video", "textarea", "select", "title", "math"}
# Elements that hold no main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset"}
# Elements inside a line of text; any other tag ends a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in a class, id or role that name a part beside the main text.
BESIDE = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disclaimer", "discussion", "discussions", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "promoted", "reactions", "related", "replies", "respond", "responses", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = set(
    "a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they this to was we were which with you "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour que qui sa se ses son sur un une vous "
    "als auch auf aus bei das dem den der die ein eine einer es für ich im ist mit nicht sich sie sind und von war wie wird zu zum zur "
    "al como con del el ella ellos era esta este los las lo más no para pero por sin su sus una y ya "
    "che di gli ha ho nel non per più sono um uma os as ao na no mais não het een van dat niet zijn op te".split()
)
SHORT, LONG = 70, 200
LINKED = 0.5
FEW_STOPS, MANY_STOPS = 0.15, 0.3
#: A page with a smaller share of stop words is in a language without listed ones.
NO_STOPS = 0.03
#: An element named as beside the text is a wrapper if it has so many times the main text outside it.
WRAPPED = 10

_START = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)|[!?/])")
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+>""")
_OVER = {tag: re.compile(rf"</{tag}(?![a-z0-9-])", re.I) for tag in SKIPPED}
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=\s|/|$|=)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Short blocks that are legal notices or links to them.
_NOTICE = re.compile(
    r"(?:©|\(c\)|copyright\b).*|.*\ball rights reserved\W*|imprint|impressum|legal notice|disclaimer|(?:privacy|cookie) (?:policy|notice)|terms (?:of (?:use|service)|and conditions)",
    re.I | re.S,
)

GOOD, BAD, OPEN = 1, -1, 0


class _Place(NamedTuple):
    """Where text stands: in an element that holds no main text, in how many that are named so, in which article (0: none)."""

    beside: bool = False
    named: int = 0
    article: int = 0


class _Block(NamedTuple):
    text: str
    linked: int
    place: _Place


def _inside(place: _Place, tag: str, attributes: str) -> _Place:
    """The place of what an element at ``place`` holds."""
    if tag in ASIDE or (tag == "header" and not place.article) or (attributes and tag not in ("html", "body") and _HIDDEN.search(attributes)):
        return place._replace(beside=True)
    if not attributes or tag in ("html", "body", "article", "main"):
        return place
    words = {part.lower() for value in _NAMED.findall(attributes) for part in _PARTS.findall(value)}
    return place._replace(named=place.named + 1) if words & BESIDE or ("header" in words and not place.article) else place


def _tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """The text before each tag, whether the tag closes, its name and attributes; text before anything else has no name.

    Comments and what skipped elements hold are left out.
    """
    at, size, last, quotes = 0, len(page), page.rfind(">"), True
    while at < size:
        start = _START.search(page, at)
        if not start or (not start[1] and start.end() > last):
            yield page[at:], False, "", ""
            return
        text = page[at : start.start()]
        if start[1]:
            over = page.find("-->", start.end())
            at = over + 3 if over >= 0 else size
            yield text, False, "", ""
            continue
        whole = _ATTRIBUTES.match(page, start.end()) if quotes and start[3] else None
        if start[3] and not whole:
            quotes = False  # One is never closed, so from here on tags end at the next bracket.
        at = whole.end() if whole else page.index(">", start.end()) + 1
        tag, attributes = (start[3] or "").lower(), page[start.end() : at - 1]
        if tag not in SKIPPED:
            yield text, bool(start[2]), tag, attributes
            continue
        yield text, False, "", ""
        if not start[2] and not attributes.endswith("/"):
            over = _OVER[tag].search(page, at)
            at = page.find(">", over.end()) + 1 or size if over else size


def blocks(page: str) -> Iterator[_Block]:
    """The page's blocks in order, with white space put right and character references decoded."""
    opened: list[tuple[str, _Place]] = []
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    linked, links, articles = 0, 0, 0

    def block() -> Iterator[_Block]:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            yield _Block(text, linked, opened[-1][1] if opened else _Place())
        pieces.clear()
        linked = 0

    def enter(tag: str, place: _Place) -> None:
        opened.append((tag, place))
        open_tags[tag] += 1

    def leave() -> str:
        tag = opened.pop()[0]
        open_tags[tag] -= 1
        return tag

    for text, closing, tag, attributes in _tags(page):
        pieces.append(text)
        if links:
            linked += len(text)
        if not tag:
            continue
        if tag == "a":
            links = 0 if closing else 1
        place = opened[-1][1] if opened else _Place()
        if tag in INLINE:
            # An inline element matters only if it stands beside the text, such as a share button, with all that it holds.
            within = bool(opened) and opened[-1][0] == tag
            if closing and within:
                yield from block()
                leave()
            elif not closing and tag not in VOID and tag != "a":
                inside = _inside(place, tag, attributes) if attributes and not place.beside else place
                if within or inside != place:
                    yield from block()
                    enter(tag, inside)
            continue
        yield from block()
        if tag in VOID:
            continue
        if closing:
            while open_tags[tag] and leave() != tag:
                pass
        else:
            if opened and opened[-1][0] == "p":  # a block ends an open paragraph
                leave()
                place = opened[-1][1] if opened else _Place()
            inside = _inside(place, tag, attributes)
            if tag in ("article", "main") and not place.article:
                articles += 1
                inside = inside._replace(article=articles)
            enter(tag, inside)
    yield from block()


def _stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(word in STOP_WORDS for word in words) / len(words)


def _judge(block: _Block, listed: bool) -> int:
    """First pass: what a block is, seen alone and without its names; ``listed``: in a language with listed stop words."""
    size = len(block.text)
    if block.place.beside:
        return BAD
    if block.linked > LINKED * size:
        # Headings and list items of an article may be links; their neighbours tell.
        return OPEN if block.place.article else BAD
    if size < SHORT and not block.place.article and _NOTICE.fullmatch(block.text):
        return BAD
    if not listed:
        # Scripts with many bytes a letter say more with fewer.
        size = len(block.text.encode(errors="replace"))
        return GOOD if size > LONG or (block.place.article and size >= SHORT) else OPEN
    if size < SHORT:
        return OPEN
    stops = _stop_share(block.text)
    if stops >= MANY_STOPS:
        label = GOOD if size > LONG else OPEN
    else:
        label = OPEN if stops >= FEW_STOPS or size <= LONG else BAD
    # An article speaks for its blocks: what is in between is text, what isn't stays open.
    return min(label + 1, GOOD) if block.place.article else label


def _settle(labels: list[int], edge: int) -> list[int]:
    """Second pass: open blocks take the label of their nearest decided neighbours; ``edge`` lies beyond both ends."""
    before, last = [], (edge, -1)
    for at, label in enumerate(labels):
        last = (label, at) if label != OPEN else last
        before.append(last)
    settled, last = list(labels), (edge, len(labels))
    for at in range(len(labels) - 1, -1, -1):
        if labels[at] != OPEN:
            last = (labels[at], at)
            continue
        # Neighbours that disagree: the nearer one decides, at equal distance the text.
        (left, near), (right, far) = before[at], last
        if OPEN in (left, right):
            settled[at] = left or right
        else:
            settled[at] = left if left == right or at - near < far - at else right if far - at < at - near else GOOD
    return settled


def main_text(page: str | None) -> str:
    """The article of a page, blocks joined by one space; '' if there is none."""
    found = list(blocks(page or ""))
    body = " ".join(block.text for block in found if not block.place.beside and 2 * block.linked <= len(block.text))
    listed = not body or _stop_share(body) >= NO_STOPS
    alone = [_judge(block, listed) for block in found]
    # Names count from the outermost element on that isn't just a wrapper of the main text.
    sizes: Counter[int] = Counter()
    for block, label in zip(found, alone, strict=True):
        if label != BAD:
            sizes[block.place.named] += len(block.text) if label == GOOD else 0
    levels = sorted(sizes)
    within = list(accumulate(sizes[level] for level in levels))
    wrapper = next((level for at, level in enumerate(levels) if within[at] and WRAPPED * within[at] >= within[min(at + 1, len(levels) - 1)]), min(levels, default=0))
    labels = [BAD if block.place.named > wrapper else label for block, label in zip(found, alone, strict=True)]
    settled: list[int] = []
    for article, group in groupby(range(len(found)), key=lambda at: found[at].place.article):
        places = list(group)
        part = [labels[at] for at in places]
        if article and GOOD in part:
            settled += _settle(part, OPEN)
        else:  # Links without a text around them are a list of links.
            settled += [BAD if found[at].linked > LINKED * len(found[at].text) else labels[at] for at in places]
    if GOOD not in settled:
        return " ".join(block.text for block, label in zip(found, settled, strict=True) if label == OPEN)
    return " ".join(block.text for block, label in zip(found, _settle(settled, BAD), strict=True) if label == GOOD)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): page_id, url, text and n_chars.  Null html counts as empty."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(page) for page in batch.pop("html")]
            batch["n_chars"] = batch["text"].str.len().astype("int64")
            yield batch

    types = {field.name: field.dataType.simpleString() for field in pages.schema}
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {types['page_id']}, url string, text string, n_chars long"
    )
