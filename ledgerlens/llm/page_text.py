"""The main text of web pages, found by scoring the tree of their elements.

Each paragraph gives points for its length and its commas to the element around
it, which hands half of them on to the next one, and so on. An element's points
count the less, the more of its text stands in links. The best element is kept,
with those beside it that belong to the text as well. Elements that are known by
their tag or name to hold something else, such as menus, adverts or reader
comments, are left out before.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A tag, or the start of a comment or declaration. A quoted value may hold ``>``.
MARKUP = re.compile(r"<!--|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>")
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
COMMAS = re.compile("[,،、，]")
COMMENTS_HEADING = re.compile(r"(\d+ )?((reader|user) )?(comments?|responses|replies)( \(?\d+\)?)?:?", re.I)

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s samp small span "
    "strike strong sub sup td th time tt u var wbr".split()
)
CONTAINERS = frozenset("html body main article section div center td form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that never hold a page's own text.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer head iframe map menu nav noscript object script select style svg template "
    "textarea title video xmp noembed noframes".split()
)
#: Words in the class, id or role of elements that hold something else than the text.
LEFT_OUT_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "notification overlay pager pagination popup promo promotion recommended related search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Names with one of these words describe the page around the named thing: ``has-sidebar``, ``comments-open``.
STATES = frozenset("has no with without open closed enabled disabled layout".split())
#: A ``header`` with one of these words, or within an article, is that of the text.
TEXT_NAMES = frozenset("article body content entry main post section story text".split())
#: Which open elements an opening tag ends, and where the search for them stops.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
PARAGRAPH_ENDS = {"p"}, {"table", "td", "th", "button", "object"}


@dataclass
class Element:
    tag: str
    parent: int
    block: int = 0
    """The innermost element around text here that isn't inline."""
    in_article: bool = False
    in_link: bool = False
    left_out: bool = False
    named: bool = False
    """Whether its name tells that it holds something else than the text."""
    points: float = 0.0
    size: int = 0
    linked: int = 0


@dataclass
class Page:
    """A page as elements, each after its parent, and blocks of text: (element, text, characters in links)."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def _is_named_out(attributes: str, in_article: bool) -> bool:
    found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or HIDDEN.search(found.get("style", "")):
        return True
    for name in f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}".split():
        words = {w.lower() for w in NAME_WORD.findall(name)}
        if not words & STATES and (words & LEFT_OUT_NAMES or "header" in words and not in_article and not words & TEXT_NAMES):
            return True
    return False


def read_page(html: str) -> Page:
    """Read markup as browsers do where it is broken: missing end tags are added, stray ones don't count."""
    page, pieces, linked = Page(), [], 0
    elements, stack, at = page.elements, [0], 0
    is_open: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked
        if pieces and (text := " ".join("".join(pieces).split())):
            page.blocks.append((elements[stack[-1]].block, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(tags: set[str], stop: set[str] | frozenset[str]) -> None:
        if not any(map(is_open.__getitem__, tags)):
            return
        for k in range(len(stack) - 1, 0, -1):
            tag = elements[stack[k]].tag
            if tag in tags:
                if tag not in INLINE:
                    end_block()
                is_open.subtract(elements[i].tag for i in stack[k:])
                del stack[k:]
                return
            if tag in stop:
                return

    def add(text: str) -> None:
        nonlocal linked
        if text and not elements[stack[-1]].left_out:
            text = unescape(text)
            pieces.append(text)
            linked += len(text.strip()) * elements[stack[-1]].in_link

    while found := MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        if found[0] == "<!--":
            end = html.find("-->", at - 2)
            at = end + 3 if end >= 0 else len(html)
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag in INLINE:
                close({tag}, CONTAINERS | {"p", "li", "tr", "table"} - {tag})
                pieces.append(" " * (tag in ("td", "th")))
            else:
                close({tag}, frozenset())
            continue
        if tag not in INLINE and tag not in EMPTY or tag == "hr":
            close(*PARAGRAPH_ENDS)
            end_block()
        if tag in ENDS:
            close(*ENDS[tag])
        if tag in EMPTY:
            pieces.append(" " * (tag == "br"))
            continue
        pieces.append(" " * (tag in ("td", "th")))
        above, number = elements[stack[-1]], len(elements)
        left_out = above.left_out or tag in LEFT_OUT or tag == "header" and not above.in_article
        element = Element(
            tag, stack[-1], above.block if tag in INLINE else number, above.in_article or tag == "article",
            above.in_link and tag in INLINE or tag == "a", left_out,
        )
        if not element.left_out and tag not in ("html", "body", "main") and found[3]:
            element.named = _is_named_out(found[3], above.in_article)
        elements.append(element)
        stack.append(number)
        is_open[tag] += 1
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            close({tag}, frozenset())
    add(html[at:])
    end_block()
    return page


def _settle_names(page: Page) -> None:
    """Leave out elements by their names, but none that holds the page's main element, and not all of the text."""
    elements = page.elements
    for i, text, _ in page.blocks:
        above = elements[elements[i].parent]
        if elements[i].tag in HEADINGS and above.tag in ("div", "section") and COMMENTS_HEADING.fullmatch(text):
            above.named = True
    # Some pages stand in a form as a whole.
    around = {"main": [e.tag == "main" for e in elements], "h1": [e.tag == "h1" for e in elements]}
    for holds in around.values():
        for i in range(len(elements) - 1, 0, -1):
            holds[elements[i].parent] |= holds[i]
    out = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        out[i] = out[e.parent] or not around["main"][i] and (e.named or e.tag == "form" and not around["h1"][i])
    if any(not out[i] and not elements[i].left_out for i, _, _ in page.blocks):
        for e, named in zip(elements, out):
            e.left_out |= named


def main_text(html: str | None) -> str:
    """The text of a page without what surrounds it.

    White space within a block, such as a paragraph, heading, list item or table
    row, becomes one space; blocks follow each other after an empty line. A
    missing page, or one without any text, gives an empty text.
    """
    page = read_page(html or "")
    _settle_names(page)
    elements = page.elements
    blocks = [b for b in page.blocks if not elements[b[0]].left_out]
    if not blocks:
        return ""
    for i, text, linked in blocks:
        e = elements[i]
        e.size += len(text)
        e.linked += linked
        e.points += len(COMMAS.findall(text)) + min(len(text) / 100, 3)
    for e in reversed(elements[1:]):
        above = elements[e.parent]
        above.size += e.size
        above.linked += e.linked
        above.points += e.points / 2 if e.tag in CONTAINERS else e.points

    def worth(i: int) -> float:
        return elements[i].points * (1 - elements[i].linked / max(elements[i].size, 1))

    best = max((i for i, e in enumerate(elements) if e.size and (e.tag in CONTAINERS or not i)), key=lambda i: (worth(i), i))
    least, at = worth(best) / 5, best
    while at > 0:  # the whole article, if the best element is a part of one
        best = at if elements[at].tag == "article" else best
        at = elements[at].parent
    kept = {best} | {
        i for i, e in enumerate(elements) if i and e.parent == elements[best].parent and e.size and e.linked < e.size / 3
        and (e.tag == "h1" or e.tag == elements[best].tag or worth(i) >= (least if e.tag in CONTAINERS else 1))
    }
    inside = [i in kept for i in range(len(elements))]
    for i, e in enumerate(elements[1:], 1):
        inside[i] |= inside[e.parent]
    return "\n\n".join(text for i, text, _ in blocks if inside[i])


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without its markup, but with the main text of each: text and n_chars, its characters."""
    extracted = F.udf(main_text, "string", useArrow=True)
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    return pages.select(*kept, extracted(F.col(html)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
