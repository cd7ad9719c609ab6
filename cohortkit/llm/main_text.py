"""The main text of web pages, by composite text density.

A page becomes a light tree of elements. Menus, forms and the like are left out, and so are parts named as adverts or
comments if there is other prose. Further names of boilerplate (widget, related, share) are also given to real text: they
remove a part only if it has little text or mostly links, and else lower its score. Every other element gets its characters
per tag, scaled down the more of them are links, and the element whose children have the largest sum of densities is the
article, up to the outermost ``article`` element around it. Along its path to the body, headings and lead paragraphs before
it join, and other parts if they are long and at least as dense as the path's thinnest element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortkit.llm.text_blocks import arrow_map
from cohortkit.llm.word_tokens import slices

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
TAG_REST = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template xmp".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
             "strike strong sub sup time tt u var wbr label".split())
SKIPPED = RAW | set("head nav aside form button select option svg canvas object audio video dialog menu footer".split())
HEAD_PARTS = set("title style script meta link base noscript template".split())
ROLES = set("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar toolbar".split())
FOREIGN = set("ad ads advert adverts advertisement advertising adsbygoogle adsense adslot adunit "
              "comment comments disqus replies responses respond cookie cookies consent gdpr newsletter".split())
BOILERPLATE = FOREIGN | set("banner sponsor sponsored promo promotion sidebar notice notices notification subscribe subscription "
                            "popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs footer share sharing social "
                            "related recommended bio widget toolbar login signup pagination pager masthead skip".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | set("p blockquote pre".split())
LITTLE_TEXT = 100  # characters outside links
# An opening tag ends these open elements, down to the given boundary.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
             "option": ({"option"}, {"select"})}


class Element:
    """An element with its parts in order: texts and child elements."""

    __slots__ = ("tag", "attributes", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "skipped",
                 "names", "in_article", "prose", "prose_chars", "headline")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.attributes, self.parent, self.parts = tag, attributes, parent, []
        self.skipped, self.names = False, frozenset()
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))
        self.clear()

    def clear(self) -> None:
        self.chars = self.tags = self.link_chars = self.link_tags = self.prose_chars = 0
        self.density, self.prose, self.headline = 0.0, True, False

    @property
    def plain(self) -> int:
        """Characters outside links."""
        return self.chars - self.link_chars

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element) and not p.skipped]


def next_tag(page: str, position: int, quotes: bool) -> tuple[int, int, bool, str, str, bool] | None:
    """The first tag from ``position`` on: start, end, whether it closes, name, attributes, and the next call's ``quotes``.

    Comments and declarations have no name. A tag that never ends is text. Once a quote never ends, quotes are ignored, so
    that no more than one search runs to the end of the page.
    """
    start = page.find("<", position)
    while start >= 0:
        if match := TAG.match(page, start):
            rest = TAG_REST.match(page, match.end()) if quotes else None
            end = rest.end() if rest else page.find(">", match.end()) + 1
            return (start, end, bool(match[1]), match[2].lower(), page[match.end():end - 1], rest is not None) if end else None
        if page.startswith(("<!", "<?", "</"), start):
            close = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(close, start + 2)
            return start, end + len(close) if end >= 0 else len(page), False, "", "", quotes
        start = page.find("<", start + 1)
    return None


def parse(page: str) -> tuple[Element, list[Element]]:
    """The page's tree and its elements in document order. Elements left open end with their parent."""
    root = Element("html", "", None)
    at, position, elements, open_tags = root, 0, [root], Counter()

    def leave(element: Element) -> None:
        """End ``element`` and all that is open in it."""
        nonlocal at
        while at is not element.parent:
            open_tags[at.tag] -= 1
            at = at.parent

    def close(names: set[str], limits: set[str]) -> None:
        if not any(open_tags[name] for name in names):
            return
        node, outermost = at, None
        while node.parent is not None and node.tag not in limits:
            if node.tag in names:
                outermost = node
            node = node.parent
        if outermost:
            leave(outermost)

    quotes = True
    while found := next_tag(page, position, quotes):
        start, end, closing, name, attributes, quotes = found
        if start > position:
            at.parts.append(page[position:start])
        position = end
        if not name or name == "html":
            continue
        if closing:
            if open_tags[name]:
                node = at
                while node.tag != name:
                    node = node.parent
                leave(node)
            continue
        if name not in INLINE:
            close({"p"}, {"table", "td", "th", "article", "section", "div", "main", "body", "li", "blockquote"})
        if name in CLOSED_BY:
            close(*CLOSED_BY[name])
        if name not in HEAD_PARTS:
            close({"head"}, {"body"})
        element = Element(name, attributes, at)
        at.parts.append(element)
        elements.append(element)
        if name in RAW:
            closed = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, position)
            position = closed.end() if closed else len(page)
        elif name not in VOID:
            at = element
            open_tags[name] += 1
    at.parts.append(page[position:])
    return root, elements


def is_boilerplate(element: Element, holds_article: bool) -> bool:
    """Whether the element's tag, role or style rules it out; notes which names of boilerplate it has."""
    tag = element.tag
    if tag in SKIPPED:
        return True
    if tag == "header" and not element.in_article:
        return not holds_article
    if not element.attributes.strip():
        return False
    found = {k.lower(): html.unescape(v.strip("\"'")).lower() for k, v in ATTRIBUTE.findall(element.attributes)}
    if "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")):
        return True
    if holds_article or tag in ("body", "main"):
        return False
    names = set(re.split(r"[^a-z0-9]+", found.get("class", "") + " " + found.get("id", "")))
    element.names = names & BOILERPLATE
    return found.get("role") in ROLES


def is_named_boilerplate(element: Element, page: Element) -> bool:
    """Whether a measured element's names rule it out, given its text and the rest of the page."""
    if not element.names or element.headline:
        return False
    if element.names & FOREIGN and page.prose_chars - element.prose_chars >= LITTLE_TEXT:
        return True
    if 2 * element.chars > page.chars or element.tag == "article" or element.names == {"widget"} and is_prose(element):
        return False
    return element.plain < max(LITTLE_TEXT, page.plain / 10) or 2 * element.link_chars > element.chars


def is_prose(element: Element) -> bool:
    """Whether all text of a measured element is in headings and paragraphs, with few links."""
    return element.prose and element.chars > 0 and 4 * element.link_chars <= element.chars


def measure(elements: list[Element]) -> None:
    """Characters, tags and densities of all elements, children first."""
    for e in elements:
        e.clear()
    for e in reversed(elements):
        if e.skipped:
            continue
        own = sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        e.chars += own
        if e.tag in PROSE:
            e.prose, e.prose_chars, e.headline = True, e.plain, e.tag == "h1" or e.headline
        elif own:
            e.prose = False
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent is not None:
            up = e.parent
            up.chars, up.tags = up.chars + e.chars, up.tags + e.tags + 1
            up.link_chars, up.link_tags = up.link_chars + e.link_chars, up.link_tags + e.link_tags
            up.prose_chars, up.headline = up.prose_chars + e.prose_chars, up.headline or e.headline
            up.prose = up.prose and (e.prose or not e.chars)
    page = elements[0]
    linked = page.link_chars / max(1, page.chars)
    for e in elements:
        if e.chars:
            tags, plain = max(1, e.tags), max(1, e.chars - e.link_chars)
            base = math.log(e.chars / plain * e.link_chars + linked * e.chars + math.e)
            value = max(1.0, e.chars / max(1, e.link_chars) * tags / max(1, e.link_tags))
            e.density = e.chars / tags * (math.log(value) / math.log(base) if base > 1 else math.log(value) + 1)
            if e.names:
                e.density /= 2


def drop_link_sections(article: Element) -> None:
    """Leave out the article's sections that have a heading over little but links."""
    waiting = article.children()
    while waiting:
        e = waiting.pop()
        if e.tag in ("div", "section") and e.link_tags > 1 and any(c.tag in HEADINGS for c in e.children()) \
                and 2 * e.link_chars > e.chars - sum(c.chars for c in e.children() if c.tag in HEADINGS):
            e.skipped = True
        else:
            waiting += e.children()


def drop_neighbours(article: Element) -> None:
    """Leave out what stands beside the article's path to the root and isn't part of it."""
    path = [article]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min((e.density for e in path if e.tag != "html"), default=0.0)
    headed = False
    for below, holder in reversed(list(zip(path, path[1:]))):
        before, kept = True, []
        for part in holder.parts:
            if part is below:
                before = False
            elif isinstance(part, str):
                if part.strip() and len(part.strip()) < LITTLE_TEXT:
                    continue
            elif not part.skipped and part.chars:
                heading = part.tag in HEADINGS or part.prose and all(c.tag in HEADINGS for c in part.children())
                if before and heading and is_prose(part):
                    headed = True
                elif not (is_prose(part) and before and headed
                          or is_prose(part) and part.tag in PROSE and part.plain >= LITTLE_TEXT
                          or 4 * part.plain >= article.plain and part.density >= threshold):
                    continue
            kept.append(part)
        holder.parts = kept


def block_texts(element: Element) -> list[list[str]]:
    """The texts below ``element`` by block; every element that isn't inline begins and ends a block."""
    blocks: list[list[str]] = [[]]
    waiting: list = [element]
    while waiting:
        part = waiting.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.skipped:
            edge = [] if part.tag in INLINE else [None]
            waiting += [*edge, *reversed(part.parts), *edge]
    return blocks


def main_text(page: str | None) -> str:
    """The page's article: one line a block, white space within it as single spaces. Empty if there is none."""
    if not page:
        return ""
    root, elements = parse(page)
    article_holders: set[int] = set()
    for e in elements:
        if e.tag in ("article", "main"):
            node = e.parent
            while node is not None and id(node) not in article_holders:
                article_holders.add(id(node))
                node = node.parent
    for e in elements:
        e.skipped = e.parent is not None and (e.parent.skipped or is_boilerplate(e, id(e) in article_holders))
    measure(elements)
    if any(e.names for e in elements):
        for e in elements:
            e.skipped = e.skipped or e.parent is not None and (e.parent.skipped or is_named_boilerplate(e, root))
        measure(elements)
    best = max((e for e in elements if not e.skipped), key=lambda e: sum(c.density for c in e.children()))
    if not best.children():
        best = max((e for e in elements if not e.skipped), key=lambda e: e.density)
    while best.tag in INLINE:
        best = best.parent
    node = best
    while node is not None:
        best, node = node if node.tag == "article" else best, node.parent
    drop_link_sections(best)
    drop_neighbours(best)
    blocks = block_texts(root)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of its ``source`` column, which is dropped; a ``text`` column is replaced.

    Null and empty pages, and pages without text, have an empty text. Repeated rows and columns of any other name are kept; an
    empty table stays empty. Time grows in proportion to a page's length, also where tags are left open.
    """
    others = [c for c in pages.columns if c not in (source, "text")]
    pages = pages.select(*others, F.col(source).cast("string"))

    def run(batch):
        for row, texts in slices(batch.column(len(others))):
            part = batch.slice(row, len(texts))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([main_text(t) for t in texts], pa.string())],
                                             names=[*others, "text"])

    return arrow_map(pages, run, StructType([*pages.schema.fields[:-1]]).add("text", StringType()))
