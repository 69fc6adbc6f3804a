"""Extract the main text of web pages by composite text density.

Parts that pages label as something else (menus, notices, adverts, forms, comments
and the like) are set aside first. Every other element gets a density: its
characters per tag, weighed down by the share of both that belongs to links. The
sum of its children's densities tells how much dense text an element gathers, and
the element with the highest sum is taken for the text. The lowest density on its way up to
the body is the threshold: where another child of an element on that way is as
dense, the text goes on there, and the outermost such element takes its place. An
``article`` or ``main`` element around the densest one needs no such search.

Pages are judged one by one, in one pass over each; nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that run within a line of text. All others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no mark-up.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that never hold the text of an article.
ASIDE = frozenset("nav footer aside form script style noscript template iframe svg math object canvas button select textarea title dialog menu".split())
LANDMARKS = frozenset(("article", "main"))
#: An element that ends when one of these begins.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements in which others of the same kind may be open further out.
NESTING = frozenset("ul ol dl table select".split())

#: Words in ``class``, ``id`` and ``role`` that label a part as something else than the text.
LABELS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|banner|notices?|newsletter|subscribe|signup|comments?|commentlist|disqus|"
    r"respond|replies|sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|share|sharing|social|related|popup|modal|"
    r"overlay|dialog|login|search|toolbar|pagination|pager)(?![a-z])"
)
LABELLED = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?<![^\s"'/])hidden(?![^\s=/>])""", re.I)

#: A comment, a tag with its attributes, or a declaration. What is never closed runs to the end.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.S,
)
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}


class Page:
    """The elements of a page in the order in which they begin, and its pieces of text."""

    def __init__(self, html: str):
        self.tag, self.parent, self.aside, self.end = ["body"], [0], [False], [0]
        self.pieces: list[tuple[int, str] | None] = []
        self.stack, self.open = [0], Counter()
        at = 0
        while found := MARKUP.search(html, at):
            self.text(html[at : found.start()])
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if found[1]:
                self.close(tag)
                continue
            self.begin(tag, found[3])
            if tag in RAW:
                end = RAW_END[tag].search(html, at)
                at = end.start() if end else len(html)
        self.text(html[at:])
        self.close_to(0)

    def text(self, text: str) -> None:
        if text:
            self.pieces.append((self.stack[-1], unescape(text)))

    def begin(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag not in INLINE:
            self.pieces.append(None)
            if self.open["p"]:
                self.close("p")
            enders = ENDED_BY.get(tag, ())
            if any(self.open[e] for e in enders):
                for depth in range(len(self.stack) - 1, 0, -1):
                    outer = self.tag[self.stack[depth]]
                    if outer in enders:
                        self.close_to(depth)
                    if outer in enders or outer in NESTING:
                        break
        if tag in EMPTY:
            return
        node = len(self.tag)
        self.tag.append(tag)
        self.parent.append(self.stack[-1])
        self.end.append(node)
        self.aside.append(tag in ASIDE or bool(attributes) and labelled_aside(attributes))
        self.stack.append(node)
        self.open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append(None)
        if self.open[tag]:
            depth = len(self.stack) - 1
            while self.tag[self.stack[depth]] != tag:
                depth -= 1
            self.close_to(depth)

    def close_to(self, depth: int) -> None:
        """End all elements from the one at ``depth`` of the stack inwards."""
        for node in self.stack[depth:]:
            self.end[node] = len(self.tag) - 1
            self.open[self.tag[node]] -= 1
        del self.stack[depth:]


def labelled_aside(attributes: str) -> bool:
    """Whether the attributes of a tag label its content as something else than the text."""
    labels = (" ".join(groups) for groups in LABELLED.findall(attributes))
    return bool(HIDDEN.search(attributes)) or any(LABELS.search(label.lower()) for label in labels)


def set_aside(page: Page) -> list[bool]:
    """For each element whether it lies in a part that doesn't belong to the text.

    A ``header`` does belong to the text within an ``article`` or ``main`` element,
    and so does a form around one.
    """
    around = [tag in LANDMARKS for tag in page.tag]
    for node in range(len(page.tag) - 1, 0, -1):
        around[page.parent[node]] |= around[node]
    aside, within = [False], [False]
    for node in range(1, len(page.tag)):
        tag, parent = page.tag[node], page.parent[node]
        within.append(within[parent] or tag in LANDMARKS)
        own = page.aside[node] and not (tag in ("form", "main") and around[node]) or tag == "header" and not within[node]
        aside.append(aside[parent] or own)
    return aside


def densities(page: Page, aside: list[bool]) -> list[float]:
    """Composite text density of every element; 0 where there is no text."""
    size = len(page.tag)
    chars, link_chars, tags, link_tags, linked = [0] * size, [0] * size, [0] * size, [0] * size, [False] * size
    for node in range(1, size):
        linked[node] = linked[page.parent[node]] or page.tag[node] == "a"
    for piece in page.pieces:
        if piece and not aside[piece[0]]:
            length = len("".join(piece[1].split()))
            chars[piece[0]] += length
            link_chars[piece[0]] += length * linked[piece[0]]
    for node in range(size - 1, 0, -1):
        if not aside[node]:
            parent = page.parent[node]
            chars[parent] += chars[node]
            link_chars[parent] += link_chars[node]
            tags[parent] += tags[node] + 1
            link_tags[parent] += link_tags[node] + (page.tag[node] == "a")
    found = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags):
        if not c:
            found.append(0.0)
            continue
        t, lt, links = max(t, 1), max(lt, 1), max(lc, 1)
        base = math.log(c / max(c - lc, 1) * links + link_chars[0] / chars[0] * c + math.e)
        found.append(c / t * math.log(max(c / links * t / lt, 1)) / math.log(base))
    return found


def text_element(page: Page, aside: list[bool]) -> int:
    """The element that holds the text of the page."""
    density = densities(page, aside)
    sums, children = [0.0] * len(density), [0] * len(density)
    for node in range(len(density) - 1, 0, -1):
        sums[page.parent[node]] += density[node]
        children[page.parent[node]] += 1
    sums = [s if n else d for s, n, d in zip(sums, children, density)]
    best = max(range(len(sums)), key=sums.__getitem__)
    way = [best]
    while way[-1]:
        way.append(page.parent[way[-1]])
    for node in way:
        if page.tag[node] in LANDMARKS:
            return node
    threshold = min(density[node] for node in way)
    dense = Counter(page.parent[n] for n in range(1, len(density)) if density[n] >= threshold and density[n] > 0)
    # An element on the way with more than one dense child holds text beside that found so far.
    return next((node for node in reversed(way[1:]) if dense[node] > 1), best)


def main_text(html: str | None) -> str:
    """The text of a page: one line a block, white space within a block turned into single blanks."""
    page = Page(html or "")
    aside = set_aside(page)
    first = text_element(page, aside)
    blocks, block = [], []
    for piece in [*page.pieces, None]:
        if piece is None:
            if block:
                blocks.append(" ".join("".join(block).split()))
                block = []
        elif first <= piece[0] <= page.end[first] and not aside[piece[0]]:
            block.append(piece[1])
    return "\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars`` (its code points) for every row of ``pages(page_id, url, html)``.

    A null or empty page, or one without text of its own, has an empty text.
    Unclosed elements end where the mark-up of their surroundings ends them. Repeated
    rows each give one; other columns are ignored.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
