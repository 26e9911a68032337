"""Main text of web pages by composite text density.

For every block element of a page, its density is the number of characters for each tag in it, lowered where much of the
text is links.  An element's density sum adds up the densities of the blocks in it, so the element that directly holds the
article's paragraphs has a large one.  The smallest density on the path from the element with the largest sum up to the body
is the threshold: below every element that reaches it, the one with the largest sum is part of the article.

Elements that by their name or class hold menus, headers, footers, side bars, notices, adverts, forms or reader comments are
left out, unless the page's densest text stands in them: a form can wrap a whole page, and a class can say that an article has
a side bar.  Only blocks are left out: words within a sentence belong to it, whatever their element is called.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.functions.html import TolerantParser
from forumlens.llm.corpus import read_corpus

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without any text to read, and those that seldom hold a part of an article.
SILENT = frozenset("script style noscript template iframe object svg canvas head title select textarea".split())
ASIDE = frozenset("nav footer aside form button dialog menu".split())
BLOCKS = frozenset("""address article blockquote body caption center dd details dir div dl dt fieldset figcaption figure h1 h2 h3 h4 h5
h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": BLOCKS, "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}),
    "td": frozenset({"td", "th", "tr", "tbody", "tfoot"}), "th": frozenset({"td", "th", "tr", "tbody", "tfoot"}),
    "tr": frozenset({"tr", "tbody", "tfoot"}), "head": frozenset({"body"}),
}
# Elements whose inside ends nothing outside of them.
KEEPS_OPEN = frozenset("div article section table body ul ol".split())
# All that can stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can belong to an article whose main part stands next to them.
BESIDE = HEADINGS | frozenset("p blockquote pre ul ol dl table figure".split())
# Words in class, id or role that mark what surrounds an article.
SURROUNDINGS = re.compile(r"""(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|foot(?:er)?|masthead
|site-?header|page-?header|sidebar\w*|side|aside|complementary|widgets?|cookies?|consent|gdpr|notices?|newsletter|subscri\w+|signup|login|
popup|modal|overlay|share|sharing|social|related|recommend\w*|comments?|comment-?list|disqus|repl(?:y|ies)|respond|search|contentinfo|toolbar
|pagination|pager)(?![a-z])""", re.VERBOSE | re.IGNORECASE)
MAIN = frozenset({"article", "main", "body", "html"})
SPACE = re.compile(r"\s+")
# An element with this share of its parent's density sum holds the parent's text.
NEARLY_ALL = 0.9
# Stands where an element of the article ends.
LEFT = object()


class Element:
    __slots__ = ("tag", "parent", "ends", "in_article", "parts", "skipped", "marked", "chars", "tags", "link_chars", "link_tags",
                 "density", "density_sum")

    def __init__(self, tag: str, parent: "Element | None", skipped: bool = False, marked: bool = False):
        self.tag, self.parent, self.skipped, self.marked = tag, parent, skipped, marked
        # The innermost element from here up that another one's beginning can end, or that keeps those around it open.
        self.ends = self if parent is None or tag in ENDED_BY or tag in KEEPS_OPEN else parent.ends
        self.in_article = tag == "article" or parent is not None and parent.in_article
        self.parts: list[Element | str] = []


class PageTree(TolerantParser):
    """The elements of a page; what is never closed ends with its parent, and stray end tags are ignored."""

    def __init__(self, html: str | None):
        super().__init__()
        self.root = self.at = Element("html", None)
        self.open = Counter()
        self.parse_whole(html)

    def _leave(self, element: Element) -> None:
        """Go on after ``element``, which is open."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _ended_by(self, tag: str) -> Element | None:
        at = self.at.ends
        while tag not in ENDED_BY.get(at.tag, ()):
            if at.tag in KEEPS_OPEN or at.parent is None:
                return None
            at = at.parent.ends
        return at

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if self.at.tag == "head" and tag not in IN_HEAD:
            self._leave(self.at)
        while (ended := self._ended_by(tag)) is not None:
            self._leave(ended)
        # The id of a heading is made from its words, for links to it.
        marks = " ".join(v for k, v in attrs if v and (k in ("class", "role") or k == "id" and tag not in HEADINGS))
        marked = (tag in ASIDE or tag == "header" and not self.at.in_article
                  or tag in BLOCKS and tag not in MAIN and bool(marks) and SURROUNDINGS.search(marks) is not None)
        element = Element(tag, self.at, tag in SILENT or any(k == "hidden" for k, _ in attrs), marked)
        self.at.parts.append(element)
        if tag not in VOID:
            self.at = element
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("script", "style", "svg", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.open[tag]:
            at = self.at
            while at.tag != tag:
                at = at.parent
            self._leave(at)

    def handle_data(self, data):
        if self.at.tag == "head" and not data.isspace():
            self._leave(self.at)
        self.at.parts.append(data)


def _inner(element: Element) -> list[Element]:
    return [p for p in element.parts if isinstance(p, Element) and not p.skipped]


def _preorder(root: Element) -> list[Element]:
    """Elements that can hold article text, each before those below it."""
    order, todo = [], [root]
    while todo:
        order.append(todo.pop())
        todo.extend(reversed(_inner(order[-1])))
    return order


def _measure(order: list[Element]) -> None:
    """Set characters, tags, links and densities of all elements, the innermost first.  Tags that only format text
    within a block count neither as tags nor as elements of their own."""
    for e in reversed(order):
        inner = _inner(e)
        e.chars = sum(len(SPACE.sub("", p)) for p in e.parts if isinstance(p, str)) + sum(i.chars for i in inner)
        e.tags = sum(i.tags + (i.tag in BLOCKS or i.tag == "a") for i in inner)
        e.link_chars = e.chars if e.tag == "a" else sum(i.link_chars for i in inner)
        e.link_tags = 1 if e.tag == "a" else sum(i.link_tags for i in inner)
    body = order[0]
    for e in reversed(order):
        plain = max(1, e.chars - e.link_chars)
        base = math.log(e.chars / plain * e.link_chars + body.link_chars / max(1, body.chars) * e.chars + math.e)
        text_for_links = e.chars / max(1, e.link_chars) * max(1, e.tags) / max(1, e.link_tags)
        # Without any link the base would be 1; the natural logarithm is its least value here.
        e.density = e.chars / max(1, e.tags) * math.log(max(text_for_links, 1.0), max(base, math.e))
        e.density_sum = sum(_share(i) for i in _inner(e))


def _share(element: Element) -> float:
    """What an element adds to the density sum of its parent."""
    return element.density if element.tag in BLOCKS else element.density_sum


def _without_surroundings(order: list[Element]) -> list[Element]:
    """Measured elements without the marked ones, but for those around the largest density sum."""
    if not any(e.marked for e in order):
        return order
    # From the innermost element with the largest sum, go on to a single one that holds nearly all of it.
    at = max(reversed(order), key=lambda e: e.density_sum)
    while (below := max(_inner(at), key=_share, default=None)) is not None and _share(below) >= NEARLY_ALL * at.density_sum > 0:
        at = below
    while at is not None:
        at.marked = False
        at = at.parent
    for e in order:
        e.skipped = e.marked
    order = _preorder(order[0])
    _measure(order)
    return order


def _article(order: list[Element]) -> set[Element]:
    """The elements that make up the article; the innermost one where sums are equal."""
    best_below = {}
    for e in reversed(order):
        best_below[e] = max((best_below[i] for i in _inner(e)), key=lambda b: b.density_sum, default=e)
        if e.density_sum > best_below[e].density_sum:
            best_below[e] = e
    at = best_below[order[0]]
    if not at.density_sum:
        return {order[0]}
    threshold = at.density
    while at.parent is not None:
        at = at.parent
        threshold = min(threshold, at.density)
    dense = {best_below[e] for e in order if e.density >= threshold and best_below[e].density_sum}
    # All of an `article` or `main` element belongs together.  Without one, headings, paragraphs and the like beside a dense
    # element do, unless they are mostly links.
    whole = {}
    for e in order:
        whole[e] = e if e.tag in ("article", "main") else whole.get(e.parent)
    beside = {d.parent for d in dense if whole[d] is None and d.parent is not None}
    return {whole[d] or d for d in dense} | {
        e for parent in beside for e in _inner(parent) if e.tag in BESIDE and 2 * e.link_chars <= e.chars}


def _blocks(root: Element, article: set[Element]) -> list[str]:
    """Texts of the article's blocks in page order, white space within a block as one space."""
    blocks, line = [], []
    todo: list[Element | str | None] = [root]
    inside = 0
    while todo:
        part = todo.pop()
        if part is LEFT:
            inside -= 1
            continue
        if isinstance(part, str):
            if inside:
                line.append(part)
            continue
        if part is None or part.tag in BLOCKS:
            blocks.append("".join(line))
            line = []
        if part is None or part.skipped:
            continue
        if part.tag == "br":
            line.append(" ")
        if part.tag in BLOCKS:
            todo.append(None)
        if part in article:
            inside += 1
            todo.append(LEFT)
        todo.extend(reversed(part.parts))
    blocks.append("".join(line))
    return [b for b in (SPACE.sub(" ", b).strip() for b in blocks) if b]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, joined by an empty line.  Null, empty pages and pages without text give ''."""
    order = _preorder(PageTree(html).root)
    _measure(order)
    order = _without_surroundings(order)
    return "\n\n".join(_blocks(order[0], _article(order)))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with its column ``html`` replaced by ``text``."""
    kept = [f for f in pages.schema.fields if f.name != html]

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch[html]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), texts], [*(f.name for f in kept), "text"])

    return pages.mapInArrow(run, T.StructType([*kept, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
