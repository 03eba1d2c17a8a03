"""Extract the main text of web pages by tag-path ratios.

Text blocks are grouped by their path of tags from the root.  Long blocks with much
punctuation mark the paths of running text; menus and notices have short ones.  The two
ratios of each path are smoothed along the page, multiplied and compared with a threshold.
Text on paths above it speaks for the elements around it and text on other paths against
them, each by its length.  The element that most speaks for is the content node.  Parts
inside it that more speaks against are left out, as are those whose tag or name says that
they are something else.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import bound_batches

#: A tag with its attributes, a comment, a declaration, or an unfinished one at the end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

#: Elements whose content is not markup, and is never shown as text.
RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "noembed", "xmp", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold text rather than other blocks; the article is never one of them.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "pre",
               "blockquote", "figure", "figcaption", "caption", *INLINE}
#: A start tag ends an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NOT_CONTENT = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "svg",
               "canvas", "audio", "video", "object", "fieldset"}
#: Words in class, id and role that name something other than the article.
NOT_CONTENT_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "copyright", "discussion", "disqus", "footer",
    "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "widget"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}


@dataclass
class Element:
    """An open or finished element.  What its ancestors decide is kept here, so that no
    tag has to look at all of them."""

    tag: str
    parent: Element | None = None
    skipped: bool = False
    path: int = 0
    article: Element | None = None
    #: Its text belongs to this element: itself, or for inline ones the nearest other one.
    holder: Element | None = None
    #: How much text speaks for it, less what speaks against it.
    total: float = 0.0


@dataclass
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _names(attributes: str) -> set[str]:
    return {p.lower() for m in NAMED.finditer(attributes) for p in NAME_PART.findall("".join(filter(None, m.groups())))}


def _skipped(tag: str, attributes: str, parent: Element) -> bool:
    """Whether the element's tag or name says that it isn't part of an article."""
    if parent.skipped or tag in NOT_CONTENT:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    names = _names(attributes) if attributes else set()
    # A header inside an article holds its title.
    header = tag == "header" or "header" in names and not names & CONTENT_NAMES
    return bool(names & NOT_CONTENT_NAMES) or header and parent.article is None


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, parents first, and its text blocks in order, without those in
    parts that aren't content."""
    root = Element("html")
    root.holder = root
    elements, stack, found, at = [root], [root], [], 0
    open_tags, paths = Counter(), {}
    current: Block | None = None

    def add(text: str) -> None:
        nonlocal current
        if stack[-1].skipped or not text:
            return
        if current is None:
            current = Block(stack[-1].holder)
            found.append(current)
        current.parts.append(text)
        if any(e.tag == "a" for e in stack[-3:]):
            current.linked += len(text.strip())

    def close(first: int) -> None:
        open_tags.subtract(e.tag for e in stack[first:])
        del stack[first:]

    while (m := MARKUP.search(page, at)) is not None:
        add(page[at:m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(m[1] or m[4]), m[3] or m[6] or ""
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            current = None
        if tag in VOID:
            continue
        if closing:
            if open_tags[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        ends = SIBLINGS.get(tag) or (set() if tag in INLINE else {"p"})
        open_at = next((i for i in range(len(stack) - 1, max(0, len(stack) - 8), -1) if stack[i].tag in ends), 0)
        if open_at:
            close(open_at)
        if tag == "html" or tag == "body" and open_tags["body"]:
            continue
        parent = stack[-1]
        e = Element(tag, parent, _skipped(tag, attributes, parent), paths.setdefault((parent.path, tag), len(paths) + 1))
        e.article = e if tag == "article" else parent.article
        e.holder = parent.holder if tag in INLINE else e
        open_tags[tag] += 1
        stack.append(e)
        elements.append(e)
    add(page[at:])
    for b in found:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    return elements, [b for b in found if b.text]


def path_scores(found: list[Block]) -> list[float]:
    """For each block the fused text and punctuation ratio of its path, smoothed along the page."""
    length, signs, count = Counter(), Counter(), Counter()
    for b in found:
        path = b.element.path
        length[path] += max(0, len(b.text) - b.linked)
        signs[path] += len(PUNCTUATION.findall(b.text))
        count[path] += 1
    smooth = lambda v: [(v[max(0, i - 1)] + 2 * v[i] + v[min(len(v) - 1, i + 1)]) / 4 for i in range(len(v))]
    texts = smooth([length[b.element.path] / count[b.element.path] for b in found])
    marks = smooth([signs[b.element.path] / count[b.element.path] for b in found])
    return [t * (1 + m) for t, m in zip(texts, marks)]


def main_text(page: str | None, threshold: float = 0.5) -> str:
    """The article's text, blocks in page order joined by one space; empty if there is none.

    ``threshold`` is the least score of content paths, as a share of the page's mean.
    """
    elements, found = parse(page or "")
    if not found:
        return ""
    scores, sizes = path_scores(found), [len(b.text) for b in found]
    level = threshold * sum(s * n for s, n in zip(scores, sizes)) / sum(sizes)
    for b, score, n in zip(found, scores, sizes):
        b.element.total += n * (1 if score >= level else -1)
    for e in reversed(elements[1:]):
        e.parent.total += e.total
    # Of elements with the same text the innermost.
    node = max((e for e in reversed(elements) if e.tag not in TEXT_BLOCKS), key=lambda e: e.total)
    node = node.article or node

    # Parents come first, so each element can ask its own whether it is kept.
    kept = {id(node)}
    for e in elements:
        if e.parent is not None and id(e.parent) in kept and (
                e.total > 0 or e.tag in TEXT_BLOCKS or e.article is not None):
            kept.add(id(e))
    return " ".join(b.text for b, score, n in zip(found, scores, sizes)
                    if id(b.element) in kept and (score >= level or b.linked < 0.8 * n))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns ``page_id``, ``url``, ``text`` (empty if the page has none) and ``n_chars``, its
    code points, one row per input row.  A null page counts as empty; unclosed and
    cut-off markup is read as far as it goes.
    """
    bound_batches(pages.sparkSession)

    def run(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
