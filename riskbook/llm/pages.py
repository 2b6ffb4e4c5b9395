"""The main text of web pages, found by the text that their tag paths carry.

A page is read into blocks of text, each with the path of tags from the root to
it. Menus, forms, notices and the like name themselves by their tags or classes
and go first. For every path the text and the punctuation of its blocks are added
up and divided by the number of blocks: running text has much of both, labels and
links have little. The two ratios are smoothed along the page and multiplied, and
the paths above the page's own spread mark the content. What is returned is all
text of the element that holds these paths, short lines and lists included.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.tables import read_table

#: A tag with its attributes, or the start of a comment or declaration. An
#: unfinished tag ends with the page, so every match moves on and none is retried.
MARKUP = re.compile(
    r"""<(?:(?P<comment>!--)|[!?][^>]*+>?|/(?![A-Za-z])[^>]*+>?|(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)"""
    r"""(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？،؟।]")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup and no text of the page.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I)
       for tag in "script style title textarea iframe noframes xmp noembed".split()}
INLINE = set("""a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i img ins kbd
    label mark noscript object q rp rt ruby s samp select small span strike strong sub sup svg template time tt u
    var video wbr""".split())
#: Elements that a sibling ends which starts without an end tag before it.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}
#: Elements that are never main text, and words in a class, id or role that say so.
ASIDE_TAGS = set("""nav aside footer form noscript template button select svg canvas audio video object dialog
    menu""".split())
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising alert aside breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright discussion disqus feedback footer gdpr
    login menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo
    promoted promotion recommended related replies respond responses search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())
HEADER_WORDS = {"header", "masthead", "banner"}
MAIN_TAGS = {"article", "main"}
MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}


@dataclass
class Element:
    """An element: where it stands, its tag path, and what its tag and names say."""

    tag: str
    parent: int
    path: int
    aside: int = 0  # the nearest element, from here up, that is set aside
    fixed: bool = False  # whether one of those is sure not to hold the page's content
    main: bool = False  # marked as main content
    around: tuple[list[str], int] | None = None  # the text that an inline element interrupts


@dataclass
class Page:
    """The blocks of a page in order, and its elements from the root down."""

    elements: list[Element] = field(default_factory=lambda: [Element("", 0, 0)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links
    wrappers: set[int] = field(default_factory=set)  # elements set aside that hold the page's title after all


def _role(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element is set aside, is a header, and is marked as main content."""
    words = {w.lower() for m in NAMED.finditer(attributes) for w in WORDS.findall(m[1] or m[2] or m[3] or "")} \
        if attributes else set()
    main = tag in MAIN_TAGS or not words.isdisjoint(MAIN_WORDS)
    header = tag == "header" or not main and not words.isdisjoint(HEADER_WORDS)
    aside = header or tag in ASIDE_TAGS or not words.isdisjoint(ASIDE_WORDS) or bool(
        attributes and HIDDEN.search(attributes))
    return aside and tag not in ("html", "body", "main"), header, main


def _unwrap(page: Page, number: int) -> None:
    """Take back the setting aside of an element and all around it."""
    while number and number not in page.wrappers:
        page.wrappers.add(number)
        number = page.elements[page.elements[number].parent].aside


def read_page(html: str) -> Page:
    """Blocks and elements of a page, in time linear in its length. Unclosed and
    misplaced tags are mended as browsers do, as far as it matters to blocks."""
    page, stack, open_tags = Page(), [0], Counter()
    paths: dict[tuple[int, str], int] = {}
    parts, linked, in_link, at = [], 0, False, 0
    titles = {"main", "h1"}  # the first of each tells where the page's content is

    def end_block():
        nonlocal parts, linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            page.blocks.append((stack[-1], text, linked))
        parts, linked = [], 0

    def close():
        nonlocal parts, linked
        end_block()
        closed = page.elements[stack.pop()]
        open_tags[closed.tag] -= 1
        parts, linked = closed.around or ([], 0)

    while found := MARKUP.search(html, at):
        if found.start() > at:
            parts.append(html[at:found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        if found["comment"]:
            stop = html.find("-->", found.start() + 2)
            at = stop + 3 if stop >= 0 else len(html)
        tag, ends = (found["tag"] or "").lower(), found["end"]
        if tag in RAW and not ends:
            stop = RAW[tag].search(html, at)
            at = stop.end() if stop else len(html)
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not ends
        elif ends:
            if open_tags[tag]:
                while page.elements[stack[-1]].tag != tag:
                    close()
                close()
            elif tag == "p":
                end_block()
        elif tag and tag not in RAW:
            inline = tag in INLINE or "-" in tag
            aside, header, main = _role(tag, found["rest"])
            if tag in VOID or inline and not aside:
                if tag == "hr":
                    end_block()
                continue  # plain inline tags shape neither blocks nor paths
            around = None
            if inline:
                around, parts, linked = (parts, linked), [], 0
            else:
                end_block()
                while page.elements[stack[-1]].tag == "p" or page.elements[stack[-1]].tag in SIBLINGS.get(tag, ()):
                    close()
            if tag == "header" and (open_tags["article"] or open_tags["main"]):
                aside = False  # an article's own header holds its title
            number, above = len(page.elements), page.elements[stack[-1]]
            if tag in titles and not above.fixed:
                titles.remove(tag)
                _unwrap(page, above.aside)
            path = paths.setdefault((above.path, tag), len(paths) + 1)
            fixed = above.fixed or aside and (header or tag in ASIDE_TAGS and tag != "form")
            page.elements.append(Element(
                tag, stack[-1], path, number if aside else above.aside, fixed, main, around))
            stack.append(number)
            open_tags[tag] += 1
    parts.append(html[at:])
    while len(stack) > 1:
        close()
    end_block()
    return page


def content_paths(blocks: list[tuple[int, int, int]]) -> set[int]:
    """Paths that carry running text, for blocks (path, characters, punctuation)."""
    path, size, marks = np.array(blocks).T
    _, at, count = np.unique(path, return_inverse=True, return_counts=True)
    ratios = [np.bincount(at, values)[at] / count[at] for values in (size, marks + 1)]
    smooth = [np.convolve(np.pad(r, 1, mode="edge"), [0.1, 0.8, 0.1], mode="valid") for r in ratios]
    fused = smooth[0] * smooth[1]
    mean = np.bincount(at, fused) / count
    return set(path[(mean >= min(fused.std(), mean.max()))[at]].tolist())


def main_text(html: str | None) -> str:
    """The main text of one page, a line for each block; empty if there is none."""
    page = read_page(html or "")
    elements = page.elements
    dropped = [False] * len(elements)
    for number, element in enumerate(elements):
        dropped[number] = dropped[element.parent] or element.aside == number > 0 and number not in page.wrappers
    blocks = [block for block in page.blocks if not dropped[block[0]]]
    if not blocks:
        return ""
    chosen = content_paths([(elements[e].path, len(text), len(PUNCTUATION.findall(text))) for e, text, _ in blocks])
    # The smallest element that holds every block on a chosen path; then the
    # outermost one around it that is marked as main content.
    held = [0] * len(elements)
    for element, _, _ in blocks:
        held[element] += elements[element].path in chosen
    wanted = sum(held)
    for number in range(len(elements) - 1, 0, -1):
        held[elements[number].parent] += held[number]
    root = max(number for number, n in enumerate(held) if n == wanted)
    around, marked = root, 0
    while around:
        marked = around if elements[around].main else marked
        around = elements[around].parent
    root = marked or root
    inside = [False] * len(elements)
    for number, element in enumerate(elements):
        inside[number] = number == root or number > 0 and inside[element.parent]
    # Outside marked content, lists of links on other paths are menus.
    return "\n".join(text for element, text, linked in blocks if inside[element] and (
        marked or elements[element].path in chosen or 2 * linked < len(text)))


def extracted_text(html: Column | str) -> Column:
    """The main text of a column of pages; empty for null."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract_batch, "string", F.ArrowUDFType.SCALAR)(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with column ``text``, replacing one of that name.

    Null, empty and textless pages give an empty text; repeated rows give the same
    text; an empty table stays empty.
    """
    return pages.withColumn("text", extracted_text("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its address, its main text and the length of that in characters."""
    found = extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
