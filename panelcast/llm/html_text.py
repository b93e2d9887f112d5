"""Main text of web pages by tag-path ratios.

A page is read as text blocks, each under its path of tags from the root. For every path
the length of its text, its punctuation and its link text give a ratio. The ratios are
added up over the elements of the page, weighted by what their tags and class names say, and
the element that holds most of the sum is the main one. Short blocks in it share its standing;
blocks elsewhere are judged by the best ratio near them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import without
from panelcast.sources.io import table_path

#: Blocks that score below this share of the best are left out.
THRESHOLD = 0.2
#: Weight of text in an article or main element, and under a name that marks something else.
IN_MAIN = 2.0
NAMED_ASIDE = 0.02

#: Quotes hold an attribute's value only right after an equals sign; elsewhere in a tag they are plain characters.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z|[^<]+|<""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements within a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template textarea iframe object svg math title select option button".split())
_UNSEEN_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE) for tag in UNSEEN}
#: Elements, and words in class names, ids and roles, that mark something else than the main text.
ASIDE = frozenset("head nav header footer aside dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies discussion disqus "
    "footer header menu nav navbar navigation newsletter notice notices popup promo reactions related replies responses "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = frozenset(["article", "main"])
#: Elements that can hold a whole text; lists, tables and quotes are parts of one.
HOLDERS = frozenset(["", "html", "body", "main", "article", "section", "div", "form", "td", "center"])
PAGE = frozenset(["", "html", "body"])
#: An open element of these ends where another of its group starts, or a larger block around it ends.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Element:
    """An element of a page. Sums over the blocks in it are passed up to its parent once, so depth costs nothing."""

    __slots__ = ("parent", "tag", "path", "weight", "blocks", "mass", "peak", "in_main", "around", "standing", "near")

    def __init__(self, parent: Element | None, tag: str, attributes: str, paths: dict[tuple[int, str], int]) -> None:
        names = {n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}
        named = tag not in PAGE and (tag == "form" or any(n in ASIDE_NAMES or ASIDE_NAMES & set(re.split("[_-]+", n)) for n in names))
        self.parent, self.tag = parent, tag
        #: Number of the path of tags from the root; elements with telling names have paths of their own.
        self.path = paths.setdefault((parent.path if parent else -1, f"!{tag}" if named else tag), len(paths))
        self.weight = 0.0 if tag in ASIDE else NAMED_ASIDE if named else 1.0
        self.in_main = tag in MAIN or (parent is not None and parent.in_main)
        self.blocks, self.mass, self.peak = 0, 0.0, 0.0


Block = tuple[Element, str, int]


def blocks(html: str) -> tuple[list[Block], list[Element]]:
    """The text blocks of a page in order: element, text with single spaces, and characters of it in links; and all elements.

    Unclosed and stray tags are taken as browsers do in the common cases: a paragraph
    ends where the next block starts, an end tag closes what is open inside it, and one
    without a start is ignored.
    """
    paths: dict[tuple[int, str], int] = {}
    out, path, text, linked, in_link, at = [], [Element(None, "", "", paths)], [], 0, False, 0
    elements, open_tags = [path[0]], Counter()

    def close(n: int) -> None:
        for e in path[n:]:
            open_tags[e.tag] -= 1
        del path[n:]

    def flush():
        nonlocal linked
        block = " ".join("".join(text).split())
        if block:
            out.append((path[-1], block, min(linked, len(block))))
        text.clear()
        linked = 0

    while at < len(html):
        m = _TOKEN.match(html, at)
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                piece = unescape(m[0])
                text.append(piece)
                linked += len(piece) if in_link else 0
            continue
        ends, attributes = bool(m[1] or m[4]), m[3] or m[6] or ""
        if tag in UNSEEN:
            if not ends and not attributes.endswith("/"):
                # What is inside need not be HTML: only the element's own end tag counts.
                end = _UNSEEN_END[tag].search(html, at)
                at = end.end() if end else len(html)
        elif tag == "br":
            text.append(" ")
        elif tag in INLINE:
            in_link = not ends if tag == "a" else in_link
        elif ends:
            if open_tags[tag]:
                flush()
                close(next(i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag))
        else:
            flush()
            if path[-1].tag == "p":
                close(-1)
            if path[-1].tag in SELF_CLOSING.get(tag, ()):
                close(-1)
            if tag not in VOID and not attributes.endswith("/"):
                path.append(Element(path[-1], tag, attributes, paths))
                elements.append(path[-1])
                open_tags[tag] += 1
    flush()
    return out, elements


def path_ratios(found: list[Block]) -> list[tuple[float, bool]]:
    """For each block, its path's unlinked characters a block, raised by punctuation; and whether the path is mostly links."""
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for e, text, linked in found:
        s = sums[e.path]
        for i, value in enumerate((1, len(text), sum(map(text.count, ".,;:!?")), linked)):
            s[i] += value
    ratio = {p: ((length - linked) / n * (1 + marks / n), 2 * linked > length) for p, (n, length, marks, linked) in sums.items()}
    return [ratio[e.path] for e, _, _ in found]


def block_scores(found: list[Block], elements: list[Element]) -> list[float]:
    """A score from 0 to 1 for each block of a page. Elements come parents first."""
    ratios = path_ratios(found)
    _pass_down_weights(elements)
    for (e, _, _), (ratio, _) in zip(found, ratios):
        e.blocks += 1
        # Text that is all links still counts a little in an article.
        e.mass += (ratio * IN_MAIN + 1 if e.in_main else ratio) * e.around
    for e in reversed(elements[1:]):
        e.parent.blocks += e.blocks
        e.parent.mass += e.mass
    root = elements[0]
    if not root.mass:
        return [0.0] * len(found)
    # Elements with more than half of the sum lie within each other. They are not beside the text, whatever their names.
    most = [e for e in elements if 2 * e.mass > root.mass]
    for e in most:
        e.weight = 1.0
    _pass_down_weights(elements)
    holders = [e for e in most if e.tag in HOLDERS and e.blocks > 1] or most[:1]
    mains = [e for e in most if e.tag == "main"]
    main = next((e for e in most if e.tag == "article"), mains[-1] if mains else holders[-1])
    for (e, _, _), (ratio, _) in zip(found, ratios):
        e.peak = max(e.peak, ratio * e.around)
    for e in reversed(elements[1:]):
        e.parent.peak = max(e.parent.peak, e.peak)
    around_main = set(most)
    for e in elements:
        # Articles within the main element stand for themselves.
        e.standing = main.tag not in PAGE and (e is main or (e.parent is not None and e.parent.standing and e.tag != "article"))
        e.near = e if e.parent is None or e.tag == "article" or e.tag in HOLDERS and e.blocks > 1 else e.parent.near

    def score(e: Element, ratio: float, links: bool) -> float:
        """1 in the main element, else half of the best ratio in the nearest element that can hold a text.

        What is around a main article doesn't share its ratio.
        """
        if e.standing:
            return 1.0
        if links or not root.peak:
            return 0.0
        return (ratio if main.tag in MAIN and e.near in around_main else e.near.peak) / root.peak / 2

    return [score(e, ratio, links) * e.around for (e, _, _), (ratio, links) in zip(found, ratios)]


def _pass_down_weights(elements: list[Element]) -> None:
    """Set ``around``, the product of the weights from the root to each element."""
    for e in elements:
        e.around = e.weight * (e.parent.around if e.parent else 1.0)


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, one to a line; empty if there are none."""
    found, elements = blocks(html or "")
    return "\n".join(text for (_, text, _), score in zip(found, block_scores(found, elements)) if score >= THRESHOLD)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; an input column of that name is replaced. Null pages give empty texts."""

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(h) for h in column.to_pylist()], pa.string())

    return without(pages, "text").withColumn("text", F.arrow_udf(extract, "string")(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the whole table."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
