"""The main text of web pages, without menus, adverts, comments and the rest.

Parser events cut a page into lines (blocks of text). A line's ratio of text to
tags, smoothed over its neighbours, says whether it lies in running text; lines
above a threshold form clusters. The element that holds most of the clusters is
the article, and all its lines are returned, short ones included.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.words import blocks

#: Elements that hold no text of an article, wherever they stand.
BOILERPLATE_TAGS = frozenset(
    "applet aside audio button canvas datalist dialog footer form head iframe map menu nav noframes noscript object script select"
    " style svg template textarea title video".split()
)
#: Words in a class or id, and roles, that mark the same kinds of content.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs captcha comment comments complementary"
    " consent contentinfo cookie cookies copyright dialog disqus footer form gdpr login menu modal nav navbar navigation newsletter"
    " notice notices notification overlay pager pagination popup promo promoted promotion recommendations recommended related replies"
    " respond search share sharing sidebar signup social sponsor sponsored sponsors subscribe toolbar topbar trending widget".split()
)
#: Elements that begin and end a line.
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup"
    " html legend li main ol p pre section summary table tbody tfoot thead tr ul".split()
) | BOILERPLATE_TAGS
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(["article", "main"])
#: An element also ends where one of these begins inside the given parent, as in browsers.
ENDS_AT = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"})}
ENDS_PARAGRAPH = ({"p"}, BLOCK_TAGS - {"p"})
#: Weights of a line and its neighbours: a Gaussian with a deviation of one line.
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
#: The part of all clustered text that an element must hold to be entered, for articles and other elements.
ARTICLE_SHARE, ELEMENT_SHARE = 0.5, 0.8

_NAME = re.compile(r"[a-z]+")
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class _Lines(HTMLParser):
    """Collects a page's elements and the lines of text in them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.named, self.titled = ["html"], [0], [False], [False]
        self.lines: list[tuple[str, int, int]] = []  # text, element, tags in it
        self._open = [0]
        self._text: list[str] = []
        self._count = 0
        self._aside: list | None = None  # a marked element within a line: tag, where its text begins, depth

    def end_line(self) -> None:
        if self._aside:
            del self._text[self._aside[1] :]
            self._aside = None
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._open[-1], self._count))
            self._count = 0
        self._text.clear()

    def _find(self, tags, until=frozenset()) -> int:
        """The depth of the innermost open element with one of the tags, 0 if there is none."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                return depth
            if tag in until:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS:
            self._text.append(" ")
            if tag == "hr":
                self.end_line()
            self._count += 1
            return
        named = False
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                named = named or not BOILERPLATE_NAMES.isdisjoint(_NAME.findall(value.lower()))
                if tag == "div" and "header" in _NAME.findall(value.lower()):
                    tag = "header"
            elif name == "hidden" or (name == "aria-hidden" and value == "true"):
                named = True
        self._count += 1
        if tag not in BLOCK_TAGS:
            if tag in ("td", "th"):
                self._text.append(" ")
            if self._aside and self._aside[0] == tag:
                self._aside[2] += 1
            elif named and not self._aside:
                self._aside = [tag, len(self._text), 1]
            return
        self.end_line()
        if depth := self._find(*ENDS_AT.get(tag, ENDS_PARAGRAPH)):
            del self._open[depth:]
        if tag == "h1" or tag == "main":
            for element in self._open:
                self.titled[element] = True
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.named.append(named and tag not in ("html", "body", "main"))
        self.titled.append(False)
        self._open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            if depth := self._find({tag, "header"} if tag == "div" else {tag}):
                self.end_line()
                del self._open[depth:]
        elif self._aside and self._aside[0] == tag:
            self._aside[2] -= 1
            if not self._aside[2]:
                del self._text[self._aside[1] :]
                self._aside = None

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def _page(html: str) -> _Lines:
    page = _Lines()
    page.feed(_CUT_TAG.sub("", html))
    page.close()
    page.end_line()
    return page


def _of_article(page: _Lines) -> list[bool]:
    """For each element, whether its text may belong to an article."""
    allowed, inside, heading = [True], [False], [False]
    in_header = [False]
    for i in range(1, len(page.tags)):
        tag, parent = page.tags[i], page.parents[i]
        # A name such as "has-sidebar" on the element around the whole page says nothing about its text.
        marked = tag in BOILERPLATE_TAGS or (page.named[i] and not page.titled[i])
        # Articles within an article are its readers' comments.
        comment = tag == "article" and inside[parent] and "article" in _above(page, parent)
        allowed.append(allowed[parent] and not marked and not comment)
        inside.append(inside[parent] or tag in ARTICLES)
        in_header.append(in_header[parent] or tag == "header")
        heading.append(heading[parent] or tag in HEADINGS)
    # Of a header, only the headings of an article are its text.
    return [a and (not h or (t and i)) for a, h, t, i in zip(allowed, in_header, heading, inside, strict=True)]


def _above(page: _Lines, element: int):
    while element:
        yield page.tags[element]
        element = page.parents[element]


def main_text(html: str | None) -> str:
    """The article of a page: its lines in page order, separated by an empty line."""
    page = _page(html or "")
    allowed = _of_article(page)
    own = np.array([allowed[element] for _, element, _ in page.lines], bool)
    if not own.any():
        return ""
    sizes = np.array([len(text) for text, _, _ in page.lines]) * own
    ratios = np.convolve(sizes / np.maximum(1, [tags for _, _, tags in page.lines]), SMOOTHING / SMOOTHING.sum())[2:-2]
    clustered = own & (ratios > ratios.std())
    # Text of the clusters within each element; elements come after those around them.
    held, parents = np.zeros(len(page.tags)), page.parents
    for line in np.flatnonzero(clustered):
        held[page.lines[line][1]] += sizes[line]
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element]
    within: dict[int, list[int]] = {}
    for element in range(1, len(parents)):
        if held[element]:
            within.setdefault(parents[element], []).append(element)
    article = 0
    while page.tags[article] != "article" and article in within:
        inner = max(within[article], key=lambda e: (held[e], -e))
        share = ARTICLE_SHARE if page.tags[inner] in ARTICLES else ELEMENT_SHARE
        # A title beside the running text belongs to the article as well.
        title = page.titled[article] and not page.titled[inner] and page.tags[inner] not in ARTICLES
        if held[inner] <= share * held[0] or title or page.tags[inner] in HEADINGS or page.tags[inner] == "p":
            break
        article = inner
    held_by = [article == 0]
    for element in range(1, len(parents)):
        held_by.append(element == article or held_by[parents[element]])
    chosen = own & np.array([held_by[element] for _, element, _ in page.lines])
    if page.tags[article] not in ARTICLES:
        chosen &= _near_clusters(page, clustered & chosen)
    return "\n\n".join(page.lines[i][0] for i in np.flatnonzero(chosen))


def _near_clusters(page: _Lines, clustered: np.ndarray) -> np.ndarray:
    """Lines between the first and the last clustered one, and their neighbours in the same element."""
    at = np.flatnonzero(clustered)
    near = np.zeros(clustered.size, bool)
    if at.size:
        near[at[0] : at[-1] + 1] = True
        leaf = HEADINGS | {"p", "pre", "blockquote"}
        home = [page.parents[e] if page.tags[e] in leaf else e for _, e, _ in page.lines]
        homes = {home[i] for i in at}
        near |= np.array([h in homes for h in home])
    return near


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    A page without an article, or without html, has an empty text. Repeated rows
    give repeated results, and further columns of ``pages`` are not read.
    """

    def run(batches):
        for batch in blocks(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            made = [pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), *made], ["page_id", "url", "text", "n_chars"])

    kinds = ", ".join(f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(run, f"{kinds}, text string, n_chars long")
