"""Extract the main text of web pages.

A streaming parser turns a page into lines of text, one per block element. Lines rich in text for
their tags are told from the rest: the ratio is smoothed over neighbouring lines and split into two
clusters. The elements that hold the rich lines are the article. All of their text is kept, with what
lies between them and the headline before them, but for menus, notices and the like.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMOOTHING_LINES = 1.0

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without text of the article.
_DROPPED = set(
    "script style noscript template head title button select textarea input label iframe object svg canvas "
    "audio video".split()
)
# Elements beside the article, unless they turn out to hold it; so are those with the roles and names below.
_ASIDES = set("nav footer aside form menu dialog".split())
# An aside holds the article if the text outside of asides is less than this part of its own.
LITTLE_TEXT = 0.1
_DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
_DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|popup|modal|newsletter|"
    r"subscribe|sidebar|side|widget|nav|navbar|navigation|menu|breadcrumbs?|pagination|footer|masthead|share|sharing|"
    r"social|related|recommended|comments?|disqus|replies|respond|login|signup)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Words that stand beside such names where they mean a part of the page. Beside other words they may well be
# the subject of a section, as in "side-effects" or "related-work".
_PART_WORDS = set(
    "area articles bar block body bottom box buttons col column container content count footer form group header "
    "heading icons inner item items left link links list main message more news outer overlay panel post posts right "
    "row section slot stories text thread title top unit wrap wrapper".split()
)
# A section of an article whose name leaves doubt goes if this part of its text is links.
MOSTLY_LINKS = 0.5
# An element of these ends an open element of the same group, as end tags may be left out.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "select", "div", "section", "article", "body"}
_CONTAINERS = {"article", "main", "section", "div", "td", "body"}


def _dropped_name(attrs: list[tuple[str, str | None]]) -> str:
    """Whether class or id name an aside: ``sure``, ``doubtful`` or, if not, empty."""
    found = dict(attrs)
    names = f"{found.get('class') or ''} {found.get('id') or ''}"
    if not _DROPPED_NAMES.search(names):
        return ""
    for name in names.split():
        others, dropped = _DROPPED_NAMES.subn("", name)
        if dropped and all(word in _PART_WORDS or word.isdigit() for word in re.split("[_-]+", others.lower()) if word):
            return "sure"
    return "doubtful"


@dataclass
class _Element:
    tag: str
    container: int
    dropped: bool
    linked: bool


class PageLines(HTMLParser):
    """Collects a page's lines with, for each, its tags and the innermost container it lies in.

    Container 0 is the page; ``outer`` and ``kinds`` hold each container's parent and tag. ``asides`` are
    containers that look like menus, notices and the like, ``marked`` those marked as articles. ``doubtful``
    are asides within an article that only their names make so; ``links`` counts each line's characters in links.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.tags: list[int] = []
        self.within: list[int] = []
        self.titles: list[bool] = []
        self.outer, self.kinds = [0], [""]
        self.asides: set[int] = set()
        self.marked: set[int] = set()
        self.doubtful: set[int] = set()
        self.links: list[int] = []
        self._linked = 0
        self._open: list[_Element] = []
        self._text: list[str] = []
        self._tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(text)
            self.tags.append(self._tags)
            self.within.append(self._open[-1].container if self._open else 0)
            block = next((e.tag for e in reversed(self._open) if e.tag not in _INLINE), "")
            self.titles.append(block == "h1")
            self.links.append(self._linked)
            self._tags = 0
        self._text, self._linked = [], 0

    def _close(self, at: int) -> None:
        if any(e.tag not in _INLINE for e in self._open[at:]):
            self._end_line()
        del self._open[at:]

    def _in_article(self) -> bool:
        return any(e.tag in ("article", "main") for e in self._open)

    def _aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """Whether an element looks like an aside: ``sure``, ``doubtful`` (only within an article) or empty."""
        if tag in _ASIDES or (tag == "header" and not self._in_article()):
            return "sure"
        if tag in ("html", "body", "article", "main") or not attrs:
            return ""
        found = dict(attrs)
        if (found.get("role") or "").lower() in _DROPPED_ROLES or "hidden" in found:
            return "sure"
        named = _dropped_name(attrs)
        return named if named != "doubtful" or self._in_article() else "sure"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag not in _INLINE:
            self._end_line()
            self._end_implied(tag)
        elif tag == "br":
            self._text.append(" ")
        if tag not in _VOID:
            outer = self._open[-1] if self._open else _Element("", 0, False, False)
            container, aside = outer.container, self._aside(tag, attrs)
            if tag in _CONTAINERS or (aside and tag not in _INLINE):
                self.outer.append(container)
                self.kinds.append(tag)
                container = len(self.kinds) - 1
                if aside:
                    self.asides.add(container)
                    if aside == "doubtful":
                        self.doubtful.add(container)
                elif tag in ("article", "main") and not _dropped_name(attrs):
                    self.marked.add(container)
            dropped = outer.dropped or tag in _DROPPED or (aside == "sure" and tag in _INLINE)
            self._open.append(_Element(tag, container, dropped, outer.linked or tag == "a"))

    def _end_implied(self, tag: str) -> None:
        """A block ends an open paragraph with its inline elements; items end the item before."""
        ended = {"p"} | _ENDED_BY.get(tag, set())
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at].tag in ended:
                return self._close(at)
            if self._open[at].tag in _SCOPES:
                return None
        return None

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash does not close an element in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at].tag == tag:
                return self._close(at)
            if tag in _INLINE and self._open[at].tag not in _INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].dropped):
            self._text.append(data)
            if self._open and self._open[-1].linked:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections of unknown kinds, such as ``<![x[``, are comments up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def close(self) -> None:
        super().close()
        self._end_line()


def smooth(values: np.ndarray, width: float) -> np.ndarray:
    """Gaussian means over neighbouring values; at the ends, over those that exist."""
    reach = int(3 * width) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / max(width, 1e-9)) ** 2)
    total = np.convolve(values, kernel)[reach:-reach]
    return total / np.convolve(np.ones(len(values)), kernel)[reach:-reach]


def split_level(values: np.ndarray) -> float:
    """The threshold midway between the means of the two clusters it makes (one-dimensional 2-means)."""
    # Rounding can put the mean of equal values above them.
    highest = float(values.max())
    level = min(float(values.mean()), highest)
    for _ in range(50):
        high = values >= level
        if high.all():
            break
        following = (float(values[high].mean()) + float(values[~high].mean())) / 2
        if following == level:
            break
        level = min(following, highest)
    return level


def rich_sizes(lines: list[str], tags: list[int]) -> np.ndarray:
    """Each line's characters if it is rich in text for its tags, else 0."""
    sizes = np.fromiter(map(len, lines), float, len(lines))
    # On a log scale, one very long paragraph does not make the others look poor.
    ratios = smooth(np.log1p(sizes / np.maximum(1, tags)), SMOOTHING_LINES)
    return sizes * (ratios >= split_level(ratios))


def _held(page: PageLines, within: list[int], sizes: np.ndarray) -> list[float]:
    """Characters in each container; one is numbered after those around it."""
    held = np.bincount(within, sizes, len(page.kinds)).tolist()
    for container in range(len(held) - 1, 0, -1):
        held[page.outer[container]] += held[container]
    return held


def drop_asides(page: PageLines) -> None:
    """Take the lines of asides out of a page, but for asides that hold the article. Their tags count for the next line."""
    sizes = rich_sizes(page.lines, page.tags)
    held = _held(page, page.within, sizes)
    asides = set(page.asides)
    if page.doubtful:
        texts, links = (_held(page, page.within, np.array(n, float)) for n in (list(map(len, page.lines)), page.links))
        asides -= {c for c in page.doubtful if links[c] < MOSTLY_LINKS * texts[c]}
    # A short article beside long comments may not count as rich, so all text outside of asides counts.
    texts = list(map(len, page.lines))
    marked = [c for c, size in enumerate(_held(page, page.within, np.array(texts, float))) if size and c in page.marked]
    while True:
        shut = [False] * len(held)
        for container in range(1, len(held)):
            shut[container] = container in asides or shut[page.outer[container]]
        largest = max(asides, key=lambda c: (held[c], c), default=0)
        free = sum(size for size, c in zip(texts, page.within) if not shut[c])
        only_marked = bool(marked) and all(shut[c] for c in marked)
        if marked and not only_marked:
            break
        if only_marked:
            largest = max(marked, key=lambda c: (held[c], c))
        if not largest or not held[largest] or not (only_marked or free < LITTLE_TEXT * held[largest]):
            break
        while largest:
            asides.discard(largest)
            largest = page.outer[largest]
    lines, tags, within, titles, before = [], [], [], [], 0
    for line, count, container, title in zip(page.lines, page.tags, page.within, page.titles):
        before += count
        if not shut[container]:
            lines.append(line)
            tags.append(before)
            within.append(container)
            titles.append(title)
            before = 0
    page.lines, page.tags, page.within, page.titles = lines, tags, within, titles


def main_text(html: str | None) -> str:
    """The article of a whole page: its blocks in page order, joined by an empty line."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    if page.lines and page.asides:
        drop_asides(page)
    if not page.lines:
        return ""
    sizes = rich_sizes(page.lines, page.tags)
    held = _held(page, page.within, sizes)
    # The main part is the innermost element marked as one that holds most of them, else any that holds nearly all.
    marked = [c for c, kind in enumerate(page.kinds) if kind in ("article", "main") and held[c] >= 0.5 * held[0]]
    article = max(marked or (c for c in range(len(held)) if held[c] >= 0.9 * held[0]))
    # Where all is text, the clusters split the text itself. So lines about as long as the rich ones count too.
    lengths = np.fromiter(map(len, page.lines), float, len(page.lines))
    sizes = np.where((sizes > 0) | (lengths >= np.median(sizes[sizes > 0]) / 2), lengths, 0)
    # Other elements with rich lines of their own belong to it; of the page itself, only the lines do.
    parts = {article} | {c for c, size in zip(page.within, sizes) if size and page.kinds[c] not in ("", "body")}
    inside = [container in parts for container in range(len(held))]
    for container in range(1, len(held)):
        inside[container] = inside[container] or inside[page.outer[container]]
    chosen = [i for i, c in enumerate(page.within) if inside[c] or sizes[i]]
    first, last = chosen[0], chosen[-1]
    if first and not any(page.titles[first : last + 1]):
        # The headline and what follows it, else the block directly before.
        first = max((i for i in range(first) if page.titles[i]), default=first - 1)
    return "\n\n".join(page.lines[first : last + 1])


def extracted_text(html: str) -> Column:
    """The main text of the page column named ``html``; empty for null and for pages without text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(F.col(html).cast("string"), F.lit("")))


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    Each page counts alone, so that copies give equal texts. Broken markup is read as browsers do in the
    common cases: end tags can be missing or too many. An empty table gives no rows; other columns are
    ignored.
    """
    return pages.select("page_id", "url", extracted_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of the pages table."""
    return extract_articles(spark.read.parquet(f"{root}/pages.parquet"))
