"""Main text of HTML pages.

Pages stream through the standard library's parser, which cuts them into blocks of text. Each
block has a ratio of its text to the tags that it took, links counting against it. The ratios
are smoothed along the page with a Gaussian kernel, and blocks above a threshold form the
content regions. All blocks inside a region, however short, belong to it. Elements that never hold content,
such as menus, forms and adverts, are left out by name, class or role.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from isohyet.llm.tables import text_table
from isohyet.llm.words import chunks

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form head header iframe menu nav noscript object script select style"
    " svg template textarea title".split()
)
MAIN = frozenset(["article", "main"])
HINTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|nav|navbar"
    r"|navigation|newsletter|notice|pagination|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# An open one of these ends where the next one starts.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

SIGMA = 1.5
THRESHOLD = 0.5


class BlockParser(HTMLParser):
    """Collects ``blocks``: (text, tags, characters in links, number of its main element or 0)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # name, skipped, main element
        # What is open by name, and for each open block its place and the inline elements inside it.
        # No end tag or text has to search all that is open, so unclosed elements cost nothing.
        self.names: Counter[str] = Counter()
        self.levels: list[tuple[int, Counter[str]]] = [(-1, Counter())]
        self.parts: list[str] = []
        self.tags = self.linked = self.mains = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't used, so they aren't counted."""
        return j

    def _here(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.tags, self.linked, self._here()[1]))
        self.parts, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            self._close_implied(tag)
        skipped, main = self._here()
        skipped = skipped or tag in SKIPPED or (bool(attrs) and self._hinted(tag, dict(attrs)))
        if tag in MAIN and not main and not skipped:
            self.mains += 1
            main = self.mains
        self.names[tag] += 1
        if tag in INLINE:
            self.levels[-1][1][tag] += 1
        else:
            self.levels.append((len(self.open), Counter()))
        self.open.append((tag, skipped, main))

    def _close(self, place: int) -> None:
        """Close all open elements from ``place`` on."""
        while len(self.open) > place:
            name = self.open.pop()[0]
            self.names[name] -= 1
            if self.levels[-1][0] == len(self.open):
                self.levels.pop()
            else:
                self.levels[-1][1][name] -= 1

    def _hinted(self, tag: str, values: dict[str, str | None]) -> bool:
        """Whether an element's attributes say that it holds no content."""
        if "hidden" in values or values.get("aria-hidden") == "true" or values.get("role") in ROLES:
            return True
        named = any(HINTS.search(values.get(k) or "") for k in ("class", "id"))
        return named and tag not in MAIN and tag not in ("html", "body")

    def _close_implied(self, tag: str) -> None:
        place = self.levels[-1][0]
        name = self.open[place][0] if place >= 0 else None
        if name in CLOSED_BY and (CLOSED_BY[name] is None or tag in CLOSED_BY[name]):
            self._close(place)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        # An inline element never closes the block around it.
        if self.levels[-1][1][tag] if tag in INLINE else self.names[tag]:
            self._close(next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self._here()[0]:
            self.parts.append(data)
            if self.names["a"]:
                self.linked += len(data)


def content_regions(blocks: list[tuple[str, int, int, int]]) -> list[bool]:
    """Which blocks belong to the page's content.

    On pages with main elements only their blocks count, and an element is one region, kept
    whole when any block of it is dense enough. Elsewhere a region runs from its first to its
    last dense block. Only blocks that are mostly links, taken together, part two regions.
    """
    if not blocks:
        return []
    inside = np.array([main for *_, main in blocks])
    ratio = np.array([max(len(text) - 2 * linked, 0) / (1 + tags) for text, tags, linked, _ in blocks], dtype=float)
    if inside.any():
        ratio[inside == 0] = 0
    reach = int(3 * SIGMA)
    kernel = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * SIGMA**2))
    weights = np.convolve(np.ones(len(ratio)), kernel)[reach : reach + len(ratio)]
    smooth = np.convolve(ratio, kernel)[reach : reach + len(ratio)] / weights
    dense = (smooth >= THRESHOLD * smooth.mean()) & (smooth > 0)
    if inside.any():
        chosen = set(inside[dense & (inside > 0)].tolist())
        return [main in chosen for main in inside.tolist()]
    places = np.flatnonzero(dense).tolist()
    for a, b in zip(places[:-1], places[1:], strict=True):
        between = blocks[a + 1 : b]
        if 2 * sum(linked for _, _, linked, _ in between) < sum(len(text) for text, *_ in between):
            dense[a:b] = True
    return dense.tolist()


def main_text(html: str | None) -> str:
    """The page's content, one block a line."""
    if not html:
        return ""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return "\n".join(b[0] for b, kept in zip(parser.blocks, content_regions(parser.blocks), strict=True) if kept)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars``, its code points, in place of column ``html``.

    Null, empty and markup-only pages get an empty text. Cut-off markup is read as far as it
    goes. Columns of ``pages`` named ``text`` or ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, html):
                texts = [main_text(x) for x in part[html].to_pylist()]
                columns = [part[c] for c in kept]
                sizes = pa.array([len(x) for x in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), sizes], [*kept, "text", "n_chars"])

    schema = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in kept)
    return pages.select(*kept, html).mapInArrow(extract, f"{schema}text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(text_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
