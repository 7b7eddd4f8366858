"""Extract the main text of web pages by comparing pages of the same site.

Pages are sorted by host and path, so that a page stands near the one with the
nearest URL that is no copy or near copy of it. The text lines (blocks) of both are aligned by their longest
common subsequence, and shared lines are deleted as part of the site's template.
Lines of an ``article`` or ``main`` element are safe from that, because articles
may quote each other, and lines in elements marked as menus, adverts, forms,
notices or reader comments go even where no neighbour has them. The class names
of an element that encloses the page's main text say nothing about that text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.staging import stored

INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag is often missing; they never enclose the rest of a page.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6".split())
UNSEEN = frozenset("script style noscript template head title iframe object svg canvas select button textarea form dialog".split())
TEMPLATE = frozenset("nav footer aside menu".split())
CONTENT = frozenset("article main".split())
WHOLE = frozenset("html body main article".split())  # never marked by their own class, id or role
# Words in class, id or role that mark an element as no part of the main text.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
NEAR_COPY = 0.8  # of the characters of the longer page are shared


class Line(NamedTuple):
    text: str
    content: bool
    template: bool


class _Lines(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[Line, frozenset[int]]] = []  # with the marked elements around each
        self.marks = 0
        self.around_main: set[int] = set()
        self.around_article: set[int] = set()
        self.parts: list[str] = []
        self.open: list[tuple[str, bool, bool, bool, frozenset[int]]] = [("", False, False, False, frozenset())]  # tag, unseen, template, content, marks

    def flush(self) -> None:
        if self.parts:
            _, unseen, template, content, marks = self.open[-1]
            if not unseen and (text := " ".join("".join(self.parts).split())):
                self.lines.append((Line(text, content, template), marks))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        marked = tag not in WHOLE and any(k in ("class", "id", "role") and v and not MARKS.isdisjoint(re.split(r"[^a-z]+", v.lower())) for k, v in attrs)
        if tag in INLINE and not marked:
            return
        self.flush()
        if tag not in VOID and (tag not in LOOSE or marked):
            _, unseen, template, content, marks = self.open[-1]
            template |= tag in TEMPLATE or (tag == "header" and not content)
            if tag in CONTENT:
                (self.around_main if tag == "main" else self.around_article).update(marks)
            if marked:
                self.marks += 1
                marks |= {self.marks}
            self.open.append((tag, unseen or tag in UNSEEN, template, content or tag in CONTENT, marks))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        held = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if held or tag not in INLINE:
            self.flush()
        if held:
            del self.open[held:]

    def handle_data(self, data: str) -> None:
        self.parts.append(data)

    def judged(self) -> list[Line]:
        """All lines; those in marked elements belong to the template, unless the element encloses the main text.

        Reader comments and teasers may be articles too, so an element around an
        article counts as such only if no article stands outside of marked
        elements and the articles inside hold more text than the rest of the page.
        """
        ignored = self.around_main
        free = [x for x, marks in self.lines if not x.template and marks <= ignored]
        inside = sum(len(x.text) for x, marks in self.lines if x.content and not x.template and not marks <= ignored and marks <= ignored | self.around_article)
        if not any(x.content for x in free) and inside > sum(len(x.text) for x in free):
            ignored = ignored | self.around_article
        return [x._replace(template=x.template or not marks <= ignored) for x, marks in self.lines]


def page_lines(html: str) -> list[Line]:
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.judged()


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for at, line in enumerate(other):
        places[line].append(at)
    ends: list[int] = []
    chains: list[tuple[int, tuple | None]] = []
    for at, line in enumerate(own):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            chain = (at, chains[length - 1] if length else None)
            ends[length : length + 1] = [place]
            chains[length : length + 1] = [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """Blocks of ``lines`` that belong to the page itself, in page order."""
    has_content = any(x.content and not x.template for x in lines)
    loose = [i for i, x in enumerate(lines) if not x.content]
    shared = shared_lines([lines[i].text for i in loose], [x.text for x in neighbour if not x.content])
    deleted = {loose[i] for i in shared}
    kept = [x for i, x in enumerate(lines) if i not in deleted and not x.template and (x.content or not has_content)]
    return "\n\n".join(x.text for x in kept)


def near_copy(a: list[Line], b: list[Line]) -> bool:
    """Whether two pages share so much text that it cannot be the template of their site alone."""
    size = lambda texts: sum(len(t) * n for t, n in texts.items())
    own, other = (Counter(x.text for x in lines if not x.content and not x.template) for lines in (a, b))
    return size(own & other) > NEAR_COPY * max(size(own), size(other))


def _common_prefix(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page of a sorted partition with the nearer one of the pages before and after its run of copies."""

    def pages() -> Iterator[tuple]:
        for batch in batches:
            for page_id, url, html, host, path in zip(*(batch.column(c) for c in ("page_id", "url", "html", "host", "path")), strict=True):
                yield page_id.as_py(), url.as_py(), page_lines(html.as_py()), host.as_py(), path.as_py()
        yield None

    before = None
    copies: list[tuple] = []
    rows: list[tuple] = []
    for after in pages():
        if copies and after and after[3] == copies[-1][3] and near_copy(after[2], copies[-1][2]):
            copies.append(after)
            continue
        for page in copies:
            near = [x for x in (before, after) if x and x[3] == page[3] and x[3]]
            best = max(near, key=lambda x: _common_prefix(x[4], page[4]), default=None)
            rows.append((page[0], page[1], main_text(page[2], best[2] if best else [])))
        before, copies = copies[-1] if copies else None, [after]
        if len(rows) >= 500 or (after is None and rows):
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)], names=["page_id", "url", "text"])
            rows = []


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main ``text`` of every page (page_id, url, html).

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by an empty line. NULL or empty html gives an empty
    text. Pages without a URL, or alone on their host, are judged by their markup.
    """
    url = F.coalesce("url", F.lit(""))
    held = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.lower(F.regexp_extract(url, r"^[A-Za-z]+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^[A-Za-z]+://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    order = ["host", "path", "page_id"]  # ranges also split the pages of one large host
    return held.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page with its length in characters."""
    return extract_main_text(stored(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
