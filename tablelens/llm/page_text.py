"""The main text of web pages.

Where a page marks its article, the markup says what may belong to it. Every page
is then compared with the pages next to it by URL on the same host: lines that
several of them have, in the same order, come from the site's template and go.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.batches import slices
from tablelens.llm.url_blocks import host_of, path_of

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset({"article", "main"})
NEVER_ASIDE = ARTICLE | {"html", "body"}
ASIDE = frozenset("nav header footer aside form button select menu dialog".split())
#: Words in the class, id or role of elements that hold no article text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header"
    " masthead menu nav navbar navigation newsletter notice notices pagination popup promo related reply replies share sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that may stand beside those without saying that the element holds anything else: ``ad-box``, ``site-footer``.
PLAIN_NAMES = frozenset(
    "area article articles bar block bottom box buttons container content form global group icons inner item items left link links list"
    " main outer page panel posts primary right secondary section site slot stories top unit user wrap wrapper".split()
)

#: Pages of other content on each side that a page is compared with, and how many of them must have a line of the template.
NEAR, SEVERAL = 2, 2
#: Copies of a page that are written at the same time.
COPIES_AT_ONCE = 256
#: Pages that have so large a share of their lines in common are versions of one article, and say nothing about the template.
SAME_ARTICLE = 0.8


def _names_aside(attributes: str) -> bool:
    """Whether a class, id or role says that an element holds no article text.

    All words of one name must say so: ``has-sidebar`` and ``social-history`` are names of something else.
    """
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = {word for word in re.split(r"[^a-z]+", name) if word}
            if words & ASIDE_NAMES and words <= ASIDE_NAMES | PLAIN_NAMES:
                return True
    return False


def page_lines(page: str | None) -> tuple[list[str], bool]:
    """The blocks of text of a page outside its menus, adverts and the like, and whether they are a marked article.

    White space within a block is one space. If the page marks an article, only its blocks are given.
    """
    page = page or ""
    lines: list[tuple[bool, str]] = []
    block: list[str] = []
    articles, aside, depth = 0, None, 0

    def close() -> None:
        if text := " ".join("".join(block).split()):
            lines.append((articles > 0, text))
        block.clear()

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at and aside is None:
            block.append(references.unescape(page[at : tag.start()]))
        at = tag.end()
        if not tag[3]:
            continue
        name, closing = tag[3].lower(), bool(tag[2])
        if aside is not None:
            if aside == "p" and name not in INLINE and name != "br":
                aside = None  # a paragraph ends where the next block begins
            elif name == aside:
                depth += -1 if closing else 1
                if not depth:
                    aside = None
                continue
            else:
                continue
        if name == "br":
            block.append(" ")
        elif name not in INLINE:
            close()
        if closing:
            articles -= name in ARTICLE and articles > 0
        elif name not in VOID:
            own_header = name == "header" and articles > 0  # an article's header has its headline
            if name in ASIDE and not own_header or name not in NEVER_ASIDE and _names_aside(tag[4]):
                aside, depth = name, 1
            articles += name in ARTICLE
    if aside is None:
        block.append(references.unescape(page[at:]))
    close()
    marked = [text for inside, text in lines if inside]
    return (marked, True) if marked else ([text for _, text in lines], False)


def common_lines(own: Sequence[str], other: Sequence[str]) -> list[int]:
    """Which lines of ``own`` are in a longest common subsequence with ``other``.

    Both halves of ``own`` are aligned apart, where ``other`` is cut to lose nothing, so memory stays linear.
    """

    def lengths(lines: Iterable[str], against: Sequence[str]) -> np.ndarray:
        """Length of the common subsequence of ``lines`` and each beginning of ``against``, one bit a line."""
        places: dict[str, int] = {}
        for i, line in enumerate(against):
            places[line] = places.get(line, 0) | 1 << i
        full = row = (1 << len(against)) - 1
        for line in lines:
            met = row & places.get(line, 0)
            row = (row + met | row - met) & full
        bits = np.unpackbits(np.frombuffer(row.to_bytes(len(against) // 8 + 1, "little"), np.uint8), bitorder="little")
        return np.r_[0, np.cumsum(bits[: len(against)] == 0)]

    if not own or not other:
        return []
    if len(own) == 1:
        return [0] if own[0] in other else []
    half = len(own) // 2
    cut = int(np.argmax(lengths(own[:half], other) + lengths(own[:half - 1 : -1], other[::-1])[::-1]))
    return common_lines(own[:half], other[:cut]) + [half + i for i in common_lines(own[half:], other[cut:])]


def _runs_of_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The host, the lines and the ids and URLs of pages that follow each other with the same lines."""
    run = None
    for batch in slices(batches):
        for page in batch.to_pylist():
            lines = page_lines(page["html"])[0]
            if run is None or run["host"] != page["host"] or run["lines"] != lines:
                if run is not None:
                    yield run
                run = {"host": page["host"], "lines": lines, "pages": []}
            run["pages"].append((page["page_id"], page["url"]))
    if run is not None:
        yield run


def template_lines(lines: Sequence[str], others: Iterable[Sequence[str]]) -> set[int]:
    """Which lines several different pages of ``others`` have in the same order. Other versions of the page don't count."""
    found: Counter[int] = Counter()
    for other in {tuple(other) for other in others} - {tuple(lines)}:
        if both := set(lines).intersection(other):
            own = [i for i, line in enumerate(lines) if line in both]
            common = common_lines([lines[i] for i in own], [line for line in other if line in both])
            if len(common) < SAME_ARTICLE * max(len(lines), len(other)):
                found.update(own[i] for i in common)
    return {i for i, pages in found.items() if pages >= SEVERAL}


def _without_template(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (page_id, url, text) without the lines of the site's template, for pages in order of URL."""
    near: deque[dict | None] = deque([None] * (2 * NEAR + 1), 2 * NEAR + 1)
    for run in chain(_runs_of_copies(batches), [None] * NEAR):
        near.append(run)
        if (page := near[NEAR]) is not None:
            others = [other["lines"] for other in near if other is not None and other["host"] == page["host"]] if page["host"] else []
            shared = template_lines(page["lines"], others)
            left = "\n".join(line for i, line in enumerate(page["lines"]) if i not in shared)
            for start in range(0, len(page["pages"]), COPIES_AT_ONCE):
                ids, urls = zip(*page["pages"][start : start + COPIES_AT_ONCE])
                texts = pa.array([left] * len(ids), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), texts], names=["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (lines joined by a line feed) of every page.

    Pages are ordered by host, path and id, and each is compared with the nearest pages of other content on the same
    host; one at the edge of a partition has them on one side. Copies of a page don't count, so they keep their text.
    A page without text, and a null, gives an empty text. Repeated rows each give a row, and so does a page without a URL.
    """
    order = ["host", "path", "page_id"]
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host_of("url").alias("host"), path_of("url").alias("path"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_without_template, "page_id long, url string, text string")
