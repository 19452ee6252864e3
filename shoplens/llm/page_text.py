"""Main text of web pages by differencing each page with its nearest neighbours by URL.

Pages are sorted by host and URL path. Each page is compared with the one before and the
one after it on its host: their text lines are aligned by longest common subsequence, and
lines that both share are template text and go. Where a page marks its article, headings,
paragraphs and the like inside it can't be template text, so pages that carry the same
article keep it. Lines in elements that say what they are (menus, forms, adverts, reader
comments) go even when no neighbour shares them.

The sort is one range-partitioned shuffle, so a host with a third of all pages is spread
over many tasks. A page at the edge of a partition is compared with one neighbour only.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.udf import each, text_column

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|select|title|iframe|object)\b"
    r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_SPACE = re.compile(r"\s+")
_NAMES = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins del kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split())
BOILERPLATE = frozenset("nav header footer aside form menu dialog button".split())
# Words of class, id and role values that say an element isn't part of the article.
NOTICE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu menubar "
    "breadcrumb breadcrumbs sidebar header footer masthead comment comments respond disqus reply replies "
    "cookie cookies consent notice popup modal newsletter subscribe signup login share sharing social "
    "related recommended pagination pager toolbar widget contentinfo complementary search".split())


def _is_notice(attributes: str) -> bool:
    values = " ".join("".join(m) for m in _NAMES.findall(attributes))
    return bool(values) and not NOTICE_WORDS.isdisjoint(re.split(r"[^a-z]+", values.lower()))


def text_lines(source: str) -> list[tuple[str, int]]:
    """(text, place) of every block of a page, in page order.

    Place is 2 for prose inside an article, 1 for other text that may belong to the main
    text, 0 for text of elements that say they aren't part of it. If the page marks an
    article (``article`` or ``main``), everything outside is 0.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    dropped, depth = "", 0  # the element that is left out, and how many of its name are open
    articles, block, last = 0, "", 0

    def end_line() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            lines.append((text, 0 if dropped else 2 if articles and block in PROSE else 1, articles > 0))

    for token in _TOKEN.finditer(source):
        parts.append(source[last:token.start()])
        last = token.end()
        closing, name, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not name:
            if token[1]:
                parts.append(" ")
            continue
        if name in INLINE and not (attributes and not closing and name not in VOID and _is_notice(attributes)):
            if name == "br":
                parts.append(" ")
            if not (dropped and name == dropped):
                continue
        end_line()
        if closing:
            if dropped == name:
                depth -= 1
                dropped = dropped if depth > 0 else ""
            if name in ("article", "main"):
                articles = max(0, articles - 1)
                dropped = "" if not articles else dropped
            block = ""
            continue
        if dropped in PROSE and name not in INLINE:  # a new block ends an unclosed one
            dropped = ""
        if name in ("article", "main") and not dropped:
            articles += 1
        if name in VOID:
            continue
        if dropped:
            depth += name == dropped
        elif name in BOILERPLATE and not (articles and name == "header") or _is_notice(attributes):
            if name not in ("html", "body", "article", "main"):
                dropped, depth = name, 1
        if name not in INLINE:
            block = name
    parts.append(source[last:])
    end_line()
    marked = any(place and inside for _, place, inside in lines)
    return [(text, place if inside or not marked else 0) for text, place, inside in lines]


def common_lines(left: list[str], right: list[str]) -> set[int]:
    """Places in ``left`` of a longest common subsequence of both lists."""
    start = 0
    while start < min(len(left), len(right)) and left[start] == right[start]:
        start += 1
    common = set(range(start))
    own, other = set(left), set(right)
    a = [i for i in range(start, len(left)) if left[i] in other]
    b = [j for j in range(start, len(right)) if right[j] in own]
    while a and b and left[a[-1]] == right[b[-1]]:
        common.add(a.pop())
        b.pop()
    rows = [[0] * (len(b) + 1)]
    for i in a:
        above, row = rows[-1], [0]
        for j, k in enumerate(b):
            row.append(above[j] + 1 if left[i] == right[k] else max(above[j + 1], row[j]))
        rows.append(row)
    i, j = len(a), len(b)
    while i and j:
        if left[a[i - 1]] == right[b[j - 1]]:
            common.add(a[i - 1])
            i, j = i - 1, j - 1
        elif rows[i - 1][j] >= rows[i][j - 1]:
            i -= 1
        else:
            j -= 1
    return common


def main_text(page: list[tuple[str, int]], neighbours: list[list[tuple[str, int]]]) -> str:
    """Text lines of ``page`` that no neighbour shares and that aren't marked as something else.

    A neighbour that shares over four fifths of the page's possible main text is a copy of it
    and says nothing about the template, so those lines stay.
    """
    at = [i for i, (_, place) in enumerate(page) if place < 2]
    shared: set[int] = set()
    for other in neighbours:
        common = {at[i] for i in common_lines([page[i][0] for i in at],
                                              [text for text, place in other if place < 2])}
        own = sum(len(text) for text, place in page if place)
        if 5 * sum(len(page[i][0]) for i in common if page[i][1]) <= 4 * own:
            shared |= common
    return "\n".join(text for i, (text, place) in enumerate(page) if place and i not in shared)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Main text of pages that arrive sorted by host and path."""
    before = page = None

    def finish(after):
        near = [other["lines"] for other in (before, after)
                if other is not None and other["host"] is not None and other["host"] == page["host"]]
        return page["id"], page["url"], main_text(page["lines"], near)

    for batch in batches:
        done = []
        for key, url, host, texts, places in zip(*(batch[c] for c in ("id", "url", "host", "texts", "places"))):
            after = {"id": key, "url": url, "host": host, "lines": list(zip(texts, places))}
            if page is not None:
                done.append(finish(after))
            before, page = page, after
        yield pd.DataFrame(done, columns=["id", "url", "text"])
    if page is not None:
        yield pd.DataFrame([finish(None)], columns=["id", "url", "text"])


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """(``id_col``, ``url_col``, text) for every page.

    Each block of the main text is one line with single spaces. A null or empty page has
    the empty text. A page with a null URL has no neighbours and is judged by its markup.
    Repeated rows are copies of each other and keep their text; an empty table gives no
    rows; other columns are ignored.
    """
    def lines(source: str) -> tuple[list[str], list[int]]:
        found = text_lines(source)
        return [text for text, _ in found], [place for _, place in found]

    address = F.regexp_extract(url_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)[^/?#]*([^?#]*)", 1)
    path = F.regexp_extract(url_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    host = F.regexp_replace(F.lower(address), r"^(?:www|m)\.", "")
    parsed = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"),
        text_column(lambda: each(lines), "texts array<string>, places array<int>", html_col).alias("r"))
    order = ["host", "path", "url", "id"]
    near = parsed.select("id", "url", "host", "path", "r.*").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = pages.schema[id_col].dataType.simpleString()
    return near.mapInPandas(_compare, f"id {kind}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
