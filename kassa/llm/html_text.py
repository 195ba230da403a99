"""All visible text of web pages, laid out as a reader sees it.

A small tree builder adds the end tags that authors leave out and drops what browsers do
not show. The renderer then writes blocks on lines of their own, list items with their marks,
and tables with aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.tables import read

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style template noscript datalist object iframe svg canvas audio video".split())
# Blocks begin a new line; those with a margin also stand apart by an empty line.
BLOCKS = frozenset(
    "address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form header"
    " hgroup html legend li main menu nav ol optgroup option search section summary tbody td tfoot th thead tr ul".split()
)
MARGINS = frozenset("blockquote h1 h2 h3 h4 h5 h6 hr p pre table".split())
# A start tag ends an open element of these kinds, unless one of the fences stands between them.
IMPLIED_ENDS = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "option": (frozenset({"option"}), frozenset({"select", "datalist"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "tr": (frozenset({"tr", "td", "th"}), frozenset({"table"})),
    **{x: (frozenset({"thead", "tbody", "tfoot", "tr", "caption"}), frozenset({"table"})) for x in ("thead", "tbody", "tfoot")},
    "body": (frozenset({"head"}), frozenset()),
}
# What can stand in a head. Anything else, and any text, ends a head that is still open.
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
# Text directly in these is not part of a cell; browsers show it before the table.
BETWEEN_CELLS = frozenset("table thead tbody tfoot tr".split())
# An end tag inside a cell ends nothing outside of it, unless it belongs to the table.
TABLE_PARTS = frozenset("table tr tbody thead tfoot".split())
CELL_FENCES = frozenset("td th table".split())
# Browsers let a cell cover this many columns at most.
MOST_COLUMNS = 1000
_CLOSES_P = (BLOCKS | MARGINS) - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "html", "body"}
_P_FENCES = frozenset({"td", "th", "caption", "table", "button", "object"})
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


def _number(value: str | None, default: int = 1) -> int:
    return int(value) if value and len(value) < 10 and value.isascii() and value.isdigit() else default


class _Element:
    """One element. size holds the columns and rows that a cell covers; laid_out is the finished text of a table."""

    __slots__ = ("tag", "children", "shown", "start", "size", "laid_out")

    def __init__(self, tag: str, shown: bool = True, start: int = 1, size: tuple[int, int] = (1, 1)) -> None:
        self.tag, self.children, self.shown, self.start, self.size, self.laid_out = tag, [], shown, start, size, ""


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("html")
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)  # where in open the elements of each tag are
        self.tables: list[_Element] = []

    def _last(self, tags: frozenset[str]) -> int:
        """The place of the innermost open element of these tags, or 0."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _close(self, place: int) -> None:
        """Ends the open element at this place and all within it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _end(self, tags: frozenset[str], fences: frozenset[str]) -> None:
        """Ends the outermost open element of these tags that no fence hides."""
        fence = self._last(fences)
        found = [(p := self.places[t])[bisect_right(p, fence)] for t in tags if self.places[t] and self.places[t][-1] > fence]
        if found:
            self._close(min(found))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self._close(len(self.open) - 1)
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag in _CLOSES_P:
            self._end(frozenset({"p"}), _P_FENCES)
        found = dict(attrs)
        shown = tag not in HIDDEN and "hidden" not in found and not _NOT_SHOWN.search(found.get("style") or "")
        shown = shown and not (tag == "input" or (tag == "dialog" and "open" not in found))
        size = (min(_number(found.get("colspan")), MOST_COLUMNS) or 1, _number(found.get("rowspan")))
        element = _Element(tag, shown, _number(found.get("start")), size)
        self.open[-1].children.append(element)
        if tag == "table":
            self.tables.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body") or not self.places[tag]:  # text after </body> still belongs to it
            return
        place = self.places[tag][-1]
        if tag in TABLE_PARTS or place >= self._last(CELL_FENCES):
            self._close(place)

    def handle_data(self, data: str) -> None:
        if data.strip() and self.open[-1].tag == "head":
            self._close(len(self.open) - 1)
        if data.strip() and self.open[-1].tag in BETWEEN_CELLS and self.places["table"]:
            self.open[self.places["table"][-1] - 1].children.insert(-1, data)
        else:
            self.open[-1].children.append(data)


class _Lines:
    """Text under construction: collapses white space and holds back line breaks until text follows."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.breaks, self.space, self.mark = 0, False, ""

    def newline(self, n: int) -> None:
        self.breaks, self.space = max(self.breaks, n), False

    def text(self, data: str, keep_space: bool = False) -> None:
        if not keep_space:
            words = _SPACE.sub(" ", data)
            if words[:1] == " ":
                self.space, words = True, words[1:]
            if not words:
                return
            data, ends = words.rstrip(" "), words[-1:] == " "
        elif not data:
            return
        if self.out:
            self.out.append("\n" * self.breaks or " " * self.space)
        self.out.append(self.mark + data)
        self.breaks, self.space, self.mark = 0, False if keep_space else ends, ""


def _cells(table: _Element) -> list[list[tuple[str, int, int]]]:
    """The rows of a table: text, columns and rows of each cell."""
    rows, stack = [], [c for c in reversed(table.children) if isinstance(c, _Element)]
    while stack:
        x = stack.pop()
        if not x.shown:
            continue
        if x.tag == "tr":
            rows.append([(_render(c), *c.size) for c in x.children if isinstance(c, _Element) and c.shown])
        elif x.tag in ("thead", "tbody", "tfoot"):
            stack += [c for c in reversed(x.children) if isinstance(c, _Element)]
        else:
            rows.append([(_render(x), *x.size)])
    return rows


def _placed(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[int, int, list[str]]]]:
    """First column, column after the last, and lines of each cell. A cell that covers several rows moves those below it aside."""
    placed, taken = [], {}
    for row in rows:
        cells, column, below = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
        for text, columns, height in row:
            while column in taken:
                column += 1
            cells.append((column, column + columns, text.split("\n")))
            if height != 1:  # 0 stands for all rows that follow
                below.update(dict.fromkeys(range(column, column + columns), height - 1 if height else len(rows)))
            column += columns
        taken = below
        if any(text for text, _, _ in row):
            placed.append(cells)
    return placed


def _table(table: _Element) -> str:
    """Rows with aligned columns. A cell of several lines fills as many lines of its row."""
    rows = _placed(_cells(table))
    starts = sorted({begin for row in rows for begin, _, _ in row})  # columns in which no cell begins take no room
    widths = [0] * len(starts)
    cells = [[(bisect_left(starts, begin), bisect_left(starts, end), text) for begin, end, text in row] for row in rows]
    for begin, end, text in sorted((c for row in cells for c in row), key=lambda c: c[1] - c[0]):
        room = sum(widths[begin:end]) + 2 * (end - begin - 1)
        widths[end - 1] += max(0, max(map(len, text)) - room)
    at = list(accumulate((w + 2 for w in widths), initial=0))
    lines = []
    for row in cells:
        for n in range(max(len(text) for _, _, text in row)):
            line = ""
            for begin, _, text in row:
                if n < len(text) and text[n]:
                    line = line.ljust(at[begin]) + text[n]
            lines.append(line.rstrip())
    return "\n".join(lines)


def _render(root: _Element) -> str:
    """The text below an element. Works through a list of what is left to do, as pages can be nested very deeply."""
    lines = _Lines()
    todo: list[tuple] = [("open", x, False, "") for x in reversed(root.children)]
    while todo:
        kind, x, pre, mark = todo.pop()
        if kind == "close":
            lines.newline(x)
        elif isinstance(x, str):
            lines.text(x, pre)
        elif x.shown:
            if x.tag == "br":
                lines.newline(min(lines.breaks + 1, 2))
                continue
            gap = 2 if x.tag in MARGINS else 1 if x.tag in BLOCKS else 0
            if gap:
                lines.newline(gap)
                todo.append(("close", gap, False, ""))
            if x.tag == "table":
                lines.text(x.laid_out, True)
                continue
            if mark:
                lines.mark = mark
            number, inner = x.start, []
            for child in x.children:
                mark = ""
                if isinstance(child, _Element) and child.tag == "li" and child.shown:
                    mark = f"{number}. " if x.tag == "ol" else "- "
                    number += 1
                inner.append(("open", child, pre or x.tag in ("pre", "textarea"), mark))
            todo += reversed(inner)
    return "".join(lines.out).strip("\n")


def page_text(html: str | None) -> str:
    """The visible text of one page; a null page has none."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    for table in reversed(builder.tables):  # inner tables first, so that no depth of nesting is too much
        table.laid_out = _table(table)
    return _render(builder.root)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """pages with the visible text of each page. Nulls and empty pages give empty text; a text column is replaced."""

    @F.pandas_udf(T.StringType())
    def texts(rows: pd.Series) -> pd.Series:
        return pd.Series([page_text(x) for x in rows], dtype=object)

    return pages.withColumn(text, texts(F.col(html)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read(spark, source_dir, "pages").select("page_id", "url", "html")).select("page_id", "url", "text")
