"""The visible text of web pages, laid out as a reader sees it.

A parser event at a time, elements are opened and closed as HTML's rules imply
(an ``li`` ends the one before it, a block ends an open paragraph), and each
element is laid out when it closes, from the parts that its children left.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style template noscript datalist iframe object audio video canvas".split())
# Drawings and formulas, what they hide of their own, and what stands apart in them.
FOREIGN = {"svg", "math"}
UNSEEN_IN_FOREIGN = set("annotation annotation-xml mphantom desc defs metadata symbol clippath mask pattern "
                        "marker".split())
_APART = {"text", "mtr", "mtd"}
# What can stand in a head; anything else ends it.
IN_HEAD = set("html head base basefont bgsound link meta title noscript noframes style script template".split())
# Blocks with an empty line around them, and those that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset hr".split())
PLAIN_BLOCKS = set("html body div section article main nav aside header footer address form figcaption li dt dd "
                   "caption tr td th thead tbody tfoot details summary legend center".split())
CELLS = {"td", "th"}
# What an opening tag closes, and the elements beyond which it closes nothing.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "caption"}, {"table"}), "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}),
          "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
          "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
          "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
          "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"})}
_BLOCKS = SPACED | PLAIN_BLOCKS
_ROW_HOLDERS = {"table", "thead", "tbody", "tfoot", "tr"}
_CLOSES_P = (_BLOCKS - {"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"td", "th", "table", "caption"})
_WHITE = re.compile(r"[ \t\n\r\f]+")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
# Browsers, too, put elements that are nested deeper beside one another.
MAX_DEPTH = 512
# Levels of lists and quotations that are indented.
MAX_INDENTED = 12
# Columns are aligned up to this width, or this many times their mean width.
ALIGNED_WIDTH, ALIGNED_TIMES = 20, 4
# An aligned table may have this many times the characters of its cells, and a few more.
MAX_GROWTH, FREE_GROWTH = 10, 2000
_HARD_SPACE, _BREAK = "\u00a0", "\n"

# Lines of a table cell, and the columns and rows that it covers.
Cell = tuple[list[str], int, int]


class Block:
    """Laid-out lines that stand on their own; ``gap`` empty lines around them."""

    def __init__(self, lines: list[str], gap: int):
        self.lines, self.gap = lines, gap


class Element:
    """``shown`` tells whether its own text is seen; of one that is ``gone``
    nothing is, of a ``folded`` one only the summary."""

    def __init__(self, tag: str, gone: bool = False, shown: bool = True, keeps_space: bool = False,
                 foreign: bool = False, folded: bool = False):
        self.tag, self.gone, self.shown, self.keeps_space = tag, gone, shown, keeps_space
        self.foreign, self.folded = foreign, folded
        self.parts: list[str | Block] = []
        self.rows: list[list[Cell]] = []
        self.items, self.span, self.down = 0, 1, 1


def lay_out(parts: list[str | Block]) -> list[str]:
    """Lines of an element: text is joined and its white space collapsed,
    blocks stand below one another, and of two gaps the larger counts."""
    lines: list[str] = []
    text: list[str] = []
    gap = 0

    def add(new: list[str], before: int) -> None:
        if new:
            lines.extend([""] * max(before, gap) if lines else [])
            lines.extend(new)

    for part in [*parts, None]:
        if isinstance(part, str):
            text.append(part)
            continue
        if text:
            own = [_WHITE.sub(" ", x).strip(" ") for x in "".join(text).split(_BREAK)]
            while own and not own[-1]:
                own.pop()
            while own and not own[0]:
                own.pop(0)
            add(own, 0)
            text, gap = [], 0 if own else gap
        if part is not None and part.lines:
            add(part.lines, part.gap)
            gap = part.gap
    return lines


def fill_rows(rows: list[list[Cell]]) -> list[list[Cell]]:
    """Rows with an empty cell wherever a cell of an earlier row reaches down.
    They stay as they are if that would make many times more cells."""
    added = sum(min(down, len(rows) - i) - 1 for i, row in enumerate(rows) for _, _, down in row)
    if added == 0 or added > MAX_GROWTH * sum(map(len, rows)) + FREE_GROWTH:
        return rows
    covered: dict[int, tuple[int, int]] = {}  # by first column: columns, and rows still to come
    out = []
    for row in rows:
        filled: list[Cell] = []
        at, below = 0, {c: (span, left - 1) for c, (span, left) in covered.items() if left > 1}
        for cell in [*row, None]:
            while at in covered:
                filled.append(([], covered[at][0], 1))
                at += covered[at][0]
            if cell:
                lines, span, down = cell
                filled.append((lines, span, 1))
                if down > 1:
                    below[at] = span, down - 1
                at += span
        out.append(filled)
        covered = below
    return out


def _column_widths(rows: list[list[Cell]]) -> tuple[list[int], list[int]]:
    """The columns where a cell starts, and the width of all columns before
    each of them, separators included.  A cell over several columns doesn't
    widen the first of them, nor does a single very long one."""
    lengths: dict[int, list[int]] = {}
    for row in rows:
        at = 0
        for lines, span, _ in row:
            found = lengths.setdefault(at, [])
            if span == 1 and lines:
                found.append(max(map(len, lines)))
            at += span
    starts = sorted(lengths)
    widths = [min(max(x), max(ALIGNED_WIDTH, ALIGNED_TIMES * sum(x) // len(x))) if (x := lengths[c]) else 0
              for c in starts]
    return starts, [0, *accumulate(w + 3 for w in widths)]


def lay_out_table(rows: list[list[Cell]]) -> list[str]:
    """Rows of cells with aligned columns.  Where aligning would blow the table
    up, its cells are only separated, those with several lines by new lines."""
    rows = fill_rows(rows)
    starts, before = _column_widths(rows)
    placed, size, content = [], 0, 0
    for row in rows:
        at, cells = 0, []
        for lines, span, _ in row:
            width = before[bisect_left(starts, at + span)] - before[bisect_left(starts, at)] - 3
            cells.append((lines, width))
            at += span
            content += sum(map(len, lines)) + len(lines) + 1
        height = max((len(lines) for lines, _ in cells), default=0)
        size += height * sum(width + 3 for _, width in cells[:-1])
        placed.append((height, cells))
    aligned = size <= MAX_GROWTH * content + FREE_GROWTH
    out = []
    for height, cells in placed:
        if aligned:
            out += [" | ".join((lines[k] if k < len(lines) else "").ljust(width) for lines, width in cells).rstrip()
                    for k in range(height)]
        elif height == 1:
            out.append(" | ".join("".join(lines) for lines, _ in cells).rstrip())
        else:
            out += [line for lines, _ in cells for line in lines]
    return out


class PageReader(HTMLParser):
    """Builds and lays out one page; the text is ready after ``close``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements, by tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close_last()
        if tag in CLOSES:
            self._end(*CLOSES[tag])
        elif tag in _CLOSES_P[0]:
            self._end({"p"}, _CLOSES_P[1])
        above, given = self.open[-1], dict(attrs)
        if tag == "br":
            above.parts.append(_BREAK)
        elif tag == "hr":
            above.parts.append(Block(["---"], 1))
        elif tag == "input" and (given.get("type") or "").lower() in ("submit", "reset", "button"):
            if above.shown and not above.folded and "hidden" not in given:
                above.parts.append(f" {given.get('value') or ''} ")
        if tag in VOID:
            return
        if above.foreign and (tag in _APART or tag == "tspan" and ("x" in given or "y" in given)):
            above.parts.append(" ")
        style = given.get("style") or ""
        gone = bool(above.gone or tag in UNSEEN or "hidden" in given or above.folded and tag != "summary"
                    or above.foreign and tag in UNSEEN_IN_FOREIGN or _NO_DISPLAY.search(style))
        own = _VISIBILITY.search(style)
        shown = own[1].lower() == "visible" if own else above.shown
        if len(self.open) > MAX_DEPTH:
            self._close_last()
        element = Element(tag, gone, shown, above.keeps_space or tag in ("pre", "textarea"),
                          tag in FOREIGN or above.foreign and tag != "foreignobject",
                          tag == "details" and "open" not in given)
        if tag in CELLS and (given.get("colspan") or "").isdecimal():
            element.span = min(max(int(given["colspan"]), 1), 1000)  # the largest that HTML allows
        if tag in CELLS and (given.get("rowspan") or "").isdecimal():
            element.down = min(int(given["rowspan"]), 65534) or 65534  # 0: all rows that follow
        self.depths[tag].append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self.depths["p"]:
            self.open[-1].parts.append(Block([""], 0))
        elif tag == "br":
            self.open[-1].parts.append(_BREAK)
        else:
            self._end({tag}, {"table"} if tag != "table" and tag not in _BLOCKS else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close_last()
        top = self.open[-1]
        if top.shown and not top.gone and not top.folded:
            if top.keeps_space:
                data = data.expandtabs().replace(" ", _HARD_SPACE)
            else:
                data = _WHITE.sub(" ", data)
            top.parts.append(data)

    def _end(self, tags: set[str], beyond: set[str]) -> None:
        """Close the nearest open element of ``tags`` and all inside it, unless
        one of ``beyond`` is nearer."""
        depth = self._nearest(tags)
        if depth and depth >= self._nearest(beyond):
            while len(self.open) > depth:
                self._close_last()

    def _nearest(self, tags: set[str]) -> int:
        """Depth of the innermost open element of ``tags``; 0 for none."""
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)

    def _close_last(self) -> None:
        done = self.open.pop()
        self.depths[done.tag].pop()
        self._finish(done)

    def _finish(self, done: Element) -> None:
        above = self.open[-1]
        if done.gone or not (done.shown or done.parts or done.rows or done.tag in CELLS):
            return
        indented = len(self.depths["li"]) + len(self.depths["dd"]) + len(self.depths["blockquote"]) < MAX_INDENTED
        if done.rows and done.tag not in _ROW_HOLDERS:
            done.parts.append(Block(lay_out_table(done.rows), 0))
        if done.tag in CELLS:
            above.rows = above.rows or [[]]
            above.rows[-1].append((lay_out(done.parts), done.span, done.down))
        elif done.tag == "tr":
            above.rows += done.rows or [[]]
        elif done.tag in ("thead", "tbody", "tfoot"):
            above.rows += fill_rows(done.rows)
            above.parts += done.parts
        elif done.tag == "table":
            above.parts.append(Block(lay_out(done.parts) + lay_out_table(done.rows), 1))
        elif done.tag == "li":
            above.items += 1
            mark = f"{above.items}. " if above.tag == "ol" else "- "
            lines = lay_out(done.parts) or [""]
            if indented:
                lines[1:] = [" " * len(mark) + x if x else "" for x in lines[1:]]
            above.parts.append(Block([mark + lines[0], *lines[1:]], 0))
        elif done.tag in ("dd", "blockquote") and indented:
            above.parts.append(Block([f"  {x}" if x else "" for x in lay_out(done.parts)], int(done.tag in SPACED)))
        elif done.tag in ("ul", "ol") and self.depths["li"]:
            above.parts.append(Block(lay_out(done.parts), 0))
        elif done.tag in _BLOCKS:
            above.parts.append(Block(lay_out(done.parts), int(done.tag in SPACED)))
        elif above.parts:
            above.parts += done.parts
        else:
            above.parts = done.parts

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._close_last()
        page = self.open[0]
        lines = lay_out([*page.parts, Block(lay_out_table(page.rows), 0)])
        return "\n".join(x.rstrip() for x in lines).replace(_HARD_SPACE, " ").strip("\n")


def visible_text(html: str | None) -> str | None:
    """All visible text of a page; None for no page."""
    if html is None:
        return None
    reader = PageReader()
    reader.feed(html)
    return reader.text()


def render_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and the visible ``text`` of each page.

    Blocks stand on lines of their own, paragraphs, headings, lists and tables
    with an empty line around them; list items are marked and indented; table
    columns are aligned.  Text that scripts, styles or attributes hide is left
    out, as are folded details.  Time and text grow in proportion to the page,
    however deep its elements are nested or wide its cells are.  Null pages stay null; broken mark-up is read as far as it goes;
    repeated rows are read each; other columns are ignored.
    """

    @F.pandas_udf("string")
    def render(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([visible_text(x) for x in pages], dtype=object)

    return pages.select(F.col(id_col), render(F.col(html_col)).alias("text"))
