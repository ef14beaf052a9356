"""Turning HTML into the text a reader would see.

A tree builder keeps the stack of open elements and supplies the tags that HTML
lets authors leave out; what it opens and closes drives a renderer. Hidden
elements are skipped, blocks are set apart by lines, list items get bullets or
numbers and indentation, and table cells are padded into columns, each with its
own lines. Where padding would outgrow the text, cells follow each other instead.

Defined results: a null page gives null, an empty one an empty text. Broken
markup never fails: what is no tag is text, and open elements end with the page.
Pages of any length and depth are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.llm.frames import map_rows, with_columns

#: Text up to the next mark; a comment, declaration or tag; or a lone "<". Quotes count only right after "=".
TOKEN = re.compile(r"""[^<]+|<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>|<""", re.S)
#: An attribute's name and its value, which may be quoted or left out.
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'][^\s]*+)))?+""")
HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
START = re.compile(r"\s*(\d{1,9})")
#: Columns and rows that a cell may span at most.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
#: Nested lists are indented up to this depth.
MOST_INDENTS = 20

#: Elements without content, and those whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
UNSEEN = frozenset("head script style title noscript template iframe datalist".split())
#: Elements that may stand in a head; any other, or text, begins the body.
IN_HEAD = frozenset("base link meta title style script noscript noframes template".split())
#: Blocks with an empty line around them, and blocks on lines of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
LINED = frozenset("div li dt dd article section nav header footer main aside address form fieldset figcaption body html tr caption details summary option hr center".split())
#: What a start tag closes first, and where that search ends.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr"}, {"table"}), "thead": ({"tbody", "thead", "tfoot", "tr"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr"}, {"table"}), "body": ({"head"}, set()),
} | {tag: ({"p"}, {"table", "td", "th", "button", "li"}) for tag in (SPACED | LINED) - {"li", "dt", "dd", "tr", "option", "body", "html"}}


def attributes_of(written: str) -> dict[str, str]:
    """The attributes of a start tag by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _hides(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(HIDING.search(attributes.get("style", "")))


class Writer:
    """Text laid out in lines; spaces and line breaks are written when something follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self._breaks, self._space, self.indent = 0, False, ""

    def break_line(self, lines: int = 1) -> None:
        self._breaks = max(self._breaks, lines)

    def write(self, text: str, keep_space: bool = False) -> None:
        if not keep_space:
            words = text.split()
            if not words:
                self._space = self._space or bool(text)
                return
            space = self._space or text[0].isspace()
            self._space = text[-1].isspace()
            text = " ".join(words)
        else:
            space, self._space = False, False
        if self.parts and self._breaks:
            self.parts.append("\n" * self._breaks + self.indent)
        elif self.parts and space:
            self.parts.append(" ")
        self._breaks = 0
        self.parts.append(text)

    def mark(self, bullet: str) -> None:
        """Begin a list item."""
        self.break_line()
        self.write(bullet, keep_space=True)

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


class Cell(NamedTuple):
    text: str
    columns: int = 1
    rows: int = 1


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """The column of each cell, given what cells above it take up."""
    placed, taken = [], {}
    for row in rows:
        column, cells = 0, []
        for cell in row:
            while column in taken:
                column += 1
            cells.append((column, cell))
            column += cell.columns
        taken = {at: left - 1 for at, left in taken.items() if left > 1}
        for column, cell in cells:
            if cell.rows > 1:
                taken |= dict.fromkeys(range(column, column + cell.columns), cell.rows - 1)
        placed.append(cells)
    return placed


def _aligned(rows: list[list[Cell]]) -> str:
    """Rows of cells, padded so that columns line up."""
    placed = _placed([row for row in rows if row])
    widths: dict[int, int] = {}
    for column, cell in (item for row in placed for item in row):
        width = max(map(len, cell.text.split("\n"))) if cell.columns == 1 else 0
        widths[column] = max(widths.get(column, 0), width)
    starts, end = {}, 0
    for column in sorted(widths):
        starts[column] = end
        end += widths[column] + 2
    lines = [[cell.text.split("\n") for _, cell in row] for row in placed]
    size = sum(len(cell.text) for row in placed for _, cell in row)
    if sum(max(map(len, row)) for row in lines) * end > 1000 + 20 * size:
        return "\n".join(cell.text for row in placed for _, cell in row if cell.text)
    written = []
    for row, cells in zip(placed, lines):
        for number in range(max(map(len, cells))):
            line = ""
            for (column, _), texts in zip(row, cells):
                if number < len(texts) and texts[number]:
                    line = (line + "  " if len(line) > starts[column] - 2 and line else line).ljust(starts[column]) + texts[number]
            written.append(line.rstrip())
    return "\n".join(written)


class Page:
    """The open elements of a page and what has been rendered of it."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self._hidden_from: int | None = None
        self._writers = [Writer()]
        self._tables: list[list[list[Cell]]] = []
        self._spans: list[tuple[int, int]] = []
        self._places: dict[str, list[int]] = {}  # where each kind of element is open
        self._lists: list[int | None] = []

    @property
    def _hidden(self) -> bool:
        return self._hidden_from is not None

    def _nearest(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of these kinds, or -1."""
        return max((places[-1] for tag in tags if (places := self._places.get(tag))), default=-1)

    def start(self, tag: str, written: str) -> None:
        """Open an element, after closing those whose end tags were left out."""
        if tag not in IN_HEAD:
            self._leave_head()
        closed, within = CLOSES.get(tag, ((), ()))
        if (at := self._nearest(closed)) > self._nearest(within):
            self._close_from(at)
        if tag in ("td", "th") and self._tables and "tr" not in self.open[-2:]:
            self.start("tr", "")
        if tag in VOID:
            if tag in ("br", "hr") and not self._hidden:
                self._writers[-1].break_line()
            return
        self._places.setdefault(tag, []).append(len(self.open))
        self.open.append(tag)
        if self._hidden:
            return
        attributes = attributes_of(written) if written and not written.isspace() else {}
        if tag in UNSEEN or _hides(attributes):
            self._hidden_from = len(self.open) - 1
            return
        writer = self._writers[-1]
        writer.break_line(2 if tag in SPACED and not (tag in ("ul", "ol") and self._lists) else 1) if tag in SPACED or tag in LINED else None
        if tag == "table":
            self._tables.append([])
        elif tag == "tr" and self._tables:
            self._tables[-1].append([])
        elif tag in ("td", "th", "caption") and self._tables:
            self._writers.append(Writer())
            spans = (START.match(attributes.get(name, "")) for name in ("colspan", "rowspan"))
            self._spans.append(tuple(min(max(int(span[1]), 1), most) if span else 1 for span, most in zip(spans, (MOST_COLUMNS, MOST_ROWS))))
        elif tag in ("ul", "ol"):
            first = START.match(attributes.get("start", ""))
            self._lists.append(None if tag == "ul" else int(first[1]) if first else 1)
            writer.indent = "  " * min(len(self._lists) - 1, MOST_INDENTS)
        elif tag == "li":
            number = self._lists[-1] if self._lists else None
            writer.mark("- " if number is None else f"{number}. ")
            if number is not None:
                self._lists[-1] = number + 1

    def _leave_head(self) -> None:
        """Close a head whose end tag was left out."""
        if self.open and self.open[-1] == "head":
            self._close_from(len(self.open) - 1)

    def end(self, tag: str) -> None:
        """Close the nearest such element and all within it; a stray end tag does nothing."""
        crosses_cells = tag in ("table", "tr", "tbody", "thead", "tfoot", "body", "html")
        at = self._nearest([tag])
        if at >= 0 and (crosses_cells or at >= self._nearest(("table", "td", "th"))):
            self._close_from(at)

    def _close_from(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.open.pop()
            self._places[tag].pop()
            if self._hidden_from is not None:
                if len(self.open) == self._hidden_from:
                    self._hidden_from = None
                continue
            if tag in ("td", "th", "caption") and self._tables and len(self._writers) > 1:
                cell = Cell(self._writers.pop().text(), *self._spans.pop())
                if tag == "caption":
                    self._writers[-1].write(cell.text, keep_space=True)
                    self._writers[-1].break_line()
                else:
                    (self._tables[-1] or self._tables[-1].append([]) or self._tables[-1])[-1].append(cell)
            elif tag == "table" and self._tables:
                table = _aligned(self._tables.pop())
                if table:
                    self._writers[-1].write(table, keep_space=True)
            elif tag in ("ul", "ol") and self._lists:
                self._lists.pop()
                self._writers[-1].indent = "  " * min(max(0, len(self._lists) - 1), MOST_INDENTS)
            if tag in SPACED or tag in LINED:
                self._writers[-1].break_line(2 if tag in SPACED and not self._lists else 1)

    def text(self, text: str) -> None:
        """Write text where the reader would see it."""
        if not text.isspace():
            self._leave_head()
        if not self._hidden:
            self._writers[-1].write(unescape(text) if "&" in text else text, keep_space=bool(self._places.get("pre")))

    def finish(self) -> str:
        """Close everything and return the page's text."""
        self._close_from(0)
        return self._writers[0].text()


def render(html: str) -> str:
    """The visible text of a page."""
    page, at, last_mark = Page(), 0, html.rfind(">")
    while token := TOKEN.match(html, at):
        if at > last_mark:  # no tag can end any more
            page.text(html[at:].partition("<!--")[0])
            break
        at = token.end()
        tag = token[2]
        if tag is None:
            if token[0][:2] not in ("<!", "<?"):
                page.text(token[0])
            continue
        tag = tag.lower()
        if token[1]:
            page.end(tag)
            continue
        page.start(tag, token[3])
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            content_end = end.start() if end else len(html)
            page.text(html[at:content_end])
            at = content_end
    return page.finish()


def _render(batches: Iterable[pa.RecordBatch], keep: list[str], name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            rows = batch.slice(first, 500)
            pages = rows.column(rows.schema.get_field_index("html"))
            yield with_columns(rows, keep, {name: pa.array([None if page is None else render(page) for page in pages.to_pylist()], pa.string())})


def extract_text(pages: DataFrame, keep: list[str] | None = None, name: str = "text") -> DataFrame:
    """Add the visible text of ``html``."""
    keep = pages.columns if keep is None else keep
    return map_rows(pages, partial(_render, keep=keep, name=name), {name: T.StringType()}, keep)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"), ["page_id", "url"])
