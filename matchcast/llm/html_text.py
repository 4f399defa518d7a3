"""Render HTML pages as plain text, preserving their layout."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from matchcast.llm.batches import with_computed_columns
from matchcast.llm.html_styles import HIDING_VALUES, StyleSheet
from matchcast.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse_html,
)
from matchcast.llm.texts import decoded

# Maximum table cell spans allowed by the HTML standard.
_MAX_COLSPAN, _MAX_ROWSPAN = 1_000, 65_534

_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script
    style template title video""".split()
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_TEXT_INPUT_TYPES = frozenset({"button", "submit", "text"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})

_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")


@dataclass(frozen=True)
class PaddingLimits:
    """Limits on layout padding, so the output is never much longer than the source HTML.

    A cell wider than ``column`` shifts its neighbours to the right. A cell that would start beyond
    ``row`` is placed right after the previous one. A table nested inside ``nested_tables`` or more
    tables has its cells stacked vertically. Text is never truncated.
    """

    indent: int = 40
    column: int = 60
    row: int = 400
    nested_tables: int = 4


def extract_text(
    pages_df: DataFrame, padding: PaddingLimits = PaddingLimits()
) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from each page's ``html``.

    Block elements get their own lines; paragraphs, headings, lists and tables are also surrounded
    by blank lines. List items keep their bullets or numbers and their nesting, table cells are
    aligned in columns, and preformatted text keeps its whitespace. Content a browser would not
    display is dropped: scripts, styles, comments, templates, closed dialogs and details, and
    anything hidden by the ``hidden`` attribute, an inline style or a simple ``StyleSheet`` rule.

    Each row is rendered independently and in full, without a shuffle, so duplicate rows and null
    ids need no special handling. Malformed markup is repaired as a browser would repair it. Null
    HTML produces empty text, and a page without a title gets a null title.
    An empty input returns an empty DataFrame. Other columns pass through, unless they share a name
    with an added column.
    """

    def render_batch(html: pa.Array) -> dict:
        titles, texts = zip(*(render_html(page, padding) for page in decoded(html)))
        return {"title": titles, "text": texts}

    return with_computed_columns(
        pages_df, render_batch, "title string, text string", of="html"
    )


def render_html(
    html: str, padding: PaddingLimits = PaddingLimits()
) -> tuple[str | None, str]:
    """Return the page's title and visible text."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    root = parse_html(html)
    buffer = _TextBuffer(padding)
    titles = []
    # Use a stack of generators, one per open element, so deep pages don't hit the recursion limit.
    stack = [_render_element(root, _RenderContext(buffer, titles, StyleSheet(root)))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render_element(*child))
        else:
            stack.pop()
    return titles[0] if titles else None, "\n".join(buffer.lines())


class _TextBuffer:
    """Accumulates rendered text. Line breaks and list markers are deferred until text follows."""

    def __init__(self, padding: PaddingLimits):
        self.padding = padding
        self.indent = 0
        self.marker = ""
        self._pieces: list[str] = []
        self._breaks = 0
        self._space = False

    def break_lines(self, count: int) -> None:
        self._breaks = max(self._breaks, count)

    def add_break(self) -> None:
        self._breaks += 1

    def add_text(self, text: str, preformatted: bool = False) -> None:
        if preformatted:
            first_line, *remaining_lines = text.split("\n")
            self._put(first_line)
            for line in remaining_lines:
                self.add_break()
                self._put(line)
        else:
            if "  " in text or not text.isprintable():
                text = _WHITESPACE.sub(" ", text)
            self._space |= text.startswith(" ")
            self._put(text.strip(" "))
            self._space |= text.endswith(" ")

    def _put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._pieces:
            margin = self.marker.rjust(min(self.indent, self.padding.indent))
            self._pieces.append(
                "\n" * self._breaks + margin if self._pieces else margin
            )
        elif self._space:
            self._pieces.append(" ")
        self._pieces.append(text)
        self._breaks, self._space, self.marker = 0, False, ""

    def lines(self) -> list[str]:
        text = "".join(self._pieces).replace("\xa0", " ").replace("\xad", "")
        return [line.rstrip(" ") for line in text.split("\n")]


@dataclass
class _TableCell:
    flow: _TextBuffer
    columns: int
    rows: int
    column: int = 0


@dataclass
class _ListCounter:
    next: int
    step: int


@dataclass(frozen=True)
class _RenderContext:
    """State inherited from the parent element: output buffer, style, and list and table state."""

    flow: _TextBuffer
    titles: list[str]
    styles: StyleSheet
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbering: _ListCounter | None = None
    tables: int = 0
    grid: list[list[_TableCell]] | None = None


def _render_element(
    element: Element, context: _RenderContext
) -> Iterator[tuple[Element, _RenderContext]]:
    """Render an element, yielding each child element and its context for the caller to render."""
    name = element.name
    style = context.styles.style_of(element)
    buffer = context.flow
    if _is_hidden(element, style):
        title_candidates = (
            [element] if name == "title" else element.children if name == "head" else []
        )
        for title in (
            e for e in title_candidates if isinstance(e, Element) and e.name == "title"
        ):
            context.titles.append(" ".join(title.children[0].split()))
        return

    num_breaks = _count_line_breaks(name, style, context)
    saved_indent = buffer.indent
    buffer.break_lines(num_breaks)
    if name == "br":
        buffer.add_break()
    elif name == "li":
        buffer.marker = _list_marker(element, context.numbering)
        buffer.indent += len(buffer.marker)
    elif name in _INDENTED_TAGS:
        buffer.indent += 2
    child_context = _child_context(element, style, context)

    for child in _visible_children(element):
        if isinstance(child, Element):
            yield child, child_context
        elif child_context.visible:
            child_context.flow.add_text(child, child_context.preformatted)

    if name == "table" and child_context.grid:
        buffer.break_lines(1)
        buffer.add_text(
            "\n".join(_render_table(child_context.grid, buffer.padding)),
            preformatted=True,
        )
    elif name == "li":
        buffer.marker = ""
    buffer.indent = saved_indent
    buffer.break_lines(num_breaks)


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    is_closed_dialog = element.name == "dialog" and "open" not in element.attributes
    default_display = (
        "none" if is_closed_dialog or "hidden" in element.attributes else ""
    )
    return (
        element.name in _NON_RENDERED_TAGS
        or style.get("display", default_display) == "none"
    )


def _count_line_breaks(
    name: str, style: dict[str, str], context: _RenderContext
) -> int:
    """Return the line breaks around an element: 0 if inline, 1 for a block, 2 for a blank line."""
    display = style.get("display", "")
    if display.startswith("inline"):
        return 0
    if name in _PARAGRAPH_BREAK_TAGS and not (name in LIST_TAGS and context.in_list):
        return 2
    return int(
        name in _LINE_BREAK_TAGS or display in ("block", "flex", "grid", "list-item")
    )


def _child_context(
    element: Element, style: dict[str, str], context: _RenderContext
) -> _RenderContext:
    name, changes = element.name, {}
    if "visibility" in style and style["visibility"] != "inherit":
        changes["visible"] = style["visibility"] not in HIDING_VALUES["visibility"]
    if name in _PREFORMATTED_TAGS or "white-space" in style:
        changes["preformatted"] = style.get("white-space", "pre").startswith("pre")
    if name in LIST_TAGS:
        changes |= {
            "in_list": True,
            "numbering": _make_list_counter(element) if name == "ol" else None,
        }
    elif name == "table":
        changes["tables"] = context.tables + 1
        changes["grid"] = (
            [] if context.tables < context.flow.padding.nested_tables else None
        )
    elif name == "svg":
        changes["titles"] = []
    elif name == "tr" and context.grid is not None:
        context.grid.append([])
    elif name in CELL_TAGS and context.grid:
        context.grid[-1].append(
            cell := _TableCell(
                _TextBuffer(context.flow.padding), *_get_cell_spans(element)
            )
        )
        changes |= {"flow": cell.flow, "grid": None}
    return replace(context, **changes) if changes else context


def _visible_children(element: Element) -> list[Element | str]:
    children = element.children
    attributes = element.attributes
    if element.name == "details" and "open" not in attributes:
        return [c for c in children if isinstance(c, Element) and c.name == "summary"][
            :1
        ]
    if (
        element.name == "input"
        and attributes.get("type", "text").lower() in _TEXT_INPUT_TYPES
    ):
        return [f" {attributes.get('value', '')} "]
    if element.name in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"\s*[+-]?[0-9]{1,9}", element.attributes.get(attribute, ""))
    return int(digits[0].strip()) if digits else default


def _get_cell_spans(cell: Element) -> tuple[int, int]:
    """Return a cell's clamped ``(colspan, rowspan)``. A rowspan of 0 spans all remaining rows."""
    colspan = _parse_int_attribute(cell, "colspan", 1)
    rowspan = _parse_int_attribute(cell, "rowspan", 1) or _MAX_ROWSPAN
    return min(max(colspan, 1), _MAX_COLSPAN), min(max(rowspan, 1), _MAX_ROWSPAN)


def _make_list_counter(element: Element) -> _ListCounter:
    if "reversed" not in element.attributes:
        return _ListCounter(_parse_int_attribute(element, "start", 1), 1)
    num_items = sum(
        isinstance(child, Element) and child.name == "li" for child in element.children
    )
    return _ListCounter(_parse_int_attribute(element, "start", num_items), -1)


def _list_marker(item: Element, counter: _ListCounter | None) -> str:
    if counter is None:
        return "- "
    number = _parse_int_attribute(item, "value", counter.next)
    counter.next = number + counter.step
    return f"{number}. "


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(c) else 2 if east_asian_width(c) in "WF" else 1 for c in line
    )


def _render_table(
    grid: list[list[_TableCell]], padding: PaddingLimits
) -> Iterator[str]:
    _assign_cell_columns(grid)
    offsets = _compute_column_offsets(
        [cell for row in grid for cell in row], padding.column
    )
    for row in grid:
        columns = [(offsets[cell.column], cell.flow.lines()) for cell in row]
        if any(len(lines) > 1 and "" in lines for _, lines in columns):
            # Multi-paragraph cells indicate a layout table and would be garbled side by side.
            yield from (line for _, lines in columns if any(lines) for line in lines)
            continue
        rendered = [
            ([], 0) for _ in range(max((len(lines) for _, lines in columns), default=0))
        ]
        for offset, lines in columns:
            for line_idx, line in enumerate(lines):
                parts, width = rendered[line_idx]
                if line:
                    gap = max(min(offset, padding.row) - width, 2 if width else 0)
                    parts.append(" " * gap + line)
                    rendered[line_idx] = parts, width + gap + _display_width(line)
        yield from ("".join(parts) for parts, _ in rendered if parts)


def _assign_cell_columns(grid: list[list[_TableCell]]) -> None:
    """Assign each cell a column index, using a bitmask to skip columns occupied by rowspans."""
    occupied_mask = 0
    cells_by_end_row = defaultdict(list)
    for row_idx, row in enumerate(grid):
        for cell in cells_by_end_row.pop(row_idx, ()):
            occupied_mask &= ~((1 << cell.columns) - 1 << cell.column)
        column, rowspan_mask = 0, 0
        for cell in row:
            shifted_mask = occupied_mask >> column
            cell.column = column + (shifted_mask ^ shifted_mask + 1).bit_length() - 1
            column = cell.column + cell.columns
            if cell.rows > 1:
                rowspan_mask |= (1 << cell.columns) - 1 << cell.column
                cells_by_end_row[row_idx + cell.rows].append(cell)
        occupied_mask |= rowspan_mask


def _compute_column_offsets(cells: list[_TableCell], max_width: int) -> dict[int, int]:
    """Map each column where a cell starts or ends to an offset past all cells ending before it."""
    cells_by_end_column = defaultdict(list)
    for cell in cells:
        cells_by_end_column[cell.column + cell.columns].append(cell)
    offsets, offset = {}, 0
    for column in sorted({*cells_by_end_column, *(cell.column for cell in cells)}):
        for cell in cells_by_end_column[column]:
            width = min(max(map(_display_width, cell.flow.lines())), max_width)
            offset = max(offset, offsets[cell.column] + width + 2 * bool(width))
        offsets[column] = offset
    return offsets
