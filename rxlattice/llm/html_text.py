"""Extract visible text from HTML, approximating browser layout."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from rxlattice.llm.frames import add_computed_columns
from rxlattice.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

# Rendering rules from the HTML standard's default style sheet, with scripting enabled.
_HIDDEN_TAGS = {
    *"audio canvas datalist defs desc iframe metadata noembed noframes noscript".split(),
    *"rp script style template title video".split(),
}
_PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
_MARGIN_TAGS = {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
    *HEADINGS,
    *LISTS,
}
_LINE_BREAK_TAGS = {"caption", "option", "textarea", "tr", *CELLS, *BLOCKS}
_INDENTED_TAGS = {"blockquote", "dd"}

_INDENT = "  "
_CELL_SEPARATOR = " | "
# Wider cells overflow within their own row, so the other rows are not padded to match.
_MAX_COLUMN_WIDTH = 80
_MAX_COLSPAN = 1000

_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_DECLARATION = re.compile(r"(?:^|;)\s*([a-z-]+)\s*:\s*([a-z-]+)")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column with the visible text of each page, in reading order.

    Paragraphs are separated by blank lines and other blocks by line breaks. List items are
    bulleted or numbered and indented, table cells are aligned in columns, and preformatted text
    keeps its whitespace. Scripts, metadata, closed dialogs and details, and content hidden by the
    ``hidden`` attribute or an inline style are omitted. Style sheets are not evaluated.

    Rows are rendered independently, without a shuffle, so duplicates are preserved and empty
    input returns no rows. Null or empty pages produce an empty string, and malformed markup of any
    length is repaired. Other columns pass through; an existing ``text`` column is overwritten.
    """

    def render_batch(markups: pa.Array) -> dict:
        return {"text": [render(markup or "") for markup in markups.to_pylist()]}

    return add_computed_columns(pages, render_batch, "text STRING", column)


def render(markup: str) -> str:
    """Return the visible text of a single HTML page."""
    markup = markup.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    return "\n".join(_render_lines(parse(markup.replace("\0", "")), _Style()))


class _Style(NamedTuple):
    """Rendering state inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbers: Iterator[int] | None = None


class _TextBuffer:
    """Output buffer that collapses spaces and line breaks by deferring them until the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def gap(self, n_breaks: int) -> None:
        self.breaks = max(self.breaks, n_breaks)

    def verbatim(self, text: str) -> None:
        if body := text.rstrip("\n"):
            if self.parts:
                self.parts.append("\n" * self.breaks or " " * self.space)
            self.parts.append(body)
            self.breaks, self.space = 0, False
        self.breaks += len(text) - len(body)

    def words(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self.space |= text.startswith(" ")
        self.verbatim(text.strip(" "))
        self.space |= text.endswith(" ")


def _render_lines(element: Element, style: _Style) -> list[str]:
    buffer = _TextBuffer()
    _render_children(element, style, buffer)
    return "".join(buffer.parts).split("\n") if buffer.parts else []


def _render_children(element: Element, style: _Style, buffer: _TextBuffer) -> None:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = [child for child in children if _has_tag(child, {"summary"})][:1]
    for index, child in enumerate(children):
        if not isinstance(child, str):
            if style.numbers and child.tag == "li" and "value" in child.attributes:
                style = style._replace(
                    numbers=_numbering(element, _get_int_attribute(child, "value", 1))
                )
            _render_element(child, style, buffer)
        elif style.visible and style.preformatted:
            is_block_start = index == 0 and element.tag in _PREFORMATTED_TAGS
            buffer.verbatim(child.removeprefix("\n") if is_block_start else child)
        else:
            buffer.words(child if style.visible else " ")


def _render_element(
    element: Element, parent_style: _Style, buffer: _TextBuffer
) -> None:
    if (style := _compute_style(element, parent_style)) is None:
        return
    tag = element.tag
    margin = _margin(element, parent_style)
    buffer.gap(margin)
    if tag == "br":
        buffer.breaks += 1
    elif tag == "table":
        buffer.verbatim("\n".join(_render_table(element, style)))
    elif tag == "li":
        marker = f"{next(style.numbers)}. " if style.numbers else "- "
        buffer.verbatim(_apply_hanging_indent(marker, _render_lines(element, style)))
    elif tag in _INDENTED_TAGS:
        buffer.verbatim(_apply_hanging_indent(_INDENT, _render_lines(element, style)))
    else:
        _render_children(element, style, buffer)
    buffer.gap(margin)


def _compute_style(element: Element, style: _Style) -> _Style | None:
    """Return the element's computed style, or ``None`` if its entire subtree is hidden."""
    tag, attributes, _ = element
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    css = _parse_inline_style(element)
    if (
        tag in _HIDDEN_TAGS
        or is_closed_dialog
        or "hidden" in attributes
        or css.get("display") == "none"
    ):
        return None
    if css.get("visibility") in ("visible", "hidden", "collapse"):
        style = style._replace(visible=css["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or css.get("white-space", "").startswith("pre"):
        style = style._replace(preformatted=True)
    if tag in LISTS:
        style = style._replace(
            in_list=True, numbers=_numbering(element) if tag == "ol" else None
        )
    return style


def _margin(element: Element, parent_style: _Style) -> int:
    """Return the number of line breaks required before and after an element."""
    display = _parse_inline_style(element).get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in _MARGIN_TAGS and not (
        element.tag in LISTS and parent_style.in_list
    ):
        return 2
    return int(element.tag in _LINE_BREAK_TAGS or display in ("block", "flex", "grid"))


def _numbering(ordered_list: Element, start: int | None = None) -> Iterator[int]:
    is_reversed = "reversed" in ordered_list.attributes
    if start is None:
        n_items = sum(_has_tag(child, {"li"}) for child in ordered_list.children)
        start = _get_int_attribute(ordered_list, "start", n_items if is_reversed else 1)
    return itertools.count(start, -1 if is_reversed else 1)


def _apply_hanging_indent(marker: str, lines: list[str]) -> str:
    """Prefix the first line with ``marker`` and indent the remaining lines by its width."""
    prefixes = itertools.chain([marker], itertools.repeat(" " * len(marker)))
    return "\n".join(
        prefix + line if line else "" for prefix, line in zip(prefixes, lines)
    )


class _Cell(NamedTuple):
    column: int
    end_column: int
    lines: list[str]


def _render_table(table: Element, style: _Style) -> list[str]:
    """Render the caption and other non-cell content, followed by the rows with aligned columns."""
    extra_content = Element("", {}, [])
    rows, rowspan_ends = [], defaultdict(int)
    for row_index, (row, row_style) in enumerate(
        _iter_table_parts(table, {"tr"}, style, extra_content)
    ):
        column, cells = 0, []
        for cell, cell_style in _iter_table_parts(row, CELLS, row_style, extra_content):
            while rowspan_ends[column] > row_index:
                column += 1
            end = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
            )
            if (rowspan := _get_int_attribute(cell, "rowspan", 1)) > 1:
                rowspan_ends.update(
                    dict.fromkeys(range(column, end), row_index + rowspan)
                )
            cells.append(_Cell(column, end, _render_lines(cell, cell_style)))
            column = end
        rows.append(cells)
    offsets = _column_offsets([cell for cells in rows for cell in cells])
    return _render_lines(extra_content, style) + [
        line for cells in rows for line in _render_row(cells, offsets)
    ]


def _iter_table_parts(
    parent: Element, tags: set[str], style: _Style, extra_content: Element
) -> Iterator[tuple[Element, _Style]]:
    """Yield displayed rows or cells with their styles; append the rest to ``extra_content``."""
    for child in parent.children:
        if not _has_tag(child, {"form", *tags, *ROW_GROUPS}):
            extra_content.children.append(child)
        elif (child_style := _compute_style(child, style)) is not None:
            if child.tag in tags:
                yield child, child_style
            else:
                yield from _iter_table_parts(child, tags, child_style, extra_content)


def _column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Compute each column's start offset, leaving room for all cells that end before it."""
    offsets, max_offset = {0: 0}, 0
    for cell in sorted(cells, key=lambda cell: cell.end_column):
        width = min(max(map(_display_width, cell.lines), default=0), _MAX_COLUMN_WIDTH)
        max_offset = offsets[cell.end_column] = max(
            max_offset, offsets[cell.column] + width + len(_CELL_SEPARATOR)
        )
    return offsets


def _render_row(cells: list[_Cell], offsets: dict[int, int]) -> Iterator[str]:
    for line_index in range(max((len(cell.lines) for cell in cells), default=0)):
        parts, pos = [], 0
        for cell in cells:
            prefix = (
                _CELL_SEPARATOR.rjust(offsets[cell.column] - pos) if cell.column else ""
            )
            parts.append(prefix + cell.lines[line_index] if cell.lines else prefix)
            pos += _display_width(parts[-1])
        yield "".join(parts).rstrip(" ")
        cells = [cell for cell in cells if len(cell.lines) > line_index + 1]


def _display_width(text: str) -> int:
    """Return the monospace width: wide East Asian characters count as 2, combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )


def _has_tag(node: Element | str, tags: set[str]) -> bool:
    return not isinstance(node, str) and node.tag in tags


def _parse_inline_style(element: Element) -> dict[str, str]:
    style = element.attributes.get("style")
    return dict(_DECLARATION.findall(style.lower())) if style else {}


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
