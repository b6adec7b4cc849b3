"""Extract the visible text of web pages, laid out as in a text browser."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstream.llm import tasks
from tillstream.llm.html_style import resolve_inline_style, inline_style_sheets
from tillstream.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
    tag_set,
)
from tillstream.llm.tables import sanitize_text, unique_column_name
from tillstream.llm.tasks import Batches, Columns

# Tags grouped by how a browser's default style sheet displays them.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video"
)
_LIST_TAGS = tag_set("dir menu ol ul")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_PARAGRAPH_BREAK_TAGS = HEADING_TAGS | tag_set(
    "blockquote dl figure hr listing p pre xmp"
)
_LINE_BREAK_TAGS = BLOCK_TAGS | tag_set("caption legend optgroup option")
_BLOCK_DISPLAYS = tag_set("block flex flow-root grid list-item table table-row")

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_CELL_SEPARATOR = " | "
# Cap padding so that one oversized cell can't inflate every row. Wider cells overflow.
_MAX_COLUMN_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with the page's `title` and all of its visible `text`.

    Paragraphs and headings are separated by a blank line, other blocks start a new line, list
    items get markers and indents, and table cells are aligned in columns. Scripts, styles,
    comments, closed dialogs and details, and content definitely hidden by `hidden` or embedded CSS
    are omitted. Linked style sheets aren't fetched. Navigation and footers count as visible text.

    Any string is accepted as HTML, at any length and depth. A null or empty page yields empty
    text, and a missing title is null. Each input row produces one output row, without a shuffle.
    Other columns pass through, except those named `title` or `text`.
    """
    html = unique_column_name(pages, "html")
    pages = pages.withColumn(html, sanitize_text("html")).drop("html", "title", "text")
    # Rename passthrough columns by position, since tasks can't accept names containing dots.
    passthrough_columns = [str(index) for index in range(len(pages.columns) - 1)]

    def render_partition(batches: Batches) -> Iterator[Columns]:
        for batch in tasks.rebatch_by_text_size(batches, "html"):
            titles, texts = zip(*map(render_page, batch["html"].to_pylist()))
            yield {name: batch[name] for name in passthrough_columns} | {
                "title": titles,
                "text": texts,
            }

    renamed = pages.toDF(*passthrough_columns, "html")
    texts = tasks.map_batches(
        renamed,
        render_partition,
        "title string, text string",
        carry=passthrough_columns,
    )
    return texts.toDF(*pages.columns[:-1], "title", "text")


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    page = parse(html)
    inline_style_sheets(page)
    nodes = page.root.children
    titles = (
        "".join(node.children) for node in _iter_elements(nodes) if node.tag == "title"
    )
    return next((" ".join(title.split()) for title in titles), None), _render_text(
        nodes, _Style()
    )


class _Style(NamedTuple):
    """Style state inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _TextBuilder:
    """Text buffer that defers spaces and line breaks until there is text on both sides."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def words(self, text: str) -> None:
        if "\n" in text or "  " in text or "\t" in text or "\f" in text:
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self.space |= text.startswith(" ")
        self.verbatim(text.strip(" "))
        self.space |= text.endswith(" ")

    def verbatim(self, text: str) -> None:
        if text:
            self.parts.append(
                ("\n" * self.breaks or " " * self.space) if self.parts else ""
            )
            self.parts.append(text)
            self.breaks, self.space = 0, False

    def preformatted(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self.breaks += index > 0
            self.verbatim(line)

    def gap(self, num_breaks: int) -> None:
        self.breaks = max(self.breaks, num_breaks)

    def block(self, text: str, num_breaks: int) -> None:
        self.gap(num_breaks)
        self.verbatim(text)
        self.gap(num_breaks)


def _render_text(nodes: Iterable[Element | str], style: _Style) -> str:
    builder = _TextBuilder()
    _render_nodes(nodes, style, builder)
    return "".join(builder.parts)


def _render_nodes(
    nodes: Iterable[Element | str], parent_style: _Style, builder: _TextBuilder
) -> None:
    for node in nodes:
        if isinstance(node, str):
            if parent_style.visible:
                (builder.preformatted if parent_style.preformatted else builder.words)(
                    node
                )
        elif not (style := _compute_style(node, parent_style)):
            continue
        elif node.tag == "br":
            builder.breaks += 1
        elif node.tag == "table":
            builder.block(_render_table(node, style), 2)
        elif node.tag in _LIST_TAGS:
            builder.block(
                _render_list(node, style._replace(in_list=True)),
                1 if style.in_list else 2,
            )
        elif node.tag == "li":
            builder.block(_render_list_item("- ", node, style), 1)
        else:
            num_breaks = _line_break_count(node)
            builder.gap(num_breaks)
            _render_nodes(_visible_children(node), style, builder)
            builder.gap(num_breaks)


def _line_break_count(element: Element) -> int:
    display = resolve_inline_style(element).get("display")
    if display == "inline":
        return 0
    if element.tag in _PARAGRAPH_BREAK_TAGS:
        return 2
    return int(element.tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


def _compute_style(element: Element, style: _Style) -> _Style | None:
    """Return an element's computed style, or None if its entire subtree is hidden."""
    tag, attributes = element.tag, element.attributes
    if tag in _HIDDEN_TAGS or "hidden" in attributes:
        return None
    if tag == "dialog" and "open" not in attributes:
        return None
    if tag in _PREFORMATTED_TAGS:
        style = style._replace(preformatted=True)
    if properties := resolve_inline_style(element):
        if properties.get("display") == "none":
            return None
        if properties.get("visibility") in ("visible", "hidden", "collapse"):
            style = style._replace(visible=properties["visibility"] == "visible")
        if "white-space" in properties:
            style = style._replace(
                preformatted=properties["white-space"].startswith("pre")
            )
    return style


def _visible_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [child for child in _iter_elements(children) if child.tag == "summary"][
            :1
        ]
    if element.tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _render_list(element: Element, style: _Style) -> str:
    builder = _TextBuilder()
    step = -1 if "reversed" in element.attributes else 1
    item_styles = dict(_iter_visible_elements(element, ("li",), style))
    ordinal = _parse_int_attribute(
        element, "start", 1 if step > 0 else len(item_styles)
    )
    for child in element.children:
        if child in item_styles:
            ordinal = _parse_int_attribute(child, "value", ordinal)
            marker = f"{ordinal}. " if element.tag == "ol" else "- "
            builder.block(_render_list_item(marker, child, item_styles[child]), 1)
            ordinal += step
        else:
            _render_nodes([child], style, builder)
    return "".join(builder.parts)


def _render_list_item(marker: str, item: Element, style: _Style) -> str:
    first_line, *remaining_lines = _render_text(item.children, style).split("\n")
    indented = [line and " " * len(marker) + line for line in remaining_lines]
    return first_line and "\n".join([marker + first_line, *indented])


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_table(table: Element, style: _Style) -> str:
    lines = [
        _render_text(caption.children, caption_style)
        for caption, caption_style in _iter_visible_elements(table, ("caption",), style)
    ]
    rows = [
        row
        for row in _build_cell_grid(table, style)
        if any(any(cell.lines) for cell in row)
    ]
    widths: dict[int, int] = defaultdict(int)
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.span
    ):
        *leading_columns, last_column = range(cell.column, cell.column + cell.span)
        leading_width = sum(
            widths[column] + len(_CELL_SEPARATOR) for column in leading_columns
        )
        required_width = min(
            max(map(_display_width, cell.lines)) - leading_width, _MAX_COLUMN_WIDTH
        )
        widths[last_column] = max(widths[last_column], required_width)
    aligned_columns = range(min(max(widths, default=0), _MAX_ALIGNED_COLUMNS))
    column_offsets = list(
        accumulate(
            (widths[column] + len(_CELL_SEPARATOR) for column in aligned_columns),
            initial=0,
        )
    )
    for row in rows:
        lines += _render_row(row, column_offsets)
    return "\n".join(lines).strip("\n")


def _render_row(row: list[_Cell], column_offsets: list[int]) -> list[str]:
    height = max(len(cell.lines) for cell in row)
    parts = [[] for _ in range(height)]
    widths = [0] * height
    for column, _, lines in row:
        offset = column_offsets[min(column, len(column_offsets) - 1)]
        for index, line in enumerate(lines):
            prefix = _CELL_SEPARATOR.rjust(offset - widths[index]) if column else ""
            parts[index] += prefix, line
            widths[index] += len(prefix) + _display_width(line)
    return ["".join(line).rstrip(" ") for line in parts]


def _build_cell_grid(table: Element, style: _Style) -> Iterator[list[_Cell]]:
    """Yield each row's cells, skipping columns occupied by a rowspan from an earlier row."""
    rowspan_ends: dict[int, int] = {}
    for row_index, (row, row_style) in enumerate(_iter_table_rows(table, style)):
        cells, column = [], 0
        for cell, cell_style in _iter_visible_elements(row, CELL_TAGS, row_style):
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            span = max(
                min(
                    _parse_int_attribute(cell, "colspan", 1),
                    _MAX_ALIGNED_COLUMNS - column,
                ),
                1,
            )
            spanned_columns = range(column, min(column + span, _MAX_ALIGNED_COLUMNS))
            rowspan_ends |= dict.fromkeys(
                spanned_columns, row_index + _parse_int_attribute(cell, "rowspan", 1)
            )
            cells.append(
                _Cell(column, span, _render_text(cell.children, cell_style).split("\n"))
            )
            column += span
        yield cells


def _iter_table_rows(
    parent: Element, style: _Style
) -> Iterator[tuple[Element, _Style]]:
    for child, child_style in _iter_visible_elements(
        parent, ROW_GROUP_TAGS | {"tr"}, style
    ):
        yield from (
            [(child, child_style)]
            if child.tag == "tr"
            else _iter_table_rows(child, child_style)
        )


def _iter_visible_elements(
    parent: Element, tags: Container[str], style: _Style
) -> Iterator[tuple[Element, _Style]]:
    for child in _iter_elements(parent.children):
        if child.tag in tags and (child_style := _compute_style(child, style)):
            yield child, child_style


def _iter_elements(nodes: Iterable[Element | str]) -> Iterator[Element]:
    return (node for node in nodes if isinstance(node, Element))


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r" *(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the terminal width, counting wide characters as 2 and combining marks as 0."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
