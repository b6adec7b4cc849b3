"""Parse possibly malformed HTML into an element tree, inferring the tags that HTML5 implies."""

import re
from collections.abc import Container, Iterator
from html import unescape
from typing import NamedTuple


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form header hgroup hr li listing main menu nav ol p pre search section summary"
    " table ul xmp"
)
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_DOCUMENT_TAGS = tag_set("html head body")
_FOREIGN_TAGS = tag_set("svg math")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | tag_set("caption col colgroup tr")
_SCOPE = CELL_TAGS | tag_set("applet caption marquee object table template")
_TABLE_SCOPE = tag_set("table template")
_LIST_SCOPE = _SCOPE | tag_set("ol ul")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_ITEM_SCOPE = _INLINE_SCOPE - tag_set("address div p")

# Maps a start tag to the tags it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _ITEM_SCOPE),
    "a": (tag_set("a"), _INLINE_SCOPE),
    "button": (tag_set("button"), _SCOPE),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(("option", "optgroup"), (tag_set("option"), tag_set("select"))),
}

# As in browsers, elements that nest deeper than this become siblings. No text is lost.
_MAX_DEPTH = 200

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.I) for tag in _RAW_TEXT_TAGS
}
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.children: list[Element | str] = []
        matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes)) if attributes else ()
        self.attributes = {name.lower(): "".join(value) for name, *value in matches}


class Page(NamedTuple):
    """A parsed page. `root` merges html, head and body, including their classes and ids."""

    root: Element
    sheets: list[Element]


def parse(html: str) -> Page:
    """Parse any string without raising, ignoring unmatched end tags and inferring missing ones."""
    builder = _TreeBuilder()
    root = builder.open[0]
    for text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            builder.add_text(text)
        if tag in _DOCUMENT_TAGS:
            for name, value in Element(tag, attributes).attributes.items():
                root.attributes[name] = f"{root.attributes.get(name, '')} {value}"
        elif is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    return Page(root, builder.sheets)


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. The tag is empty for comments and end of input."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP_PATTERN.search(html, position):
        slash, name, attributes = match.groups("")
        tag = name.lower()
        yield _decode_entities(html[position : match.start()]), bool(
            slash
        ), tag, attributes
        position = match.end()
        if tag in _RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            raw_text = html[
                position : _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            ]
            yield (
                _decode_entities(raw_text) if tag in ("textarea", "title") else raw_text
            ), False, "", ""
            position += len(raw_text)
    yield _decode_entities(html[position:]), False, "", ""


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, so truncate numeric entities to eight
    # digits, which is already outside the Unicode range.
    return unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("")]
        self.sheets: list[Element] = []

    def add_text(self, text: str) -> None:
        if self.open[-1].tag not in _TABLE_STRUCTURE_TAGS or text.strip():
            self._attach(text)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PART_TAGS and not self._enter_table(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE)
            if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self.open.pop()
            elif tag == "table" and self.open[-1].tag in _TABLE_STRUCTURE_TAGS:
                self.end("table")
        is_self_closing = attributes.endswith("/") and (
            tag in _FOREIGN_TAGS
            or tag in _RAW_TEXT_TAGS
            or self._depth_of(_FOREIGN_TAGS, ()) > 0
        )
        element = Element(tag, attributes)
        if tag == "style" and not self._depth_of(("template",), ()):
            self.sheets.append(element)
        self._push(element, is_empty=tag in _VOID_TAGS or is_self_closing)

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag:
            self.open.pop()
        elif tag == "br":
            self.start(tag)
        elif tag == "p":
            if not self._close(("p",), _SCOPE):
                self._push(Element("p"), is_empty=True)
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), _TABLE_SCOPE)
        elif tag in BLOCK_TAGS:
            scope = _LIST_SCOPE if tag == "li" else _SCOPE
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope)
        else:
            self._close(
                (tag,), _SCOPE if tag == "button" or tag in _SCOPE else _INLINE_SCOPE
            )

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to a table part's parent, inserting an implied row if needed.

        Return False if the tag should be ignored: outside a table, or for `col` and `colgroup`.
        """
        if tag in CELL_TAGS:
            parent_tags = _TABLE_STRUCTURE_TAGS
        else:
            parent_tags = _TABLE_STRUCTURE_TAGS - {"tr"} if tag == "tr" else {"table"}
        if not (depth := self._depth_of(parent_tags, ("template",))):
            return False
        del self.open[depth + 1 :]
        if tag in CELL_TAGS and self.open[-1].tag != "tr":
            self._push(Element("tr"), is_empty=False)
        return tag not in ("col", "colgroup")

    def _push(self, element: Element, is_empty: bool) -> None:
        if len(self.open) > _MAX_DEPTH and element.tag not in _TABLE_PART_TAGS:
            del self.open[_MAX_DEPTH:]
        self._attach(element)
        if not is_empty:
            self.open.append(element)

    def _attach(self, node: Element | str) -> None:
        """Append a node, moving table content outside cells before the table (foster parenting)."""
        is_table_part = isinstance(node, Element) and node.tag in _TABLE_PART_TAGS
        if self.open[-1].tag in _TABLE_STRUCTURE_TAGS and not is_table_part:
            self.open[self._depth_of(("table",), ()) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _close(
        self, target_tags: Container[str], boundary_tags: Container[str]
    ) -> bool:
        if depth := self._depth_of(target_tags, boundary_tags):
            del self.open[depth:]
        return bool(depth)

    def _depth_of(
        self, target_tags: Container[str], boundary_tags: Container[str]
    ) -> int:
        """Return the depth of the innermost matching open element in scope, or 0 if none."""
        for depth in range(len(self.open) - 1, 0, -1):
            if (tag := self.open[depth].tag) in target_tags:
                return depth
            if tag in boundary_tags:
                break
        return 0
