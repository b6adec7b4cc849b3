"""Resolve the subset of a page's embedded CSS that controls text visibility and layout.

Rules that depend on unknown state, such as viewport width or pointer position, may reveal text
but never hide it. Text is therefore dropped only when it is definitely hidden.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

from tillstream.llm.html_tree import Element, Page

_HIDING_VALUES = ("none", "hidden", "collapse")
# Sentinel display value for a rule that may not match: overrides `none` without affecting layout.
_UNHIDDEN = "unhidden"
_SCREEN_MEDIA_QUERIES = ("", "all", "screen", "only screen")

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'|<!--|-->""", re.DOTALL
)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
_CSS_SEGMENT = re.compile(r"([^{}]*+)([{}]|\Z)")
_GENERATED_CONTENT = re.compile(r"::|:(?:before|after|first-line|first-letter)")
_SELECTOR_ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_PLAIN_SELECTOR = re.compile(r"(?:[\s>*]|[.#]?(?:[\w-]|\\\W)++)++")
_SELECTOR_STEP = re.compile(r"([^\s>]++)\s*+(>|\Z)?")
_SIMPLE_SELECTOR = re.compile(r"[.#:]?(?:[\w-]|\\.)++")


class _Rule(NamedTuple):
    """A CSS rule whose `steps` run from the outermost ancestor to the target element.

    Each step holds its required simple selectors and whether the next step is a direct child.
    """

    specificity: tuple[int, int, int]
    order: int
    steps: list[tuple[frozenset[str], bool]]
    style: str

    def fits(self, path: list[frozenset[str]]) -> bool:
        depths = [len(path)]
        for required, is_direct in reversed(self.steps):
            candidates = (
                [depth - 1 for depth in depths if depth]
                if is_direct
                else range(max(depths))
            )
            if not (
                depths := [depth for depth in candidates if required <= path[depth]]
            ):
                return False
        return True


def resolve_inline_style(element: Element) -> dict[str, str]:
    """Resolve each inline style property to its last value, giving `!important` precedence."""
    if "style" not in element.attributes:
        return {}
    declarations = _DECLARATION.findall(
        _COMMENT_OR_STRING.sub("", element.attributes["style"]).lower()
    )
    resolved: dict[str, str] = {}
    for name, value, _ in sorted(declarations, key=lambda decl: bool(decl[2])):
        if value != _UNHIDDEN or resolved.get(name) == "none":
            resolved[name] = value
    return resolved


def inline_style_sheets(page: Page) -> None:
    """Merge matching rules into each element's `style`, applying its inline declarations last."""
    rule_index: dict[str, list[_Rule]] = defaultdict(list)
    for order, raw_rule in enumerate(
        chain.from_iterable(map(_iter_selectors, page.sheets))
    ):
        if rule := _parse_rule(order, *raw_rule):
            rule_index[min(rule.steps[-1][0], default="")].append(rule)

    def visit(parent: Element, parent_path: list[frozenset[str]]) -> None:
        for element in parent.children:
            if isinstance(element, Element):
                path = [*parent_path, _selector_names(element)]
                candidates = (
                    rule
                    for name in {"", *path[-1]}
                    for rule in rule_index.get(name, ())
                )
                if matched_rules := sorted(
                    rule for rule in candidates if rule.fits(path)
                ):
                    inline_style = element.attributes.get("style", "")
                    element.attributes["style"] = (
                        "".join(rule.style for rule in matched_rules) + inline_style
                    )
                    element.attributes["style"] = ";".join(
                        map(":".join, resolve_inline_style(element).items())
                    )
                visit(element, path)

    if rule_index:
        visit(
            page.root, [_selector_names(page.root) | {tag} for tag in ("html", "body")]
        )


def _iter_selectors(sheet: Element) -> Iterator[tuple[str, list[tuple], bool]]:
    """Yield each non-print selector, its declarations, and whether they apply on every screen."""
    preludes = [f"@media {sheet.attributes.get('media', '')}"]
    for text, brace in _CSS_SEGMENT.findall(
        _COMMENT_OR_STRING.sub("", "".join(sheet.children))
    ):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif len(preludes) > 1:
            selectors = preludes.pop()
            if declarations := _DECLARATION.findall(text.lower()):
                media = {
                    prelude.lower().removeprefix("@media").strip()
                    for prelude in preludes
                }
                if "print" not in media:
                    for selector in _SELECTOR_ARGUMENTS.sub(":_", selectors).split(","):
                        yield selector, declarations, media.issubset(
                            _SCREEN_MEDIA_QUERIES
                        )


def _parse_rule(
    order: int, selector: str, declarations: list[tuple], is_unconditional: bool
) -> _Rule | None:
    selector_tail = re.split("[+~]", selector)[-1]
    steps = [
        (_SIMPLE_SELECTOR.findall(step[1]), step[2] is not None)
        for step in _SELECTOR_STEP.finditer(selector_tail)
    ]
    prefixes = [name[0] for name in _SIMPLE_SELECTOR.findall(selector)]
    is_plain = _PLAIN_SELECTOR.fullmatch(selector)
    if not (is_unconditional and is_plain):
        declarations = [decl for decl in declarations if decl[1] not in _HIDING_VALUES]
    if not is_plain:
        declarations = [
            (name, _UNHIDDEN if name == "display" else value, important)
            for name, value, important in declarations
            if name != "white-space"
        ]
    if not steps or not declarations or _GENERATED_CONTENT.search(selector):
        return None
    num_ids, num_classes = prefixes.count("#"), prefixes.count(".") + prefixes.count(
        ":"
    )
    return _Rule(
        (num_ids, num_classes, len(prefixes) - num_ids - num_classes),
        order,
        [(_normalize_selector_names(names), is_direct) for names, is_direct in steps],
        "".join(
            f"{name}:{value}{important};" for name, value, important in declarations
        ),
    )


def _normalize_selector_names(names: list[str]) -> frozenset[str]:
    supported = (name.replace("\\", "") for name in names if name[0] != ":")
    return frozenset(
        name if name.startswith((".", "#")) else name.lower() for name in supported
    )


def _selector_names(element: Element) -> frozenset[str]:
    """Return an element's tag, classes and id in CSS selector syntax."""
    classes, ids = (
        element.attributes.get(name, "").split() for name in ("class", "id")
    )
    return frozenset(
        [element.tag, *(f".{name}" for name in classes), *(f"#{name}" for name in ids)]
    )
