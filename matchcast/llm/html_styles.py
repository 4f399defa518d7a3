"""Parse and resolve the subset of CSS that controls text visibility and layout."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

from matchcast.llm.html_tree import Element

# Supported CSS properties, mapped to the values that hide text.
HIDING_VALUES = {
    "display": ("none",),
    "visibility": ("hidden", "collapse"),
    "white-space": (),
}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_STRING_OR_DELIMITER = re.compile(r"""[{};]|"[^"\n]*+"?|'[^'\n]*+'?""")
_COMBINATOR = re.compile(r"[\s>+~]+")
_SIMPLE_SELECTOR = re.compile(r"(\*|[a-zA-Z][a-zA-Z0-9-]*+)?([.#](?:[\w-]|\\.)++)?")
_INTERACTIVE_PSEUDO_CLASS = re.compile(":(?:active|focus|hover|target)")
# Style sheets inside these elements have no effect on the page.
_INERT_TAGS = frozenset({"noscript", "template"})
# Higher than the specificity of any selector.
_INLINE_SPECIFICITY = (2, 0, 0)


class _Declaration(NamedTuple):
    """A CSS property value. Declarations sort by cascade precedence, so the maximum wins."""

    important: bool
    specificity: tuple[int, int, int]
    order: int
    value: str


class StyleSheet:
    """The CSS rules from a page's ``style`` elements.

    Only simple selectors are applied: a tag, a class, an id, or a tag with one class or id. Other
    rules, such as descendant selectors or media queries, never hide text. If such a rule might
    override an applied rule that hides text, the text is treated as visible.
    """

    def __init__(self, root: Element):
        self._applied: dict[tuple[str, str], dict[str, _Declaration]] = defaultdict(
            dict
        )
        self._doubts: dict[tuple[str, str], dict[str, _Declaration]] = defaultdict(dict)
        rules = (
            rule
            for media, css in _iter_style_sheets(root)
            for rule in _parse_rules(media, css)
        )
        for order, (selectors, block, is_conditional) in enumerate(rules):
            if declarations := _parse_declarations(block, order):
                for selector in selectors.split(","):
                    self._add(selector.strip(), declarations, is_conditional)

    def _add(
        self, selector: str, declarations: dict[str, _Declaration], is_conditional: bool
    ) -> None:
        if not selector or _INTERACTIVE_PSEUDO_CLASS.search(selector):
            return
        subject = _SIMPLE_SELECTOR.match(_COMBINATOR.split(selector)[-1])
        tag = (subject[1] or "*").lower()
        class_or_id = (subject[2] or "").replace("\\", "")
        # Don't apply html/body rules: a page that hides everything only does so until scripts run.
        if (
            subject[0] == selector
            and not is_conditional
            and tag not in ("html", "body")
        ):
            specificity = (
                class_or_id.startswith("#"),
                class_or_id.startswith("."),
                tag != "*",
            )
            ranked = {
                name: decl._replace(specificity=specificity)
                for name, decl in declarations.items()
            }
            _apply_cascade(self._applied[tag, class_or_id], ranked)
        else:
            non_hiding = {
                name: decl
                for name, decl in declarations.items()
                if decl.value not in HIDING_VALUES[name]
            }
            _apply_cascade(self._doubts[tag, class_or_id], non_hiding)

    def style_of(self, element: Element) -> dict[str, str]:
        """Return the element's cascaded values from the rules and its ``style`` attribute."""
        attributes = element.attributes
        if not self._applied and "style" not in attributes:
            return {}
        cascaded = _parse_declarations(_COMMENT.sub("", attributes.get("style", "")))
        possible_overrides = {}
        classes = (f".{name}" for name in attributes.get("class", "").split())
        for key in product(
            ("*", element.name), ("", f"#{attributes.get('id', '')}", *classes)
        ):
            _apply_cascade(cascaded, self._applied.get(key, {}))
            _apply_cascade(possible_overrides, self._doubts.get(key, {}))
        for name in possible_overrides.keys() & cascaded.keys():
            important, specificity, _, value = cascaded[name]
            is_overridable = (important, specificity) < (
                possible_overrides[name].important,
                _INLINE_SPECIFICITY,
            )
            if is_overridable and value in HIDING_VALUES[name]:
                del cascaded[name]
        return {name: decl.value for name, decl in cascaded.items()}


def _apply_cascade(
    cascaded: dict[str, _Declaration], candidates: dict[str, _Declaration]
) -> None:
    for name, candidate in candidates.items():
        cascaded[name] = max(cascaded.get(name, candidate), candidate)


def _iter_style_sheets(root: Element) -> Iterator[tuple[str, str]]:
    """Yield the media query and CSS text of each style sheet, in document order."""
    stack = [root]
    while stack:
        element = stack.pop()
        if element.name == "style":
            yield element.attributes.get("media") or "all", _COMMENT.sub(
                "", element.children[0]
            )
        elif element.name not in _INERT_TAGS:
            stack += [
                child
                for child in reversed(element.children)
                if isinstance(child, Element)
            ]


class _CssBlock(NamedTuple):
    """An open CSS block: a style rule with ``selectors``, or an at-rule with none."""

    selectors: str
    declarations: list[str]
    is_conditional: bool = False
    is_print: bool = False

    def nested(self, prelude: str) -> _CssBlock:
        normalised = " ".join(prelude.lower().split())
        if not normalised.startswith("@"):
            return _CssBlock(
                prelude, [], self.is_conditional or bool(self.selectors), self.is_print
            )
        is_conditional = self.is_conditional or normalised not in (
            "@media all",
            "@media screen",
        )
        return _CssBlock(
            "", [], is_conditional, self.is_print or normalised == "@media print"
        )


def _parse_rules(media: str, css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, declarations, is_conditional)`` per rule, skipping print-only rules."""
    pos = 0
    blocks = [_CssBlock("", []).nested(f"@media {media}")]
    for token in _STRING_OR_DELIMITER.finditer(css):
        if token[0] in ("{", ";") or token[0] == "}" and len(blocks) > 1:
            segment = css[pos : token.start()].strip()
            pos = token.end()
            if token[0] == "{":
                blocks.append(blocks[-1].nested(segment))
                continue
            blocks[-1].declarations.append(segment)
            if (
                token[0] == "}"
                and (block := blocks.pop()).selectors
                and not block.is_print
            ):
                yield block.selectors, ";".join(
                    block.declarations
                ), block.is_conditional


def _parse_declarations(block: str, order: int = 0) -> dict[str, _Declaration]:
    """Parse a block's ``HIDING_VALUES`` properties, giving each inline specificity."""
    declarations = {}
    for declaration in block.lower().split(";"):
        name, _, raw_value = map(str.strip, declaration.partition(":"))
        value, important, _ = raw_value.partition("!")
        is_overridden = (
            name in declarations and declarations[name].important and not important
        )
        if name in HIDING_VALUES and not is_overridden:
            declarations[name] = _Declaration(
                bool(important), _INLINE_SPECIFICITY, order, value.strip()
            )
    return declarations
