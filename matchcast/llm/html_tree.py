"""Parse real-world HTML into an element tree, inserting implied tags as browsers do.

The tag groups follow the tree construction rules of the HTML Living Standard.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("thead tbody tfoot")
LIST_TAGS = _tag_set("ul ol menu dir")
# Block-level elements, which implicitly close an open paragraph.
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp"""
    )
)

_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set("iframe noembed noframes script style textarea title xmp")
_METADATA_TAGS = _tag_set("base link meta noscript script style template title")
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")
# Scope boundaries: a tag inside one of these elements cannot close an element outside it.
_SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")
# Like a browser, the builder ignores the end tag of a formatting element misnested too deeply.
_MAX_MISNESTING = 32

# Start tag -> (tags it closes, scope boundaries). The nearest matching open element is closed
# unless a boundary element is nearer.
_IMPLIED_END_TAGS = {
    "li": (("li",), _SCOPE_TAGS | LIST_TAGS),
    "dt": (("dt", "dd"), _SCOPE_TAGS | {"dl"}),
    "dd": (("dt", "dd"), _SCOPE_TAGS | {"dl"}),
    "option": (("option",), _SCOPE_TAGS | {"select"}),
    "optgroup": (("optgroup",), _SCOPE_TAGS | {"select"}),
    "rt": (("rt", "rp"), _SCOPE_TAGS | {"ruby"}),
    "rp": (("rt", "rp"), _SCOPE_TAGS | {"ruby"}),
    "a": (("a",), _SCOPE_TAGS | BLOCK_TAGS),
}

# Matches a comment, declaration or tag, any of which may be truncated by the end of the input.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?:[!?]|/(?![a-zA-Z]))[^>]*+>?
           | (?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse HTML and return the root element. Accepts any string and runs in linear time."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        name = (markup["name"] or "").lower()
        if markup["closing"]:
            builder.end(name)
        elif name:
            element = builder.start(name, markup["attributes"])
            if name in _RAW_TEXT_TAGS:
                end_tag = re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE).search(
                    html, pos
                )
                content = html[pos : end_tag.start()]
                pos = end_tag.start()
                is_escapable = name in ("textarea", "title")
                element.children.append(
                    _decode_entities(content) if is_escapable else content
                )
    builder.add_text(html[pos:])
    return builder.root


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    """Maintains the stack of open elements, indexing depths by tag name to avoid stack scans."""

    def __init__(self):
        self.root = Element("html")
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if text:
            if self._open[-1].name == "head" and not text.isspace():
                self._close(("head",), ())
            self._open[-1].children.append(_decode_entities(text))

    def start(self, name: str, attributes: str = "") -> Element:
        pairs = reversed(_ATTRIBUTE.findall(attributes))
        element = Element(
            name,
            {key.lower(): _decode_entities("".join(value)) for key, *value in pairs},
        )
        if (
            name == "body"
            or name not in _METADATA_TAGS
            and self._open[-1].name == "head"
        ):
            self._close(("head",), ())
        if name in _TABLE_PART_TAGS:
            self._enter_table(name)
        if name in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[name])
        if name in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if name in HEADING_TAGS and self._open[-1].name in HEADING_TAGS:
            self._close(HEADING_TAGS, ())

        is_foreign = name in ("svg", "math") or self._nearest(("svg", "math"))
        if name in _VOID_TAGS or (attributes.endswith("/") and is_foreign):
            self._open[-1].children.append(element)
        else:
            self._push(element)
        return element

    def end(self, name: str) -> None:
        if name == "br":
            self.start("br")
        elif name == "table" or name in _TABLE_PART_TAGS:
            self._close((name,), ("table", "template"))
        elif name in BLOCK_TAGS:
            scope_tags = _SCOPE_TAGS | LIST_TAGS if name == "li" else _SCOPE_TAGS
            if (
                not self._close(
                    HEADING_TAGS if name in HEADING_TAGS else (name,), scope_tags
                )
                and name == "p"
            ):
                self._open[-1].children.append(Element("p"))
        elif name in _FORMATTING_TAGS:
            self._end_formatting(name)
        elif name in _SCOPE_TAGS or name in ("head", "noscript", "svg"):
            self._close((name,), () if name == "template" else _SCOPE_TAGS)
        elif name not in ("body", "html"):
            self._close((name,), _SCOPE_TAGS | BLOCK_TAGS)

    def _end_formatting(self, name: str) -> None:
        """Close a formatting element, keeping its nested block and formatting elements open.

        As in the standard's adoption agency algorithm, each open block is reparented out of the
        formatting element, and only its existing children are wrapped in a copy of that element.
        """
        depth = self._nearest((name,))
        if (
            depth <= self._nearest(_SCOPE_TAGS)
            or len(self._open) - depth > _MAX_MISNESTING
        ):
            return
        formatting_element, *descendants = self._open[depth:]
        self._close_from(depth)
        for parent, element in zip([formatting_element, *descendants], descendants):
            if element.name in BLOCK_TAGS:
                parent.children.pop()
        for element in descendants:
            if element.name in BLOCK_TAGS:
                children = element.children
                element.children = (
                    [replace(formatting_element, children=children)] if children else []
                )
                self._push(element)
            elif element.name in _FORMATTING_TAGS:
                self._push(replace(element, children=[]))

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._depths[element.name].append(len(self._open))
        self._open.append(element)

    def _enter_table(self, name: str) -> None:
        """Close elements implicitly ended by a new row or cell, and open a missing ``tr``."""
        if self._nearest(("table",)) <= self._nearest(("template",)):
            return
        parents = {"table"}
        if name == "tr" or name in CELL_TAGS:
            parents |= ROW_GROUP_TAGS
        if name in CELL_TAGS:
            parents.add("tr")
        self._close_from(self._nearest(parents) + 1)
        if name in CELL_TAGS and self._open[-1].name != "tr":
            self.start("tr")

    def _nearest(self, names: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of these names, or 0 if none."""
        return max(
            (self._depths[name][-1] for name in self._depths.keys() & names), default=0
        )

    def _close(self, names: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._nearest(names)
        in_scope = depth > 0 and depth >= self._nearest(scope_tags)
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            name = self._open.pop().name
            self._depths[name].pop()
            if not self._depths[name]:
                del self._depths[name]
