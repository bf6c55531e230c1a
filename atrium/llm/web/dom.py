"""Parse HTML, even if malformed, into a tree of blocks whose leaves are runs of visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

from atrium.llm.web.names import CONTENT_BIT, NO_HINTS, Hints, extract_hints

# Training pages label elements with this attribute: "1" for main content, "0" for boilerplate.
LABEL_ATTRIBUTE = "data-main"

# HTML element categories: inline elements, void elements (no content), and elements whose content
# is not rendered as text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math mi "
    "mn mo nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")


class Node:
    """An element, or a text run if ``tag`` is empty. Runs with the same ``line`` form a block."""

    def __init__(
        self,
        tag: str,
        parent: int,
        hints: Hints = NO_HINTS,
        label: bool = False,
        line: int = 0,
    ):
        self.tag = tag
        self.parent = parent
        self.hints = hints
        self.label = label
        self.line = line
        self.parts: list[str] = []
        self.link_chars = 0
        self.n_inline = 0
        self.n_controls = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with the root first and parents before children.

    Character references are decoded. Scripts, styles, controls and hidden elements are skipped.
    """
    builder = _TreeBuilder()
    builder.feed(_MARKED_SECTION.sub("<! [", html.removeprefix("\ufeff")))
    builder.close()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to its content."""

    tag: str
    node: int
    block_depth: int
    in_link: bool
    is_silent: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=0)]
        self._stack = [_OpenElement("body", 0, 0, False, False)]
        self._open_depths: defaultdict[str, list[int]] = defaultdict(list)
        self._line = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = (
            tag not in INLINE_TAGS and tag not in SKIPPED_TAGS and tag not in VOID_TAGS
        )
        if is_block:
            self._end_blocks(("p", *_IMPLICITLY_CLOSED_BY.get(tag, ())))
        enclosing = self._stack[-1]
        attributes = dict(attrs)
        is_skipped = (
            enclosing.is_silent or tag in SKIPPED_TAGS or _is_hidden(attributes)
        )
        parent = self.nodes[enclosing.node]
        parent.n_inline += tag in INLINE_TAGS
        parent.n_controls += tag in ("input", "button", "select", "textarea")
        if not is_skipped and (is_block or tag in ("br", "hr")):
            self._line += 1
        if tag in VOID_TAGS:
            return

        node_index = enclosing.node
        hints = extract_hints(tag, attributes)
        if not is_skipped and (is_block or hints.all() & ~CONTENT_BIT):
            label = (
                attributes[LABEL_ATTRIBUTE] == "1"
                if LABEL_ATTRIBUTE in attributes
                else parent.label
            )
            node_index = len(self.nodes)
            self.nodes.append(Node(tag, enclosing.node, hints, label))
        block_depth = (
            len(self._stack)
            if is_block or tag in SKIPPED_TAGS
            else enclosing.block_depth
        )
        in_link = enclosing.in_link or (tag == "a" and "href" in attributes)
        self._open_depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, node_index, block_depth, in_link, is_skipped)
        )

    def handle_endtag(self, tag: str) -> None:
        depths = self._open_depths.get(tag)
        if not depths:
            self._line += tag in ("p", "br")
            self._end_blocks(_HEADING_TAGS if tag in _HEADING_TAGS else ())
        elif tag not in INLINE_TAGS or depths[-1] > self._stack[-1].block_depth:
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        enclosing, node = self._stack[-1], self.nodes[-1]
        if enclosing.is_silent:
            return
        if (
            node.tag
            or node.line != self._line
            or (node.parent != enclosing.node and data.strip())
        ):
            if not data.strip() and node.tag not in INLINE_TAGS:
                return
            node = Node(
                "",
                enclosing.node,
                label=self.nodes[enclosing.node].label,
                line=self._line,
            )
            self.nodes.append(node)
        node.parts.append(data)
        if enclosing.in_link:
            node.link_chars += len(data.strip())

    def _end_blocks(self, tags: tuple[str, ...]) -> None:
        """Close open blocks from the innermost outward while their tag is in ``tags``."""
        while self._stack[depth := self._stack[-1].block_depth].tag in tags:
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        outermost = self._stack[depth]
        self._line += outermost.tag not in INLINE_TAGS and not outermost.is_silent
        while len(self._stack) > depth:
            self._open_depths[self._stack.pop().tag].pop()


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
