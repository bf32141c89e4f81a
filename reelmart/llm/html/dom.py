"""Parse HTML, including malformed markup, into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
# Cap the nesting depth as browsers do; deeper elements become siblings.
MAX_DEPTH = 256

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, controls or fallback content rather than prose.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps each element to the start tags that implicitly close it when they appear directly inside it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """An element or text block. `size` counts the characters in its subtree, and `linked` counts those inside links."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    size: int = 0
    linked: int = 0


def parse(html: str) -> list[Node]:
    """Return the root and all nodes that contain text, in document order. Parents precede their children."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    builder.end_block()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].size += node.size
        nodes[node.parent].linked += node.linked
    index_map = {
        old: new
        for new, old in enumerate(
            idx for idx, node in enumerate(nodes) if node.size or not idx
        )
    }
    for node in nodes:
        node.parent = index_map.get(node.parent, -1)
    return [nodes[idx] for idx in index_map]


class _OpenElement(NamedTuple):
    tag: str
    node: int
    muted: bool
    linked: bool
    names: str


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1, 0)]
        self._stack = [_OpenElement("", 0, False, False, "")]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked, self._names = 0, None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while (
                tag
                in IMPLICITLY_CLOSED_BY.get(
                    open_tag := self.nodes[self._stack[-1].node].tag, ()
                )
                and not self._in_mute_tag()
            ):
                self.handle_endtag(open_tag)
        enclosing = self._stack[-1]
        if (tag in BLOCK_TAGS or tag in ("br", "hr")) and not enclosing.muted:
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attr_map = {name: value or "" for name, value in attrs}
        skip_text = (
            enclosing.muted
            or tag in IGNORED_TAGS
            or "hidden" in attr_map
            or bool(INVISIBLE_STYLE.search(attr_map.get("style", "")))
        )
        names = " ".join(
            attr_map[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attr_map
        )
        node_idx = enclosing.node
        in_link = enclosing.linked or (tag == "a" and "href" in attr_map)
        if tag in BLOCK_TAGS and not self._in_mute_tag():
            parent = (
                node_idx
                if self.nodes[node_idx].depth < MAX_DEPTH
                else self.nodes[node_idx].parent
            )
            self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, names))
            node_idx, names = len(self.nodes) - 1, ""
        self._stack.append(
            _OpenElement(
                tag,
                node_idx,
                skip_text,
                in_link,
                names if tag in BLOCK_TAGS else names or enclosing.names,
            )
        )
        self._open_tags["#mute"] += tag in IGNORED_TAGS
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].tag in BLOCK_TAGS and not self._stack[-1].muted:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags["#mute"] -= closed_tag in IGNORED_TAGS
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        enclosing = self._stack[-1]
        if not enclosing.muted:
            self._parts.append(data)
            if n_chars := len(data.strip()):
                self._linked += n_chars * enclosing.linked
                # A text block inherits `names` from an inline element that wraps the entire block.
                self._names = (
                    enclosing.names if self._names in (None, enclosing.names) else ""
                )

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(position, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent = self._stack[-1].node
            link_chars = min(self._linked, len(text))
            self.nodes.append(
                Node(
                    TEXT,
                    parent,
                    self.nodes[parent].depth + 1,
                    self._names,
                    text,
                    len(text),
                    link_chars,
                )
            )
        self._parts, self._linked, self._names = [], 0, None

    def _in_mute_tag(self) -> bool:
        return self._open_tags["#mute"] > 0
