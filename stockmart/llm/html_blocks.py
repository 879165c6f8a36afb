"""Parses HTML, including malformed markup, into text blocks with their enclosing elements."""

import html
import re
from collections import Counter
from typing import NamedTuple

from stockmart.llm.html_marks import mark_bits


def _tag_set(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


# Inline tags do not end a text block, void tags have no content, and hidden tags are not rendered.
INLINE_TAGS = _tag_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr"
)
VOID_TAGS = _tag_set("area base col embed hr input link meta param source track")
HIDDEN_TAGS = _tag_set(
    "iframe noembed noframes noscript script style svg template textarea title"
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
IMPLIED_END_TAGS = {
    "li": _tag_set("li"),
    "dt": _tag_set("dt dd"),
    "dd": _tag_set("dt dd"),
    "td": _tag_set("td th tr"),
    "th": _tag_set("td th tr"),
    "tr": _tag_set("tr"),
    "option": _tag_set("option optgroup"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in HIDDEN_TAGS
}


class Element(NamedTuple):
    """An open element. ``path`` is a bitmask of its own and its ancestors' markup features."""

    tag: str = ""
    path: int = 0
    depth: int = 0

    def child(self, tag: str, attributes: str = "") -> "Element":
        return Element(tag, self.path | mark_bits(tag, attributes), self.depth + 1)


class Block(NamedTuple):
    text: str
    element: Element
    link_share: float


def extract_text_blocks(page: str) -> list[Block]:
    """Extract the text between block-level tags, decoding entities and collapsing whitespace.

    A line break counts as whitespace. Runtime is linear in the page's length and nesting depth.
    """
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in HIDDEN_TAGS:
            if not closing and not (tag == "svg" and attributes.endswith("/")):
                position = _END_TAG_PATTERNS[tag].search(page, position).end()
        elif tag == "br":
            parser.text(" ")
        elif tag == "a":
            parser.in_link = not closing
        elif tag in INLINE_TAGS:
            continue
        elif closing:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.in_link = False
        self._open = [Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def text(self, raw: str) -> None:
        self._parts.append(text := html.unescape(raw))
        self._linked += len(text) if self.in_link else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self._open[-1], min(self._linked / len(text), 1.0))
                )
            self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        if tag in VOID_TAGS:
            return
        while (current_tag := self._open[-1].tag) in (
            "p",
            "head",
        ) or tag in IMPLIED_END_TAGS.get(current_tag, ()):
            self._pop()
        self._open.append(self._open[-1].child(tag, attributes))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self.end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag
