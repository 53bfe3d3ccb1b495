"""Parse a web page into a tree of block elements with visible text runs as leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape

# HTML tags grouped by their role in text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes"
_HIDDEN_TAGS = set("template svg select datalist object canvas audio video".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var html head body".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = set("p pre blockquote figcaption".split())
_LIST_AND_TABLE_TAGS = set(
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th".split()
)
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog button label".split())
# Maps elements with optional end tags to the open elements their start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords that commonly identify page regions in class, id and role attributes.
_CONTENT_WORDS = set("article main content post entry story text prose".split())
_BOILERPLATE_WORDS = set(
    "nav navbar navigation menu menubar breadcrumb crumb pagination pager toolbar topbar header "
    "masthead footer contentinfo copyright legal sidebar side aside complementary widget related "
    "recommended teaser share sharing social ad adsbygoogle advert advertisement advertising "
    "sponsor sponsored promo banner cookie consent gdpr notice alert popup modal dialog newsletter "
    "subscribe signup login search form comment reply replie respond discussion disqus".split()
)

_TOKEN_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS.split()
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MODIFIER_CLASS_RE = re.compile(r"\b(?:has|with|no|category|tag)-\S+")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_CHARREF_RE = re.compile(r"(?<=&#)0*(\d{1,8})\d*")


class NodeKind(IntEnum):
    """Structural type of a node."""

    TEXT, HEADLINE, HEADING, PARAGRAPH, LISTING, ARTICLE, CONTAINER = range(7)


class Hint(IntEnum):
    """Content or boilerplate (``FURNITURE``) hint from an element's tag, class, id and role."""

    NONE, CONTENT, FURNITURE = range(3)


@dataclass(slots=True)
class Node:
    """An element or text run. ``parent`` is an index into the page's node list.

    Attributes:
        chars, link_chars: Total and link-text character counts for the node's subtree.
        has_landmark: Whether the subtree contains an ``h1`` or ``main`` element.
    """

    parent: int
    depth: int
    tag: str
    kind: NodeKind
    hint: Hint = Hint.NONE
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    has_landmark: bool = False


def _classify_tag(tag: str) -> NodeKind:
    if tag in _HEADING_TAGS:
        return NodeKind.HEADLINE if tag == "h1" else NodeKind.HEADING
    if tag in _PARAGRAPH_TAGS:
        return NodeKind.PARAGRAPH
    if tag in _LIST_AND_TABLE_TAGS:
        return NodeKind.LISTING
    return NodeKind.ARTICLE if tag == "article" else NodeKind.CONTAINER


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, attributes: str) -> tuple[Hint, bool]:
    """Return an element's hint and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )
    names = _MODIFIER_CLASS_RE.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    words = {
        form
        for word in _NAME_PART_RE.findall(names)
        for form in (word, word.removesuffix("s"))
    }
    words = set(map(str.lower, words))
    if tag in _BOILERPLATE_TAGS or (words & _BOILERPLATE_WORDS and tag != "main"):
        return Hint.FURNITURE, bool(is_hidden)
    is_content = tag in ("article", "main") or words & _CONTENT_WORDS
    return Hint.CONTENT if is_content else Hint.NONE, bool(is_hidden)


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag."""
    position = 0
    while match := _TOKEN_RE.search(html, position):
        tag = (match[2] or "").lower()
        preceding_text = html[position : match.start()]
        position = match.end()
        if tag in _RAW_TEXT_END_PATTERNS and not (match[1] or match[3].endswith("/")):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        yield preceding_text, bool(match[1]), (
            "" if tag in _RAW_TEXT_END_PATTERNS else tag
        ), match[3]
    yield html[position:], False, "", ""


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, "", NodeKind.CONTAINER)]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._hidden_from: int | None = None
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0

    def add_text(self, raw: str) -> None:
        if self._hidden_from is None:
            text = unescape(_NUMERIC_CHARREF_RE.sub(r"\1", raw) if "&#" in raw else raw)
            self._parts.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_run(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            node_args = self._open[-1], len(self._open), "", NodeKind.TEXT
            self.nodes.append(
                Node(*node_args, text=text, chars=len(text), link_chars=link_chars)
            )
        self._parts, self._link_chars = [], 0

    def _innermost(self) -> str:
        return self.nodes[self._open[-1]].tag

    def _close_innermost(self) -> str:
        self.end_run()
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if self._hidden_from == len(self._open):
            self._hidden_from = None
        return tag

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        hint, is_hidden = _parse_start_tag(tag, attributes)
        self._in_link |= tag == "a"
        if tag in _INLINE_TAGS:
            needs_node = (
                is_hidden or hint == Hint.FURNITURE and not self._open_tags["pre"]
            )
            if tag in ("html", "body") or not (needs_node or self._open_tags[tag]):
                return
        elif tag not in _HIDDEN_TAGS and tag not in ("button", "label"):
            while self._innermost() in ("p", *_IMPLIED_END_TAGS.get(tag, ())) or (
                self._innermost() in _HEADING_TAGS
                and tag in _HEADING_TAGS | _PARAGRAPH_TAGS
            ):
                self._close_innermost()
        self.end_run()
        if is_hidden and self._hidden_from is None:
            self._hidden_from = len(self._open)
        self.nodes.append(
            Node(self._open[-1], len(self._open), tag, _classify_tag(tag), hint)
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.add_text(" ")
        if tag not in _INLINE_TAGS or tag == "a":
            self._in_link = False


def _reclassify_nodes(nodes: list[Node]) -> None:
    """Treat a ``td`` with a heading as a container and a text ``div`` beside one as a paragraph."""
    heading_parents = {node.parent for node in nodes if node.tag in _HEADING_TAGS}
    element_parents = {node.parent for node in nodes if node.kind != NodeKind.TEXT}
    for idx, node in enumerate(nodes):
        is_text_div = (
            node.tag == "div"
            and idx not in element_parents
            and 2 * node.link_chars < node.chars
        )
        if node.tag == "td" and idx in heading_parents:
            node.kind = NodeKind.CONTAINER
        elif is_text_div and node.parent in heading_parents:
            node.kind = NodeKind.PARAGRAPH


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Any string is accepted.

    Inline markup is flattened and hidden content is dropped. Missing end tags are inferred and
    unmatched end tags are ignored.
    """
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(html.removeprefix("﻿")):
        if text:
            builder.add_text(text)
        if tag and is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    builder.end_run()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.has_landmark |= node.has_landmark or parent.tag in ("h1", "main")
    _reclassify_nodes(nodes)
    return nodes
