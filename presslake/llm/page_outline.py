"""Parse an HTML page into a tree of block elements and text nodes, each with a hash of its subtree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import Self

from xxhash import xxh3_64_intdigest

from presslake.functions.markup import VOID_ELEMENTS, parse_attributes, scan_markup
from presslake.functions.text import unescape

# HTML elements grouped by role: prose, containers, boilerplate around an article, and elements that a
# browser doesn't render as text. All other elements are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption address summary".split()
)
CONTAINER_TAGS = frozenset(
    "main article section div center ul ol dl table thead tbody tfoot tr figure details hgroup".split()
)
BOILERPLATE_TAGS = frozenset(
    "header footer nav menu aside dialog form fieldset".split()
)
NON_CONTENT_TAGS = frozenset(
    "title noscript template iframe object svg canvas audio video button select textarea".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu
    breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary widget related share
    sharing social cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login comment
    comments replies""".split()
)

_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {*_CELLS, "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Node:
    """An HTML element or, if ``tag`` is empty, a block of ``text`` with ``link_size`` characters of anchor text.

    ``size`` is the character count of the whole subtree. ``is_framing`` flags elements that the markup identifies as
    boilerplate or hidden, and ``is_marked`` flags those that it identifies as containing the article.
    """

    tag: str
    parent: Self | None = field(repr=False)
    classes: str = ""
    is_framing: bool = False
    is_marked: bool = False
    text: str = ""
    size: int = 0
    link_size: int = 0
    has_headline: bool = False
    has_main: bool = False
    digest: int = 0
    children: list[Self] = field(default_factory=list, repr=False)

    @property
    def kind(self) -> tuple[str, str]:
        return self.tag, self.classes


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _has_boilerplate_keyword(attributes: dict[str, str]) -> bool:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
    )


class _OutlineBuilder:
    """Builds the tree from a stream of tags and text, closing unclosed elements and ignoring unmatched end tags."""

    def __init__(self):
        self.current = Node("body", None)
        self.nodes = [self.current]
        self._open = Counter()
        self._pieces = []
        self._link_size = 0
        self._in_link = False
        self._skipped_tag, self._skipped_depth = "", 0

    def add_text(self, text: str) -> None:
        if not self._skipped_depth:
            self._pieces.append(text := unescape(text))
            self._link_size += len(text.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_size = min(self._link_size, len(text))
                self._attach(
                    Node(
                        "", self.current, text=text, size=len(text), link_size=link_size
                    )
                )
            self._pieces, self._link_size = [], 0

    def _attach(self, node: Node) -> Node:
        self.current.children.append(node)
        self.nodes.append(node)
        return node

    def _close_current(self) -> str:
        closed_tag, self.current = self.current.tag, self.current.parent
        self._open[closed_tag] -= 1
        self._in_link = False
        return closed_tag

    def start(self, tag: str, raw_attributes: str, is_empty: bool) -> None:
        if self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag and not is_empty
        elif is_empty:
            if tag in ("br", "hr") or tag in _BLOCK_TAGS:
                self.end_block()
        else:
            attributes = parse_attributes(raw_attributes) if raw_attributes else {}
            is_boilerplate = bool(attributes) and (
                _is_hidden(attributes) or _has_boilerplate_keyword(attributes)
            )
            if tag in _BLOCK_TAGS:
                self._start_element(
                    tag, attributes, is_boilerplate or tag in BOILERPLATE_TAGS
                )
            elif (
                tag in NON_CONTENT_TAGS
                or is_boilerplate
                and tag not in ("html", "body")
            ):
                self._skipped_tag, self._skipped_depth = tag, 1
            elif tag == "a":
                self._in_link = "href" in attributes

    def _start_element(
        self, tag: str, attributes: dict[str, str], is_boilerplate: bool
    ) -> None:
        self.end_block()
        while (
            (open_tag := self.current.tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_current()
        has_main = "main" in (tag, attributes.get("role"))
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        node = Node(
            tag,
            self.current,
            attributes.get("class", ""),
            is_boilerplate,
            is_article or has_main,
        )
        node.has_headline, node.has_main = tag == "h1", has_main
        self.current = self._attach(node)
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if self._skipped_depth:
            if tag == self._skipped_tag:
                self._skipped_depth -= 1
                return
            # An unclosed hidden inline element ends when its enclosing block does.
            if self._skipped_tag in NON_CONTENT_TAGS or tag != self.current.tag:
                return
            self._skipped_depth = 0
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self._open[tag] and self._close_current() != tag:
                pass


def build_outline(page: str) -> list[Node]:
    """Parse a page and return its nodes in document order, starting with the root.

    Each digest covers the tags and text of a subtree. Attributes are excluded because they vary within a template.
    """
    builder = _OutlineBuilder()
    for text, _, _, _, tag, raw_attributes, self_closing in scan_markup(page):
        if text:
            builder.add_text(text)
        if tag and tag[0] == "/":
            builder.end(tag[1:].lower())
        elif tag:
            builder.start(
                tag := tag.lower(),
                raw_attributes,
                bool(self_closing) or tag in VOID_ELEMENTS,
            )
    builder.end_block()
    for node in reversed(builder.nodes):
        content = (
            f"<{node.tag}>{[child.digest for child in node.children if child.size]}"
            if node.tag
            else node.text
        )
        node.digest = xxh3_64_intdigest(content.encode()) - (1 << 63)
        if parent := node.parent:
            parent.size += node.size
            parent.has_headline |= node.has_headline
            parent.has_main |= node.has_main
    return builder.nodes
