"""Parsers for HTML links and article content, RSS items and sitemap entries.

Spark has no HTML functions and its XPath functions fail the job on a malformed document, so documents are
parsed one at a time in Python. Downstream operators decide which results to use.
"""

import re
from collections.abc import Iterator
from urllib.parse import urljoin
from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, MapType

from presslake.functions.batches import map_values, stream_values
from presslake.functions.charsets import decode_body
from presslake.functions.json_ld import NEWS_NODE, find_news_node
from presslake.functions.text import clean, unescape
from presslake.schemas import STRING, STRING_ARRAY, record

PAGE_PARTS = record(
    title=STRING,
    h1=STRING,
    h2=STRING,
    paragraphs=STRING_ARRAY,
    meta=MapType(STRING, STRING),
    json_ld_blocks=STRING_ARRAY,
    node=NEWS_NODE,
    recleaned_node=NEWS_NODE,
)

# HTML elements that have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_VALUE = r""" "[^"]*+" | '[^']*+' | [^\s>]*+ """
_ATTRIBUTE = re.compile(rf"([^\s/=]+) (?: \s*=\s* ({_VALUE}) )?", re.VERBOSE)
_ATTRIBUTES = rf"(?: [^>=/]++ | /(?!>) | =\s*+(?:{_VALUE}) )*+"
_MARKUP = re.compile(
    rf"""<(?:
        (script|style) (?=[\s/>]) ({_ATTRIBUTES}) > (.*?) (?: </\1\s*> | \Z )
      | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) (/?) >
      | !-- .*? (?: --> | \Z )
      | [!?/] [^>]*+ >?
      | [a-z] .*
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)


def scan_markup(page: str) -> Iterator[tuple]:
    """Tokenize HTML into text segments, each paired with the markup that follows it.

    The tuples are ``(text, raw_tag, raw_attributes, raw_text, tag, attributes, self_closing)``. The ``raw_*``
    fields describe a complete script or style element, and an end tag's name starts with a slash. All markup
    fields are None for a comment and at the end of the page.
    """
    tuple_size = _MARKUP.groups + 1
    fields = _MARKUP.split(page) + [None] * _MARKUP.groups
    return zip(*[iter(fields)] * tuple_size)


def parse_attributes(source: str) -> dict[str, str]:
    pairs = _ATTRIBUTE.findall(source)
    return {
        name.lower(): unescape(value[1:-1] if value[:1] in "\"'" else value)
        for name, value in pairs
    }


def _page_parts(body: bytes, header_charset: str | None) -> tuple:
    text_by_tag = {"title": [], "h1": [], "h2": [], "p": []}
    meta, blocks, tag_stack = {}, [], []
    _, _, page = decode_body(body, header_charset)
    for (
        text,
        raw_tag,
        raw_attributes,
        raw_text,
        tag,
        attributes,
        self_closing,
    ) in scan_markup(page):
        if text and tag_stack and tag_stack[-1] in text_by_tag:
            text_by_tag[tag_stack[-1]].append(unescape(text))
        name = (tag or raw_tag or "").lower()
        if raw_tag:
            if (
                name == "script"
                and parse_attributes(raw_attributes).get("type")
                == "application/ld+json"
            ):
                blocks.append(raw_text.strip())
        elif name == "meta":
            meta_attrs = parse_attributes(attributes)
            if meta_attrs.get("content"):
                meta[
                    (meta_attrs.get("property") or meta_attrs.get("name", "")).lower()
                ] = clean(meta_attrs["content"])
        elif tag and not self_closing and name.lstrip("/") not in VOID_ELEMENTS:
            if name[0] == "/":
                del tag_stack[-1:]
            else:
                tag_stack.append(name)
    meta.pop("", None)
    paragraphs = list(filter(None, map(clean, text_by_tag.pop("p"))))
    headings = [clean(" ".join(heading)) for heading in text_by_tag.values()]
    node = find_news_node(blocks)
    return (
        *headings,
        paragraphs,
        list(meta.items()),
        list(filter(None, blocks)),
        node,
        node and tuple(map(clean, node)),
    )


def extract_page_parts(body: Column, header_charset: Column) -> Column:
    """Decode a page and parse it into a ``PAGE_PARTS`` struct.

    Text is assigned only to the innermost open element, so paragraphs exclude inline link text. Sites often
    double-escape structured data, so ``recleaned_node`` holds the node unescaped a second time.
    """
    return stream_values(_page_parts, PAGE_PARTS, body, header_charset)


def _anchors(page: str) -> list[tuple[str, str]]:
    anchors, fragments = [], []
    href, start = None, 0
    for text, _, _, raw_text, tag, attributes, _ in scan_markup(page):
        if href:
            fragments += unescape(text), raw_text or ""
        if tag in ("a", "A") and (target := parse_attributes(attributes).get("href")):
            href, start = target, len(fragments)
        elif tag in ("/a", "/A") and href:
            anchors.append((href, clean(" ".join(fragments[start:]))))
            href = None
    return anchors


def anchors(page: Column) -> Column:
    """Extract ``(href, anchor_text)`` for every link with a closing tag, in document order."""
    return map_values(
        _anchors, ArrayType(record(href=STRING, anchor_text=STRING)), page
    )


def _absolute_links(page: str, base_url: str) -> list[tuple[str, str]]:
    titles_by_url = {}
    for href, text in _anchors(page):
        try:
            titles_by_url.setdefault(urljoin(base_url, href), text)
        except ValueError:
            continue
    return list(titles_by_url.items())


def extract_absolute_links(page: Column, base_url: Column) -> Column:
    """Extract ``(url, title)`` for each distinct URL resolved against ``base_url``, keeping the first title."""
    return map_values(
        _absolute_links, ArrayType(record(url=STRING, title=STRING)), page, base_url
    )


def _rss_items(feed: str) -> list[tuple[str, ...]]:
    try:
        items = ElementTree.fromstring(feed).iterfind(".//item")
    except ElementTree.ParseError:
        return []
    return [
        tuple(clean(item.findtext(child, "")) for child in ("title", "link", "pubDate"))
        for item in items
    ]


def parse_rss_items(feed: Column) -> Column:
    """Parse a feed into cleaned ``(title, url, published_text)`` items, in order. Malformed XML yields no items."""
    return map_values(
        _rss_items,
        ArrayType(record(title=STRING, url=STRING, published_text=STRING)),
        feed,
    )


def _sitemap_entries(document: str, dated_element: str | None) -> list[tuple[str, ...]]:
    # An unclosed tag consumes the rest of its line to avoid rescanning it from every later tag.
    loc_pattern, lastmod_pattern = (
        f"<{tag}>(?:(.*?)</{tag}>|.*)" for tag in ("loc", "lastmod")
    )
    pattern = (
        rf"<{dated_element}>\s*{loc_pattern}(?:\s*{lastmod_pattern})?"
        if dated_element
        else f"{loc_pattern}()"
    )
    entries = (match.groups() for match in re.finditer(pattern, document))
    return [tuple(map(clean, entry)) for entry in entries if None not in entry]


def parse_sitemap_entries(document: Column, dated_element: Column) -> Column:
    """Parse a sitemap into cleaned ``(url, modified_text)`` entries, in document order.

    If ``dated_element`` is set, only elements with that tag that start with ``<loc>`` and ``<lastmod>`` match. If it
    is null, every URL is returned without a date. Parsing uses regexes, so truncated documents yield partial results.
    """
    return map_values(
        _sitemap_entries,
        ArrayType(record(url=STRING, modified_text=STRING)),
        document,
        dated_element,
    )
