"""Extract schema.org article metadata from a page's JSON-LD blocks."""

import json
from collections.abc import Iterable

from presslake.functions.text import clean
from presslake.schemas import STRING, record

# Maps column names to their source schema.org properties.
_PROPERTIES = {
    "headline": "headline",
    "description": "description",
    "author": "author",
    "date_published": "datePublished",
    "article_section": "articleSection",
}
NEWS_NODE = record(**dict.fromkeys(_PROPERTIES, STRING))


def _as_list_of(value: object, item_type: type) -> list:
    """Return the values of type ``item_type`` as a list. JSON-LD allows a single value or a list in most places."""
    return [
        item
        for item in (value if isinstance(value, list) else [value])
        if isinstance(item, item_type)
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_nodes(block: str) -> list[dict]:
    try:
        roots = _as_list_of(
            json.loads(block, parse_constant=_reject_json_constant), dict
        )
    except (ValueError, RecursionError):
        return []
    graphs = [
        root["@graph"] if isinstance(root.get("@graph"), list) else root
        for root in roots
    ]
    return [node for graph in graphs for node in _as_list_of(graph, dict)]


def _reading(value: object) -> str:
    """Flatten a property to text. Accepts a string, an object with a name or headline, or nested lists of these."""
    names, stack = [], [value]
    while stack:
        match stack.pop():
            case list(items):
                stack += reversed(items)
            case str(name) | {"name": str(name)} if name:
                names.append(name)
            case {"headline": str(name)}:
                names.append(name)
    # JSON escapes can encode lone surrogates, which Spark strings cannot represent.
    return ", ".join(filter(None, map(clean, names))).encode(errors="replace").decode()


def find_news_node(blocks: Iterable[str]) -> tuple[str, ...] | None:
    """Return the first node with an article ``@type`` as a ``NEWS_NODE`` tuple, or None if there is none."""
    for node in (node for block in blocks for node in _parse_nodes(block)):
        if any(
            "article" in node_type.lower()
            for node_type in _as_list_of(node.get("@type"), str)
        ):
            return tuple(_reading(node.get(name)) for name in _PROPERTIES.values())
    return None
