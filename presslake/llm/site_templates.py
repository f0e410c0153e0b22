"""Extract the main text of web pages by removing site templates and boilerplate.

Every element subtree is hashed, Spark counts how many of a host's pages contain each one, and recurring subtrees
are removed (Gibson, Punera and Tomkins, "The volume and evolution of web page templates", 2005). This detects menus,
notices and boxes regardless of markup. Frequency counts miss content that differs on every page, such as rotating
ads and reader comments, and find nothing on hosts with few pages. Tag and name heuristics cover those cases.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from xxhash import xxh3_64_hexdigest

from presslake.llm.arrays import build_struct_array
from presslake.llm.batches import map_column
from presslake.llm.frames import extract_host, join_lookup, with_struct_fields
from presslake.llm.page_outline import HEADING_TAGS, PROSE_TAGS, Node, build_outline
from presslake.operators.rows import first_per_key, salted_join, unique_column_name
from presslake.session import spilled, materialize

# A group of blocks is treated as a menu if at least this fraction of its text is link text.
_MENU_LINK_DENSITY = 0.8
# Exclude table cells because they are also used for page layout.
_BODY_TEXT_TAGS = PROSE_TAGS - {"td"}


@dataclass(frozen=True)
class RecurrenceConfig:
    """A subtree is recurring if it appears in at least ``min_pages`` and ``min_share`` of its host's distinct articles.

    Articles can quote one another, so body text only counts as template if it reaches ``site_wide_share``.
    """

    min_pages: int = 4
    min_share: float = 0.1
    site_wide_share: float = 0.9


def _find_template_nodes(
    nodes: list[Node], recurring: set[int], site_wide: set[int]
) -> set[Node]:
    candidates = [
        node
        for node in nodes
        if node.digest in recurring and node.parent and not node.is_marked
    ]
    page_specific_kinds = {
        (node.parent, node.kind)
        for node in nodes
        if node.size and node.digest not in recurring
    }

    def is_body_text(node: Node) -> bool:
        """Return whether the node is prose, or a single block with a page-specific sibling of the same kind."""
        return (
            node.tag in PROSE_TAGS
            or len(node.children) == 1
            and (node.parent, node.kind) in page_specific_kinds
        )

    return {
        node
        for node in candidates
        if node.digest in site_wide or not is_body_text(node)
    }


def _is_boilerplate(node: Node, page_size: int) -> bool:
    # Some sites wrap the entire page in a form, or in an element with a class such as "has-sidebar".
    return node.is_framing and not (
        node.has_main or node.has_headline and 2 * node.size > page_size
    )


def _get_content_node_sizes(
    nodes: list[Node], template_nodes: set[Node]
) -> dict[Node, int]:
    """Map each node that is neither template nor boilerplate to its remaining character count, in document order."""
    root = nodes[0]
    sizes = {root: 0}
    article_nodes = set()
    heading_group_nodes = set()
    for node in nodes[1:]:
        parent = node.parent
        if parent not in sizes or node in template_nodes:
            continue
        if node.is_marked or parent in article_nodes:
            article_nodes.add(node)
        if parent in heading_group_nodes or _is_boilerplate(node, root.size):
            # Keep only the headline from an article's own header.
            if not (node.has_headline and parent in article_nodes):
                continue
            if node.tag not in HEADING_TAGS:
                heading_group_nodes.add(node)
        sizes[node] = len(node.text)
    link_sizes = dict.fromkeys(sizes, 0)
    for node in reversed(sizes):
        is_menu = (
            node.tag
            and node.tag not in PROSE_TAGS
            and link_sizes[node] >= _MENU_LINK_DENSITY * sizes[node]
        )
        if is_menu and not node.has_headline:
            sizes[node] = 0
        elif node.parent:
            sizes[node.parent] += sizes[node]
            link_sizes[node.parent] += link_sizes[node] if node.tag else node.link_size
    return {node: size for node, size in sizes.items() if size}


def _find_main_container(root: Node, sizes: dict[Node, int]) -> Node:
    """Return the marked article, or the innermost element with most of the text, its headline and related siblings."""
    marked_nodes = [
        node
        for node in sizes
        if node.is_marked and (node.has_headline or 4 * sizes[node] >= sizes[root])
    ]
    node = max(
        marked_nodes,
        key=lambda node: (node.has_headline, not node.has_main, sizes[node]),
        default=root,
    )
    while node.has_main or not node.is_marked:
        *siblings, largest = sorted(
            (child for child in node.children if child in sizes), key=sizes.get
        )
        is_related = (
            sibling.has_headline
            or sibling.tag in _BODY_TEXT_TAGS
            or sibling.kind == largest.kind
            for sibling in siblings
        )
        if (
            not largest.tag
            or largest.tag in _BODY_TEXT_TAGS
            or 2 * sizes[largest] <= sizes[node]
            or any(is_related)
        ):
            break
        node = largest
    return node


def _get_main_text(nodes: list[Node], template_nodes: set[Node]) -> str:
    sizes = _get_content_node_sizes(nodes, template_nodes)
    if nodes[0] not in sizes:
        return ""
    main_nodes = {_find_main_container(nodes[0], sizes)}
    for node in sizes:
        if node.parent in main_nodes:
            main_nodes.add(node)
    return "\n".join(node.text for node in sizes if node.text and node in main_nodes)


def _hash_subtrees(pages: pa.Array) -> pa.StructArray:
    article_digests, subtree_digests = [], []
    for page in pages.to_pylist():
        nodes = build_outline(page or "")
        article_digests.append(xxh3_64_hexdigest(_get_main_text(nodes, set()).encode()))
        subtree_digests.append(
            sorted({node.digest for node in nodes[1:] if node.tag and node.size})
        )
    return build_struct_array(
        article=article_digests,
        subtrees=pa.array(subtree_digests, pa.list_(pa.int64())),
    )


def _extract_text_batch(pages: pa.Array, templates: pa.StructArray) -> pa.StructArray:
    texts, subtree_counts = [], []
    for page, *digest_lists in zip(pages.to_pylist(), *templates.flatten()):
        nodes = build_outline(page or "")
        digest_sets = (
            set(digests.values.to_numpy().tolist()) if digests.is_valid else set()
            for digests in digest_lists
        )
        template_nodes = _find_template_nodes(nodes, *digest_sets)
        texts.append(_get_main_text(nodes, template_nodes))
        subtree_counts.append(
            sum(node.parent not in template_nodes for node in template_nodes)
        )
    return build_struct_array(
        text=texts, n_chars=list(map(len, texts)), n_template_subtrees=subtree_counts
    )


def detect_site_templates(
    pages: DataFrame,
    config: RecurrenceConfig = RecurrenceConfig(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the ``recurring`` subtree digests and their ``site_wide`` subset for each ``host``.

    Pages are deduplicated by article so that a frequently copied article isn't mistaken for a template. Regardless of
    a host's page count, each list's length is at most ``1 / min_share`` times its average number of subtrees per page.
    """
    host_pages = pages.select(extract_host(url_column), html_column).toDF(
        "host", "html"
    )
    hashed = with_struct_fields(
        host_pages,
        map_column(_hash_subtrees, "article string, subtrees array<long>", "html"),
    ).drop("html")
    deduped = first_per_key(
        hashed.filter("host IS NOT NULL AND size(subtrees) > 0"),
        ["host", "article"],
        ["subtrees"],
    )
    with spilled(deduped) as articles:
        subtree_counts = (
            articles.selectExpr("host", "explode(subtrees) AS subtree")
            .groupBy("host", "subtree")
            .count()
        )
        host_totals = articles.groupBy("host").agg(expr("count(*) AS total"))
        frequencies = salted_join(
            subtree_counts.filter(col("count") >= config.min_pages),
            host_totals,
            "host",
            "subtree",
        )
        site_wide_expr = f"if(count >= {config.site_wide_share} * total, subtree, NULL)"
        aggregates = expr("collect_list(subtree) AS recurring"), expr(
            f"collect_list({site_wide_expr}) AS site_wide"
        )
        return materialize(
            frequencies.filter(f"count >= {config.min_share} * total")
            .groupBy("host")
            .agg(*aggregates)
        )


def extract_main_text(
    pages: DataFrame,
    config: RecurrenceConfig = RecurrenceConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, code point count ``n_chars`` and removed subtree count ``n_template_subtrees``.

    The text has one line per block, with HTML entities decoded and whitespace collapsed. Pages are parsed in full
    even if long, deeply nested or malformed, and a null or empty page yields an empty string. A page without a host
    has no template. Every row is returned; IDs only salt the join against host skew and may be null or duplicated.
    """
    temp_column = unique_column_name(pages, "template")
    templates = detect_site_templates(pages, config, url_column, html_column)
    lookup = templates.select(
        "host", struct("recurring", "site_wide").alias(temp_column)
    )
    joined = join_lookup(pages, extract_host(url_column), lookup, spread_by=id_column)
    extracted = map_column(
        _extract_text_batch,
        "text string, n_chars long, n_template_subtrees long",
        html_column,
        temp_column,
    )
    return with_struct_fields(joined, extracted).drop(temp_column)
