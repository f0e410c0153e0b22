"""Network analysis of articles and the entities they mention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    lit,
    sort_array,
    transform,
)

from presslake.functions.values import remove_blanks
from presslake.operators.graphs import (
    count_co_occurrences,
    connected_components,
    page_rank,
)
from presslake.operators.rows import (
    broadcast_or_salted_join,
    salted_join,
    with_group_aggregates,
)
from presslake.session import checkpoint_reliably

_ENTITY_PREFIXES = {
    "companies_mentioned": "company:",
    "people_mentioned": "person:",
    "countries_mentioned": "country:",
    "currencies_mentioned": "currency:",
}


def _build_mention_lists(articles: DataFrame, mentions: Column) -> DataFrame:
    members = sort_array(array_distinct(mentions))
    return checkpoint_reliably(
        articles.select("article_id", members).toDF("list_id", "members")
    )


def _prefix_entities(column: str, prefix: str) -> Column:
    return transform(remove_blanks(column), lambda name: concat(lit(prefix), name))


def compute_co_mentions(articles: DataFrame, min_articles: int = 2) -> DataFrame:
    """Count entity pairs mentioned in the same article and compute their ``lift`` (observed over expected count)."""
    mention_lists = _build_mention_lists(
        articles,
        concat(*(_prefix_entities(*entry) for entry in _ENTITY_PREFIXES.items())),
    )
    entity_counts = (
        mention_lists.selectExpr("explode(members) AS member").groupBy("member").count()
    )
    frequent_entities = checkpoint_reliably(
        entity_counts.filter(col("count") >= min_articles)
    )
    pairs = count_co_occurrences(mention_lists, eligible=frequent_entities).filter(
        col("pair_count") >= min_articles
    )
    pairs = broadcast_or_salted_join(
        pairs, frequent_entities.toDF("a", "count_a"), "a", spread_by="b"
    )
    return broadcast_or_salted_join(
        pairs, frequent_entities.toDF("b", "count_b"), "b", spread_by="a"
    ).selectExpr(
        "a AS entity_a",
        "b AS entity_b",
        "pair_count",
        "count_a",
        "count_b",
        f"double(pair_count) * {mention_lists.count()} / (double(count_a) * count_b) AS lift",
    )


def compute_company_page_rank(articles: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the company co-mention graph, weighting edges by the number of shared articles."""
    mention_lists = _build_mention_lists(articles, remove_blanks("companies_mentioned"))
    edges = count_co_occurrences(mention_lists).withColumnRenamed(
        "pair_count", "weight"
    )
    ranks = page_rank(
        mention_lists.selectExpr("explode(members) AS node"), edges, iterations
    )
    return ranks.toDF("company", "partner_count", "influence")


def cluster_story_threads(articles: DataFrame) -> DataFrame:
    """Cluster articles that are transitively connected by shared URLs or headlines.

    Articles with the same URL form one node. Nodes that share a headline are connected only to the minimum node
    among them, so the edge count grows linearly rather than quadratically for common headlines.
    """
    article_nodes = checkpoint_reliably(
        articles.selectExpr(
            "article_id",
            "source",
            "if(url <> '', 'url ' || url, 'article ' || article_id) AS node",
            "trim(lower(title)) AS headline",
        )
    )
    with_hub = with_group_aggregates(
        article_nodes.filter("headline <> ''"),
        ["headline"],
        spread_by="article_id",
        hub=F.min("node"),
    )
    edges = (
        with_hub.filter("node <> hub").selectExpr("hub AS a", "node AS b").distinct()
    )
    with_component = salted_join(
        article_nodes, connected_components(edges), "node", spread_by="article_id"
    )
    threads = with_group_aggregates(
        checkpoint_reliably(
            with_component.selectExpr(
                "article_id", "source", "coalesce(component, node) AS thread"
            )
        ),
        ["thread"],
        spread_by="article_id",
        thread_id=F.min("article_id"),
        thread_size=count("*"),
        source_count=count_distinct("source"),
    )
    return threads.select("article_id", "thread_id", "thread_size", "source_count")
