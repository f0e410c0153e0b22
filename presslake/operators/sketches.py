"""Approximate archive-wide aggregations that are robust to data skew across sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    percentile_approx,
    posexplode,
    unix_seconds,
)

from presslake.functions.dates import parse_stamp
from presslake.functions.values import UNKNOWN
from presslake.operators.rows import with_columns_computed_once, with_group_aggregates
from presslake.session import checkpoint_reliably

# 2^15 registers give a standard error of about 0.6 percent.
_HLL_PRECISION = 15
# Limits the rank error of a quantile to 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_counts(silver: DataFrame) -> DataFrame:
    """Estimate distinct URLs, companies and people per source and overall using mergeable HyperLogLog sketches."""
    sketch_columns = ["url", "company", "people"]
    # Zip the three arrays so that a single scan builds all three sketches per source.
    values = silver.selectExpr(
        f"coalesce(source, '{UNKNOWN}') AS source",
        "array(url) AS url",
        "coalesce(companies_mentioned, array()) AS company",
        "coalesce(people_mentioned, array()) AS people",
    ).select("source", posexplode(arrays_zip(*sketch_columns)))
    sketches = values.groupBy("source").agg(
        expr("count_if(pos = 0) AS row_count"),
        *(
            expr(
                f"hll_sketch_agg(nullif(col.{column}, ''), {_HLL_PRECISION}) AS {column}"
            )
            for column in sketch_columns
        ),
    )
    aggregates = [
        expr("coalesce(sum(row_count), 0) AS row_count"),
        *(
            expr(f"hll_sketch_estimate(hll_union_agg({column})) AS {column}_count")
            for column in sketch_columns
        ),
    ]
    # Both branches reuse the same shuffle. A rollup would omit the total row for empty input.
    per_source = (
        sketches.groupBy("source").agg(*aggregates).selectExpr("false AS is_total", "*")
    )
    return per_source.union(sketches.agg(*aggregates).selectExpr("true", "'all'", "*"))


def estimate_collection_lag(articles: DataFrame) -> DataFrame:
    """Estimate per-source quantiles of the lag between publication and collection, in seconds."""
    lag = unix_seconds(parse_stamp("scraping_timestamp")) - unix_seconds(
        parse_stamp("publication_timestamp")
    )
    lags = with_columns_computed_once(
        articles.fillna(UNKNOWN, ["source"]), seconds=lag
    ).filter("seconds IS NOT NULL")
    lag_stats = lags.groupBy("source").agg(
        expr("count(*) AS article_count"),
        expr("count_if(seconds < 0) AS negative_count"),
        percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return lag_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
    )


def find_heavy_hitter_keywords(
    articles: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the keywords that account for at least ``min_share`` of their topic's total keyword weight.

    Partial aggregation reduces the shuffle to the vocabulary size, much as a sketch would, but gives exact results.
    """
    weights = checkpoint_reliably(
        articles.selectExpr(
            f"coalesce(topic, '{UNKNOWN}') AS topic",
            "explode(keyword_frequency) AS (keyword, n)",
        )
        .filter("n > 0")
        .groupBy("topic", "keyword")
        .agg(expr("sum(n) AS estimated_weight"))
    )
    with_totals = with_group_aggregates(
        weights, ["topic"], spread_by="keyword", topic_weight=F.sum("estimated_weight")
    )
    return with_totals.filter(
        col("estimated_weight") >= col("topic_weight") * min_share
    )
