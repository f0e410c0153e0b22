"""Compare approximate aggregates against exact results."""

import math

import pytest

from presslake.operators import sketches
from presslake.queries import archive, archive_sql
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_count_estimates_are_within_five_percent(spark, data_dir):
    estimates = {
        (row["is_total"], row["source"]): row
        for row in collect_rows(archive.approx_source_reach(spark, data_dir))
    }
    for exact in run_sql(archive_sql.VALUES_PER_SOURCE, data_dir):
        estimate = estimates.pop((exact["is_total"], exact["source"]))
        assert estimate["row_count"] == exact["row_count"]
        for column in ("url", "company", "people"):
            distinct_count = len(set(exact[column]) - {None, ""})
            assert abs(estimate[f"{column}_count"] - distinct_count) <= (
                distinct_count and max(2, 0.05 * distinct_count)
            )
    assert not estimates


def test_distinct_count_estimates_for_high_cardinality_source(spark):
    columns = [
        "'wire' AS source",
        "string(id) AS url",
        "array(string(id % 50000)) AS companies_mentioned",
    ]
    silver_df = spark.range(400_000).selectExpr(
        *columns, "array('') AS people_mentioned"
    )
    for row in collect_rows(sketches.estimate_distinct_counts(silver_df)):
        assert (
            row["url_count"],
            row["company_count"],
            row["people_count"],
        ) == pytest.approx((4e5, 5e4, 0), rel=0.03)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates = {
        row["source"]: row
        for row in collect_rows(archive.approx_collection_lag(spark, data_dir))
    }
    for exact in run_sql(archive_sql.LAGS_PER_SOURCE, data_dir):
        estimate, lags = estimates.pop(exact["source"]), exact["lags"]
        assert (estimate["article_count"], estimate["negative_count"]) == (
            len(lags),
            sum(lag < 0 for lag in lags),
        )
        for percentile in (50, 90, 99):
            min_rank = math.floor((percentile - 0.5) * len(lags) / 100)
            max_rank = math.ceil((percentile + 0.5) * len(lags) / 100)
            assert (
                estimate[f"p{percentile}_seconds"]
                in lags[max(min_rank - 1, 0) : max_rank]
            )
    assert not estimates


def test_reports_all_heavy_hitters_and_no_low_weight_keywords(spark, data_dir):
    heavy_hitters = {
        (row["topic"], row["keyword"]): row
        for row in collect_rows(archive.approx_heavy_keywords(spark, data_dir))
    }
    for exact in run_sql(archive_sql.KEYWORD_WEIGHTS, data_dir):
        share = exact["weight"] / exact["total"]
        if row := heavy_hitters.pop((exact["topic"], exact["keyword"]), None):
            assert share >= 0.004
            assert (row["estimated_weight"], row["topic_weight"]) == (
                exact["weight"],
                exact["total"],
            )
        else:
            assert share < 0.005
    assert not heavy_hitters
