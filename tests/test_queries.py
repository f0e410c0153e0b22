"""Compare every exact-result query against a DuckDB SQL or brute-force reference implementation."""

from functools import cache
from importlib import import_module
from importlib.util import find_spec

import pytest

from presslake.queries.catalogue import QUERIES
from presslake.streaming import bronze
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_tables,
    recorded_plans,
    collect_rows,
    run_sql,
    find_unscalable_operators,
)

# Columns excluded from comparison because they hold run timestamps or free text.
NONDETERMINISTIC_COLUMNS = {
    "bronze_to_silver": ["silver_processed_at"],
    "silver_to_gold": ["generated_at"],
    **{
        f"snapshot_{family}_checks": ["observed_value", "expected_value", "details"]
        for family in ("header", "coherence", "article")
    },
}
PROPERTY_TESTED_QUERIES = (
    """approx_collection_lag approx_heavy_keywords approx_source_reach false_news_scores
    messages_to_bronze replay_bronze_to_topic theme_discovery theme_overview tone_classifier
    topic_classifier""".split()
)

read_tables_cached = cache(read_tables)


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in PROPERTY_TESTED_QUERIES]
)
def test_query_matches_reference(spark, data_dir, name, monkeypatch):
    # Force multiple bronze objects, as in a large batch; this small input would otherwise run as a single task.
    monkeypatch.setattr(bronze, "OBJECT_BYTES", 50_000)
    if reference_sql := get_reference_sql(name):
        expected = run_sql(reference_sql, data_dir)
    else:
        expected = list(getattr(brute_force, name)(read_tables_cached(data_dir)))
    assert expected
    with recorded_plans() as plans:
        assert_same_rows(
            collect_rows(
                QUERIES[name](spark, data_dir).drop(
                    *NONDETERMINISTIC_COLUMNS.get(name, [])
                )
            ),
            expected,
        )
    assert not find_unscalable_operators(plans) and "SinglePartition" not in plans[-1]
