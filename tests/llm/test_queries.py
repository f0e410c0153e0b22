"""Test queries against their reference SQL and check that every query handles empty tables."""

import duckdb
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from presslake.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_rows, write_rows

QUERIES = [
    queries.token_round_trip,
    queries.page_main_text,
    queries.document_quality,
    queries.packed_sequences,
    queries.benchmark_leaks,
    queries.repeated_passages,
    queries.archive_round_trip,
    queries.document_languages,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.document_quality, queries_sql.DOCUMENT_QUALITY_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["document_quality", "repeated_passages"],
)
def test_result_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(
        collect_rows(query(spark, sample_dir).select(*expected.column_names)),
        expected.to_pylist(),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    for name, schema in queries.TABLE_SCHEMAS.items():
        write_rows(tmp_path / f"{name}.parquet", [], StructType.fromDDL(schema))
    result_df = query(spark, str(tmp_path))
    assert result_df.columns and collect_rows(result_df) == []
