import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from presslake.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_rows, write_rows

QUESTION = generate_text("question", 20)
PASSAGE = generate_text("passage", 60)
DOCUMENT_SCHEMA = queries.TABLE_SCHEMAS["documents"]


@pytest.fixture
def data_dir(tmp_path) -> str:
    schema = StructType.fromDDL(queries.TABLE_SCHEMAS["benchmark"])
    write_rows(
        tmp_path / "benchmark.parquet", [{"item_id": 1, "text": QUESTION}], schema
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    texts = {
        1: f"{generate_text(1, 100)}\n{PASSAGE}",
        2: "too short",
        3: f"{generate_text(1, 100)}\n{PASSAGE} nearly",
        4: f"{PASSAGE} {generate_text(4, 100)}",
        5: PASSAGE,
        6: f"{generate_text(6, 30)} {QUESTION}",
        7: f"{generate_text(7, 60)} {generate_text(7, 60)}",
        8: generate_text(7, 60),
    }
    docs_df = table(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
        DOCUMENT_SCHEMA,
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    rows = collect_rows(corpus_pipeline.run(spark, data_dir))
    assert {row["doc_id"]: row["text"] for row in rows} == {
        1: texts[1],
        4: generate_text(4, 100),
        8: texts[8],
    }
    reference_tokenizer = Tokenizer.from_file(
        bpe.tokenizer_path(queries.WORD_TOKENIZER)
    )
    for row in rows:
        assert (
            row["input_ids"]
            == reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        )
        assert (row["n_chars"], row["n_tokens"]) == (
            len(row["text"]),
            len(row["input_ids"]),
        )


@pytest.mark.parametrize(
    "position, kept",
    [*enumerate([3, 10, 10, 11, 11])],
    ids=dict(corpus_pipeline.STAGES),
)
def test_each_stage_handles_edge_case_rows(spark, data_dir, position, kept):
    duplicate_row = (20, generate_text("repeated", 70), "en", "web", 1)
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text("long", 50_000)])
    ]
    docs_df = with_clashing_columns(
        table(
            spark, [*rows, duplicate_row, duplicate_row, (None,) * 5], DOCUMENT_SCHEMA
        )
    )
    result_df = corpus_pipeline.STAGES[position][1](spark, docs_df, data_dir)
    assert result_df.columns == [
        *corpus_pipeline.COLUMNS,
        *["input_ids", "n_tokens"] * (position == 4),
    ]
    assert len(collect_rows(result_df)) == kept
