"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet in the shared directory
and read back as the next stage's input, so losing an executor only recomputes part of one stage.

``sf_dir`` contains ``documents.parquet`` and ``benchmark.parquet``. Input columns outside the document schema are
dropped regardless of name, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from presslake.llm import bpe
from presslake.llm.decontamination import mark_contaminated
from presslake.llm.host_quality import evaluate_document_quality
from presslake.llm.near_duplicates import drop_near_duplicates
from presslake.llm.queries import WORD_TOKENIZER, read_corpus
from presslake.llm.repeated_spans import remove_repeated_spans
from presslake.session import build_session, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, empty, short and repetitive texts, and sources that mostly fail. Duplicate rows are kept."""
    return (
        evaluate_document_quality(docs.select(*COLUMNS)).filter("kept").select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Rows with no words or no id are all kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a lower id, and drop fully duplicated documents.

    ``n_chars`` is recomputed for modified texts. Other rows, including null and empty ones, pass through once per id.
    """
    deduped_df = remove_repeated_spans(docs.select(*COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updates = {
        "text": col("kept_text"),
        "n_chars": expr("if(n_removed > 0, length(kept_text), n_chars)"),
    }
    return deduped_df.withColumns(updates).select(*COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item, verbatim or with different values. Null and empty texts are kept."""
    flagged_df = mark_contaminated(
        docs.select(*COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(*COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``input_ids`` and ``n_tokens`` to each row. Null and empty texts produce no tokens."""
    codec = bpe.fit_codec(docs, bpe.tokenizer_path(WORD_TOKENIZER))
    encoded_df = docs.select(*COLUMNS, codec.encode("text").alias("input_ids"))
    return encoded_df.withColumn("n_tokens", size("input_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their token ids."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the resulting Parquet table")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
