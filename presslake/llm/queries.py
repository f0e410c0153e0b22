"""Queries that apply each operator to a full table read from an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, nvl, regexp_replace, sha2, trim

from presslake.llm import bpe, packing, warc
from presslake.llm.decontamination import mark_contaminated
from presslake.llm.frames import with_struct_fields
from presslake.llm.host_quality import evaluate_document_quality
from presslake.llm.language import fit_language_model, identify_languages
from presslake.llm.near_duplicates import link_near_duplicates
from presslake.llm.repeated_spans import remove_repeated_spans
from presslake.llm.site_templates import extract_main_text
from presslake.session import create_temp_dir
from presslake.sources.inputs import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    docs = read_corpus(spark, data_dir, "documents")
    codec = bpe.fit_codec(docs, bpe.tokenizer_path(WORD_TOKENIZER))
    return with_struct_fields(docs, codec.round_trip("text")).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with the site template removed."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars", "n_template_subtrees")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_document_quality(read_corpus(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_failed"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token ID matrices and read them back as one row per training sequence."""
    docs = read_corpus(spark, data_dir, "documents")
    output_dir = create_temp_dir(spark)
    packing.write_packed(
        docs, bpe.make_codec(spark, bpe.tokenizer_path(WORD_TOKENIZER)), output_dir
    )
    return packing.read_packed(output_dir)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and longest match."""
    flagged = mark_contaminated(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_tokens",
        "n_substitutions",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in spans duplicated from earlier documents, and hash the remaining words."""
    # Only replace whitespace that isn't already a single space, so replacements are rare.
    normalized = trim(regexp_replace("kept_text", r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " "))
    deduped = remove_repeated_spans(read_corpus(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(nvl(normalized, lit("")), 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return one summary row per record."""
    output_dir = create_temp_dir(spark)
    warc.write_archives(read_corpus(spark, data_dir, "pages"), output_dir)
    return warc.summarize_records(warc.read_archives(output_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 = 1")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return link_near_duplicates(read_corpus(spark, data_dir, "documents"))
