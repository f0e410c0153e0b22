"""Document quality rules, and host-level filtering based on document failure rates.

The observed failure rate is unreliable for hosts with few documents. Each host's rate is therefore shrunk
towards the mean across hosts, using a beta prior fitted to the per-host rates (Kleinman,
"Proportions with extraneous variance", 1973).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from presslake.llm.arrays import (
    get_string_buffers,
    get_lengths,
    get_parent_indices,
    mark_run_starts,
    build_struct_array,
)
from presslake.llm.batches import map_column
from presslake.llm.frames import extract_host, join_lookup, with_struct_fields
from presslake.llm.words import TokenizedBatch, mix64
from presslake.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
# The lower bound is the weight of a uniform prior. The upper bound represents no variance between hosts.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the next two only affect its host's failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 50
    max_dup_lines_per_100_words: int = 5
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        return expr(
            f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )

    def any_failed(self) -> Column:
        return self.base_failed() | expr(
            f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words"
            f" OR 100 * n_dup_lines > {self.max_dup_lines_per_100_words} * n_words"
        )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    content, offsets = get_string_buffers(texts)
    symbol_mask = content.tobytes().translate(
        bytes(byte in SYMBOLS for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(symbol_mask, bool)), offsets)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_word = (get_lengths(pc.ascii_trim_whitespace(encoded.dictionary)) > 0)[codes]
    keys = np.sort((get_parent_indices(get_lengths(lines)) << 32 | codes)[has_word])
    return np.bincount(keys[~mark_run_starts(keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    rows, starts, hashes = words.runs.windows(REPEAT_WINDOW)
    keys = hashes ^ mix64(np.arange(len(words.counts))).view(np.int64)[rows]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~mark_run_starts(keys[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = TokenizedBatch(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return build_struct_array(
        n_words=words.counts,
        word_chars=np.bincount(words.rows, word_lengths, len(texts)),
        n_symbols=_count_symbols(texts),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
    )


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules, all zero for a null or blank text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in a 5-gram that occurs more than once in the text).
    """
    return map_column(_compute_text_counts, _COUNTS_SCHEMA, text)


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate ``(alpha, beta)`` from per-host ``n_documents`` and ``n_failed`` by the method of moments.

    Hosts are weighted equally in the mean, so that no single large host dominates the prior.
    """
    rate_expr = "n_failed / n_documents"
    mean, variance, noise = hosts.selectExpr(
        f"avg({rate_expr})", f"var_samp({rate_expr})", "avg(1 / n_documents)"
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    weight = min_weight
    if variance is not None and 0 < mean < 1 and noise < 1:
        # Intraclass correlation: the share of the variance that sampling noise does not explain.
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        weight = (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if correlation > 0
            else max_weight
        )
    return mean * weight, (1 - mean) * weight


def evaluate_host_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return ``n_documents``, ``n_failed``, the smoothed ``host_failure_rate`` and ``host_failed`` per ``host``.

    ``host_column`` holds URLs or host names. Documents without a host are excluded.
    """
    doc_counts = with_struct_fields(
        docs.select(extract_host(host_column), text_column).toDF("host", "text"),
        compute_text_counts("text"),
    )
    agg_exprs = count("*").alias("n_documents"), count_if(rules.any_failed()).alias(
        "n_failed"
    )
    hosts = materialize(doc_counts.groupBy("host").agg(*agg_exprs)).filter(
        "host IS NOT NULL"
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("n_failed") + alpha) / (col("n_documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_failed": rate > rules.max_host_failure_rate}
    )


def evaluate_document_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Add the ``compute_text_counts`` fields, ``base_failed``, ``host_failure_rate``, ``host_failed`` and ``kept``.

    A document is kept unless it or its host fails. Null and empty texts fail the length rule, and long texts are not
    truncated. Without a host only the base rules apply, and a host exactly at the threshold passes. Every row is
    counted and returned, including duplicates. Ids are only used to salt the join for large hosts and may be null.
    """
    hosts = evaluate_host_quality(docs, rules, text_column, host_column).select(
        "host", "host_failure_rate", "host_failed"
    )
    joined = join_lookup(
        with_struct_fields(docs, compute_text_counts(text_column)),
        extract_host(host_column),
        hosts,
        spread_by=id_column,
    )
    failure_flags = {
        "base_failed": rules.base_failed(),
        "host_failed": expr("host_failed IS TRUE"),
    }
    return joined.withColumns(failure_flags).withColumn(
        "kept", expr("NOT (base_failed OR host_failed)")
    )
