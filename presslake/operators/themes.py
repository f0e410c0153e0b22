"""Unsupervised topic modeling, where a theme is a group of words whose weights covary across articles.

Each word is embedded using the top eigenvectors of the TF-IDF covariance matrix, computed by subspace iteration
(Halko, Martinsson and Tropp, 2011). Multiplication by the covariance is implemented as two joins with the weights
table, so neither the matrix nor the vocabulary is collected on one node. High-norm words with the most dissimilar
directions become the theme anchors (after Arora et al., 2013). A word's loading on a theme is its non-negative
projection onto that anchor.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    try_element_at,
)

from presslake.functions.text import join_text
from presslake.functions.values import coalesce_unknown, text_array
from presslake.lexicon import FINANCE
from presslake.operators.rows import (
    broadcast_or_salted_join,
    top_n_per_key,
    with_group_aggregates,
)
from presslake.session import cached, checkpoint_reliably

THEME_COUNT = 12
TOP_WORD_COUNT = 10

# Words that appear in a larger fraction of articles are too common to identify a theme.
_MAX_DOCUMENT_FREQUENCY = 0.2
_HEADLINE_WEIGHT = 3
# Oversampling makes the top eigenvectors converge in a few iterations.
_OVERSAMPLING_DIMENSIONS = 4
_FIT_ITERATIONS = 4
_MIXTURE_ITERATIONS = 10
_EPSILON = 1e-9


@dataclass(frozen=True)
class ThemeModel:
    """A fitted theme model.

    ``words`` holds each vocabulary ``word`` with its IDF (``rarity``) and its ``loadings``, one per theme.
    Each theme's loadings have unit L2 norm, and ``overlap`` is their Gram matrix.
    """

    words: DataFrame
    overlap: np.ndarray
    leading: list[list[str]]

    def leading_words(self, theme_id: Column | str) -> Column:
        """Return the words with the highest loadings for the 1-based ``theme_id``."""
        return split(
            try_element_at(text_array(map(" ".join, self.leading)), theme_id), " "
        )


def tokenize_articles(texts: DataFrame) -> DataFrame:
    """Tokenize each text into ``words``, upweighting the headline by repetition because it states the subject."""
    text = lower(join_text(*["title"] * _HEADLINE_WEIGHT, "subtitle", "content"))
    words = regexp_extract_all(text, lit(r"\p{L}{3,}"), 0)
    return texts.select(
        "text_id", coalesce_unknown("source").alias("source"), words.alias("words")
    )


def _build_vocabulary(articles: DataFrame, stopwords: Sequence[str]) -> DataFrame:
    """Return each ``word`` and its IDF (``rarity``), excluding stopwords and very rare or very common words.

    IDF is computed within the sources that use the word. Otherwise, common words in a language used by only
    a few sources would appear rare.
    """
    source_sizes = checkpoint_reliably(
        articles.groupBy("source").agg(expr("count(*) AS source_size"))
    )
    doc_counts = (
        articles.selectExpr("source", "explode(array_distinct(words)) AS word")
        .groupBy("source", "word")
        .count()
    )
    return (
        broadcast_or_salted_join(doc_counts, source_sizes, "source", spread_by="word")
        .groupBy("word")
        .agg(
            expr("sum(count) AS uses"),
            expr("-ln(sum(count / source_size * count) / sum(count)) AS rarity"),
        )
        .filter(
            col("uses").between(2, articles.count() * _MAX_DOCUMENT_FREQUENCY)
            & ~col("word").isin(*stopwords)
        )
        .select("word", "rarity")
    )


def _compute_tfidf_weights(articles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``weight`` per article and word in the materialized ``vocabulary``, keeping its columns."""
    term_counts = (
        articles.withColumn("word", explode("words"))
        .groupBy("text_id", "source", "word")
        .count()
    )
    return broadcast_or_salted_join(
        term_counts, vocabulary, "word", "text_id"
    ).withColumn("weight", expr("log1p(count) * rarity"))


def _build_vector(size: int, element_sql: str) -> Column:
    """Build a vector column by substituting each index for ``{at}`` in the ``element_sql`` template."""
    return expr(
        f"CAST(array({', '.join(element_sql.format(at=i) for i in range(size))}) AS array<double>)"
    )


def _multiply_by_matrix(vector_column: str, matrix: np.ndarray) -> Column:
    products = (
        " + ".join(
            f"{vector_column}[{i}] * {factor:.17e}" for i, factor in enumerate(row)
        )
        for row in matrix.T
    )
    return expr(f"CAST(array({', '.join(products)}) AS array<double>)")


def _compute_gram_matrix(words: DataFrame, vector_column: str, size: int) -> np.ndarray:
    grouped = words.selectExpr(
        vector_column, f"posexplode({vector_column}) AS (at, factor)"
    ).groupBy("at")
    sums = sorted(
        grouped.agg(
            _build_vector(size, f"sum(factor * {vector_column}[{{at}}])")
        ).collect()
    )
    return np.array([row for _, row in sums]).reshape(size, size)


def _multiply_by_covariance(
    weights: DataFrame, words: DataFrame, size: int
) -> DataFrame:
    """Multiply the word vectors by the within-source covariance of the TF-IDF weights.

    Centering per source prevents languages and editorial styles from being learned as themes.
    """
    articles = broadcast_or_salted_join(weights, words, "word", "text_id").groupBy(
        "text_id", "source"
    )
    articles = articles.agg(
        _build_vector(size, "sum(weight * vector[{at}])").alias("vector")
    )
    with_means = with_group_aggregates(
        articles, ["source"], "text_id", mean=_build_vector(size, "avg(vector[{at}])")
    )
    product = _build_vector(size, "sum(weight * (vector[{at}] - mean[{at}]))").alias(
        "vector"
    )
    return checkpoint_reliably(
        weights.join(with_means, "text_id").groupBy("word").agg(product)
    )


def _compute_word_vectors(
    articles: DataFrame, vocabulary: DataFrame, size: int
) -> DataFrame:
    """Compute a ``vector`` for each ``word`` such that inner products approximate the covariance between words."""
    norm_sql = f"sqrt(sum(weight * weight) OVER (PARTITION BY text_id)) + {_EPSILON}"
    weights = _compute_tfidf_weights(articles, vocabulary).selectExpr(
        "text_id", "source", "word", f"weight / ({norm_sql}) AS weight"
    )
    words = vocabulary.select(
        "word", _build_vector(size, "xxhash64(word, {at}) / pow(2, 63)").alias("vector")
    )
    with cached(weights):
        for iterations_left in reversed(range(_FIT_ITERATIONS)):
            words = _multiply_by_covariance(weights, words, size)
            eigenvalues, eigenvectors = np.linalg.eigh(
                _compute_gram_matrix(words, "vector", size)
            )
            eigenvalues[eigenvalues <= _EPSILON * max(eigenvalues.max(), _EPSILON)] = (
                np.inf
            )
            # Orthonormalize between iterations; after the last, scale to the square roots of the covariance eigenvalues.
            words = words.withColumn(
                "vector",
                _multiply_by_matrix(
                    "vector",
                    eigenvectors / eigenvalues ** (0.5 if iterations_left else 0.25),
                ),
            )
    return checkpoint_reliably(
        words.withColumn(
            "strength", expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))")
        )
    )


def _select_anchor_directions(
    words: DataFrame, size: int, max_anchors: int
) -> np.ndarray:
    """Return unit anchor vectors as columns, greedily selecting the word least explained by the previous anchors."""
    anchors = np.zeros((size, 0))
    for _ in range(max_anchors):
        residual = col("strength") - greatest(
            array_max(_multiply_by_matrix("vector", anchors)), lit(0.0)
        )
        if (
            word := words.filter(residual > _EPSILON)
            .orderBy(residual.desc(), "word")
            .first()
        ):
            anchors = np.column_stack([anchors, np.divide(word.vector, word.strength)])
    return anchors


def fit(
    articles: DataFrame,
    theme_count: int = THEME_COUNT,
    stopwords: Sequence[str] = FINANCE.stopwords,
) -> ThemeModel:
    """Fit a theme model to the output of ``tokenize_articles``.

    The result is independent of partitioning. It has fewer than ``theme_count`` themes if the articles share
    too few words.
    """
    vocabulary = checkpoint_reliably(_build_vocabulary(articles, stopwords))
    size = theme_count + _OVERSAMPLING_DIMENSIONS
    if vocabulary.isEmpty():
        return ThemeModel(
            vocabulary.withColumn("loadings", _build_vector(0, "")),
            np.zeros((0, 0)),
            [],
        )
    words = _compute_word_vectors(articles, vocabulary, size)
    anchors = _select_anchor_directions(words, size, theme_count)
    anchor_count = anchors.shape[1]
    words = words.withColumn(
        "loadings",
        transform(
            _multiply_by_matrix("vector", anchors), lambda x: greatest(x, lit(0.0))
        ),
    )
    gram_matrix = _compute_gram_matrix(words, "loadings", anchor_count)
    norms = np.sqrt(gram_matrix.diagonal())
    words = words.select(
        "word", _multiply_by_matrix("loadings", np.diag(1 / norms)).alias("loadings")
    )
    words = checkpoint_reliably(words.join(vocabulary, "word"))

    loadings = words.selectExpr(
        "word", "posexplode(loadings) AS (theme, loading)"
    ).filter("loading > 0")
    ranked = top_n_per_key(
        loadings, ["theme"], [desc("loading"), "word"], TOP_WORD_COUNT
    )
    ranked = sorted(ranked.select("rank", "theme", "word").collect())
    top_words = [
        [row.word for row in ranked if row.theme == theme]
        for theme in range(anchor_count)
    ]
    return ThemeModel(words, gram_matrix / np.outer(norms, norms), top_words)


def compute_theme_mixtures(articles: DataFrame, model: ThemeModel) -> DataFrame:
    """Compute each text's theme shares (``theme_mix``) and its dominant theme's ``theme_id`` and ``theme_words``.

    Shares are the non-negative least-squares fit of the text's TF-IDF weights, normalized to sum to 1. A text
    with no theme words gets all-zero shares and a null theme.
    """
    gram_matrix = model.overlap
    theme_count = len(model.overlap)

    def fit_shares(similarity_batch: pa.Array) -> pa.Array:
        similarities = (
            similarity_batch.flatten()
            .to_numpy()
            .reshape(len(similarity_batch), theme_count)
        )
        coefs = np.zeros_like(similarities)
        for theme in list(range(theme_count)) * _MIXTURE_ITERATIONS:
            coefs[:, theme] = np.maximum(
                coefs[:, theme] + similarities[:, theme] - coefs @ gram_matrix[theme], 0
            )
        totals = coefs.sum(axis=1, keepdims=True)
        return pa.array(
            list(coefs / np.where(totals > 0, totals, 1)), pa.list_(pa.float64())
        )

    dot_products = _build_vector(theme_count, "sum(weight * loadings[{at}])").alias(
        "likeness"
    )
    theme_similarities = (
        _compute_tfidf_weights(articles, model.words)
        .groupBy("text_id")
        .agg(dot_products)
    )
    return (
        articles.join(theme_similarities, "text_id", "left")
        .withColumn(
            "theme_mix",
            arrow_udf(fit_shares, "array<double>")(
                coalesce("likeness", _build_vector(theme_count, "0"))
            ),
        )
        .withColumn(
            "theme_id",
            expr("int(array_position(theme_mix, nullif(array_max(theme_mix), 0)))"),
        )
        .select(
            "text_id",
            "theme_id",
            model.leading_words("theme_id").alias("theme_words"),
            "theme_mix",
        )
    )


def summarize_themes(articles: DataFrame, model: ThemeModel) -> DataFrame:
    """Return each theme's top words, the number of articles it dominates, and its mean share across all articles."""
    shares = compute_theme_mixtures(articles, model).selectExpr(
        "theme_id AS main_theme", "posexplode_outer(theme_mix) AS (at, share)"
    )
    return (
        shares.filter("at IS NOT NULL")
        .groupBy(expr("at + 1 AS theme_id"))
        .agg(
            model.leading_words(expr("at + 1")).alias("theme_words"),
            expr("count_if(main_theme = at + 1) AS article_count"),
            expr("avg(share) AS share_of_archive"),
        )
    )
