"""Predict editorial labels from article text using Bernoulli naive Bayes with feature selection.

Training is a single aggregation over the labelled texts, regardless of their number. The model is an ordinary
table of ``(word, label, log_present, log_absent)``, so it supports any number of words and labels.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    try_element_at,
    when,
)

from presslake.functions.text import join_text
from presslake.operators.rows import broadcast_or_salted_join, with_row_number
from presslake.schemas import DOUBLE, STRING, record
from presslake.session import checkpoint_reliably

MODEL_SCHEMA = record(word=STRING, label=STRING, log_present=DOUBLE, log_absent=DOUBLE)

# This sentinel token is added to every text, so its model rows hold the class priors.
_PRIOR_TOKEN = ""
_IS_PRIOR = f"word = '{_PRIOR_TOKEN}'"
# The z-score for the 0.001 significance level used in feature selection.
_SIGNIFICANCE_Z = 3.09
# Weights are summed as fixed-point integers so that scores do not depend on summation order.
_WEIGHT_SCALE = 1_000_000


def _explode_words() -> Column:
    words = regexp_extract_all(
        lower(join_text("title", "subtitle", "content")), lit(r"\p{L}{2,}"), 0
    )
    return explode(array_union(array(lit(_PRIOR_TOKEN)), words)).alias("word")


def _chi_squared_threshold(label_count: int) -> float:
    """Return the chi-squared critical value for ``label_count`` labels (Wilson-Hilferty approximation)."""
    degrees_of_freedom = max(label_count - 1, 1)
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom * (1 - variance + _SIGNIFICANCE_Z * math.sqrt(variance)) ** 3
    )


def _log_likelihood_sql(k: str, n: object) -> str:
    """Return SQL for the Bernoulli log-likelihood of ``k`` successes in ``n`` trials at rate ``k / n``.

    Terms with no successes have a log-likelihood of 0, so callers can omit them.
    """
    return f"({k} * ln({k} / {n}) + if({k} = {n}, 0, ({n} - {k}) * ln(1 - {k} / {n})))"


def train(examples: DataFrame) -> DataFrame:
    """Train a model on texts with a non-null string ``label``. The model is empty if there are no examples.

    Most words are noise that would outweigh the few informative ones, so a G-test selects only the words
    whose presence depends on the label.
    """
    labels = checkpoint_reliably(
        with_row_number(
            examples.groupBy("label").agg(expr("count(*) AS texts")),
            ["label"],
            "label_no",
        )
    )
    label_count, example_count = labels.selectExpr(
        "count(*)", "nvl(sum(texts), 1)"
    ).first()
    word_label_counts = (
        examples.select("label", _explode_words())
        .groupBy("word", "label")
        .agg(expr("count(*) AS hits"))
    )
    g_statistic_sql = f"2 * (sum({_log_likelihood_sql('hits', 'texts')}) - {_log_likelihood_sql('sum(hits)', example_count)})"
    selected_features = (
        broadcast_or_salted_join(word_label_counts, labels, "label", spread_by="word")
        .groupBy("word")
        .agg(
            expr(f"sum(hits) / {example_count} AS rate"),
            expr(f"{g_statistic_sql} AS evidence"),
            expr("map_from_entries(collect_list(struct(label_no, hits))) AS cells"),
        )
        .filter(f"{_IS_PRIOR} OR evidence >= {_chi_squared_threshold(label_count)}")
        .withColumn("label_no", expr(f"explode(sequence(1L, {label_count}L))"))
        .selectExpr(
            "word",
            "rate",
            "label_no",
            "nvl(try_element_at(cells, label_no), 0) AS hits",
        )
    )
    # Smooth with one pseudocount at the word's overall rate to keep probabilities strictly between 0 and 1.
    probability_sql = "(hits + 1) / (texts + 1 / rate)"
    return broadcast_or_salted_join(
        selected_features, labels, "label_no", spread_by="word"
    ).selectExpr(
        "word",
        "label",
        f"ln(if({_IS_PRIOR}, texts / {example_count}, {probability_sql})) AS log_present",
        f"if({_IS_PRIOR}, 0, ln(1 - {probability_sql})) AS log_absent",
    )


def score(texts: DataFrame, model: DataFrame, keep: list[str]) -> DataFrame:
    """Return each text's label probabilities (``chances``) and ``predicted`` label, keyed by the ``keep`` columns.

    Both are null if the model is empty.
    """
    if model.isEmpty():
        return texts.selectExpr(
            *keep,
            "CAST(NULL AS MAP<STRING, DOUBLE>) AS chances",
            "string(NULL) AS predicted",
        )
    # Add the baseline score of a text with none of the selected words to the prior.
    stack_sql = f"stack(2, word, log_present - log_absent, '{_PRIOR_TOKEN}', log_absent) AS (word, x)"
    terms = model.selectExpr("label AS choice", stack_sql)
    weights = checkpoint_reliably(
        terms.groupBy("word", "choice").agg(
            expr(f"sum(bigint(x * {_WEIGHT_SCALE})) AS weight")
        )
    )
    return (
        broadcast_or_salted_join(
            texts.select(*keep, _explode_words()), weights, "word", spread_by=keep[0]
        )
        .groupBy(*keep, "choice")
        .agg(expr(f"sum(weight) / {_WEIGHT_SCALE} AS log_odds"))
        .groupBy(*keep)
        .agg(
            expr("sort_array(collect_list(struct(choice, log_odds))) AS scores"),
            expr("max(log_odds) AS best"),
        )
        .withColumn("odds", expr("transform(scores.log_odds, x -> exp(x - best))"))
        .withColumn("all_odds", expr("aggregate(odds, 0D, (sum, x) -> sum + x)"))
        .selectExpr(
            *keep,
            "map_from_arrays(scores.choice, transform(odds, x -> x / all_odds)) AS chances",
            "element_at(scores.choice, int(array_position(odds, 1D))) AS predicted",
        )
    )


def label_probability(label: str) -> Column:
    """Return the predicted probability of ``label``: zero if unseen in training, null if the model is empty."""
    return when(
        isnotnull("chances"), coalesce(try_element_at("chances", lit(label)), lit(0.0))
    )


def _compute_auc(labelled_df: DataFrame, positive: str) -> float | None:
    """Compute the ROC AUC from score ranks, using the average rank for ties."""
    scores = labelled_df.select(
        "text_id",
        coalesce(label_probability(positive), lit(0.0)),
        col("label") == positive,
    )
    ranked_df = with_row_number(
        scores.toDF("text_id", "score", "is_positive"), ["score", "text_id"]
    )
    tie_groups = ranked_df.groupBy("score").agg(
        avg("position"), count_if("is_positive"), count("*")
    )
    totals = tie_groups.toDF("score", "rank", "hits", "size").selectExpr(
        "sum(rank * hits)", "sum(hits)", "sum(size - hits)"
    )
    rank_sum, positives, negatives = totals.first()
    return (
        (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
        if positives and negatives
        else None
    )


def evaluate(
    predictions: DataFrame, positive: str | None = None
) -> dict[str, float | None]:
    """Return the number of labelled ``examples``, their ``accuracy`` and, given a ``positive`` label, their ``auc``."""
    labelled_df = predictions.filter("label IS NOT NULL")
    metrics = (
        labelled_df.selectExpr(
            "count(*) AS examples", "avg(int(label <=> predicted)) AS accuracy"
        )
        .first()
        .asDict()
    )
    return metrics | {"auc": _compute_auc(labelled_df, positive) if positive else None}
