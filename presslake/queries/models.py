"""Queries that train and apply ML models on the archived article texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.operators import themes
from presslake.operators.classifier import label_probability
from presslake.plans.models import EditorLabelClassifier
from presslake.session import create_temp_dir
from presslake.sources.inputs import read_repartitioned


def _train_and_score(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    return EditorLabelClassifier(create_temp_dir(spark)).train_and_score(
        read_repartitioned(spark, data_dir, "article_texts"), label_column
    )


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on editor labels and return each article's predicted topic and confidence."""
    return _train_and_score(spark, data_dir, "editor_topic").selectExpr(
        "text_id",
        "held_out",
        "predicted AS predicted_topic",
        "chances[predicted] AS confidence",
    )


def tone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on editor labels and return each article's predicted tone and score, P(positive) - P(negative)."""
    return _train_and_score(spark, data_dir, "editor_tone").select(
        "text_id",
        "held_out",
        col("predicted").alias("predicted_tone"),
        (label_probability("positive") - label_probability("negative")).alias(
            "tone_score"
        ),
    )


def false_news_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's false-news probability; null unless the editor labels include both classes."""
    return _train_and_score(spark, data_dir, "editor_false").selectExpr(
        "text_id",
        "held_out",
        "if(size(chances) = 2, chances['true'], NULL) AS false_score",
    )


def theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised model and return each article's theme mixture and its dominant theme's top terms."""
    articles = themes.tokenize_articles(
        read_repartitioned(spark, data_dir, "article_texts")
    )
    return themes.compute_theme_mixtures(articles, themes.fit(articles))


def theme_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's top terms and share of the corpus."""
    articles = themes.tokenize_articles(
        read_repartitioned(spark, data_dir, "article_texts")
    )
    return themes.summarize_themes(articles, themes.fit(articles))
