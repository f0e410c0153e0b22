"""Evaluate the classifiers on held-out labels and check that theme discovery recovers known themes."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from presslake.operators import classifier, themes
from presslake.plans.models import EditorLabelClassifier
from presslake.queries import models
from presslake.sources.inputs import TABLES, read_table
from tests.support import create_df, collect_rows, collect_sorted_values, write_tables


def read_article_texts(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/article_texts.parquet").to_pylist()


def with_labels(predictions, data_dir: str) -> list[dict]:
    texts_by_id = {row["text_id"]: row for row in read_article_texts(data_dir)}
    rows = [texts_by_id.pop(row["text_id"]) | row for row in collect_rows(predictions)]
    assert not texts_by_id
    return rows


def accuracy(rows: list[dict], label_col: str, prediction_col: str) -> float:
    assert all(row["held_out"] == (row["text_id"] % 5 == 0) for row in rows)
    return np.mean(
        [
            row[label_col] == row[prediction_col]
            for row in rows
            if row["held_out"] and row[label_col] is not None
        ]
    )


def test_topic_classifier_meets_accuracy_threshold(spark, large_sample_dir):
    rows = with_labels(
        models.topic_classifier(spark, large_sample_dir), large_sample_dir
    )
    assert accuracy(rows, "editor_topic", "predicted_topic") >= 0.7
    assert all(0 <= row["confidence"] <= 1 for row in rows)


def test_tone_classifier_meets_accuracy_threshold(spark, large_sample_dir):
    rows = with_labels(
        models.tone_classifier(spark, large_sample_dir), large_sample_dir
    )
    assert accuracy(rows, "editor_tone", "predicted_tone") >= 0.7
    assert all(-1 <= row["tone_score"] <= 1 for row in rows)
    assert all(
        row["tone_score"] > 0 for row in rows if row["predicted_tone"] == "positive"
    )


def test_false_news_auc_meets_threshold_and_matches_report(
    spark, folder, large_sample_dir
):
    texts = read_table(spark, large_sample_dir, "article_texts")
    EditorLabelClassifier(folder).train_and_score(texts, "editor_false")

    saved_model = EditorLabelClassifier(folder)
    scores_by_label = defaultdict(list)
    for row in with_labels(saved_model.score(texts), large_sample_dir):
        if row["text_id"] % 5 == 0:
            scores_by_label[row["editor_false"]].append(dict(row["chances"])["true"])
    auc = (
        np.sign(np.subtract.outer(scores_by_label[True], scores_by_label[False])).mean()
        + 1
    ) / 2
    assert auc >= 0.72
    assert collect_sorted_values(saved_model.report.read(), "auc") == [
        pytest.approx(auc, abs=1e-12)
    ]


def test_held_out_labels_do_not_leak_and_duplicate_texts_get_same_prediction(
    spark, tmp_path, sample_dir
):
    texts = read_article_texts(sample_dir)
    relabelled = [
        row | {"editor_topic": "Other"} if row["text_id"] % 5 == 0 else row
        for row in texts
    ]
    duplicates = [row | {"text_id": -5 * row["text_id"]} for row in texts]
    columns = ("text_id", "predicted_topic", "confidence")

    before = collect_sorted_values(models.topic_classifier(spark, sample_dir), *columns)
    after = collect_sorted_values(
        models.topic_classifier(
            spark, write_tables(tmp_path, article_texts=duplicates + relabelled)
        ),
        *columns,
    )
    assert after == sorted(
        [*before, *((-5 * text_id, *prediction) for text_id, *prediction in before)]
    )


def test_models_handle_insufficient_training_data(spark, tmp_path):
    texts = [
        {"text_id": 1, "title": "oil", "editor_tone": "negative", "editor_false": True},
        {"text_id": 5},
    ]
    data_dir = write_tables(tmp_path, article_texts=texts)
    assert (
        collect_sorted_values(
            models.topic_classifier(spark, data_dir), "predicted_topic", "confidence"
        )
        == [(None, None)] * 2
    )
    assert (
        collect_sorted_values(
            models.tone_classifier(spark, data_dir), "predicted_tone", "tone_score"
        )
        == [("negative", -1)] * 2
    )
    assert (
        collect_sorted_values(models.false_news_scores(spark, data_dir), "false_score")
        == [None] * 2
    )
    assert (
        collect_sorted_values(
            models.theme_discovery(spark, data_dir), "theme_id", "theme_mix"
        )
        == [(None, [])] * 2
    )


def test_classifier_handles_many_labels_and_large_vocabulary(spark):
    words = ["".join(letters) for letters in product("abcdefghi", repeat=4)]
    texts = [
        {"text_id": n, "content": " ".join(words[n:5050:101]), "editor_topic": str(n)}
        for n in range(101)
    ]
    labelled = create_df(spark, texts, TABLES["article_texts"]).withColumnRenamed(
        "editor_topic", "label"
    )
    model = classifier.train(
        labelled.selectExpr("*", "explode(sequence(1, 20))")
    ).cache()
    assert model.count() == 101 * (5050 + 1)
    scored = classifier.score(labelled, model, ["text_id", "label"])
    assert classifier.evaluate(scored) == {"examples": 101, "accuracy": 1, "auc": None}
    model.unpersist()


def test_scoring_raises_when_model_is_missing(spark, folder, sample_dir):
    with pytest.raises(FileNotFoundError):
        EditorLabelClassifier(folder).score(
            read_table(spark, sample_dir, "article_texts")
        )


def test_all_edge_case_texts_are_scored(spark, awkward_dir):
    rows = with_labels(models.topic_classifier(spark, awkward_dir), awkward_dir)
    assert {row["predicted_topic"] for row in rows} <= {
        row["editor_topic"] for row in rows
    } - {None}
    for row in with_labels(models.theme_discovery(spark, awkward_dir), awkward_dir):
        assert sum(row["theme_mix"]) == pytest.approx(
            0 if row["theme_id"] is None else 1
        )


def test_synthetic_themes_are_recovered(spark):
    rng, subjects = Random(0), "abcdefgh"
    vocabulary = {
        subject: [f"word{subject}{letter}" for letter in "klmnopqrst"]
        for subject in subjects
    }
    rows = [
        {
            "text_id": text_id,
            "content": " ".join(rng.choices(vocabulary[subjects[text_id % 8]], k=12)),
        }
        for text_id in range(400)
    ]
    rows.append(
        {"text_id": 400, "content": " ".join(vocabulary["a"] + vocabulary["b"])}
    )
    articles = themes.tokenize_articles(create_df(spark, rows, TABLES["article_texts"]))

    model = themes.fit(articles, 8)
    summaries = collect_sorted_values(
        themes.summarize_themes(articles, model),
        "theme_words",
        "article_count",
        "share_of_archive",
    )
    assert [sorted(words) for words, _, _ in summaries] == list(vocabulary.values())
    assert all(
        count in (50, 51) and share == pytest.approx(1 / 8, abs=0.01)
        for _, count, share in summaries
    )
    *single_theme_rows, mixed_theme_row = collect_sorted_values(
        themes.compute_theme_mixtures(articles, model),
        "text_id",
        "theme_words",
        "theme_mix",
    )
    assert all(
        sorted(words) == vocabulary[subjects[text_id % 8]]
        for text_id, words, _ in single_theme_rows
    )
    assert sorted(mixed_theme_row[2])[-2:] == pytest.approx([0.5, 0.5], abs=0.05)


def test_themes_use_full_vocabulary_regardless_of_partitioning(spark, sample_dir):
    articles = themes.tokenize_articles(read_table(spark, sample_dir, "article_texts"))
    doc_freqs = Counter(
        word
        for words in collect_sorted_values(articles, "words")
        for word in set(words)
    )
    max_doc_freq = 0.2 * articles.count()
    mixtures = []
    eligible_words = sorted(
        word for word, count in doc_freqs.items() if 2 <= count <= max_doc_freq
    )
    for partitioned in articles.coalesce(1), articles.repartition(9):
        model = themes.fit(partitioned, 3, stopwords=[])
        assert collect_sorted_values(model.words, "word") == eligible_words
        mixtures.append(
            np.array(
                [
                    mixture
                    for _, mixture in collect_sorted_values(
                        themes.compute_theme_mixtures(partitioned, model),
                        "text_id",
                        "theme_mix",
                    )
                ]
            )
        )
    assert len(eligible_words) > 2000 and mixtures[0] == pytest.approx(
        mixtures[1], abs=1e-6
    )


def test_themes_meet_purity_threshold_against_editor_topics(spark, large_sample_dir):
    topic_counts_by_theme = defaultdict(Counter)
    for row in with_labels(
        models.theme_discovery(spark, large_sample_dir), large_sample_dir
    ):
        if row["editor_topic"] is not None:
            topic_counts_by_theme[row["theme_id"]][row["editor_topic"]] += 1
    purity = sum(
        max(counts.values()) for counts in topic_counts_by_theme.values()
    ) / sum(map(Counter.total, topic_counts_by_theme.values()))
    assert purity >= 0.7
