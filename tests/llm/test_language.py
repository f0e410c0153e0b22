import numpy as np
import pytest

from presslake.llm import queries
from presslake.llm.gru import ByteGru
from presslake.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_values

LABELLED_TEXT_SCHEMA = "text string, lang string"
FAST_TRAINING_CONFIG = TrainingConfig(sample_size=60, window=24, hidden=8, steps=60)


@pytest.fixture(scope="module")
def examples(spark):
    # Two synthetic languages that share an alphabet and differ only in character order.
    rows = [(word * (9 + i), word) for i in range(40) for word in ("abc", "cba")]
    return table(
        spark,
        [
            *rows,
            *rows[:4],
            (None, "none"),
            ("123", "digits"),
            (generate_text(0, 9), None),
        ],
        LABELLED_TEXT_SCHEMA,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(param.astype(float) for param in ByteGru.untrained(3, 2, rng)))
    windows = rng.integers(0, 3, (5, 4))
    loss_weights = rng.random((5, 4))
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        return -(
            np.log(network.probabilities(windows)[:, labels, np.arange(4)])
            * loss_weights
        ).sum()

    for param, gradient in zip(
        network, network.gradients(windows, loss_weights, labels)
    ):
        perturbation = 1e-6 * rng.normal(size=param.shape)
        param += perturbation
        loss_plus = compute_loss()
        param -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )
        param += perturbation


def test_predicts_language_from_full_text_of_each_row(spark, examples):
    model = fit_language_model(examples, FAST_TRAINING_CONFIG)
    assert model.languages == ("abc", "cba")
    texts = [
        "abc" * 30,
        "abc" * 30,
        "cbacba",
        "abc" * 200_000 + "cba" * 600_000,
        None,
        "",
        "12 + 3 😀",
    ]
    result_df = identify_languages(
        with_clashing_columns(table(spark, [(None, text) for text in texts])), model
    )
    rows = collect_rows(result_df)
    assert [row["lang_pred"] for row in rows] == [
        "abc",
        "abc",
        "cba",
        "cba",
        "und",
        "und",
        "und",
    ]
    assert [row["score"] for row in rows] == pytest.approx(
        [1, 1, 1, 0.75, 0, 0, 0], abs=0.1
    )
    assert_columns_preserved(result_df, rows, replaced=["score"])


def test_model_is_independent_of_partitioning(examples):
    first, second = (
        fit_language_model(
            examples.repartition(n_partitions), FAST_TRAINING_CONFIG
        ).network
        for n_partitions in (1, 5)
    )
    assert all(map(np.array_equal, first, second))


def test_predicts_first_language_on_tie_and_undetermined_without_training_data(
    spark, examples
):
    docs_df = table(spark, [(1, "abc")])
    model = fit_language_model(examples, TrainingConfig(steps=0))
    model.network.outputs[:] = 0
    assert collect_sorted_values(
        identify_languages(docs_df, model), "lang_pred", "score"
    ) == [("abc", 0.5)]
    empty_model = fit_language_model(examples.limit(0))
    assert collect_sorted_values(
        identify_languages(docs_df, empty_model), "lang_pred", "score"
    ) == [("und", 0)]


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    rows = collect_rows(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert len(is_correct) > len(labels) / 4 and np.mean(is_correct) >= 0.97
