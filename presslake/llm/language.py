"""Language identification with a byte-level recurrent network.

Following Kocmi and Bojar, "LanideNN" (2017), a bidirectional network processes a text in consecutive windows and
classifies every position. A document's probabilities are the mean of its per-byte probabilities, so its score
approximates the fraction of the text written in its main language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, xxhash64

from presslake.llm import gru
from presslake.llm.arrays import (
    get_string_buffers,
    build_list_array,
    get_parent_indices,
    concat_ranges,
    build_struct_array,
)
from presslake.llm.batches import map_column
from presslake.llm.frames import with_struct_fields
from presslake.operators.rows import broadcast_or_salted_join
from presslake.session import spilled

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Inference batch size, chosen so that the hidden states fit in the CPU cache.
_WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. One window is sampled from each of up to ``sample_size`` documents, balanced by language."""

    sample_size: int = 20_000
    window: int = 64
    hidden: int = 12
    steps: int = 300
    seed: int = 0


def _build_byte_windows(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded byte windows. Return the windows, their unpadded lengths and source row indices."""
    content, offsets = get_string_buffers(texts)
    window_counts = -(-np.diff(offsets) // width)
    rows = get_parent_indices(window_counts)
    lengths = np.minimum(
        np.diff(offsets)[rows] - concat_ranges(0, window_counts) * width, width
    )
    windows = np.full((len(rows), width), gru.PADDING, np.uint8)
    windows[np.arange(width) < lengths[:, None]] = content
    return windows, lengths, rows


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Without labelled training data, ``languages`` is empty and ``network`` is None."""

    languages: tuple[str, ...]
    network: gru.ByteGru | None
    window: int

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        windows, lengths, rows = _build_byte_windows(texts, self.window)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(rows) if self.network else 0, _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            probabilities = self.network.probabilities(windows[batch].T)
            probabilities *= (np.arange(self.window)[:, None] < lengths[batch])[
                :, None, :
            ]
            np.add.at(sums, rows[batch], probabilities.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        pooled = self._pooled(texts) * has_letter[:, None]
        # Prepend a zero for the undetermined label, so argmax selects it only when all probabilities are zero.
        scores = np.pad(pooled, ((0, 0), (1, 0)))
        return build_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1)
            ),
            score=scores.max(axis=1),
            probabilities=build_list_array(
                np.full(len(texts), len(self.languages)), pooled.ravel()
            ),
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, its ``score``, and ``probabilities`` in the order of ``languages``."""
        return map_column(
            self._predict,
            "lang_pred string, score double, probabilities array<double>",
            text,
        )


def _sample_by_language(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    """Take a hash-based stratified sample of distinct excerpts, targeting an equal share for each language."""
    start_expr = (
        f"int(pmod(lot, greatest(octet_length(text) - {config.window} + 1, 1))) + 1"
    )
    hashed = labelled.withColumn("lot", xxhash64("text", lit(config.seed)))
    excerpts = hashed.selectExpr(
        "label",
        "lot",
        f"substring(binary(text), {start_expr}, {config.window}) AS excerpt",
    )
    with spilled(excerpts.distinct()) as excerpts, spilled(
        excerpts.groupBy("label").count()
    ) as label_counts:
        # Approximate rank of an excerpt within its language, ordered by the ``lot`` hash.
        rank = expr("(lot / pow(2, 64) + 0.5) * count")
        quota = config.sample_size / max(label_counts.count(), 1)
        candidates = broadcast_or_salted_join(
            excerpts, label_counts, "label", spread_by="lot"
        ).filter(rank <= quota)
        sample = candidates.orderBy(rank, "label").limit(config.sample_size).toArrow()
    return sample.sort_by([("label", "ascending"), ("lot", "ascending")])


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on labelled rows that contain a letter. Duplicates count once, and row order does not affect the model."""
    labelled = docs.select(label_column, text_column).toDF("label", "text")
    sample = _sample_by_language(
        labelled.filter(isnotnull("label") & col("text").rlike(_LETTER_PATTERN)), config
    )
    if not len(sample):
        return LanguageModel((), None, config.window)
    labels = sample["label"].combine_chunks().dictionary_encode()
    windows, lengths, _ = _build_byte_windows(
        sample["excerpt"].combine_chunks(), config.window
    )
    targets = labels.indices.to_numpy()
    network = gru.train(
        windows.T, lengths, targets, config.hidden, config.steps, seed=config.seed
    )
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network, config.window)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``probabilities``, computed independently from each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had no training
    data. Ties go to the language whose name sorts first. Duplicate rows are preserved.
    """
    return with_struct_fields(docs, model.predict(text_column))
