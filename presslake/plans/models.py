"""Train classifiers on editor labels, save them and use them for scoring."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from presslake.operators import classifier
from presslake.schemas import DOUBLE, LONG, record
from presslake.session import checkpoint_reliably
from presslake.sources.files import Location
from presslake.sources.versions import StoredTable

log = logging.getLogger(__name__)

LABEL_COLUMNS = ("editor_topic", "editor_tone", "editor_false")
REPORT_SCHEMA = record(examples=LONG, accuracy=DOUBLE, auc=DOUBLE)

# Hold out every fifth text for evaluation. All texts are still scored.
_IS_HELD_OUT = "pmod(text_id, 5) = 0"


class EditorLabelClassifier:
    """A classifier persisted in ``folder`` along with its holdout evaluation report."""

    def __init__(self, folder: Location):
        self.weights = StoredTable(folder / "weights", classifier.MODEL_SCHEMA)
        self.report = StoredTable(folder / "report", REPORT_SCHEMA)

    def score(
        self, texts: DataFrame, keep: tuple[str, ...] = ("text_id",)
    ) -> DataFrame:
        """Score ``texts`` with the saved model."""
        if not self.weights.versions.live():
            raise FileNotFoundError(f"no saved model at {self.weights.versions.root}")
        return classifier.score(texts, self.weights.read(), list(keep))

    def train_and_score(self, texts: DataFrame, label_column: str) -> DataFrame:
        """Train and save the model, score all texts, and save the holdout evaluation metrics."""
        labelled = texts.selectExpr(
            "*", f"string({label_column}) AS label", f"{_IS_HELD_OUT} AS held_out"
        )
        self.weights.replace(
            classifier.train(labelled.filter("label IS NOT NULL AND NOT held_out"))
        )
        scored = checkpoint_reliably(
            self.score(labelled, keep=("text_id", "held_out", "label"))
        )

        is_boolean_label = dict(texts.dtypes)[label_column] == "boolean"
        metrics = classifier.evaluate(
            scored.filter("held_out"), positive="true" if is_boolean_label else None
        )
        metric_columns = [
            lit(metrics[field.name]).cast(field.dataType).alias(field.name)
            for field in REPORT_SCHEMA
        ]
        self.report.replace(
            texts.sparkSession.range(1, numPartitions=1).select(*metric_columns)
        )
        log.info("%s on held-out texts: %s", label_column, metrics)
        return scored
