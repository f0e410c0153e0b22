"""Bronze layer maintenance jobs: audit, retention and replay."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from presslake.operators.events import IS_FINISHED_OBJECT, lines_to_messages
from presslake.operators.governance import (
    classify_line_outcomes,
    validate_lines,
    with_expiry,
)
from presslake.operators.silver import BRONZE_ORDER
from presslake.schemas import BRONZE_LINE_SCHEMA, STRING, record
from presslake.session import checkpoint_reliably
from presslake.sources.files import Location, staged
from presslake.sources.lake import read_bronze, read_raw_bronze, unwrap_envelopes
from presslake.sources.topics import Topic
from presslake.sources.versions import StoredTable

log = logging.getLogger(__name__)

REJECTED_LINE_SCHEMA = record(BRONZE_LINE_SCHEMA, outcome=STRING)


def audit_lines(bronze: Location, quarantine: Location) -> DataFrame:
    """Count lines by object and outcome, and overwrite the quarantine table with the lines excluded from silver."""
    lines = read_bronze(bronze)
    outcomes = checkpoint_reliably(
        classify_line_outcomes(checkpoint_reliably(validate_lines(lines)))
    )
    StoredTable(quarantine, REJECTED_LINE_SCHEMA).replace(
        lines.join(outcomes.filter("outcome <> 'kept'"), list(BRONZE_ORDER))
    )
    return outcomes.groupBy("object_name", "outcome").agg(
        expr("count(*) AS line_count")
    )


def sweep_expired(bronze: Location, output: Location, as_of: datetime) -> DataFrame:
    """Copy the lines that have not expired at ``as_of`` to a new table, leaving bronze unchanged.

    Returns the retention action for each object: ``keep``, ``rewrite`` or ``drop``.
    """
    if output.exists():
        raise FileExistsError(output.path)
    lines = read_raw_bronze(bronze)
    lines_with_expiry = with_expiry(
        unwrap_envelopes(lines.withColumn("stored_line", col("line"))), as_of
    )
    with staged(output.parent) as staging_dir:
        lines_with_expiry.filter("NOT is_expired").selectExpr(
            *BRONZE_ORDER, "stored_line AS line"
        ).write.parquet(staging_dir.path)
        staging_dir.move_to(output)
    # Build the report from input and output line counts to avoid parsing the lines again.
    retained_lines = bronze.spark.read.schema(BRONZE_LINE_SCHEMA).parquet(output.path)
    object_stats = (
        lines.selectExpr("object_name", "1 AS change")
        .union(retained_lines.selectExpr("object_name", "-1"))
        .filter(IS_FINISHED_OBJECT)
        .groupBy("object_name")
        .agg(
            expr("count_if(change = 1) AS line_count"),
            expr("sum(change) AS expired_count"),
        )
    )
    action_sql = "CASE expired_count WHEN 0 THEN 'keep' WHEN line_count THEN 'drop' ELSE 'rewrite' END"
    return object_stats.withColumn("action", expr(action_sql))


def replay(bronze: Location, topic: Topic) -> int:
    """Republish all stored events that have an article ID, in bronze order. Return the number of skipped lines."""
    messages = checkpoint_reliably(lines_to_messages(read_bronze(bronze)))
    topic.publish(messages.filter("message_key IS NOT NULL"), BRONZE_ORDER)
    skipped_count = messages.filter("message_key IS NULL").count()
    log.info(
        "replayed %s to %s; %d lines were not sent", bronze, topic.name, skipped_count
    )
    return skipped_count
