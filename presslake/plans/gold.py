"""Gold layer jobs: the current snapshot and the daily history."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from presslake.functions.dates import TIMESTAMP_FORMAT
from presslake.operators import gold
from presslake.operators.silver import deduplicate_articles
from presslake.schemas import INT, LONG, STRING, record
from presslake.session import cached, checkpoint_reliably
from presslake.sources.files import Location
from presslake.sources.lake import read_silver, write_snapshot
from presslake.sources.versions import StoredTable

log = logging.getLogger(__name__)

HISTORY_SCHEMA = record(
    day=DateType(),
    metric_name=STRING,
    value=STRING,
    rank=INT,
    article_count=LONG,
    record_count=LONG,
)


def build_gold(
    silver: Location, output: Location, top_limit: int = gold.TOP_LIMIT
) -> Location:
    """Aggregate all silver runs into a new snapshot, publish it as the latest, and return its file location."""
    started_at = datetime.now(UTC)
    with cached(
        deduplicate_articles(read_silver(silver)).select(*gold.SNAPSHOT_COLUMNS)
    ) as articles:
        snapshot_file = write_snapshot(
            gold.snapshot(articles, f"{started_at:{TIMESTAMP_FORMAT}}", top_limit),
            output,
            started_at,
        )
    log.info("wrote gold snapshot %s", snapshot_file)
    return snapshot_file


def backfill_history(
    silver: Location, output: Location, top_limit: int = gold.TOP_LIMIT
) -> DataFrame:
    """Overwrite the days covered by ``silver`` in the history table at ``output``, and return the full table."""
    table = StoredTable(output, HISTORY_SCHEMA, key=["day"])
    daily_counts = checkpoint_reliably(
        gold.compute_daily_counts(deduplicate_articles(read_silver(silver)))
    )
    table.write(gold.history(daily_counts, top_limit))
    return table.read()
