"""Silver layer jobs: full load, incremental merge and compaction."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from presslake.functions.dates import TIMESTAMP_FORMAT
from presslake.operators.governance import article_verdicts
from presslake.operators.rows import first_per_key
from presslake.operators.silver import (
    BRONZE_ORDER,
    compacted,
    deduplicate_articles,
    flatten_and_validate_lines,
)
from presslake.schemas import (
    BOOLEAN,
    LONG,
    SILVER_SCHEMA,
    SILVER_EVENT_FIELDS,
    SILVER_ROW_SCHEMA,
    STRING,
    STRING_ARRAY,
    record,
)
from presslake.session import checkpoint_reliably
from presslake.sources import lake
from presslake.sources.files import Location, escape_glob
from presslake.sources.runs import read_committed_files, new_run
from presslake.sources.versions import StoredTable, create_empty_df

log = logging.getLogger(__name__)

COMPACTED = record(SILVER_ROW_SCHEMA, version_count=LONG, changed=BOOLEAN)
VERDICT = record(
    article_id=STRING,
    source=STRING,
    bronze_object=STRING,
    failed_checks=STRING_ARRAY,
    status=STRING,
)
_MERGED_OBJECTS = "_merged_objects"


def build_silver(
    bronze: Location, silver: Location, include_invalid: bool = False
) -> DataFrame:
    """Write the first event per article across all of bronze to a new silver run, and return that run."""
    return _write_run(lake.read_bronze(bronze), silver, include_invalid)


def merge_into_silver(
    bronze: Location,
    silver: Location,
    include_invalid: bool = True,
    history: Location | None = None,
) -> DataFrame:
    """Append new articles from unprocessed bronze objects as a new silver run, and return that run.

    The merge is insert-only: it skips articles already in ``silver`` or in ``history`` (older silver data
    stored elsewhere). Objects are marked as merged only after their articles are committed, so an interrupted
    merge rereads them on retry and inserts either all of their new articles or none.
    """
    merged_objects = StoredTable(silver / _MERGED_OBJECTS, record(object_name=STRING))
    pending_objects = checkpoint_reliably(
        lake.list_bronze_objects(bronze).join(
            merged_objects.read(), "object_name", "anti"
        )
    )
    silver.make_folder()
    existing_ids = lake.read_silver(silver).select("article_id")
    if history:
        existing_ids = existing_ids.union(
            lake.read_silver(history).select("article_id")
        )
    run = _write_run(
        lake.read_bronze(bronze, pending_objects),
        silver,
        include_invalid,
        existing_ids.distinct(),
    )
    merged_objects.write(pending_objects)
    return run


def _write_run(
    lines: DataFrame,
    silver: Location,
    include_invalid: bool,
    existing_ids: DataFrame | None = None,
) -> DataFrame:
    started_at = datetime.now(UTC)
    # Keep unparsed lines in the same DataFrame, each with a unique deduplication key, so bronze is parsed only once.
    validated = flatten_and_validate_lines(lines, include_invalid).filter(
        "nvl(rejection, '') IN ('', 'bad_json', 'too_large')"
    )
    dedup_key_sql = (
        "if(rejection IS NULL, array(article_id), array(object_name, string(line_no)))"
    )
    deduplicated = first_per_key(
        validated.withColumn("group", expr(dedup_key_sql)), ["group"], BRONZE_ORDER
    )
    if existing_ids is not None:
        deduplicated = deduplicated.join(
            existing_ids.selectExpr("array(article_id) AS group").distinct(),
            "group",
            "anti",
        )
    output_rows = deduplicated.selectExpr(
        *SILVER_EVENT_FIELDS,
        "object_name AS bronze_object",
        f"'{started_at:{TIMESTAMP_FORMAT}}' AS silver_processed_at",
        "if(rejection IS NULL, NULL, struct(object_name, line_no, rejection AS reason)) AS invalid_line",
        "if(rejection IS NULL, 'kept', 'unparsed') AS outcome",
    )
    with new_run(lake.run_location(silver, "silver", started_at)) as run:
        output_rows.write.partitionBy("outcome").parquet(run.path)
        has_articles = (run / lake.KEPT).exists()
        if (run / lake.UNPARSED).exists():
            log.warning(
                "skipped lines that could not be parsed; they are listed in %s",
                run / lake.UNPARSED,
            )
        elif not has_articles:
            run.discard()
    if not has_articles:
        log.info("there were no new articles")
        return create_empty_df(silver.spark, SILVER_SCHEMA)
    log.info("wrote silver run %s", run)
    return silver.spark.read.schema(SILVER_SCHEMA).parquet(
        escape_glob((run / lake.KEPT).path)
    )


def read_invalid_json_lines(silver: Location) -> DataFrame:
    """Return the ``object_name``, ``line_no`` and ``reason`` of every line that a silver job could not parse."""
    schema = record(
        invalid_line=record(object_name=STRING, line_no=LONG, reason=STRING)
    )
    rows = read_committed_files(silver, "parquet", "parquet", schema=schema)
    return (
        rows.filter(col("_metadata.file_path").contains(f"/{lake.UNPARSED}/"))
        .select("invalid_line.*")
        .distinct()
    )


def compact_silver(silver_rows: DataFrame, output: Location) -> DataFrame:
    """Overwrite the table at ``output`` with the oldest version of each article, and return it."""
    table = StoredTable(output, COMPACTED)
    table.replace(compacted(silver_rows))
    return table.read()


def audit_silver(silver: Location, output: Location) -> DataFrame:
    """Overwrite the table at ``output`` with each article's validation result, and return it.

    Failed checks do not fail the job.
    """
    table = StoredTable(output, VERDICT)
    # Validate before deduplicating to keep article text out of the shuffle.
    table.replace(deduplicate_articles(article_verdicts(lake.read_silver(silver))))
    return table.read()
