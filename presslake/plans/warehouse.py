"""Load gold snapshots into the warehouse and export them for the dashboard."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, struct, to_json

from presslake.operators import dashboard
from presslake.operators.warehouse import (
    TABLE_ROW_BUILDERS,
    find_constraint_violations,
    build_journal_entries,
    get_latest_valid_deliveries,
    drop_unchanged_runs,
)
from presslake.schemas import LONG, record
from presslake.session import cached, checkpoint_reliably
from presslake.sources.files import Location
from presslake.sources.json_files import write_document, write_lines
from presslake.sources.lake import is_table_export, read_documents, read_snapshots
from presslake.sources.versions import VersionStore
from presslake.sources.warehouse import JOURNAL_TABLE, RUNS_TABLE, Warehouse

log = logging.getLogger(__name__)

_EXPORTED_SUMMARY_SCHEMA = record(
    delivery_id=LONG, quality=record(summary=dashboard.CHECK_SUMMARY_SCHEMA)
)


def load_gold(
    gold: Location, warehouse: Warehouse, with_journal: bool = False
) -> DataFrame:
    """Load a table export of deliveries, a gold document or a directory of documents, and return the violations.

    Documents get delivery IDs above the warehouse's latest, so the most recently loaded one takes precedence
    regardless of file age. Only unchanged runs are skipped. Malformed files are rejected without failing the load.
    """
    if is_table_export(gold):
        return load_warehouse(read_snapshots(gold), warehouse, with_journal)
    new_delivery_id = col("delivery_id") + warehouse.last_delivery()
    documents = checkpoint_reliably(
        read_documents(gold).withColumn("delivery_id", new_delivery_id)
    )
    snapshots = documents.filter("flaw IS NULL")
    changed = (
        snapshots
        if warehouse.is_empty()
        else drop_unchanged_runs(snapshots, warehouse.table(RUNS_TABLE))
    )
    upsert_runs(changed, warehouse, with_journal)
    malformed = documents.filter("flaw IS NOT NULL").selectExpr(
        "delivery_id", f"'{RUNS_TABLE}'", "flaw", "1L", "path"
    )
    return _finalize_load(
        warehouse, find_constraint_violations(snapshots, "path").union(malformed)
    )


def load_warehouse(
    snapshots: DataFrame, warehouse: Warehouse, with_journal: bool = False
) -> DataFrame:
    """Upsert the valid snapshots, record rejection reasons for the rest, and define the SQL views.

    Returns the constraint violations of the rejected snapshots.
    """
    upsert_runs(snapshots, warehouse, with_journal)
    return _finalize_load(
        warehouse, find_constraint_violations(snapshots, "string(NULL) AS path")
    )


def _finalize_load(warehouse: Warehouse, violations: DataFrame) -> DataFrame:
    if not violations.isEmpty():
        warehouse.rejections.write(violations)
        log.warning(
            "rejected some snapshots; the reasons are in %s",
            warehouse.rejections.versions.root,
        )
    warehouse.define_views()
    return violations


def _read_redelivered_runs(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Return the stored ``delivery_id`` and detail row count (``details``) of each redelivered run."""
    runs = warehouse.table(RUNS_TABLE).selectExpr(
        "run_id", "delivery_id", "0 AS details"
    )
    details = (
        warehouse.table(name).selectExpr("run_id", "NULL", "1")
        for name in warehouse.table_names[1:]
    )
    by_run = (
        reduce(DataFrame.union, details, runs)
        .join(updates, "run_id", "semi")
        .groupBy("run_id")
    )
    return checkpoint_reliably(
        by_run.agg(
            expr("max(delivery_id) AS delivery_id"), expr("sum(details) AS details")
        )
    )


def upsert_runs(
    snapshots: DataFrame, warehouse: Warehouse, with_journal: bool = False
) -> None:
    """Upsert the runs of the valid snapshots, as if applied sequentially in delivery order.

    A stored run is replaced only by a later delivery, so reloading is idempotent. The journal is written in the
    same step as the runs and skips deliveries it has already recorded.
    """
    with cached(get_latest_valid_deliveries(snapshots)) as updates:
        journal, is_first_load = {}, warehouse.is_empty()
        if with_journal:
            unrecorded = snapshots.join(warehouse.journal(), "delivery_id", "anti")
            journal[JOURNAL_TABLE] = checkpoint_reliably(
                build_journal_entries(
                    unrecorded, _read_redelivered_runs(warehouse, updates)
                )
            )
        if not is_first_load:
            stored = warehouse.table(RUNS_TABLE).selectExpr(
                "run_id AS stored_run", "delivery_id AS stored_delivery"
            )
            is_outdated = expr("run_id = stored_run AND delivery_id <= stored_delivery")
            updates = checkpoint_reliably(updates.join(stored, is_outdated, "anti"))
        if is_first_load or not all(
            df.isEmpty() for df in (updates, *journal.values())
        ):
            warehouse.store(
                {
                    name: TABLE_ROW_BUILDERS[name](updates)
                    for name in warehouse.table_names
                }
                | journal
            )


def export_dashboard(snapshots: DataFrame, output: Location) -> DataFrame:
    """Export snapshots with their quality checks, even if checks fail, and return each document's check summary.

    If ``output`` ends in ``.json``, write the latest delivery as the single document that the dashboard loads.
    Otherwise, treat it as a directory and write all deliveries as JSON Lines.
    """
    is_single_file = output.name.endswith(".json")
    selected = (
        snapshots.orderBy(desc("delivery_id")).limit(1) if is_single_file else snapshots
    )
    json_df = dashboard.documents(selected).select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    )
    if is_single_file:
        write_document(json_df, output)
    else:
        with VersionStore(output).add(full=True) as version_dir:
            write_lines(json_df, version_dir)
        [output] = VersionStore(output).live()
    log.info("wrote dashboard data to %s", output)
    return (
        output.spark.read.schema(_EXPORTED_SUMMARY_SCHEMA)
        .json(output.path)
        .select("delivery_id", "quality.summary.*")
    )
