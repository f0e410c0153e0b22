"""The warehouse: five Parquet tables that are updated atomically, a load journal, and SQL views."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from presslake.operators.marts import VIEWS
from presslake.operators.rows import first_per_key
from presslake.schemas import (
    JOURNAL_ENTRY_SCHEMA,
    STRING,
    VIOLATION_SCHEMA,
    WAREHOUSE_SCHEMAS,
    record,
)
from presslake.sources.files import Location, escape_glob
from presslake.sources.versions import (
    VERSION_NUMBER,
    StoredTable,
    VersionStore,
    create_empty_df,
)

RUNS_TABLE = "dw_gold_runs"
JOURNAL_TABLE = "load_journal"
DETAIL_TABLES = tuple(name for name in WAREHOUSE_SCHEMAS if name != RUNS_TABLE)

_END_OF_STATEMENT = ";\n\n"


def _find_referenced_tables(query: str) -> list[str]:
    return [name for name in WAREHOUSE_SCHEMAS if f"{{{name}}}" in query]


class Warehouse:
    """Stores each load as one version with a directory per table, so a run's rows are committed atomically.

    A run's rows come from the latest load that contains it. A warehouse used for a single report can list the
    detail tables it needs in ``details`` and omit the rest. ``rejections`` records which deliveries were
    rejected, and why.
    """

    def __init__(self, root: Location, details: Sequence[str] = DETAIL_TABLES):
        self.root = root
        self.versions = VersionStore(root)
        self.table_names = [RUNS_TABLE, *details]
        self.rejections = StoredTable(
            root / "rejections",
            record(VIOLATION_SCHEMA, path=STRING),
            key=["delivery_id"],
        )
        self.view_script = root / "views.sql"

    def is_empty(self) -> bool:
        return not self.versions.live()

    def table(self, name: str, loads: list[Location] | None = None) -> DataFrame:
        """Read the current state of a table, or its state based only on the given ``loads``."""
        if name not in self.table_names:
            raise KeyError(f"this warehouse holds no table {name}")
        loads = self.versions.live() if loads is None else loads
        df = self.versions.read_parquet(WAREHOUSE_SCHEMAS[name], name, loads)
        if len(loads) <= 1:
            return df
        load_number = expr(VERSION_NUMBER)
        runs_df = self.versions.read_parquet(
            WAREHOUSE_SCHEMAS[RUNS_TABLE], RUNS_TABLE, loads
        ).withColumn("_load", load_number)
        latest_df = first_per_key(runs_df, ["run_id"], [runs_df["_load"].desc()])
        if name != RUNS_TABLE:
            latest_df = df.withColumn("_load", load_number).join(
                latest_df, ["run_id", "_load"], "semi"
            )
        return latest_df.drop("_load")

    def journal(self, loads: list[Location] | None = None) -> DataFrame:
        """Return the outcome of each delivery, for loads that have a journal."""
        loads_with_journal = [
            load
            for load in loads or self.versions.live()
            if (load / JOURNAL_TABLE).exists()
        ]
        return self.versions.read_parquet(
            JOURNAL_ENTRY_SCHEMA, JOURNAL_TABLE, loads_with_journal
        )

    def last_delivery(self) -> int:
        """Return the highest ``delivery_id`` ever loaded or rejected, or 0 if there is none."""
        runs_df = self.versions.read_parquet(WAREHOUSE_SCHEMAS[RUNS_TABLE], RUNS_TABLE)
        delivery_ids_df = runs_df.select("delivery_id").union(
            self.rejections.read().select("delivery_id")
        )
        return delivery_ids_df.agg(F.max("delivery_id")).first()[0] or 0

    def view(self, name: str) -> DataFrame:
        """Query a view against the current snapshot of the tables."""
        loads = self.versions.live()
        return self.root.spark.sql(
            VIEWS[name],
            **{
                table: self.table(table, loads)
                for table in _find_referenced_tables(VIEWS[name])
            },
        )

    def _definition(self, name: str, query: str) -> str:
        """Build the DDL for a view that re-lists the load directories on every query.

        The runs table is listed first and determines which load's detail rows are used, so a load committed
        during the query is not visible.
        """

        def build_scan_sql(table: str) -> str:
            pattern = f"{escape_glob(self.root.uri)}/[0-9]*/{table}".replace("`", "``")
            return f"(SELECT *, {VERSION_NUMBER} AS load_no FROM parquet.`{pattern}`)"

        row_number_sql = "row_number() OVER (PARTITION BY run_id ORDER BY load_no DESC)"
        ranked_runs_sql = (
            f"SELECT *, {row_number_sql} AS age FROM {build_scan_sql(RUNS_TABLE)}"
        )
        ctes = [
            f"runs AS (SELECT * EXCEPT (age) FROM ({ranked_runs_sql}) WHERE age = 1)"
        ]
        for table in _find_referenced_tables(query):
            from_clause = (
                "runs"
                if table == RUNS_TABLE
                else f"{build_scan_sql(table)} SEMI JOIN runs USING (run_id, load_no)"
            )
            ctes.append(
                f"current_{table} AS (SELECT * EXCEPT (load_no) FROM {from_clause})"
            )
        body = query.format(
            **{table: f"current_{table}" for table in WAREHOUSE_SCHEMAS}
        )
        return f"CREATE OR REPLACE TEMPORARY VIEW {name} AS\nWITH {',\n'.join(ctes)}\n{body.strip()}"

    def define_views(self) -> None:
        """Save the SQL definitions of the tables and views in the warehouse, initialising it if necessary."""
        if self.is_empty():
            self.store(
                {
                    name: create_empty_df(self.root.spark, WAREHOUSE_SCHEMAS[name])
                    for name in self.table_names
                }
            )
        queries = {
            name: f"SELECT * FROM {{{name}}}" for name in WAREHOUSE_SCHEMAS
        } | VIEWS
        supported_queries = {
            name: query
            for name, query in queries.items()
            if set(_find_referenced_tables(query)) <= set(self.table_names)
        }
        script = "".join(
            self._definition(name, query) + _END_OF_STATEMENT
            for name, query in supported_queries.items()
        ).encode()
        if not self.view_script.exists() or self.view_script.read_bytes() != script:
            self.view_script.replace_content(script)

    def open_views(self) -> None:
        """Register the saved definitions as temporary views in this session. They reflect later loads by any writer."""
        for statement in filter(
            None, self.view_script.read_bytes().decode().split(_END_OF_STATEMENT)
        ):
            self.root.spark.sql(statement)

    def store(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Upsert runs, replacing all of their existing rows. ``dfs_by_table`` may also include ``JOURNAL_TABLE``."""
        with self.versions.add() as load_dir:
            _write_tables(dfs_by_table, load_dir)
        if loads_to_compact := self.versions.foldable():
            with self.versions.fold(loads_to_compact) as load_dir:
                tables = {
                    name: self.table(name, loads_to_compact)
                    for name in self.table_names
                }
                _write_tables(
                    tables | {JOURNAL_TABLE: self.journal(loads_to_compact)}, load_dir
                )

    def copy_to_database(
        self, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Export the tables and views over JDBC for tools that need a database. Each is overwritten independently."""
        for name in (*WAREHOUSE_SCHEMAS, *VIEWS):
            df = self.view(name) if name in VIEWS else self.table(name)
            df.write.option("truncate", True).jdbc(
                url, name, "overwrite", dict(properties or {})
            )


def _write_tables(tables: Mapping[str, DataFrame], load_dir: Location) -> None:
    def write_table(name: str) -> None:
        tables[name].write.parquet((load_dir / name).path)

    with ThreadPoolExecutor(len(tables)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(load_dir.spark)(write_table), name)
            for name in tables
        ]:
            future.result()
