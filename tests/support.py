"""Test helpers for building input tables and comparing results."""

import json
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslake.schemas import EVENT_FIELDS
from presslake.sources.inputs import TABLES


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_rows(path: Path | str, rows: Iterable[dict], schema: StructType) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", rows, TABLES[name])
    return str(folder)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in TABLES
    }


def event(article_id: object, **fields: object) -> dict:
    """Build a minimal valid event with the given fields, nesting each under its field group."""
    defaults = {
        "article_id": article_id,
        "url": f"https://news.example/{article_id}",
        "title": "T",
        "is_valid": True,
    }
    groups = {}
    for name, value in (defaults | fields).items():
        groups.setdefault(EVENT_FIELDS[name][0], {})[name] = value
    return groups


def build_event_line(article_id: object, **fields: object) -> str:
    return json.dumps(event(article_id, **fields), ensure_ascii=False)


@contextmanager
def failing(owner: object, name: str, after_doing_it: bool = False) -> Iterator[None]:
    """Patch a method to raise an error, and assert that the error propagates out of the block."""
    original = getattr(owner, name)

    def fail(*args, **kwargs):
        if after_doing_it:
            original(*args, **kwargs)
        raise OSError("simulated outage")

    with (
        mock.patch.object(owner, name, fail),
        pytest.raises(Exception, match="simulated outage"),
    ):
        yield


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames written, checkpointed or collected to Arrow within the block."""
    plans = []

    def capture_plan(original):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original(instance, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, method_names in {
            DataFrameWriter: ["parquet", "csv"],
            ClassicDataFrame: ["checkpoint", "toArrow"],
        }.items():
            for name in method_names:
                patches.enter_context(
                    mock.patch.object(cls, name, capture_plan(getattr(cls, name)))
                )
        yield plans


def find_unscalable_operators(plans: Iterable[str]) -> set[str]:
    """Find cross joins, row-at-a-time Python UDFs, and single-partition shuffles (except of partial aggregates)."""
    pattern = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition(?!.*\n.*partial_)"
    return {operator for plan in plans for operator in re.findall(pattern, plan)}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted((row if len(columns) > 1 else row[0] for row in rows), key=_sort_key)


def run_sql_to_arrow(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    return run_sql_to_arrow(statement, data_dir).to_pylist()


def _sort_key(value: object) -> tuple:
    match value:
        case None:
            return (0,)
        case dict():
            return 1, [_sort_key(value[name]) for name in sorted(value)]
        case list() | tuple():
            return 1, [_sort_key(item) for item in value]
        case datetime():
            return 1, (
                value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
            )
        case float():
            return 1, round(value, 9)
    return 1, value


def _values_match(left: object, right: object) -> bool:
    match left, right:
        case float(), float():
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
        case dict(), dict():
            return left.keys() == right.keys() and all(
                _values_match(left[name], right[name]) for name in left
            )
        case [tuple(), *_], [tuple(), *_]:
            return _values_match(dict(left), dict(right))
        case list(), list():
            return len(left) == len(right) and all(map(_values_match, left, right))
    return _sort_key(left) == _sort_key(right)


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order. Treat naive timestamps as UTC and compare floats with a tolerance."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    if len(actual) == len(expected) and all(map(_values_match, actual, expected)):
        return
    unexpected = [
        row
        for row in actual
        if not any(_values_match(row, other) for other in expected)
    ]
    missing = [
        row
        for row in expected
        if not any(_values_match(row, other) for other in actual)
    ]
    detail = f"unexpected: {unexpected[:1]}, missing: {missing[:1]}"
    if unexpected and missing:
        differences = (
            {
                name: (unexpected[0].get(name), value)
                for name, value in row.items()
                if not _values_match(unexpected[0].get(name), value)
            }
            for row in missing
        )
        detail = f"(actual, expected) {min(differences, key=len)} in {str(unexpected[0])[:300]}"
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)}, {len(unexpected)} of them wrong; {detail}"
    )
