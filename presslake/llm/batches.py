"""Runs array functions over a few megabytes of a batch at a time, which bounds their working memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from presslake.llm.arrays import get_lengths, lengths_to_offsets, mark_run_starts

SLICE_SIZE = 2 << 20


def slices(columns: list[pa.Array], size: int = SLICE_SIZE) -> Iterator[list[pa.Array]]:
    """Runs of whole rows whose first column holds about ``size`` bytes or elements."""
    before = lengths_to_offsets(get_lengths(columns[0]))[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(before // size)), len(before)]
    ):
        yield [column[start:end] for column in columns]


def batch_by_size[T](
    items: Iterable[T], measure: Callable[[T], int], size: int = SLICE_SIZE
) -> Iterator[list[T]]:
    """Consecutive items in lists, each closed by the item with which it reaches ``size``."""
    pending, total = [], 0
    for item in items:
        pending.append(item)
        if (total := total + measure(item)) >= size:
            yield pending
            pending, total = [], 0
    if pending:
        yield pending


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))


def map_column(
    function: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """A column computed by ``function`` from the arrays of ``columns``, of which the first is the large one."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(batch.flatten()):
                yield function(*part).cast(arrow_type)

    over_slices.__name__ = getattr(function, "func", function).__name__
    return arrow_udf(over_slices, result_type)(struct(*columns))


def map_rows(
    function: Callable[..., Mapping], schema: str, frame: DataFrame
) -> DataFrame:
    """The rows, given column by column, that ``function`` makes from the arrays of all of ``frame``'s columns."""
    fields = ddl_to_arrow_schema(schema)

    def over_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.columns):
                yield pa.record_batch(function(*part), fields)

    over_slices.__name__ = getattr(function, "func", function).__name__
    return frame.mapInArrow(over_slices, schema)
