"""Runs the few helpers that Spark has no built-in for over Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# As Python objects, values and their results take many times their size, so only this much is converted at once.
_SLICE_BYTES = 256 << 10


def _results(
    helper: Callable, arrow_type: pa.DataType, arrays: Sequence[pa.Array]
) -> Iterator[pa.Array]:
    """The results for one batch in row order, a slice at a time. A row larger than a slice is one of its own."""
    middle = len(arrays[0]) // 2
    if middle and sum(array.nbytes for array in arrays) > _SLICE_BYTES:
        yield from _results(helper, arrow_type, [array[:middle] for array in arrays])
        yield from _results(helper, arrow_type, [array[middle:] for array in arrays])
    else:
        rows = zip(*(array.to_pylist() for array in arrays))
        yield pa.array(
            [None if row[0] is None else helper(*row) for row in rows], arrow_type
        )


def map_values(helper: Callable, result_type: DataType, *columns: Column) -> Column:
    """``helper`` applied to the values of ``columns``; null wherever the first column is null."""
    arrow_type = to_arrow_type(result_type)

    def over_batch(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_results(helper, arrow_type, arrays)))

    over_batch.__name__ = helper.__name__
    return arrow_udf(over_batch, result_type)(*columns)


def stream_values(helper: Callable, result_type: DataType, *columns: Column) -> Column:
    """``map_values`` for results as large as whole documents: each slice of them goes back to Spark at once.

    Spark gives every such column a Python worker of its own, whereas the ``map_values`` of one step share one.
    """
    arrow_type = to_arrow_type(result_type)

    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _results(helper, arrow_type, batch.flatten())

    over_batches.__name__ = helper.__name__
    return arrow_udf(over_batches, result_type)(struct(*columns))
