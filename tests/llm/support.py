"""Helpers for generating synthetic text and small test DataFrames."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_df

# Names that operators use for their intermediate and output columns.
CLASHING_COLUMNS = "_salt _salts _key _found _fields _rank _template host count key start spans n_words kept score".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  gaps \t everywhere\n\n",
    "no break space",
    "😀 é\x00 İẞ ΣΑΣ",
]


def words(seed: object, count: int, vocabulary_size: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary_size)))
        + "x"
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return create_df(
        spark, (dict(zip(struct_type.names, row)) for row in rows), struct_type
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def assert_columns_preserved(
    result_df: DataFrame, rows: list[dict], replaced: Iterable[str] = ()
) -> None:
    """Assert that column names are unique and exactly the clashing columns in ``replaced`` were overwritten."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        (row[name] == "extra") == (name not in replaced)
        for row in rows
        for name in CLASHING_COLUMNS
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
