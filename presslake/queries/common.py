"""Shared helpers for locating and reading query inputs."""

from pyspark.sql import DataFrame, SparkSession

from presslake.operators.silver import deduplicate_articles
from presslake.sources.files import Location
from presslake.sources.inputs import read_table, table_path


def table_location(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    return Location(spark, table_path(data_dir, table_name))


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the articles from all silver runs. Columns that a query does not use are pruned."""
    return deduplicate_articles(read_table(spark, data_dir, "silver_articles"))
