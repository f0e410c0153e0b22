"""Publish bronze objects, silver runs and gold snapshots to an object store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from presslake.operators.events import IS_FINISHED_OBJECT
from presslake.operators.rows import broadcast_or_salted_join
from presslake.schemas import (
    BRONZE_LINE_SCHEMA,
    GOLD_DELIVERY_SCHEMA,
    SILVER_ROW_SCHEMA,
)
from presslake.session import checkpoint_reliably
from presslake.sources import lake
from presslake.sources.files import Location
from presslake.sources.locks import only_run
from presslake.sources.object_store import PublishedTable


@dataclass(frozen=True)
class Layer:
    """Publishing configuration for a lake layer.

    Rows with the same value in the ``unit`` column are published together. ``text_chars`` is the SQL
    expression for a row's contribution to the control total.
    """

    read: Callable[[Location], DataFrame]
    schema: StructType
    unit: str
    text_chars: str
    is_published: str = "true"


LAYERS = {
    "bronze": Layer(
        lake.read_raw_bronze,
        BRONZE_LINE_SCHEMA,
        "object_name",
        "length(line)",
        IS_FINISHED_OBJECT,
    ),
    "silver": Layer(
        lake.read_silver, SILVER_ROW_SCHEMA, "silver_object", "length(content)"
    ),
    "gold": Layer(
        lake.read_snapshots,
        GOLD_DELIVERY_SCHEMA,
        "delivery_id",
        "length(concat_ws('', latest_articles.title))",
    ),
}


def publish_layer(layer: Layer, source: Location, target: Location) -> None:
    """Append unpublished units from ``source`` to ``target`` unchanged, so jobs can use ``target`` as input.

    The commit is atomic, so an interrupted publish exposes no partial data and is safe to retry.
    """
    table = PublishedTable(target)
    with only_run(target):
        published_units = checkpoint_reliably(
            table.read(layer.schema).select(layer.unit).distinct()
        )
        rows = layer.read(source).filter(layer.is_published)
        salt_column = "line_no" if "line_no" in rows.columns else layer.unit
        table.publish(
            broadcast_or_salted_join(
                rows, published_units, layer.unit, salt_column, "anti"
            ).select(*layer.schema.names)
        )


def summarize_published_units(layer: Layer, target: Location) -> DataFrame:
    """Return ``record_count`` and ``text_chars`` for each ``unit_name`` committed to ``target``."""
    units = (
        PublishedTable(target)
        .read(layer.schema)
        .groupBy(expr(f"string({layer.unit}) AS unit_name"))
    )
    return units.agg(
        expr("count(*) AS record_count"),
        expr(f"nvl(sum({layer.text_chars}), 0) AS text_chars"),
    )
