"""Strict JSON parsing built on Spark's variant type.

``from_json`` coerces numbers to strings and ignores trailing content after the first value. Raw events need
stricter handling: concatenated events are a parse error, and a value of the wrong type becomes null.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    equal_null,
    lit,
    ltrim,
    schema_of_variant,
    startswith,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from presslake.functions.values import let
from presslake.schemas import DOUBLE, EVENT_FIELDS, BOOLEAN, INT, STRING

# The schema_of_variant type name accepted for each column type. Doubles accept any number.
_JSON_TYPES = {STRING: "STRING", BOOLEAN: "BOOLEAN", INT: "BIGINT"}
_CONTAINERS = {ArrayType: "array<variant>", MapType: "map<string, variant>"}
# A variant is limited to 128 MiB and is less than five times the size of its JSON text.
ALWAYS_PARSED_BYTES = 24 << 20


def parse_strict(text: Column | str) -> Column:
    """Parse text into a variant, returning SQL null unless it is exactly one JSON value.

    The text is wrapped in a two-element array with its own hash as a sentinel. The sentinel is parsed
    at index 1 only if the text contains one complete value and no trailing content.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        is_valid = equal_null(try_variant_get(pair, "$[1]", "bigint"), sentinel)
        return when(is_valid, try_variant_get(pair, "$[0]", "variant"))

    return let(wrapped, unwrap)


def parse_error_reason_sql(text: str) -> str:
    """Return SQL classifying a ``parse_strict`` failure. Oversized text may be valid, so it gets its own reason."""
    return f"if(octet_length({text}) > {ALWAYS_PARSED_BYTES}, 'too_large', 'bad_json')"


def is_json_object(text: Column | str) -> Column:
    """Check whether text is a JSON object, assuming it is valid JSON."""
    return startswith(ltrim(text, lit(" \t\r\n")), lit("{"))


def extract_event_fields(event: Column | str, names: Iterable[str]) -> Column:
    """Extract the named fields from an event variant in a single pass, as a struct nested by field group.

    Scalars remain variants for ``cast_variant`` to validate. A group, array or map with the wrong shape is null.
    """
    fields_by_group = defaultdict(list)
    for name in dict.fromkeys(names):
        group, data_type = EVENT_FIELDS[name]
        fields_by_group[group].append(
            f"{name}: {_CONTAINERS.get(type(data_type), 'variant')}"
        )
    structs = (
        f"{group}: struct<{', '.join(fields)}>"
        for group, fields in fields_by_group.items()
    )
    return try_variant_get(event, "$", f"struct<{', '.join(structs)}>")


def cast_variant(value: Column, kind: DataType) -> Column:
    """Cast a variant, or an array or map of variants, to ``kind``. Mismatched JSON types become null."""
    if isinstance(kind, ArrayType):
        return transform(value, lambda element: cast_variant(element, kind.elementType))
    if isinstance(kind, MapType):
        return transform_values(
            value, lambda _, entry: cast_variant(entry, kind.valueType)
        )
    json_type = schema_of_variant(value)
    is_accepted = (
        ~json_type.isin("STRING", "BOOLEAN")
        if kind == DOUBLE
        else json_type == _JSON_TYPES[kind]
    )
    return when(is_accepted, value.try_cast(kind.simpleString()))
