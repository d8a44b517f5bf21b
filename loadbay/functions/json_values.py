"""Typed accessors for parsed JSON (Spark's VARIANT) that avoid ``from_json``'s implicit type coercion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    is_variant_null,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
    try_variant_get,
    when,
)

# Maps ``schema_of_variant`` prefixes to JSON type names.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def json_type(value: Column) -> Column:
    """Return ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``; SQL NULL if missing."""
    type_map = create_map(
        *(lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    type_name = try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def is_null_or_missing(value: Column) -> Column:
    """Check whether the value is missing or a JSON null."""
    return value.isNull() | is_variant_null(value)


def get_field(value: Column, name: str) -> Column:
    return try_variant_get(value, f"$['{name}']", "variant")


def members(value: Column) -> Column:
    """Cast a JSON object to a map of field names to values. Return null for other JSON types."""
    return value.try_cast("map<string, variant>")


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for other JSON types."""
    return value.try_cast("array<variant>")


def string_value(value: Column) -> Column:
    """Return the decoded JSON string, or null for other JSON types."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_value(value: Column) -> Column:
    """Return a JSON number as a long if it has no fraction or exponent and fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))
