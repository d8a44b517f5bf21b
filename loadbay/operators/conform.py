"""Conform a DataFrame to a declared schema, matching fields by name at every nesting level.

A non-nullable field is *required*. An array with non-nullable elements is *repeated*:
it defaults to an empty array when null or missing.
"""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    raise_error,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from loadbay.errors import LoadRejectedError


def is_repeated(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and not data_type.containsNull


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``, filling missing optional columns with null.

    Unknown columns, missing required columns and structural mismatches raise :class:`LoadRejectedError`
    immediately. Null required values and invalid casts fail when an action evaluates them. In both
    cases the error message names the column. Names are case-sensitive.
    """
    return df.select(_conform_fields(_quoted_col, df.schema, schema, ""))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _conform_fields(
    get_field: Callable[[str], Column],
    source_schema: StructType,
    target_schema: StructType,
    prefix: str,
) -> list[Column]:
    for name, occurrences in Counter(source_schema.names).items():
        if name not in target_schema.names:
            raise LoadRejectedError(f"unknown column {prefix}{name}")
        if occurrences > 1:
            raise LoadRejectedError(
                f"column {prefix}{name} is given {occurrences} times"
            )

    def conform_field(field: StructField) -> Column:
        path = prefix + field.name
        if field.name in source_schema.names:
            value = _conform_value(
                get_field(field.name),
                source_schema[field.name].dataType,
                field.dataType,
                path,
            )
        elif field.nullable or is_repeated(field.dataType):
            value = _conform_value(lit(None), NullType(), field.dataType, path)
        else:
            raise LoadRejectedError(f"required column {path} is missing")
        return (value if field.nullable else _require_non_null(value, path)).alias(
            field.name
        )

    return [conform_field(field) for field in target_schema]


def _conform_value(
    value: Column, source_type: DataType, target_type: DataType, path: str
) -> Column:
    nullable_type = target_type.toNullable() if _is_nested(target_type) else target_type
    if isinstance(source_type, NullType):
        return (array() if is_repeated(target_type) else value).cast(nullable_type)
    if (
        target_type == nullable_type
        and source_type.simpleString() == target_type.simpleString()
    ):
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = _conform_fields(value.getField, source_type, target_type, f"{path}.")
        return when(value.isNotNull(), struct(*fields))
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return _conform_array(value, source_type, target_type, f"{path}[]")
    if _is_nested(source_type) or _is_nested(target_type):
        raise LoadRejectedError(
            f"column {path} is {source_type.simpleString()}, not {target_type.simpleString()}"
        )
    cast_value = value.try_cast(target_type)
    is_valid_cast = cast_value.isNotNull()
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        is_valid_cast = cast_value == value
    error_message = (
        f"column {path} holds a value that is no {target_type.simpleString()}"
    )
    return when(value.isNull() | is_valid_cast, cast_value).otherwise(
        raise_error(lit(error_message))
    )


def _conform_array(
    value: Column, source_type: ArrayType, target_type: ArrayType, path: str
) -> Column:
    def conform_element(element: Column) -> Column:
        conformed = _conform_value(
            element, source_type.elementType, target_type.elementType, path
        )
        return (
            conformed
            if target_type.containsNull
            else _require_non_null(conformed, path)
        )

    elements = transform(value, conform_element)
    return elements if target_type.containsNull else coalesce(elements, array())


def _require_non_null(value: Column, path: str) -> Column:
    return coalesce(value, raise_error(lit(f"required column {path} is null")))


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType))
