"""Strict JSON Lines parsing and validation against a declared schema."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    least,
    lit,
    map_keys,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from loadbay.functions import json_values as J
from loadbay.operators.conform import is_repeated
from loadbay.runtime import materialize, session_defaults

# Validation results in priority order: a line's verdict is the first that applies at any nesting level.
VERDICTS = [
    "not_object",
    "unknown_field",
    "bad_type",
    "missing_required",
    "null_element",
    "ok",
]
_NOT_OBJECT, _UNKNOWN_FIELD, _BAD_TYPE, _MISSING_REQUIRED, _NULL_ELEMENT, _OK = range(
    len(VERDICTS)
)

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow duplicate JSON keys within the ``with`` block, unless the session already sets this option."""
    return session_defaults(spark, {_ALLOW_DUPLICATE_KEYS_CONF: "true"})


def parse_objects(lines_df: DataFrame, column: str = "payload") -> DataFrame:
    """Add a variant column ``object``, null unless the entire text is one well-formed JSON object.

    Duplicate keys resolve to the last value, which Spark supports only through a session config. If it is
    unset, a batch DataFrame is parsed and materialized eagerly to leave the session unchanged; a streaming
    query must be built and started within :func:`allow_duplicate_json_keys`.
    """
    if (
        not lines_df.isStreaming
        and lines_df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None
    ):
        with allow_duplicate_json_keys(lines_df.sparkSession):
            return materialize(parse_objects(lines_df, column))
    text = col(column)
    # Spark's parser ignores trailing content. Wrap the text in an array with its hash as a sentinel:
    # the text is a single complete value if and only if the hash is parsed as the second element.
    sentinel = xxhash64(text)
    wrapped_json = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    parsed_df = _with_column_evaluated_once(
        lines_df, "object", when(text.rlike(r"\A[ \t\n\r]*+\{"), wrapped_json)
    )
    is_fully_parsed = try_variant_get("object", "$[1]", "long") == sentinel
    return _with_column_evaluated_once(
        parsed_df,
        "object",
        when(is_fully_parsed, try_variant_get("object", "$[0]", "variant")),
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator expression so downstream filters do not re-evaluate it."""
    return df.withColumn(name, explode(array(value)))


def conform_json(
    lines_df: DataFrame, schema: StructType, column: str = "payload"
) -> DataFrame:
    """Add each line's ``verdict`` (see ``VERDICTS``) and parsed ``record``, which is valid if the verdict is ``ok``.

    Field names are case-sensitive and unknown fields are flagged even when null. Strings must be JSON
    strings; integers may also be given as strings of digits with an optional minus sign.
    """
    document = col("object")
    record, error_code = _read(document, schema)
    error_code = when(document.isNull(), _NOT_OBJECT).otherwise(error_code)
    verdict = get(array(*map(lit, VERDICTS)), error_code)
    validated_df = _with_column_evaluated_once(
        parse_objects(lines_df, column), "verdict", verdict
    )
    return validated_df.withColumn("record", record).drop("object")


def _read(value: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return ``value`` converted to ``data_type`` and its highest-priority error code, an index into ``VERDICTS``."""
    if isinstance(data_type, StructType):
        return _read_object(value, data_type)
    if isinstance(data_type, ArrayType):
        return _read_array(value, data_type)
    typed_value = _read_scalar(value, data_type)
    return typed_value, when(
        J.is_null_or_missing(value) | typed_value.isNotNull(), _OK
    ).otherwise(_BAD_TYPE)


def _read_object(value: Column, schema: StructType) -> tuple[Column, Column]:
    unknown_fields = array_except(
        map_keys(J.members(value)), array(*map(lit, schema.names))
    )
    error_codes = [lit(_OK), when(array_size(unknown_fields) > 0, _UNKNOWN_FIELD)]
    fields = []
    for field in schema:
        child = J.get_field(value, field.name)
        typed_value, error_code = _read(child, field.dataType)
        fields.append(typed_value.alias(field.name))
        error_codes.append(error_code)
        if not field.nullable and not is_repeated(field.dataType):
            error_codes.append(when(J.is_null_or_missing(child), _MISSING_REQUIRED))
    is_null = J.is_null_or_missing(value)
    error_code = (
        when(is_null, _OK)
        .when(J.members(value).isNull(), _BAD_TYPE)
        .otherwise(least(*error_codes))
    )
    return when(~is_null, struct(*fields)), error_code


def _read_array(value: Column, data_type: ArrayType) -> tuple[Column, Column]:
    def get_element_error_code(element: Column) -> Column:
        null_code = _NULL_ELEMENT if is_repeated(data_type) else _OK
        return when(J.is_null_or_missing(element), null_code).otherwise(
            _read(element, data_type.elementType)[1]
        )

    elements = J.array_elements(value)
    typed_value = transform(
        elements, lambda element: _read(element, data_type.elementType)[0]
    )
    min_error_code = array_min(
        array_append(transform(elements, get_element_error_code), _OK)
    )
    error_code = when(J.is_null_or_missing(value), _OK).otherwise(
        coalesce(min_error_code, lit(_BAD_TYPE))
    )
    return (
        coalesce(typed_value, array()) if is_repeated(data_type) else typed_value
    ), error_code


def _read_scalar(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return J.string_value(value)
    if isinstance(data_type, LongType):
        text = J.string_value(value)
        long_from_string = when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("long"))
        return coalesce(J.integer_value(value), long_from_string)
    if isinstance(data_type, DoubleType):
        return when(J.json_type(value) == "number", value.try_cast("double"))
    if isinstance(data_type, BooleanType):
        return when(J.json_type(value) == "boolean", value.try_cast("boolean"))
    raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")
