"""Convert DataFrame rows to and from TensorFlow ``Example`` protobuf messages.

Field 1 of an Example is a Features message, whose field 1 holds repeated entries of a name (1) and a
Feature (2). A Feature holds one list, which stores its values in field 1. Numeric values are packed.
"""

import struct
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from loadbay.functions import wire
from loadbay.runtime import Batches, slice_batches, map_batches

# Protobuf field number of each list kind in a Feature.
BYTES, FLOAT, INT64 = 1, 2, 3

_SPARK_TYPES = {BYTES: "binary", FLOAT: "float", INT64: "long"}
_ARROW_TYPES = {BYTES: pa.binary(), FLOAT: pa.float32(), INT64: pa.int64()}


def encode_examples(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add an ``example`` column containing a serialized message of the given features, sorted by name.

    The column type determines the list kind: binary and string map to bytes, integral types to int64 and
    fractional types to float. Arrays produce multiple values. Nulls are skipped and features with no values
    are omitted. The message is built innermost field first with column expressions, avoiding a Python UDF.
    """
    names_by_slot = {
        f"_feature_{index}": name for index, name in enumerate(sorted(features))
    }
    df = df.withColumns({slot: features[name] for slot, name in names_by_slot.items()})
    projections = {
        slot: _build_feature_projections(slot, name, df.schema[slot].dataType)
        for slot, name in names_by_slot.items()
    }
    for step_exprs in zip(*projections.values()):
        df = df.withColumns(
            {slot: expr(sql) for slot, sql in zip(projections, step_exprs)}
        )
    entries = concat(*(coalesce(slot, lit(b"")) for slot in projections))
    message = expr(wire.encode_length_delimited(1, "example"))
    return (
        df.withColumn("example", entries)
        .withColumn("example", message)
        .drop(*projections)
    )


def _build_feature_projections(slot: str, name: str, data_type: DataType) -> list[str]:
    """Return SQL expressions, one per projection, that encode column ``slot`` as a feature entry or null."""
    if isinstance(data_type, ArrayType):
        kind = _infer_feature_kind(data_type.elementType)
        concat_sql = wire.concat_bytes(
            f"transform({slot}, _value -> {_encode_value('_value', kind)})"
        )
        values_sql = (
            f"if(exists({slot}, _value -> _value IS NOT NULL), {concat_sql}, NULL)"
        )
    else:
        kind = _infer_feature_kind(data_type)
        values_sql = _encode_value(slot, kind)
    key_sql = wire.encode_length_delimited(1, f"X'{name.encode().hex()}'")
    return [
        values_sql,
        slot if kind == BYTES else wire.encode_length_delimited(1, slot),
        wire.encode_length_delimited(kind, slot),
        f"concat({key_sql}, {wire.encode_length_delimited(2, slot)})",
        wire.encode_length_delimited(1, slot),
    ]


def _infer_feature_kind(data_type: DataType) -> int:
    if isinstance(data_type, (BinaryType, StringType)):
        return BYTES
    if isinstance(data_type, FractionalType):
        return FLOAT
    if isinstance(data_type, (IntegralType, BooleanType)):
        return INT64
    raise TypeError(f"an Example cannot hold {data_type.simpleString()}")


def _encode_value(value: str, kind: int) -> str:
    if kind == BYTES:
        return wire.encode_length_delimited(1, f"binary({value})")
    return (
        wire.encode_float32(value)
        if kind == FLOAT
        else wire.encode_varint(f"bigint({value})")
    )


def decode_examples(
    df: DataFrame, column: str, features: Mapping[str, int]
) -> DataFrame:
    """Replace a column of serialized messages with one array column per feature of the given kind.

    The array is null if the feature is missing or has a different kind, or the message is not a valid Example.
    """
    features = dict(features)

    def decode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            examples = [
                _parse_example(message or b"") for message in batch[column].to_pylist()
            ]
            passthrough = batch.drop_columns(column)
            feature_arrays = [
                pa.array(
                    [example.get((name, kind)) for example in examples],
                    pa.list_(_ARROW_TYPES[kind]),
                )
                for name, kind in features.items()
            ]
            yield pa.record_batch(
                passthrough.columns + feature_arrays,
                names=[*passthrough.schema.names, *features],
            )

    features_ddl = ", ".join(
        f"`{name}` array<{_SPARK_TYPES[kind]}>" for name, kind in features.items()
    )
    return map_batches(
        df,
        decode_batches,
        StructType([*df.drop(column).schema, *StructType.fromDDL(features_ddl)]),
    )


def _parse_example(message: bytes) -> dict[tuple[str, int], list]:
    features_by_name = {}
    try:
        for features in _iter_delimited_fields(memoryview(message), 1):
            for entry in _iter_delimited_fields(features, 1):
                fields = {
                    number: data
                    for number, wire_type, data in wire.read_fields(entry)
                    if wire_type == wire.DELIMITED
                }
                features_by_name[str(fields.get(1, b""), "utf-8")] = _parse_feature(
                    fields.get(2, memoryview(b""))
                )
    except (ValueError, struct.error):
        return {}
    return {(name, kind): values for name, (kind, values) in features_by_name.items()}


def _iter_delimited_fields(
    message: memoryview, field_number: int
) -> Iterator[memoryview]:
    fields = wire.read_fields(message)
    return (
        data
        for number, wire_type, data in fields
        if (number, wire_type) == (field_number, wire.DELIMITED)
    )


def _parse_feature(feature: memoryview) -> tuple[int | None, list]:
    kind, values = None, []
    for number, wire_type, body in wire.read_fields(feature):
        if number in _ARROW_TYPES and wire_type == wire.DELIMITED:
            kind, values = number, (values if number == kind else []) + list(
                _parse_list(body, number)
            )
    return kind, values


def _parse_list(body: memoryview, kind: int) -> Iterator[bytes | float | int]:
    for number, wire_type, data in wire.read_fields(body):
        if number != 1:
            continue
        if kind == BYTES and wire_type == wire.DELIMITED:
            yield bytes(data)
        elif kind == FLOAT and wire_type in (wire.DELIMITED, wire.FIXED32):
            yield from struct.unpack(f"<{len(data) // 4}f", data)
        elif kind == INT64 and wire_type in (wire.DELIMITED, wire.VARINT):
            offset = 0
            while offset < len(data):
                value, offset = wire.read_varint(data, offset)
                yield value - (value >> 63 << 64)
