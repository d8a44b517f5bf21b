"""Decode a column of PNG files into raw pixels."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadbay.functions.png import decode_rgb, decoded_size, is_decodable
from loadbay.runtime import Batches, rows_to_batch, iter_chunks, map_batches

_DECODED_SCHEMA = pa.schema(
    {"height": pa.int32(), "width": pa.int32(), "pixels": pa.binary()}
)

# Neither Spark nor an Example message can hold a larger value.
MAX_RECORD_BYTES = (1 << 31) - 1024


def validate_images(images: DataFrame) -> DataFrame:
    """Replace ``content`` with ``flaw``: ``undecodable_image``, ``image_too_large``, or null for a valid image."""
    max_bytes = MAX_RECORD_BYTES

    def get_validation_error(content: bytes) -> str | None:
        if not is_decodable(content):
            return "undecodable_image"
        return "image_too_large" if decoded_size(content) > max_bytes else None

    def validate_batches(batches: Batches) -> Batches:
        for batch in batches:
            errors = pa.array(
                [get_validation_error(content.as_py()) for content in batch["content"]],
                pa.string(),
            )
            yield batch.drop_columns("content").append_column("flaw", errors)

    return map_batches(
        images,
        validate_batches,
        StructType(
            [*images.drop("content").schema, *StructType.fromDDL("flaw string")]
        ),
    )


def decode_pixels(images: DataFrame) -> DataFrame:
    """Replace ``content`` with ``height``, ``width`` and ``pixels``, all null if decoding fails.

    Pixels are 8-bit RGB in row-major order, starting at the top left.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            contents, passthrough = batch["content"].to_pylist(), batch.drop_columns(
                "content"
            )
            for chunk in iter_chunks(
                range(len(batch)), lambda index: decoded_size(contents[index])
            ):
                rows = [
                    (
                        (None, None, None)
                        if image is None
                        else (*image.shape[:2], image.tobytes())
                    )
                    for image in decode_rgb(contents[chunk[0] : chunk[-1] + 1])
                ]
                columns = (
                    passthrough.slice(chunk[0], len(chunk)).columns
                    + rows_to_batch(rows, _DECODED_SCHEMA).columns
                )
                yield pa.record_batch(
                    columns, names=passthrough.schema.names + _DECODED_SCHEMA.names
                )

    decoded_fields = StructType.fromDDL("height int, width int, pixels binary")
    return map_batches(
        images,
        decode_batches,
        StructType([*images.drop("content").schema, *decoded_fields]),
    )
