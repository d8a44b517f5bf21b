"""Unoptimised reference implementations of the file formats, independent of the library code."""

import re
import struct
import zlib
from functools import cache

import numpy as np
from google.protobuf import (
    descriptor_pb2,
    descriptor_pool,
    message_factory,
    text_format,
)

_EXAMPLE_PROTO = """
name: "example.proto" syntax: "proto3"
message_type { name: "BytesList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "FloatList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Int64List" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes_list" number: 1 type_name: "BytesList" oneof_index: 0 }
  field { name: "float_list" number: 2 type_name: "FloatList" oneof_index: 0 }
  field { name: "int_list" number: 3 type_name: "Int64List" oneof_index: 0 }
}
message_type {
  name: "Entry"
  field { name: "key" number: 1 type: TYPE_STRING } field { name: "value" number: 2 type_name: "Feature" }
}
message_type { name: "Features" field { name: "entry" number: 1 label: LABEL_REPEATED type_name: "Entry" } }
message_type { name: "Example" field { name: "features" number: 1 type_name: "Features" } }
"""


@cache
def example_class():
    pool = descriptor_pool.DescriptorPool()
    pool.Add(text_format.Parse(_EXAMPLE_PROTO, descriptor_pb2.FileDescriptorProto()))
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Example"))


def example(**features: list) -> bytes:
    """Serialise an Example with the protobuf package, preserving feature order and skipping empty lists."""
    message = example_class()()
    message.features.SetInParent()
    for name, values in features.items():
        if values:
            feature = message.features.entry.add(key=name).value
            getattr(feature, f"{type(values[0]).__name__}_list").value.extend(values)
    return message.SerializeToString()


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def checksum(data: bytes) -> int:
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32


def encode_tfrecord(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return (
        length
        + struct.pack("<I", checksum(length))
        + payload
        + struct.pack("<I", checksum(payload))
    )


def decode_tfrecords(content: bytes) -> tuple[str, list[bytes]]:
    """Return a TFRecord file's status and the payloads preceding the first corrupt or truncated record."""
    payloads = []
    while content:
        if len(content) < 12:
            return "truncated", payloads
        length, length_crc = struct.unpack_from("<QI", content)
        if length_crc != checksum(content[:8]):
            return "bad_length", payloads
        if len(content) < length + 16:
            return "truncated", payloads
        if not content.startswith(encode_tfrecord(content[12 : 12 + length])):
            return "bad_payload", payloads
        payloads.append(content[12 : 12 + length])
        content = content[length + 16 :]
    return "ok", payloads


def parse_manifest_line(line: str) -> tuple[str, int | None]:
    filename, label, *_ = line.split(",") + [""]
    is_valid = (
        re.fullmatch(r"\s*[+-]?\d+\s*", label, re.ASCII)
        and -(2**63) <= int(label) < 2**63
    )
    return filename, int(label) if is_valid else None


def _predict_png_byte(filter_type: int, left: int, up: int, upper_left: int) -> int:
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type % 5]


def _get_neighbours(rows: list[list[int]], y: int, x: int, channels: int) -> list[int]:
    return [
        rows[j][i] if min(i, j) >= 0 else 0
        for j, i in ((y, x - channels), (y - 1, x), (y - 1, x - channels))
    ]


def png(
    samples: np.ndarray,
    filters=(0,),
    depth: int = 8,
    interlace: int = 0,
    surplus: bytes = b"",
) -> bytes:
    """Encode ``height x width x channels`` samples as a PNG, cycling through the scanline ``filters``."""
    height, width, channels = samples.shape
    rows = samples.reshape(height, -1).tolist()
    raw = bytearray()
    for y, row in enumerate(rows):
        filter_type = filters[y % len(filters)]
        raw.append(filter_type)
        raw.extend(
            (v - _predict_png_byte(filter_type, *_get_neighbours(rows, y, x, channels)))
            % 256
            for x, v in enumerate(row)
        )
    data = zlib.compress(bytes(raw) + surplus)
    header = struct.pack(
        ">IIBBBBB",
        width,
        height,
        depth,
        {1: 0, 2: 4, 3: 2, 4: 6}[channels],
        0,
        0,
        interlace,
    )
    chunks = [
        b"IHDR" + header,
        b"tEXtnote\0",
        b"IDAT" + data[:5],
        b"IDAT" + data[5:],
        b"IEND",
    ]
    framed_chunks = (
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def decode_png_pixels(content: bytes) -> bytes | None:
    """Decode a PNG file to RGB bytes, or return None if it is truncated or not a PNG."""
    if not content.startswith(b"\x89PNG") or content[-8:-4] != b"IEND":
        return None
    width, height, _, colour_type = struct.unpack_from(">IIBB", content, 16)
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    data = b""
    offset = 8
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        data += content[offset + 8 : offset + 8 + size] * (chunk_type == b"IDAT")
        offset += size + 12
    scanlines = (
        np.frombuffer(zlib.decompress(data), np.uint8).reshape(height, -1).tolist()
    )
    rows = [scanline[1:] for scanline in scanlines]
    for y, row in enumerate(rows):
        for x, delta in enumerate(row):
            row[x] = (
                delta
                + _predict_png_byte(
                    scanlines[y][0], *_get_neighbours(rows, y, x, channels)
                )
            ) % 256
    samples = np.array(rows, np.uint8).reshape(height, width, channels)
    return samples[:, :, [0, 0, 0] if channels == 1 else [0, 1, 2]].tobytes()
