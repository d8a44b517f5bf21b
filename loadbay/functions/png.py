"""Batch decoder for non-interlaced PNG files with 8-bit greyscale, RGB or RGBA samples."""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import suppress

import numpy as np

Shape = tuple[int, int, int]

_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channel count for each supported colour type: greyscale, RGB and RGBA.
_CHANNELS = {0: 1, 2: 3, 6: 4}

_DECODE_ERRORS = (ValueError, OverflowError, struct.error, zlib.error)

# Images are decompressed in strips of whole rows, each roughly this size.
STRIP_BYTES = 32 << 20


def decoded_size(content: bytes) -> int:
    """Return the decoded RGB size in bytes according to the PNG header, or 0 if there is no header."""
    if len(content) < 24 or not content.startswith(_SIGNATURE):
        return 0
    width, height = struct.unpack_from(">II", content, 16)
    return 3 * width * height


def is_decodable(content: bytes) -> bool:
    """Check whether the file is complete, valid and supported, holding one strip in memory at a time."""
    with suppress(*_DECODE_ERRORS):
        return sum(map(len, _iter_strips(*_open(content)))) > 0
    return False


def decode_rgb(contents: Sequence[bytes]) -> list[np.ndarray | None]:
    """Decode each file to a ``height x width x 3`` array, or None if it is truncated, corrupt or unsupported.

    Greyscale is replicated across three channels, and alpha is dropped without blending.
    """
    scanlines_by_shape, images = defaultdict(dict), {}
    for content in set(contents):
        with suppress(*_DECODE_ERRORS):
            shape, compressed = _open(content)
            scanlines = np.concatenate(list(_iter_strips(shape, compressed)))
            scanlines_by_shape[shape][content] = scanlines
    for shape, batch in scanlines_by_shape.items():
        images.update(
            zip(batch, _as_rgb(_unfilter(np.stack(list(batch.values())), *shape)))
        )
    return [images.get(content) for content in contents]


def sample_rgb(content: bytes, max_side: int) -> np.ndarray | None:
    """Decode one file of any size like :func:`decode_rgb`, downsampling evenly to at most ``max_side`` per side."""
    with suppress(*_DECODE_ERRORS):
        shape, compressed = _open(content)
        height, width, channels = shape
        row_step = -(-height // max_side)
        column_step = -(-width // max_side)
        # Prepend the previous decoded row to each strip as an unfiltered scanline.
        prev_row, row_offset, sampled_strips = None, 0, []
        for strip in _iter_strips(shape, compressed):
            prev_row = np.zeros_like(strip[:1]) if prev_row is None else prev_row
            rows = _unfilter(
                np.concatenate([prev_row, strip])[None], len(strip) + 1, width, channels
            )[0, 1:]
            sampled_strips.append(
                rows[-row_offset % row_step :: row_step, ::column_step].copy()
            )
            prev_row[0, 1:], row_offset = rows[-1].ravel(), row_offset + len(strip)
        return _as_rgb(np.concatenate(sampled_strips))
    return None


def _as_rgb(samples: np.ndarray) -> np.ndarray:
    return samples.repeat(3, axis=-1) if samples.shape[-1] == 1 else samples[..., :3]


def _parse_chunks(content: bytes) -> list[tuple[bytes, bytes]]:
    chunks, offset = [], len(_SIGNATURE)
    while not chunks or chunks[-1][0] != b"IEND":
        (size,) = struct.unpack_from(">I", content, offset)
        (checksum,) = struct.unpack_from(">I", content, offset + 8 + size)
        chunk = content[offset + 4 : offset + 8 + size]
        if zlib.crc32(chunk) != checksum:
            raise ValueError("damaged chunk")
        chunks.append((chunk[:4], chunk[4:]))
        offset += size + 12
    return chunks


def _open(content: bytes) -> tuple[Shape, bytes]:
    """Parse a PNG and return its ``(height, width, channels)`` shape and compressed scanlines."""
    if not decoded_size(content):
        raise ValueError("no PNG with pixels")
    (first_type, header), *chunks = _parse_chunks(content)
    width, height, bit_depth, colour_type, *methods = struct.unpack(">IIBBBBB", header)
    if (
        first_type != b"IHDR"
        or bit_depth != 8
        or colour_type not in _CHANNELS
        or any(methods)
    ):
        raise ValueError("unsupported kind of PNG")
    return (height, width, _CHANNELS[colour_type]), b"".join(
        data for tag, data in chunks if tag == b"IDAT"
    )


def _iter_strips(shape: Shape, compressed: bytes) -> Iterator[np.ndarray]:
    height, stride = shape[0], 1 + shape[1] * shape[2]
    decompressor = zlib.decompressobj()
    rows_per_strip = max(1, STRIP_BYTES // stride)
    for row_offset in range(0, height, rows_per_strip):
        n_rows = min(rows_per_strip, height - row_offset)
        strip = np.frombuffer(
            decompressor.decompress(compressed, n_rows * stride), np.uint8
        ).reshape(n_rows, stride)
        if strip[:, 0].max() > 4:
            raise ValueError("unknown line filter")
        compressed = decompressor.unconsumed_tail
        yield strip
    if decompressor.decompress(compressed, 1) or not decompressor.eof:
        raise ValueError("damaged image data")


def _unfilter(
    scanlines: np.ndarray, height: int, width: int, channels: int
) -> np.ndarray:
    """Reverse the scanline filters for a batch of images with the same shape.

    A pixel depends on those to its left and above, so each anti-diagonal is one vectorised step.
    """
    filter_types = scanlines[:, :, :1]
    deltas = scanlines[:, :, 1:].reshape(-1, height, width, channels)
    if not filter_types.any():
        return deltas
    pixels = np.zeros((len(deltas), height + 1, width + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left = pixels[:, y + 1, x]
        up = pixels[:, y, x + 1]
        up_left = pixels[:, y, x]
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        predicted = np.choose(
            filter_types[:, y], [0, left, up, (left + up) >> 1, paeth]
        )
        pixels[:, y + 1, x + 1] = (deltas[:, y, x] + predicted) & 0xFF
    return pixels[:, 1:, 1:].astype(np.uint8)
