"""The protocol-buffer wire format: SQL expressions that write it and a reader for tasks.

The writers take and give SQL text. They repeat their argument often, and building that from Column
objects would take thousands of calls into the JVM.
"""

from collections.abc import Iterator

# Wire types, and the sizes of those that have a fixed one.
VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5
_FIXED_SIZES = {FIXED64: 8, FIXED32: 4}

_ALL_BYTES = f"X'{bytes(range(256)).hex()}'"


def encode_length_delimited(field_number: int, content: str) -> str:
    """A field with a number below 16 that holds the binary ``content``; null if that is null."""
    tag = field_number << 3 | DELIMITED
    return f"concat(X'{tag:02x}', {encode_varint(f'length({content})', max_bytes=5)}, {content})"


def encode_varint(value: str, max_bytes: int = 10) -> str:
    """The shortest varint of an integer; a negative long takes ten bytes."""
    parts = []
    for index in range(max_bytes):
        rest = f"shiftrightunsigned({value}, {7 * index})"
        code = f"if({rest} & -128 = 0, {rest}, {rest} & 127 | 128)"
        parts.append(_byte_expr(code, f"int({rest} != 0)"))
    return f"if({value} & -128 = 0, {_byte_expr(value)}, concat({', '.join(parts)}))"


def encode_float32(value: str) -> str:
    """The four little-endian IEEE 754 bytes of the float nearest to ``value``."""
    number = f"double(float({value}))"
    # An exponent one too small is harmless: the significand then carries into it.
    exponent = f"greatest(floor(log2(abs({number}))), -126)"
    is_negative = f"if({number} = 0, string({number}) = '-0.0', {number} < 0)"
    bits = f"""
        if({is_negative}, {1 << 31}, 0) + CASE
            WHEN isnan({number}) THEN {0x7FC00000}
            WHEN abs({number}) = double('inf') THEN {0x7F800000}
            ELSE shiftleft({exponent} + 126, 23) + bigint(abs({number}) * pow(2, 23 - {exponent}))
        END"""
    return f"concat({', '.join(_byte_expr(f'shiftright({bits}, {8 * i}) & 255') for i in range(4))})"


def _byte_expr(code: str, count: str = "1") -> str:
    return f"substring({_ALL_BYTES}, int({code}) + 1, {count})"


def concat_bytes(parts: str) -> str:
    """Concatenate an array of binaries, skipping nulls. The casts leave every byte as it is."""
    return f"binary(array_join(CAST({parts} AS array<string>), ''))"


def read_varint(data: memoryview, offset: int) -> tuple[int, int]:
    """The unsigned 64-bit value that starts at ``offset``, and the offset after it."""
    if offset < len(data) and data[offset] < 0x80:
        return data[offset], offset + 1
    value = 0
    for index, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value & (1 << 64) - 1, offset + index + 1
    raise ValueError("unfinished varint")


def read_fields(message: memoryview) -> Iterator[tuple[int, int, memoryview]]:
    """The number, wire type and bytes of each field. Raises ``ValueError`` if malformed."""
    end = 0
    while end < len(message):
        key, start = read_varint(message, end)
        number, wire_type = key >> 3, key & 7
        if wire_type == DELIMITED:
            size, start = read_varint(message, start)
            end = start + size
        elif wire_type == VARINT:
            _, end = read_varint(message, start)
        elif wire_type in _FIXED_SIZES:
            end = start + _FIXED_SIZES[wire_type]
        else:
            raise ValueError(f"unsupported wire type {wire_type}")
        if number == 0 or end > len(message):
            raise ValueError("malformed field")
        yield number, wire_type, message[start:end]
