"""Vectorised CRC-32C for batches of byte strings. Spark's ``crc32`` uses a different polynomial.

Because a CRC is linear, messages can be split into blocks. Block checksums are computed with vectorised
table lookups, shifted to the end of their message and combined with XOR.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

# The reflected Castagnoli polynomial and the TFRecord checksum masking constant.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_BLOCK_LEVEL = 7
_BLOCK = 1 << _BLOCK_LEVEL
_BLOCKS_PER_PASS = 1 << 12


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the masked CRC-32C of each message, as stored in a TFRecord frame."""
    return _mask(crc32c(messages))


def masked_crc32c_short(message: bytes) -> int:
    """Return the masked CRC-32C of a single short message, avoiding NumPy array overhead."""
    table, register = _byte_table(), 0xFFFFFFFF
    for byte in message:
        register = table[(register ^ byte) & 0xFF] ^ register >> 8
    return _mask(register ^ 0xFFFFFFFF)


def _mask(crc):
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    if not messages:
        return np.empty(0, np.uint32)
    lengths = np.fromiter(map(len, messages), np.int64, len(messages))
    n_blocks = lengths // _BLOCK + 1
    # Left-pad the messages, since leading zeros do not change a zero-initialised register.
    padded = b"".join(
        part for m in messages for part in (bytes(_BLOCK - len(m) % _BLOCK), m)
    )
    registers = _compute_block_registers(
        np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK)
    )
    end_offsets = np.cumsum(n_blocks)
    blocks_after = np.repeat(end_offsets, n_blocks) - np.arange(end_offsets[-1]) - 1
    data_crcs = np.bitwise_xor.reduceat(
        _feed_zero_bytes(registers, blocks_after, _BLOCK_LEVEL), end_offsets - n_blocks
    )
    init_crcs = _feed_zero_bytes(
        np.full(len(messages), 0xFFFFFFFF, np.uint32), lengths, 0
    )
    return ~(data_crcs ^ init_crcs)


def _compute_block_registers(blocks: np.ndarray) -> np.ndarray:
    registers = np.zeros(len(blocks), np.uint32)
    for start in range(0, len(blocks), _BLOCKS_PER_PASS):
        batch = slice(start, start + _BLOCKS_PER_PASS)
        for table, column in zip(_position_tables(), blocks[batch].T):
            registers[batch] ^= table.take(column)
    return registers


def _feed_zero_bytes(
    registers: np.ndarray, counts: np.ndarray, level: int
) -> np.ndarray:
    """Advance each register by ``counts * 2**level`` zero bytes, in place."""
    for bit in range(int(counts.max()).bit_length()):
        indices = np.flatnonzero(counts >> bit & 1)
        registers[indices] = _apply_tables(
            _zero_tables(level + bit), registers[indices]
        )
    return registers


def _apply_tables(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    a, b, c, d = (tables[i].take(registers >> 8 * i & 0xFF) for i in range(4))
    return a ^ b ^ c ^ d


@cache
def _zero_tables(level: int) -> np.ndarray:
    """Build four lookup tables, one per register byte, that advance a CRC by ``2**level`` zero bytes."""
    if level > 0:
        return _apply_tables(_zero_tables(level - 1), _zero_tables(level - 1))
    registers = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        registers = (registers >> 1) ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers


@cache
def _position_tables() -> list[np.ndarray]:
    """Build one lookup table per position in a block, mapping each byte value to its CRC contribution."""
    tables = [_zero_tables(0)[0]]
    while len(tables) < _BLOCK:
        tables.insert(0, _apply_tables(_zero_tables(0), tables[0]))
    return tables


@cache
def _byte_table() -> list[int]:
    return _zero_tables(0)[0].tolist()
