"""Longest common subsequence (LCS) of two lists of lines, in linear space (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def lcs_indices(lines: Sequence[str], other_lines: Sequence[str]) -> set[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    other_line_set = set(other_lines)
    shared_positions = [pos for pos, line in enumerate(lines) if line in other_line_set]
    if not shared_positions:
        return set()
    line_ids = {lines[pos]: pos for pos in shared_positions}
    left = np.array([line_ids[lines[pos]] for pos in shared_positions], np.int32)
    right = np.array(
        [line_ids[line] for line in other_lines if line in line_ids], np.int32
    )
    return {shared_positions[index] for index in _hirschberg_align(left, right, 0)}


def _hirschberg_align(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from range(offset, offset + prefix_len)
    yield from range(offset + len(left) - suffix_len, offset + len(left))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        middle = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:middle], right)
            + _lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
        )
        yield from _hirschberg_align(left[:middle], right[:split], offset)
        yield from _hirschberg_align(left[middle:], right[split:], offset + middle)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_len] != right[:min_len], True)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == line_id)), out=row[1:]
        )
    return row
