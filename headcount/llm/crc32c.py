"""Vectorized CRC-32C over batches of byte strings. The standard library only has IEEE CRC-32.

The checksum is linear, so a string can be split into lanes whose CRCs are computed in parallel,
then shifted to their offsets and combined.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from headcount.llm.words import lengths_to_offsets

# The bit-reversed Castagnoli polynomial and the TFRecord checksum mask constant.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_LANE_BYTES = 128


def masked_crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Return masked (rotated and offset) CRCs, which are safe to embed in checksummed data."""
    checksums = crc32c(strings)
    return ((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_DELTA)


def crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C checksum of each byte string."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    lane_counts = lengths // _LANE_BYTES + 1
    widths = (lane_counts * _LANE_BYTES).tolist()
    # Leading zeros leave a zero register unchanged; the all-ones initial value is applied at the end.
    padded = b"".join(
        string.rjust(width, b"\0") for string, width in zip(strings, widths)
    )
    registers = np.zeros(lane_counts.sum(), np.uint32)
    for column in np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4).T:
        registers = _apply_table(_zeros_table(4), registers ^ column)
    offsets = lengths_to_offsets(lane_counts)
    trailing_lanes = np.repeat(offsets[1:], lane_counts) - 1 - np.arange(len(registers))
    checksums = np.bitwise_xor.reduceat(
        _advance_by_zero_bytes(registers, trailing_lanes * _LANE_BYTES), offsets[:-1]
    )
    return ~(
        checksums
        ^ _advance_by_zero_bytes(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)
    )


def _advance_by_zero_bytes(
    registers: np.ndarray, byte_counts: np.ndarray
) -> np.ndarray:
    for bit in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts >> bit & 1)
        registers[indices] = _apply_table(_zeros_table(1 << bit), registers[indices])
    return registers


@cache
def _zeros_table(count: int) -> np.ndarray:
    """Build the lookup table that advances a register by ``count`` zero bytes.

    ``count`` must be a power of two. The table has one row per 16-bit half of the register.
    """
    if count > 1:
        half_step_table = _zeros_table(count // 2)
        return _apply_table(half_step_table, half_step_table)
    table = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(_POLYNOMIAL)
    return table


def _apply_table(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return table[0].take(registers & 0xFFFF) ^ table[1].take(registers >> 16)
