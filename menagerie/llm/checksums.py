"""Vectorised masked CRC-32C checksums for batches of messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from menagerie.llm.batches import sizes_to_starts

# The bit-reversed Castagnoli polynomial, and the constant used to mask stored checksums.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

_STRIDE = 256


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the masked (rotated and offset) CRC-32C of each message.

    Masking avoids weak checksums over data that itself contains embedded CRCs.
    """
    crcs = crc32c(messages)
    return ((crcs >> 15) | (crcs << 17)) + np.uint32(MASK_DELTA)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C of each message.

    A CRC is linear and ignores leading zeros, so messages are left-padded to a multiple of the
    stride. The CRCs of all strides are computed by table lookup, then combined per message.
    """
    table = _build_crc_tables()
    prefix = _compute_init_prefix()
    stride_counts = np.array(
        [(len(prefix) + len(msg) - 1) // _STRIDE + 1 for msg in messages], np.int64
    )
    padded = b"".join(
        (prefix + msg).rjust(n * _STRIDE, b"\0")
        for msg, n in zip(messages, stride_counts)
    )
    table_indices = np.frombuffer(padded, np.uint8).reshape(
        -1, _STRIDE
    ) + 256 * np.arange(_STRIDE)
    stride_crcs = np.bitwise_xor.reduce(table.take(table_indices), axis=1)

    crcs = np.zeros(len(messages), np.uint32)
    starts = sizes_to_starts(stride_counts)
    for step in range(stride_counts.max(initial=0)):
        active = np.flatnonzero(stride_counts > step)
        carry = [table[pos, crcs[active] >> 8 * pos & 255] for pos in range(4)]
        crcs[active] = np.bitwise_xor.reduce(carry) ^ stride_crcs[starts[active] + step]
    return ~crcs


@cache
def _build_crc_tables() -> np.ndarray:
    """Build lookup tables of a byte's contribution to its stride's CRC, by position and value."""
    register = np.arange(256, dtype=np.uint32)
    tables = []
    for _ in range(_STRIDE):
        for _ in range(8):
            register = (register >> 1) ^ (register & 1) * np.uint32(POLYNOMIAL)
        tables.append(register)
    return np.stack(tables[::-1])


@cache
def _compute_init_prefix() -> bytes:
    """Return the four bytes that take a zeroed register to the CRC-32C initial value (all ones)."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (register ^ POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
    return register.to_bytes(4, "little")
