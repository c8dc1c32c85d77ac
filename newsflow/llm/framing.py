"""TFRecord-compatible framing: length-delimited records with masked checksums.

A record consists of the payload length (8 bytes), the length checksum (4 bytes), the payload and the payload
checksum (4 bytes). Integers are little-endian, and checksums are masked CRC-32C.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

from newsflow.llm.batches import sizes_to_bounds, expand_runs

# The reversed Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum to mask it.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)

_HEAD = struct.Struct("<QI")
_TAIL = struct.Struct("<I")
_BLOCK_BYTES = 128


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a framed record."""
    length_crcs = _mask_checksums(
        crc32c([len(payload).to_bytes(8, "little") for payload in payloads])
    )
    return [
        _HEAD.pack(len(payload), length_crc) + payload + _TAIL.pack(payload_crc)
        for payload, length_crc, payload_crc in zip(
            payloads, length_crcs, _mask_checksums(crc32c(payloads))
        )
    ]


def unframe_records(records: Sequence[bytes]) -> list[bytes | None]:
    """Return the payload of each record, or ``None`` if its length or either checksum is invalid."""
    payloads = [record[_HEAD.size : -_TAIL.size] for record in records]
    return [
        payload if record == expected else None
        for payload, record, expected in zip(payloads, records, frame_records(payloads))
    ]


def crc32c(values: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each value.

    CRCs are linear, so the computation is vectorized over all blocks of all values. Each block's result is then
    advanced past the bytes that follow it. Leading zeros have no effect, so they pad each value's first block.
    """
    sizes = np.fromiter(map(len, values), np.int64)
    block_counts = sizes // _BLOCK_BYTES + 1
    padded = b"".join(
        value.rjust(count * _BLOCK_BYTES, b"\0")
        for value, count in zip(values, block_counts.tolist())
    )
    registers = np.zeros(block_counts.sum(), np.uint32)
    for word in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        registers = _advance_by_zero_bytes(registers ^ word, 2)
    value_idx, block_idx = expand_runs(block_counts)
    block_crcs = _advance_crc(
        registers, (block_counts[value_idx] - 1 - block_idx) * _BLOCK_BYTES
    )
    init_crcs = _advance_crc(np.full(len(values), 0xFFFFFFFF, np.uint32), sizes)
    return ~(
        np.bitwise_xor.reduceat(block_crcs, sizes_to_bounds(block_counts)[:-1])
        ^ init_crcs
    )


def _mask_checksums(checksums: np.ndarray) -> list[int]:
    return ((checksums >> 15 | checksums << 17) + _MASK_DELTA).tolist()


def _advance_crc(registers: np.ndarray, zero_byte_counts: np.ndarray) -> np.ndarray:
    for power in range(int(zero_byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(zero_byte_counts >> power & 1)
        registers[indices] = _advance_by_zero_bytes(registers[indices], power)
    return registers


def _advance_by_zero_bytes(registers: np.ndarray, power: int) -> np.ndarray:
    """Return the CRC registers after processing ``2 ** power`` zero bytes."""
    low_table, high_table = _crc_tables(power)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _crc_tables(power: int) -> np.ndarray:
    registers = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    if power:
        return _advance_by_zero_bytes(
            _advance_by_zero_bytes(registers, power - 1), power - 1
        )
    for _ in range(8):
        registers = registers >> 1 ^ _POLYNOMIAL * (registers & 1)
    return registers
