"""Batch encoding and decoding of TFRecord frames.

A frame is the payload's length (8 bytes), a masked CRC-32C of that length (4), the payload, and a
masked CRC-32C of the payload (4). Integers are little-endian.
"""

from collections.abc import Sequence

import numpy as np

# The reflected Castagnoli polynomial, and the offset TFRecord adds when masking a checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_LANE_BYTES = 128


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    frame_fields = zip(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )
    return [b"".join(fields) for fields in frame_fields]


def decode_frames(frames: Sequence[bytes]) -> list[bytes | None]:
    """Return each frame's payload, or None if its length or either checksum is invalid."""
    payloads = [frame[12:-4] for frame in frames]
    valid_flags = (
        actual == expected for actual, expected in zip(frames, encode_frames(payloads))
    )
    return [
        payload if is_valid else None
        for payload, is_valid in zip(payloads, valid_flags)
    ]


def crc32c(messages: Sequence[bytes]) -> list[int]:
    """Compute the CRC-32C of each message.

    Because CRCs are linear, messages can be split into fixed-size lanes that all advance one byte
    per vectorized operation. The lane CRCs are then combined for each message.
    """
    remainders = [len(message) % _LANE_BYTES for message in messages]
    padded = b"".join(
        bytes(_LANE_BYTES - rem) + message for rem, message in zip(remainders, messages)
    )
    columns = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    lane_crcs = iter(
        _update_crc(np.zeros(columns.shape[1], np.uint32), columns).tolist()
    )
    table0, table1, table2, table3 = _LANE_SHIFT_TABLES
    checksums = []
    for rem, message in zip(remainders, messages):
        crc = _INITIAL_CRC_STATES[rem] ^ next(lane_crcs)
        for _ in range(len(message) // _LANE_BYTES):
            shifted = (
                table0[crc & 255] ^ table1[crc >> 8 & 255] ^ table2[crc >> 16 & 255]
            )
            crc = shifted ^ table3[crc >> 24] ^ next(lane_crcs)
        checksums.append(crc ^ 0xFFFFFFFF)
    return checksums


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    masked = (
        (crc >> 15 | crc << 17) + _MASK_DELTA & 0xFFFFFFFF for crc in crc32c(messages)
    )
    return [checksum.to_bytes(4, "little") for checksum in masked]


def _build_byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * _POLYNOMIAL
    return table


def _update_crc(registers: np.ndarray, columns: Sequence) -> np.ndarray:
    for column in columns:
        registers = (
            _BYTE_TABLE.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
        )
    return registers


_BYTE_TABLE = _build_byte_table()

# Lookup tables that advance each register byte through a full lane of zeros, followed by the
# initial CRC state advanced through each shorter run of zeros.
_LANE_SHIFT_TABLES = [
    _update_crc(np.arange(256, dtype=np.uint32) << shift, bytes(_LANE_BYTES)).tolist()
    for shift in (0, 8, 16, 24)
]
_INITIAL_CRC_STATES = [
    _update_crc(np.array([0xFFFFFFFF], np.uint32), bytes(length)).item()
    for length in range(_LANE_BYTES)
]
