"""Length-delimited records with masked checksums. All numbers are little-endian.

    record  = length: uint64, masked CRC-32 of the length: uint32, payload, masked CRC-32 of the payload: uint32
    payload = has_id: uint8, doc_id: int64, bytes per token id: uint8, the token ids

The length has its own checksum, so a corrupt length is detected before it is used.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Index file entry: a record's offset and size, and the number of token ids in the preceding records of its file.
INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("ids_before", "<i8")])

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_SEQUENCE_HEADER = "<?qB"
# The standard CRC masking constant used by record file formats.
_MASK_DELTA = 0xA282EAD8


def masked_checksum(data: bytes | memoryview) -> bytes:
    """Return the CRC-32, rotated and offset, because the plain CRC of data that embeds its own CRC is constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unframe(record: bytes | memoryview) -> bytes | memoryview:
    """Return the payload of exactly one record. Raises `ValueError` if the record is truncated or corrupt."""
    length = record[:_LENGTH_BYTES]
    payload = record[_HEADER_BYTES:-_CHECKSUM_BYTES]
    if record[_LENGTH_BYTES:_HEADER_BYTES] != masked_checksum(length):
        raise ValueError("the record's length fails its checksum")
    if (
        len(record)
        != _HEADER_BYTES + int.from_bytes(length, "little") + _CHECKSUM_BYTES
    ):
        raise ValueError("the record doesn't have its stated length")
    if record[-_CHECKSUM_BYTES:] != masked_checksum(payload):
        raise ValueError("the record's payload fails its checksum")
    return payload


def serialize(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    return (
        struct.pack(
            _SEQUENCE_HEADER, doc_id is not None, doc_id or 0, token_ids.itemsize
        )
        + token_ids.tobytes()
    )


def deserialize(payload: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    has_id, doc_id, bytes_per_token = struct.unpack_from(_SEQUENCE_HEADER, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(_SEQUENCE_HEADER)
    )
