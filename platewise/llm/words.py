"""Convert texts to sequences of 64-bit word hashes."""

from __future__ import annotations

import re
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.arrays import (
    lengths_to_offsets,
    uint64_windows,
    flat_bytes,
    random_odd_multipliers,
    concat_ranges,
    mix64,
)

# Lookup tables indexed by code point, covering the Basic Multilingual Plane (up to three UTF-8 bytes).
_BMP_CHARS = "".join(map(chr, range(0x10000)))
_IS_SPACE = np.array([char.isspace() for char in _BMP_CHARS])
_IS_PUNCTUATION = np.array(
    [
        char in string.punctuation or unicodedata.category(char)[0] == "P"
        for char in _BMP_CHARS
    ]
)
# Regex character class ranges for Thai, Lao, Burmese, Khmer, Japanese kana and CJK ideographs.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u107f\u1780-\u17ff\u3040-\u9fff"
# These characters take three UTF-8 bytes and the first two identify them, so index by block of 64 code points.
_IS_UNSPACED = np.array(
    [bool(re.match(f"[{UNSPACED_SCRIPT_RANGES}]", char)) for char in _BMP_CHARS[::64]]
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_POSITION_MULTIPLIER = random_odd_multipliers(0, 1)[0]


def hash_words(texts: pa.Array, fine: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and each text's offsets into them.

    Texts are lowercased and split on Unicode whitespace. In scripts without spaces, each character is a
    word. With `fine`, texts are also split on ASCII, Latin-1, general, CJK and full-width punctuation.
    Arrow's built-in splitter can't be used because it reads past the end of a text.
    """
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    in_word = ~_is_separator(data, _IS_SPACE | _IS_PUNCTUATION if fine else _IS_SPACE)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    unspaced_offsets = _unspaced_starts(data)
    continues_word[unspaced_offsets] = continues_word[unspaced_offsets + 3] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return _hash_byte_ranges(data, starts, ends), np.searchsorted(starts, offsets)


def _is_separator(data: np.ndarray, separator_table: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes in separator characters. Non-ASCII separators have one of five lead bytes."""
    mask = np.frombuffer(
        bytearray(data).translate(separator_table[:128].tobytes() + bytes(128)), bool
    )
    two_byte_idx = np.flatnonzero(data == 0xC2)
    three_byte_idx = np.flatnonzero((data >= 0xE1) & (data <= 0xE3) | (data == 0xEF))
    three_byte_idx = three_byte_idx[:, None] + np.arange(3)
    mask[
        two_byte_idx[separator_table[data[two_byte_idx + 1]]][:, None] + np.arange(2)
    ] = True
    mask[
        three_byte_idx[
            separator_table[
                (data[three_byte_idx] & [0x0F, 0x3F, 0x3F]) @ [1 << 12, 1 << 6, 1]
            ]
        ]
    ] = True
    return mask


def _unspaced_starts(data: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(data >> 4 == 0xE)
    return starts[
        _IS_UNSPACED[
            (data[starts].astype(np.int64) & 0x0F) << 6 | data[starts + 1] & 0x3F
        ]
    ]


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range by summing its 8-byte chunks, each mixed with its distance from the end of the range."""
    windows = uint64_windows(data)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _POSITION_MULTIPLIER
        )

    hashes = hash_chunks(starts, ends - starts)
    long_idx = np.flatnonzero(ends - starts > 8)
    n_extra = (ends[long_idx] - starts[long_idx] - 1) >> 3
    offsets = np.repeat(starts[long_idx], n_extra) + 8 * concat_ranges(1, n_extra)
    hashes[long_idx] += np.add.reduceat(
        hash_chunks(offsets, np.repeat(ends[long_idx], n_extra) - offsets),
        lengths_to_offsets(n_extra)[:-1],
    )
    return hashes
