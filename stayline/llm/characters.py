"""Lookup tables indexed by code point, built from Arrow's Unicode data, which is newer than Python's."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.batches import to_binary_array, built_once, to_code_points

OTHER, LETTER, NUMBER, SPACE = range(4)

# Code points with the Unicode White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def build_byte_table(pattern_values: dict[bytes, int]) -> np.ndarray:
    """Build a lookup table that maps each byte to the sum of the values of the regex patterns it matches."""
    matches = [
        [bool(re.match(pattern, bytes([byte]))) for pattern in pattern_values]
        for byte in range(256)
    ]
    return np.dot(matches, list(pattern_values.values())).astype(np.uint8)


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each UTF-8 character, followed by the total length."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def _all_characters() -> pa.Array:
    code_points = np.arange(0x110000, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0xFFFD
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    return to_binary_array(data, character_offsets(data)).cast(pa.string())


@built_once
def character_classes() -> np.ndarray:
    """Return a table that maps each code point to ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    characters = _all_characters()
    classes = np.full(len(characters), OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    classes[WHITE_SPACE] = SPACE
    return classes


@built_once
def _build_normalization_table() -> np.ndarray:
    lowercase, _ = to_code_points(pc.utf8_lower(_all_characters()))
    is_alnum = np.isin(character_classes(), (LETTER, NUMBER))
    return np.where(is_alnum, lowercase, np.uint32(ord(" ")))[
        : np.flatnonzero(is_alnum)[-1] + 2
    ].copy()


class TextNormalizer:
    """Lowercases texts and collapses each run of non-alphanumeric characters into a single space."""

    def __init__(self) -> None:
        self.table = _build_normalization_table()

    def __call__(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized code points, their text offsets and their input indices. Leading spaces are dropped."""
        normalized = self.table.take(code_points, mode="clip")
        is_alnum = normalized != ord(" ")
        follows_word = np.append(False, is_alnum)
        follows_word[offsets] = False
        source_indices = np.flatnonzero(is_alnum | follows_word[:-1])
        return (
            normalized[source_indices],
            np.searchsorted(source_indices, offsets),
            source_indices,
        )
