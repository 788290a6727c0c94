"""NumPy helpers for ragged arrays: texts, words or sets stored as flat values plus row offsets."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class Runs(NamedTuple):
    """Contiguous spans in a batch of texts. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class IntLookup:
    """An integer-to-integer map with vectorized lookups."""

    def __init__(self, entries: Mapping[int, int], missing: int):
        self.keys = pd.Index(np.fromiter(entries, np.int64, len(entries)))
        self.values = np.array([*entries.values(), missing], np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.keys.get_indexer(keys)]


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Runs:
    """Find the maximal runs of true values in ``mask``, split at row boundaries."""
    after = np.append(mask, False)
    before = np.append(False, mask)
    is_boundary = after != before
    is_boundary[offsets] = True
    starts = np.flatnonzero(after & is_boundary)
    return Runs(
        starts, np.flatnonzero(before & is_boundary), np.searchsorted(starts, offsets)
    )


def iter_row_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``max_size`` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers. Sums of uint64 hashes wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:], dtype=prefix_sums.dtype)
    return np.diff(prefix_sums[offsets])


def hash_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each row of 64-bit values."""
    lengths = np.diff(offsets)
    return mix(
        sum_rows(
            mix(values + concat_ranges(1, lengths).view(np.uint64) * GOLDEN_GAMMA),
            offsets,
        )
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def read_block(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return uint64_view[start] << (np.maximum(start + 8 - stop, 0) * 8).view(
            np.uint64
        )

    lengths = ends - starts
    hashes = read_block(starts, ends) + lengths.view(np.uint64) * GOLDEN_GAMMA
    long_rows = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_rows] - 1) // 8
    tail_blocks = read_block(
        np.repeat(starts[long_rows], tail_counts) + 8 * concat_ranges(1, tail_counts),
        np.repeat(ends[long_rows], tail_counts),
    )
    hashes[long_rows] += hash_rows(tail_blocks, lengths_to_offsets(tail_counts))
    return mix(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix(left * GOLDEN_GAMMA + right)
    )


def hash_char_ngrams(code_points: np.ndarray, width: int) -> np.ndarray:
    """Compute a cheap 32-bit hash of each n-gram of ``width`` code points. The high bits are the best distributed.

    Short n-grams over a small alphabet collide far more often than by chance, so use it only for features and filters.
    """
    multiplier = np.uint32(GOLDEN_GAMMA >> 32)
    return (
        sliding_reduce(
            code_points,
            width,
            lambda left, right: (left ^ left >> 15) * multiplier + right,
        )
        * multiplier
    )


def sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The two combined halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
