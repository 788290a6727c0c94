"""Pairwise set comparison within a single task. A set is a sorted array of 64-bit hashes."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa

from stayline.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    offsets_to_row_ids,
    sum_rows,
)

# Takes the sets of a tile and returns a function that masks which candidates may be similar to a given set.
CandidateFilter = Callable[
    [np.ndarray, np.ndarray], Callable[[int, np.ndarray], np.ndarray]
]


def to_sorted_sets(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row's hashes as signed integers. Return the values and their new offsets."""
    values = hashes.astype(np.int64)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_distinct = change_mask(values)
    is_distinct[offsets[offsets < len(values)]] = True
    return values[is_distinct], lengths_to_offsets(sum_rows(is_distinct, offsets))


def make_overlap_counter(
    values: np.ndarray, offsets: np.ndarray
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that counts a set's overlap with each candidate, using bitsets of the values in two or more sets."""
    _, value_ids, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[value_ids]
    bit_positions = lengths_to_offsets(frequencies > 1)[value_ids[is_shared]]
    bitsets = np.zeros(
        (len(offsets) - 1, bit_positions.max(initial=0) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitsets,
        (offsets_to_row_ids(offsets)[is_shared], bit_positions >> 6),
        1 << (bit_positions & 63).astype(np.uint64),
    )
    return lambda i, candidates: np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
        axis=1, dtype=np.int64
    )


def find_spanning_links(
    tile: pa.Table, threshold: Fraction, candidate_filter: CandidateFilter | None
) -> pa.Table:
    """Return the links of a spanning forest, which gives the same connected components as all similar pairs would.

    A two-block tile covers the pairs across its blocks, and a one-block tile the pairs within it. The ``settled``
    sets start in the same component. A pair is skipped if it is already connected, its sizes differ too much or
    the candidate filter rejects it. All other pairs are verified with their exact Jaccard similarity.
    """
    tile = tile.sort_by("block")
    ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    members = tile["members"].combine_chunks()
    values = members.flatten().to_numpy()
    sizes = members.value_lengths().to_numpy().astype(np.int64)
    offsets, (numerator, denominator) = (
        lengths_to_offsets(sizes),
        threshold.as_integer_ratio(),
    )
    passes_filter = candidate_filter and candidate_filter(values, offsets)
    count_overlaps = make_overlap_counter(values, offsets)
    component = np.where(tile["settled"].to_numpy(), -1, np.arange(len(ids)))
    links = []
    second_block_start = int(np.searchsorted(blocks, blocks[-1]))
    for i in range(second_block_start or len(ids) - 1):
        start = max(i, second_block_start)
        has_similar_size = denominator * np.minimum(
            sizes, sizes[i]
        ) >= numerator * np.maximum(sizes, sizes[i])
        candidates = start + np.flatnonzero(
            (has_similar_size & (component != component[i]))[start:]
        )
        if not len(candidates):
            continue
        if passes_filter:
            candidates = candidates[passes_filter(i, candidates)]
        overlaps = count_overlaps(i, candidates)
        for j in candidates[
            denominator * overlaps
            >= numerator * (sizes[i] + sizes[candidates] - overlaps)
        ]:
            if component[j] != component[i]:
                component[component == component[j]] = component[i]
                links.append((ids[i], ids[j]))
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T.copy()), names=["a", "b"]
    )
