"""A compressed FM-index over one shard of word sequences, with batched search.

The index stores only the Burrows-Wheeler transform in a wavelet tree, not the text or its suffix array.
Frequent words are near the root, so the tree uses less than one bit per word above the entropy.
"""

from typing import NamedTuple

import numpy as np

from stayline.llm.arrays import change_mask, lengths_to_offsets

# Two ranks and a position are packed into one 63-bit sort key.
RANK_BITS = 21
MAX_SYMBOLS = 1 << RANK_BITS


def _sort_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort the rotations of a sequence by at least their first ``depth`` symbols, using prefix doubling."""
    ranks = symbols.astype(np.int64)
    positions = np.arange(len(symbols))
    prefix_length = 1
    while True:
        keys = np.sort(
            (ranks << RANK_BITS | np.roll(ranks, -prefix_length)) << RANK_BITS
            | positions
        )
        order = keys & (MAX_SYMBOLS - 1)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(change_mask(keys >> RANK_BITS)) - 1


class WaveletLevel(NamedTuple):
    """All nodes at one depth, concatenated into a bit vector. The first ``skipped`` symbols have shorter codes."""

    skipped: int
    words: np.ndarray
    ones_before: np.ndarray
    first_child: int
    child_offsets: np.ndarray

    def ones(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self.ones_before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & ((1 << (positions & 63)) - 1)
        )

    def descend(
        self, children: np.ndarray, positions: np.ndarray, rank1: np.ndarray
    ) -> np.ndarray:
        return self.child_offsets.take(children - self.first_child) + np.where(
            children & 1, rank1, positions - rank1
        )


class WaveletTree:
    """A wavelet tree shaped by the canonical Shannon code. Symbols must be numbered by descending frequency."""

    def __init__(self, sequence: np.ndarray, counts: np.ndarray):
        self.lengths = np.frexp(np.maximum((len(sequence) - 1) // counts, 1))[1].astype(
            np.uint8
        )
        self.height = int(self.lengths[-1])
        self.codes = lengths_to_offsets(
            1 << (self.height - self.lengths.astype(np.int64))
        )[:-1].astype(np.int32)
        self.levels: list[WaveletLevel] = []
        permuted_codes = self.codes[sequence]
        positions = np.arange(len(sequence), dtype=np.int32)
        for depth in range(self.height):
            first_symbol = np.searchsorted(self.lengths, depth, "right")
            shift = self.height - depth - 1
            skipped = int(counts[:first_symbol].sum())
            first_child = int(self.codes[first_symbol] >> shift)
            child_sizes = np.bincount(
                (self.codes[first_symbol:] >> shift) - first_child,
                counts[first_symbol:],
            ).astype(np.int32)
            child_offsets = skipped + lengths_to_offsets(child_sizes)[:-1]
            for side in (0, 1):
                child_offsets[side::2] -= lengths_to_offsets(child_sizes[side::2])[:-1]

            codes = permuted_codes[skipped:].copy()
            children = codes >> shift
            bits = (children & 1).astype(np.uint8)
            words = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view(np.uint64)
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            level = WaveletLevel(
                skipped,
                words.view(np.int64),
                ones_before,
                first_child,
                child_offsets.astype(np.int32),
            )
            permuted_codes[
                level.descend(
                    children,
                    positions[: len(bits)],
                    np.cumsum(bits, dtype=np.int32) - bits,
                )
            ] = codes
            self.levels.append(level)

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: the count of smaller symbols plus each symbol's rank at its column of ``positions``."""
        order = np.argsort(self.lengths[symbols], kind="stable")
        codes = self.codes[symbols[order]]
        mapped = positions[:, order]
        finished_counts = np.searchsorted(
            self.lengths[symbols[order]], np.arange(self.height), "right"
        )
        for depth, (level, start) in enumerate(zip(self.levels, finished_counts)):
            level_pos = mapped[:, start:] - level.skipped
            mapped[:, start:] = level.descend(
                codes[start:] >> self.height - depth - 1,
                level_pos,
                level.ones(level_pos),
            )
        result = np.empty_like(mapped)
        result[:, order] = mapped
        return result


class FMIndex:
    """An index of concatenated sequences of dense word ids (0, 1, 2, ...). Matches never cross a sequence offset."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        text = np.insert(words, offsets[1:], words.max() + 1)
        if len(text) > MAX_SYMBOLS:
            raise ValueError(
                f"A shard holds at most {MAX_SYMBOLS} words and separators."
            )
        counts = np.bincount(text)
        by_frequency = np.argsort(-counts, kind="stable")
        self.size = len(text)
        self.symbol_of = np.argsort(by_frequency).astype(np.int32)
        text = self.symbol_of[text]
        self.tree = WaveletTree(
            text[_sort_rotations(text, np.diff(offsets).max()) - 1],
            counts[by_frequency],
        )

    def matching_statistics(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        min_counts: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match from each query word that occurs at least ``min_counts`` times.

        Backward search runs on all queries in lockstep. Each query tracks a few active matches, longest first, one
        per end position that gives a distinct index range. When the longest cannot be extended, the next is used,
        so no LCP array is needed. Lengths below ``min_length`` may be underestimated.
        """
        symbols = self.symbol_of[words]
        lengths = np.diff(offsets)
        match_lengths = np.zeros(len(words), np.int32)
        # One column per active match: query id, start step, and the two bounds of its index range.
        matches = np.zeros((4, 0), np.int64)
        for step in range(lengths.max()):
            eligible = np.flatnonzero(lengths - step >= min_length)
            new_matches = np.array(np.broadcast_arrays(eligible, step, 0, self.size))
            matches = np.insert(
                matches,
                np.searchsorted(matches[0], eligible, "right"),
                new_matches,
                axis=1,
            )
            query_ids, start_steps = matches[:2]
            positions = offsets[query_ids + 1] - 1 - step
            matches[2:] = self.tree.sorted_places(symbols[positions], matches[2:])

            counts = matches[3] - matches[2]
            active = np.flatnonzero(
                (counts >= min_counts[query_ids]) & change_mask(query_ids, counts)
            )
            longest = active[change_mask(query_ids[active])]
            match_lengths[positions[longest]] = step + 1 - start_steps[longest]
            matches = matches.take(
                active[lengths[query_ids[active]] > step + 1], axis=1
            )
        return match_lengths
