"""Approximate substring search using q-gram filtering and banded alignment.

By the q-gram lemma, a probe of m characters that matches with at most k edits shares at least m + 1 - q(k + 1)
q-grams with the text, and they lie on at most k + 1 adjacent diagonals. Only diagonal bands with that many shared
q-grams are aligned, so the filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stayline.llm.arrays import (
    change_mask,
    hash_char_ngrams,
    lengths_to_offsets,
    iter_row_slices,
    concat_ranges,
)
from stayline.llm.batches import to_code_points
from stayline.llm.characters import TextNormalizer

DIAGONAL_BITS = 36
HITS_AT_ONCE = 1 << 18
ALIGNMENTS_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class MatchTolerance:
    """Settings that define a match for an item. Case, punctuation and whitespace never count as edits.

    An item is split into equal probes of at least ``probe_chars`` characters, with extra probes spanning the splits.
    A probe matches if at most ``edit_rate`` edits per character turn it into a substring of the text. An item that
    appears in full within that rate is therefore always found, as is a long excerpt. Every item containing a letter
    or a number is searched for; raise ``shortest_item`` to skip short items that are too common to be meaningful.

    Text shared by at least ``prompt_items`` distinct items is treated as a prompt and reported separately.
    """

    edit_rate: float = 0.1
    probe_chars: int = 64
    shortest_item: int = 1
    q: int = 8
    prompt_items: int = 25


class QGramTable:
    """Hash table of probe q-grams. Each entry packs a probe index and the diagonal of a hit at text position 0."""

    def __init__(self, q: int, grams: np.ndarray, entries: np.ndarray):
        self.q = q
        self.shift = 32 - min(len(grams).bit_length() + 3, 23)
        buckets = grams >> self.shift
        self.entries = entries[np.argsort(buckets, kind="stable")]
        self.offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << 32 - self.shift)
        ).astype(np.int32)
        self.used = np.diff(self.offsets) > 0

    def hits(
        self, codes: np.ndarray, places: np.ndarray, overlap: int
    ) -> Iterator[np.ndarray]:
        """Yield sorted, packed (probe, diagonal) hits for chunks of the text that overlap by ``overlap``."""
        buckets = hash_char_ngrams(codes, self.q) >> self.shift
        hit_idx = np.flatnonzero(self.used.take(buckets))
        buckets = buckets[hit_idx]
        starts = self.offsets.take(buckets)
        counts = self.offsets.take(buckets + 1) - starts
        for chunk in iter_row_slices(lengths_to_offsets(counts), HITS_AT_ONCE):
            window = slice(chunk.start, chunk.stop + overlap)
            yield np.sort(
                self.entries[concat_ranges(starts[window], counts[window])]
                + np.repeat(places[hit_idx[window]], counts[window])
            )


class ProbeIndex:
    """Q-gram index over probes, which must be normalized, non-empty strings."""

    def __init__(
        self,
        probes: pa.Array,
        tolerance: MatchTolerance,
        fold: TextNormalizer | None = None,
    ):
        self.fold = fold or TextNormalizer()
        self.codes, offsets = to_code_points(probes)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.budgets = (self.lengths * tolerance.edit_rate + 1e-9).astype(np.int64)
        self.reach = int((self.lengths + self.budgets).max(initial=0))

        gram_sizes = np.minimum(self.lengths // (self.budgets + 1), tolerance.q)
        self.needed = self.lengths + 1 - gram_sizes * (self.budgets + 1)
        self.tables = [
            self._table(int(q), np.flatnonzero(gram_sizes == q))
            for q in np.unique(gram_sizes)
        ]

    def _table(self, q: int, probes: np.ndarray) -> QGramTable:
        counts = self.lengths[probes] - q + 1
        entries = (
            np.repeat(probes << DIAGONAL_BITS, counts)
            + self.reach
            - concat_ranges(0, counts)
        )
        return QGramTable(
            q,
            hash_char_ngrams(self.codes, q)[concat_ranges(self.starts[probes], counts)],
            entries,
        )

    def search(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the best match of each probe in each text: ``row``, ``probe``, ``edits`` and its code point range."""
        raw_codes, raw_offsets = to_code_points(texts)
        codes, offsets, source_idx = self.fold(raw_codes, raw_offsets)
        probes, rows, diagonals = self._bands(codes, offsets)
        matches = [np.zeros((5, 0), np.int64)]
        for batch_start in range(0, len(probes), ALIGNMENTS_AT_ONCE):
            batch = slice(batch_start, batch_start + ALIGNMENTS_AT_ONCE)
            matches += self._align(
                codes, offsets, probes[batch], rows[batch], diagonals[batch]
            )
        matches = np.hstack(matches)
        matches = matches[:, np.lexsort(matches[::-1])]
        rows, probes, edits, starts, ends = matches[:, change_mask(*matches[:2])]
        starts = source_idx[starts] - raw_offsets[rows]
        ends = source_idx[ends - 1] + 1 - raw_offsets[rows]
        return {
            "row": rows,
            "probe": probes,
            "edits": edits,
            "start": starts,
            "end": ends,
        }

    def _bands(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe, row and first diagonal of each band that meets the q-gram bound. Every hit starts a band."""
        padding = 3 * self.reach * np.arange(len(offsets))
        positions = np.arange(len(codes)) + np.repeat(padding[:-1], np.diff(offsets))
        bands = [np.zeros(0, np.int64)]
        for table in self.tables:
            for hits in table.hits(codes, positions, self.reach):
                end_hits = hits[self.needed.min() - 1 :]
                first_idx = np.flatnonzero(
                    end_hits - hits[: len(end_hits)] <= self.budgets.max()
                )
                probes = hits[first_idx] >> DIAGONAL_BITS
                last_idx = first_idx + self.needed[probes] - 1
                meets_bound = (last_idx < len(hits)) & (
                    hits.take(last_idx, mode="clip") - hits[first_idx]
                    <= self.budgets[probes]
                )
                bands.append(np.unique(hits[first_idx[meets_bound]]))
        probes, diagonals = np.divmod(
            np.unique(np.concatenate(bands)), 1 << DIAGONAL_BITS
        )
        rows = np.searchsorted(offsets + padding, diagonals, "right") - 1
        return probes, rows, diagonals - self.reach - padding[rows]

    def _align(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        probes: np.ndarray,
        rows: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Compute semi-global edit distances within the largest edit budget on either side of each diagonal.

        All bands advance together, one probe character per iteration, and are pruned once they exceed their budget.
        Each cell stores its cost times the band width, plus the lane (offset in the band) where its path started.
        """
        max_edits = int(self.budgets[probes].max())
        width = 2 * max_edits + 1
        lanes = np.arange(2 * max_edits + 1, dtype=np.int32)[:, None]
        row_starts = offsets[rows]
        row_ends = offsets[rows + 1]
        band_starts = diagonals - max_edits
        positions = band_starts + np.arange(self.lengths[probes].max() + width)[:, None]
        text = np.where(
            (positions >= row_starts) & (positions < row_ends),
            codes.take(positions, mode="clip"),
            0,
        )
        starts = self.starts[probes]
        lengths = self.lengths[probes]
        limits = (self.budgets[probes] + 1) * width

        active = np.arange(len(probes))
        cells = np.tile(lanes, len(probes))
        step = 0
        while len(active):
            deletion_costs = cells[1:] + width
            cells += (
                text[step : step + width, active] != self.codes[starts[active] + step]
            ) * np.int32(width)
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            cells = np.minimum.accumulate(cells - lanes * width) + lanes * width
            step = step + 1
            in_budget = cells.min(axis=0) < limits[active]
            finished = lengths[active] == step
            if (in_budget & finished).any():
                matched = active[in_budget & finished]
                final_cells = cells[:, in_budget & finished]
                edits, start_lane = np.divmod(final_cells.min(axis=0), width)
                start = band_starts[matched] + start_lane
                end = band_starts[matched] + step + final_cells.argmin(axis=0)
                yield np.array(
                    [
                        rows[matched],
                        probes[matched],
                        edits,
                        *np.clip([start, end], row_starts[matched], row_ends[matched]),
                    ]
                )
            active = active[in_budget & ~finished]
            cells = cells[:, in_budget & ~finished]
