"""Executor-side steps of substring deduplication: selecting, extracting, searching and removing passages."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.arrays import (
    change_mask,
    hash_slices,
    hash_windows,
    lengths_to_offsets,
    offsets_to_row_ids,
    iter_row_slices,
    concat_ranges,
    find_runs,
    sliding_reduce,
    sum_rows,
)
from stayline.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    split_batches,
    to_list_array,
    raw,
    split_words,
    to_struct_array,
)
from stayline.llm.fm_index import MAX_SYMBOLS, FMIndex

# The columns that identify a passage's source text.
KEY_COLUMNS = ["doc_key", "version"]
SHARD_WORDS = 1 << 18


def _build_keyed_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    key: Sequence[str] = KEY_COLUMNS,
    **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(rows) for name in key}, **columns}
    )


@dataclass(frozen=True)
class WindowHasher:
    """Hashes sliding windows of ``words`` words. A window's anchor is its minimizer over ``anchor_words``-gram hashes.

    Identical windows always have the same anchor, and adjacent windows usually do. A passage is a run of
    consecutive windows with the same anchor.
    """

    words: int

    @property
    def anchor_words(self) -> int:
        return (2 * self.words + 4) // 5

    @property
    def per_passage(self) -> int:
        return self.words - self.anchor_words + 1

    @property
    def passages_per_anchor(self) -> int:
        """The number of passages that fit in half of the maximum shard size."""
        return MAX_SYMBOLS // 2 // (self.words + self.per_passage)

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each passage's anchor, start word index and length, and whether the anchor recurs within it."""
        for batch in split_batches(batches):
            data, words = split_words(batch["text"])
            ngram_hashes = hash_windows(
                hash_slices(data, words.starts, words.ends), self.anchor_words
            ).view(np.int64)
            windows = concat_ranges(
                words.offsets[:-1],
                np.maximum(np.diff(words.offsets) - self.words + 1, 0),
            )
            anchors = sliding_reduce(ngram_hashes, self.per_passage, np.minimum)[
                windows
            ]
            run_offsets = np.flatnonzero(
                np.append(change_mask(anchors, windows - np.arange(len(windows))), True)
            )
            first_windows = np.flatnonzero(
                concat_ranges(0, np.diff(run_offsets)) % self.per_passage == 0
            )

            starts = windows[first_windows]
            anchors = anchors[first_windows]
            lengths = np.diff(first_windows, append=len(windows)) + self.words - 1
            ngram_counts = lengths - self.anchor_words + 1
            anchor_counts = sum_rows(
                ngram_hashes[concat_ranges(starts, ngram_counts)]
                == np.repeat(anchors, ngram_counts),
                lengths_to_offsets(ngram_counts),
            )
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            start = (starts - words.offsets[rows]).astype(np.int32)
            length = lengths.astype(np.int32)
            yield _build_keyed_batch(
                batch,
                rows,
                anchor=anchors,
                start=start,
                length=length,
                recurs=anchor_counts > 1,
            )

    def repeats(
        self, batches: Iterable[pa.RecordBatch], key: Sequence[str] = KEY_COLUMNS
    ) -> Iterator[pa.RecordBatch]:
        """Index passages shard by shard and yield repeated intervals with their key. Input must be sorted by anchor."""
        pending = None
        for batch in batches:
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            group_offsets = np.flatnonzero(
                np.append(change_mask(pending["anchor"].to_numpy()), True)
            )
            *complete_shards, remainder = iter_row_slices(
                lengths_to_offsets(pending["length"].to_numpy())[group_offsets],
                SHARD_WORDS,
            )
            for shard in complete_shards:
                yield self._search(
                    pending[group_offsets[shard.start] : group_offsets[shard.stop]], key
                )
            pending = pending[group_offsets[remainder.start] :]
        if pending is not None:
            yield self._search(pending, key)

    def _search(self, shard: pa.RecordBatch, key: Sequence[str]) -> pa.RecordBatch:
        """Find a shard's repeated intervals. Duplicate passages are indexed once, so one hit is a repeat for them."""
        passages = shard["passage"].dictionary_encode()
        word_lists = pc.split_pattern(passages.dictionary, " ")
        passage_ids = passages.indices.to_numpy()
        word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        min_occurrences = np.where(np.bincount(passage_ids) > 1, 1, 2)
        match_lengths = FMIndex(word_ids, offsets).matching_statistics(
            word_ids, offsets, min_occurrences, self.words
        )

        # The windows of a passage all overlap, so its repeats form one interval.
        positions = concat_ranges(0, np.diff(offsets)).astype(np.int32)
        is_repeated = match_lengths >= self.words
        repeat_starts = np.minimum.reduceat(
            np.where(is_repeated, positions, self.per_passage), offsets[:-1]
        )[passage_ids]
        repeat_ends = np.maximum.reduceat(
            np.where(is_repeated, positions + match_lengths, 0), offsets[:-1]
        )[passage_ids]
        rows = np.flatnonzero(repeat_ends)
        passage_starts = shard["start"].to_numpy()
        return _build_keyed_batch(
            shard,
            rows,
            key,
            start=(passage_starts + repeat_starts)[rows],
            end=(passage_starts + repeat_ends)[rows],
        )


def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the passages listed in each text's ``places`` column, joining their words with single spaces."""
    for batch in split_batches(batches):
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(batch["text"].cast(pa.string()))
        )
        rows = offsets_to_row_ids(batch["places"].offsets.to_numpy())
        anchors, starts, lengths = (
            field.to_numpy() for field in batch["places"].flatten().flatten()
        )
        for chunk in iter_row_slices(lengths_to_offsets(lengths), CHUNK_BYTES):
            passage_words = words.values.take(
                concat_ranges(
                    words.offsets.to_numpy()[rows[chunk]] + starts[chunk],
                    lengths[chunk],
                )
            )
            passages = pc.binary_join(
                to_list_array(passage_words, lengths_to_offsets(lengths[chunk])), " "
            )
            yield _build_keyed_batch(
                batch,
                rows[chunk],
                anchor=anchors[chunk],
                start=starts[chunk],
                length=lengths[chunk],
                passage=passages,
            )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Remove the given word intervals from each text, along with their trailing whitespace."""
    for texts, intervals in batches:
        for chunk in iter_row_slices(raw(texts)[1], CHUNK_BYTES):
            (data, words), offsets = split_words(texts[chunk]), raw(texts[chunk])[1]
            base_offsets = np.repeat(
                words.offsets[:-1],
                intervals[chunk].value_lengths().fill_null(0).to_numpy(),
            )
            starts, ends = (
                base_offsets + field.to_numpy()
                for field in intervals[chunk].flatten().flatten()
            )
            removed = find_runs(
                _coverage_mask(starts, ends, len(words.starts)), words.offsets
            )

            rows = offsets_to_row_ids(removed.offsets)
            start_bytes = words.starts[removed.starts]
            end_bytes = np.minimum(
                np.append(words.starts, len(data))[removed.ends], offsets[rows + 1]
            )
            kept_bytes = data[~_coverage_mask(start_bytes, end_bytes, len(data))]
            start, end = (
                (bound - words.offsets[rows]).astype(np.int32)
                for bound in (removed.starts, removed.ends)
            )
            yield to_struct_array(
                kept_text=to_binary_array(
                    kept_bytes,
                    offsets
                    - lengths_to_offsets(end_bytes - start_bytes)[removed.offsets],
                ).view(pa.string()),
                n_words=np.diff(words.offsets),
                n_removed=sum_rows(end - start, removed.offsets),
                removed=to_list_array(
                    to_struct_array(start=start, end=end), removed.offsets
                ),
            )
