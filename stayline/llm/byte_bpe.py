"""Byte-level BPE encoding and decoding with a given rank table.

All transforms are row-wise, need no shuffle, and overwrite existing columns of the same name. A null or empty
text has no tokens. Duplicate rows are encoded separately, and empty input gives empty output. Special tokens
are not supported: their strings are encoded as ordinary text.
"""

import base64
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import IntLookup, lengths_to_offsets, iter_row_slices
from stayline.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    to_code_points,
    to_list_array,
    map_texts,
    raw,
    to_struct_array,
)
from stayline.llm.characters import character_offsets
from stayline.llm.pretokenise import Pretokeniser, spaced_pieces

# Each task clears its cache of merged pieces once it grows to about this size.
CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 120
# Maximum piece length of each vectorized merge batch. A longer piece would be a straggler for the whole batch.
VECTORIZE_THRESHOLDS = (16, 128)


def parse_ranks(lines: str) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, filter(None, lines.splitlines()))
    }


class Vocabulary:
    """A ranked BPE vocabulary. Within a piece, the lowest-ranked adjacent pair merges first, leftmost on ties."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.size = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(id_to_token.get, range(self.size)), pa.binary())
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] * self.size * 2 + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = IntLookup(pair_ranks, missing=self.size)
        self.pretokeniser = Pretokeniser(spaced_pieces)
        self.cache: dict[bytes, bytes] = {}
        self.cache_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        data, _ = raw(texts)
        code_points, offsets = to_code_points(texts)
        boundaries = self.pretokeniser.boundaries(code_points, offsets)
        pieces = to_binary_array(
            data, character_offsets(data)[boundaries]
        ).dictionary_encode()
        ids, byte_offsets = raw(
            self._cached(pieces.dictionary.to_numpy(zero_copy_only=False)).take(
                pieces.indices
            )
        )
        return to_list_array(
            ids.view(np.int32), byte_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def decode(self, ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the decoded bytes of each id list and the end offset of each token within them."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary.")
        data, byte_offsets = raw(tokens)
        offsets = lengths_to_offsets(lengths)
        ends = byte_offsets[1:] - np.repeat(byte_offsets[offsets[:-1]], lengths)
        return to_binary_array(data, byte_offsets[offsets]), to_list_array(
            ends.astype(np.int32), offsets
        )

    def _cached(self, pieces: np.ndarray) -> pa.Array:
        """Return the token ids of distinct pieces as packed int32 bytes. Only cache misses are merged."""
        if self.cache_bytes > CACHE_BYTES:
            self.cache, self.cache_bytes = {}, 0
        cache = self.cache
        misses = [piece for piece in pieces if piece not in cache]
        self.cache_bytes += CACHE_ENTRY_BYTES * len(misses) + 3 * sum(map(len, misses))
        cache.update(
            (piece, np.int32(self.ranks[piece]).tobytes())
            for piece in self.ranks.keys() & misses
        )
        misses = [piece for piece in misses if piece not in self.ranks]
        for max_length in VECTORIZE_THRESHOLDS:
            if batch := [piece for piece in misses if len(piece) <= max_length]:
                cache.update(zip(batch, self._merge_many(batch)))
                misses = [piece for piece in misses if len(piece) > max_length]
        cache.update((piece, self._merge_long(piece)) for piece in misses)
        return pa.array([cache[piece] for piece in pieces], pa.binary())

    def _merge_many(self, pieces: list[bytes]) -> np.ndarray:
        """Run vectorized BPE on a batch of pieces, merging one pair per piece in each iteration.

        The unused id ``size`` is the sentinel for both the end of a piece and a pair that cannot merge.
        """
        data, offsets = raw(pa.array(pieces, pa.binary()))
        ids = np.insert(self.byte_ids[data], offsets[1:], self.size)
        starts = offsets + np.arange(len(offsets))
        ranks = np.append(self._rank(ids[:-1], ids[1:]), self.size)
        while True:
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts[:-1])
            can_merge = best >> 32 < self.size
            positions = best[can_merge] & 0xFFFFFFFF
            if not len(positions):
                merged = to_binary_array(
                    ids[ids < self.size].astype(np.int32),
                    starts - np.arange(len(starts)),
                )
                return merged.to_numpy(zero_copy_only=False)
            ids[positions] = ranks[positions]
            ranks[positions - 1] = self._rank(ids[positions - 1], ids[positions])
            ranks[positions] = self._rank(ids[positions], ids[positions + 2])
            ids = np.delete(ids, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            starts -= lengths_to_offsets(can_merge)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs[left * self.size * 2 + right]

    def _merge_long(self, piece: bytes) -> bytes:
        """Run BPE on one piece of any length in O(n log n), using a heap over a linked list of its tokens."""
        ranks, size = self.ranks, len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        pairs = enumerate(piece[i : i + 2] for i in range(size - 1))
        heap = [(ranks[pair], i, i + 1, i + 2) for i, pair in pairs if pair in ranks]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if next_pos[start] == middle and next_pos[middle] == end:
                next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
                for pair in (
                    (prev_pos[start], start, end),
                    (start, end, next_pos[end]),
                ):
                    if (
                        pair[0] >= 0
                        and pair[2] <= size
                        and piece[pair[0] : pair[2]] in ranks
                    ):
                        heappush(heap, (ranks[piece[pair[0] : pair[2]]], *pair))
        ids = [
            ranks[piece[start:end]] for start, end in enumerate(next_pos[:size]) if end
        ]
        return np.array(ids, np.int32).tobytes()


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` and add the result as ``token_ids``."""
    return docs.withColumn("token_ids", map_texts(vocabulary.encode, "ARRAY<INT>"))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null list decodes to empty bytes; a null or unknown id raises an error."""

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in iter_row_slices(
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
                CHUNK_BYTES,
            ):
                yield vocabulary.decode(ids[row_slice])[0]

    return F.arrow_udf(decode_ids, "BINARY")(token_ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding ``token_ids``, the ``decoded`` bytes and ``token_ends`` byte offsets."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        decoded, ends = vocabulary.decode(ids)
        return to_struct_array(token_ids=ids, decoded=decoded, token_ends=ends)

    result = map_texts(
        encode_and_decode, "token_ids ARRAY<INT>, decoded BINARY, token_ends ARRAY<INT>"
    )
    field_names = ("token_ids", "decoded", "token_ends")
    return docs.withColumn("token_ids", result).withColumns(
        {name: F.col("token_ids")[name] for name in field_names}
    )


def encode_checked(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and a ``lossless`` flag that is true if they decode to the exact bytes of the text."""

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return to_struct_array(
            token_ids=ids,
            lossless=pc.equal(vocabulary.decode(ids)[0], texts.cast(pa.binary())),
        )

    encoded = docs.withColumn(
        "token_ids",
        map_texts(encode_and_verify, "token_ids ARRAY<INT>, lossless BOOLEAN"),
    )
    return encoded.withColumns(
        {name: F.col("token_ids")[name] for name in ("token_ids", "lossless")}
    )
