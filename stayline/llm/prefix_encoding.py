"""Dynamic programming algorithm that computes the BPE token count of every prefix of a piece.

The encoding of a prefix is not necessarily a prefix of the full encoding, but dropping an encoding's last token does
give the encoding of a shorter prefix. Of the tokens that end at a position, exactly one can follow the last token
of the preceding prefix without a merge across their boundary. Each position finds that token and adds one to the
preceding prefix's count. This is done twice, because word-final tokens have a separate vocabulary.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from stayline.llm.arrays import IntLookup, lengths_to_offsets, concat_ranges

SINGLE_BYTES = 512
NO_TOKEN = -1
# Pieces up to this many bytes are processed in one vectorized batch. A longer one would be a straggler.
VECTORIZE_THRESHOLD = 96


class PrefixState(NamedTuple):
    """The encoder state after a prefix of a piece."""

    tokens_if_ended: int = 0
    tokens: int = 0
    last_token: int = NO_TOKEN
    earliest_start: int = 0


class PrefixWindow(NamedTuple):
    """The trailing bytes of a piece so far, with the prefix state before and after each byte."""

    data: bytes = b""
    prefixes: tuple[PrefixState, ...] = (PrefixState(),)


class MergeTable:
    """BPE vocabulary with IDs in rank order: 256 word-internal bytes, 256 word-final bytes, then one per merge."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes, bool]]):
        """Build the lookup tables from ``(left, right, ends_word)`` merges."""
        token_ids = {
            (bytes([token % 256]), token >= 256): token for token in range(SINGLE_BYTES)
        }
        self.parts = [(NO_TOKEN, NO_TOKEN)] * SINGLE_BYTES
        for left, right, ends_word in merges:
            if token_ids.setdefault((left + right, ends_word), len(self.parts)) != len(
                self.parts
            ):
                raise ValueError(f"Two merges make the token {left + right!r}.")
            self.parts.append((token_ids[left, False], token_ids[right, ends_word]))
        self.size = len(self.parts)
        self.merged = {
            left * self.size + right: token
            for token, (left, right) in enumerate(self.parts)
            if left >= 0
        }
        token_prefixes = sorted(
            {
                token[:length]
                for token, _ in token_ids
                for length in range(len(token) + 1)
            }
        )
        self.tokens = {
            text: [
                token_ids.get((text, is_final), NO_TOKEN) for is_final in (False, True)
            ]
            for text in token_prefixes
        }

        node_ids = {text: index for index, text in enumerate(token_prefixes)}
        self.trie = IntLookup(
            {
                node_ids[text[:-1]] << 8 | text[-1]: node_ids[text]
                for text in token_prefixes[1:]
            },
            missing=0,
        )
        self.inner_tokens, self.final_tokens = np.array(
            list(self.tokens.values())
        ).T.copy()
        self.left_parts, self.right_parts = np.array(self.parts).T.copy()
        self.all_merged = IntLookup(self.merged, missing=self.size)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for every byte in a batch of pieces, the token count if the word ended at that byte."""
        starts = offsets[:-1]
        ends = offsets[1:]
        is_short = np.diff(offsets) <= VECTORIZE_THRESHOLD
        counts = np.zeros(len(data), np.int32)
        self._fill_side_by_side(counts, data, starts[is_short], ends[is_short])
        for start, end in zip(starts[~is_short], ends[~is_short]):
            counts[start:end] = [
                prefix.tokens_if_ended
                for prefix in self.extend([], data[start:end].tobytes())[1:]
            ]
        return counts

    def _fill_side_by_side(
        self,
        counts: np.ndarray,
        data: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Fill ``counts`` by advancing all pieces one byte per iteration. Common prefixes are computed once.

        Each prefix has a few candidates: the tokens that may be partially matched at its end. Each is a column of
        ``candidates`` holding its node in the token trie, the previous token and the previous token count.
        """
        prefix_ids = np.zeros(len(positions), np.int64)
        candidates = np.array([[0], [NO_TOKEN], [0]])
        num_candidates = np.ones(1, np.int64)
        while (active := positions < ends).any():
            positions, ends = positions[active], ends[active]
            transitions, prefix_ids = np.unique(
                prefix_ids[active] << 8 | data[positions], return_inverse=True
            )
            parent_indices = concat_ranges(
                lengths_to_offsets(num_candidates)[transitions >> 8],
                num_candidates[transitions >> 8],
            )
            candidate_prefix_ids = np.repeat(
                np.arange(len(transitions)), num_candidates[transitions >> 8]
            )
            nodes = self.trie[
                candidates[0, parent_indices] << 8
                | transitions[candidate_prefix_ids] & 255
            ]
            matched = np.flatnonzero(nodes)
            candidates = candidates[:, parent_indices[matched]]
            candidate_prefix_ids = candidate_prefix_ids[matched]
            candidates[0] = nodes[matched]

            nodes, prev_tokens, prev_counts = candidates
            counts[positions] = (
                prev_counts[self._fitting(prev_tokens, self.final_tokens[nodes])][
                    prefix_ids
                ]
                + 1
            )
            is_last_token = self._fitting(prev_tokens, self.inner_tokens[nodes])
            new_candidates = [
                np.zeros(len(transitions), np.int64),
                self.inner_tokens[nodes[is_last_token]],
                prev_counts[is_last_token] + 1,
            ]
            num_candidates = np.bincount(candidate_prefix_ids)
            candidates = np.insert(
                candidates, np.cumsum(num_candidates), new_candidates, axis=1
            )
            num_candidates = num_candidates + 1
            positions = positions + 1

    def _fitting(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Vectorized version of ``may_follow``."""
        is_valid = tokens != NO_TOKEN
        rows = np.flatnonzero(is_valid & (prev_tokens != NO_TOKEN))
        left = prev_tokens[rows]
        right = tokens[rows]
        rank_limit = self.size
        while len(rows):
            unmerged = self.all_merged[left * self.size + right] >= rank_limit
            is_valid[rows] = unmerged
            active = np.flatnonzero(
                unmerged & (np.maximum(left, right) >= SINGLE_BYTES)
            )
            rows = rows[active]
            left = left[active]
            right = right[active]
            rank_limit = np.maximum(left, right + 1)
            undo_left = left > right
            left = np.where(undo_left, self.right_parts[left], left)
            right = np.where(undo_left, right, self.left_parts[right])
        return is_valid

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the pair encodes as itself. Undoes merges, latest first, checking for one across the boundary."""
        if NO_TOKEN in (left, right):
            return right != NO_TOKEN
        rank_limit = self.size
        while self.merged.get(left * self.size + right, rank_limit) >= rank_limit:
            if max(left, right) < SINGLE_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                rank_limit = right + 1
                right = self.parts[right][0]
        return False

    def extend(self, prefixes: list[PrefixState], piece: bytes) -> list[PrefixState]:
        """Extend ``prefixes``, the states after 0, 1, 2, ... bytes, to cover all of ``piece``."""
        prefixes = prefixes or [PrefixState()]
        for end in range(len(prefixes), len(piece) + 1):
            earliest_start = prefixes[-1].earliest_start
            while piece[earliest_start:end] not in self.tokens:
                earliest_start += 1
            final_count = inner_state = None
            for start in range(earliest_start, end):
                inner_token, final_token = self.tokens.get(
                    piece[start:end], (NO_TOKEN, NO_TOKEN)
                )
                prev_state = prefixes[start]
                if not final_count and self.may_follow(
                    prev_state.last_token, final_token
                ):
                    final_count = prev_state.tokens + 1
                if not inner_state and self.may_follow(
                    prev_state.last_token, inner_token
                ):
                    inner_state = prev_state.tokens + 1, inner_token
                if final_count and inner_state:
                    break
            prefixes.append(PrefixState(final_count, *inner_state, earliest_start))
        return prefixes

    def advance(self, window: PrefixWindow, suffix: bytes) -> PrefixWindow:
        """Append ``suffix`` to the window and drop the leading bytes at which no later token can start."""
        prefixes = self.extend(list(window.prefixes), window.data + suffix)
        start = prefixes[-1].earliest_start
        return PrefixWindow(
            (window.data + suffix)[start:],
            (*prefixes[start:-1], prefixes[-1]._replace(earliest_start=0)),
        )
