"""Prefix token counts for the rare words in which a character changes how earlier characters are tokenised.

A special token is plain text until it is complete, and a combining mark may compose with its base or be reordered
before other marks. The tail of the word is therefore re-tokenised for each prefix. To keep the tail short, the start
of a long piece is moved into a stem, and marks in the middle of a long run are counted once and then dropped.
"""

import re
import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from itertools import combinations, pairwise, product

import numpy as np

from stayline.llm.characters import LETTER, NUMBER, OTHER, SPACE, character_classes
from stayline.llm.prefix_encoding import MergeTable, PrefixWindow

# The pre-tokenizer's split pattern, written in terms of character class placeholders.
SPLIT_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|0|[#']+| ")
CLASS_PLACEHOLDERS = {OTHER: "#", LETTER: "x", NUMBER: "0", SPACE: " "}
MAX_CONTRACTION_LENGTH = 3
# Maximum number of combining marks that can compose with one base character.
MAX_COMPOSING_MARKS = 3
# Marks with the lowest and highest combining class. A normaliser reorders every other mark it knows between them.
FIRST_MARK = "\N{COMBINING TILDE OVERLAY}"
LAST_MARK = "\N{COMBINING GREEK YPOGEGRAMMENI}"


class IrregularWords:
    """Prefix token counter. Uses the tokenizer library's ``normaliser`` and ``decomposer`` for its Unicode version."""

    def __init__(
        self, merges: MergeTable, special_tokens: Sequence[str], normaliser, decomposer
    ):
        self.merges = merges
        self.specials = special_tokens
        self.normaliser = normaliser
        self.decomposer = decomposer
        placeholders = np.array(
            [ord(CLASS_PLACEHOLDERS[kind]) for kind in sorted(CLASS_PLACEHOLDERS)],
            np.uint8,
        )[character_classes()]
        for letter in b"'stremvld":
            placeholders[letter] = letter
        self.stand_ins = str(placeholders, "ascii")
        # Adjacent character pairs in non-ASCII tokens, including partial characters at either end of a token.
        tokens = (
            token
            for token, token_ids in merges.tokens.items()
            if not token.isascii() and max(token_ids) >= 0
        )
        self.bridges = {
            pair
            for token in tokens
            for pair in pairwise(re.findall(rb"(?s).[\x80-\xbf]*", token))
        }

    def counts(self, word: str) -> list[int]:
        counts, finalised_count, segment_start, stem, tail, cluster = (
            [0],
            0,
            0,
            PrefixWindow(),
            "",
            "",
        )
        count_tokens = lru_cache(4096)(self._tokens)
        add_mark = lru_cache(4096)(self._with_mark)
        for end, character in enumerate(word, 1):
            if special_token := next(
                (
                    text
                    for text in self.specials
                    if word.endswith(text, segment_start, end)
                ),
                None,
            ):
                counts.append(counts[end - len(special_token)] + 1)
                finalised_count, segment_start, stem, tail, cluster = (
                    counts[-1],
                    end,
                    PrefixWindow(),
                    "",
                    "",
                )
                continue
            for char in self.decomposer.normalize_str(character):
                if self._combining_class(char):
                    cluster, dropped_count = add_mark(cluster, char)
                    finalised_count += dropped_count
                elif self._fuse(cluster, char):
                    cluster += char
                else:
                    stem, tail, flushed_count = self._shortened(
                        stem, tail + self.normaliser.normalize_str(cluster)
                    )
                    finalised_count = finalised_count + flushed_count
                    cluster = char
            counts.append(
                finalised_count
                + count_tokens(stem, tail + self.normaliser.normalize_str(cluster))
            )
        return counts

    def _pieces(self, normalised: str) -> list[str]:
        matches = SPLIT_PATTERN.finditer(normalised.translate(self.stand_ins))
        return [
            " " if match[0] == " " else normalised[match.start() : match.end()]
            for match in matches
        ]

    def _tokens(
        self, stem: PrefixWindow, normalised: str, max_pieces: int | None = None
    ) -> int:
        """Count the tokens in the first ``max_pieces`` pieces of a text that continues ``stem``."""
        total = 0
        for piece in self._pieces(normalised)[:max_pieces]:
            prefixes = self.merges.extend(
                list(stem.prefixes), stem.data + piece.encode().strip(b" ")
            )
            total = total + prefixes[-1].tokens_if_ended
            stem = PrefixWindow()
        return total

    def _shortened(
        self, stem: PrefixWindow, tail: str
    ) -> tuple[PrefixWindow, str, int]:
        """Flush completed pieces from ``tail``. Return the new stem, the remaining tail and the flushed token count.

        The last two pieces may still merge into a contraction. A piece too long for that can only grow, and its last
        two characters are enough to reproduce the split.
        """
        pieces, flushed_count = self._pieces(tail), 0
        is_long = bool(pieces) and len(pieces[-1]) > MAX_CONTRACTION_LENGTH
        if num_complete := max(len(pieces) - (1 if is_long else 2), 0):
            stem, tail, flushed_count = (
                PrefixWindow(),
                "".join(pieces[num_complete:]),
                self._tokens(stem, tail, num_complete),
            )
        return (
            (self.merges.advance(stem, tail[:-2].encode()), tail[-2:], flushed_count)
            if is_long
            else (stem, tail, flushed_count)
        )

    def _with_mark(self, cluster: str, mark: str) -> tuple[str, int]:
        """Insert a mark into a decomposed cluster. Return the cluster and the token count of any dropped mark.

        The preceding mark is dropped if it comes too late in its combining class to compose, and no token spans any
        pair among it and its two neighbours.
        """
        mark_class = self._combining_class(mark)
        pos = len(cluster)
        while pos and self._combining_class(cluster[pos - 1]) > mark_class:
            pos -= 1
        run = cluster[:pos][-MAX_COMPOSING_MARKS - 2 :]
        if [*map(self._combining_class, run)] == [mark_class] * (
            MAX_COMPOSING_MARKS + 2
        ):
            if not any(
                self._bridged(*pair) for pair in combinations(run[-2:] + mark, 2)
            ):
                return (
                    cluster[: pos - 1] + mark + cluster[pos:],
                    self.merges.extend([], run[-1].encode())[-1].tokens,
                )
        return cluster[:pos] + mark + cluster[pos:], 0

    def _bridged(self, left: str, right: str) -> bool:
        lengths = product(range(1, 5), repeat=2)
        return any(
            (left.encode()[-n_left:], right.encode()[:n_right]) in self.bridges
            for n_left, n_right in lengths
        )

    def _combining_class(self, char: str) -> int:
        mark_class = unicodedata.combining(char)
        unordered = LAST_MARK + char + FIRST_MARK
        return (
            mark_class
            if mark_class and self.decomposer.normalize_str(unordered) != unordered
            else 0
        )

    def _fuse(self, cluster: str, base: str) -> bool:
        normalise = self.normaliser.normalize_str
        return normalise(cluster + base) != normalise(cluster) + normalise(base)
