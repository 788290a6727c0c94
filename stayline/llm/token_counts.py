"""Exact token counts for every prefix of a text, for a lowercasing BPE tokenizer with an end-of-word suffix.

Once the counts are stored, token budget checks and truncation are plain column expressions.
"""

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import lengths_to_offsets
from stayline.llm.batches import (
    to_binary_array,
    to_code_points,
    is_ascii_whitespace,
    to_list_array,
    map_texts,
    raw,
    whole_text,
)
from stayline.llm.characters import SPACE, character_offsets
from stayline.llm.encoders import vocab_entry_to_bytes
from stayline.llm.irregular_words import IrregularWords
from stayline.llm.prefix_encoding import MergeTable
from stayline.llm.pretokenise import Pretokeniser, bare_pieces

# The pre-tokenizer regex that the tokenizer file must declare.
PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Characters outside this pattern are already NFC-normalized and have a one-to-one lowercase mapping.
NON_LATIN_PATTERN = r"[\x{130}\x{300}-\x{10FFFF}]"

# Each distinct word is processed once per chunk, so large chunks are more efficient.
CHUNK_BYTES = 4 << 20


def _parse_bpe_merges(model: dict) -> Iterator[tuple[bytes, bytes, bool]]:
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        right_stripped = right.removesuffix(model["end_of_word_suffix"])
        yield vocab_entry_to_bytes(left), vocab_entry_to_bytes(
            right_stripped
        ), right_stripped != right


class PrefixTokenCounter:
    """Count prefix tokens using a ``tokenizer.json``. Special tokens count as one each, and whitespace as zero."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import normalizers

        config = json.loads(tokenizer_json)
        normalizer_types = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        has_expected_pattern = json.dumps(PRETOKENIZER_PATTERN) in json.dumps(
            config["pre_tokenizer"]
        )
        if (
            normalizer_types != ["NFC", "Replace", "Lowercase"]
            or not has_expected_pattern
        ):
            raise ValueError(
                "Only a tokenizer that composes, lower-cases and splits into words is supported."
            )
        self.merges = MergeTable(_parse_bpe_merges(config["model"]))
        self.specials = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.normaliser = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self.pretokeniser = Pretokeniser(bare_pieces)
        self.irregular = IrregularWords(
            self.merges, self.specials, self.normaliser, normalizers.NFD()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token counts for each text's prefixes of 0, 1, 2, ... code points."""
        words = pc.ascii_split_whitespace(texts).flatten().dictionary_encode()
        data, _ = raw(texts)
        in_word = ~is_ascii_whitespace(data[(data & 0xC0) != 0x80])
        deltas = np.zeros(len(in_word), np.int8)
        deltas[in_word] = raw(self._steps(words.dictionary).take(words.indices))[
            0
        ].view(np.int8)

        lengths = pc.utf8_length(texts).to_numpy()
        counts = np.cumsum(
            np.insert(deltas, lengths_to_offsets(lengths)[:-1], 0), dtype=np.int32
        )
        offsets = lengths_to_offsets(lengths + 1)
        counts -= np.repeat(counts[offsets[:-1]], lengths + 1)
        return to_list_array(counts, offsets)

    def _steps(self, words: pa.Array) -> pa.Array:
        """Return each word's per-character token count deltas as signed bytes."""
        needs_check = pc.match_substring_regex(
            words, "|".join([NON_LATIN_PATTERN, *map(re.escape, self.specials)])
        )
        checked_words = pa.array(
            map(self._normal_if_regular, words.filter(needs_check).to_pylist()),
            words.type,
        )
        normalized = pc.replace_with_mask(
            pc.utf8_lower(words), needs_check, checked_words
        )
        irregular_counts = map(
            self.irregular.counts, words.filter(normalized.is_null()).to_pylist()
        )
        irregular_deltas = pa.array(
            (np.diff(counts).astype(np.int8).tobytes() for counts in irregular_counts),
            pa.binary(),
        )
        return pc.replace_with_mask(
            self._regular_steps(normalized.fill_null("")),
            normalized.is_null(),
            irregular_deltas,
        )

    def _normal_if_regular(self, word: str) -> str | None:
        """Return the normalized word if it normalizes character by character and has no special token, else None."""
        normalized = self.normaliser.normalize_str(word)
        is_regular = len(normalized) == len(word) and unicodedata.is_normalized(
            "NFC", word
        )
        return (
            normalized
            if is_regular and not any(special in word for special in self.specials)
            else None
        )

    def _regular_steps(self, normalized: pa.Array) -> pa.Array:
        data, _ = raw(normalized)
        code_points, offsets = to_code_points(normalized)
        boundaries = self.pretokeniser.boundaries(code_points, offsets)
        byte_offsets = character_offsets(data)
        counts = self.merges.counts(data, byte_offsets[boundaries])[
            byte_offsets[1:] - 1
        ]
        previous_counts = np.append(0, counts)
        previous_counts[boundaries] = 0
        deltas = np.where(
            self.pretokeniser.classes.take(code_points) == SPACE,
            0,
            counts - previous_counts[:-1],
        )
        return to_binary_array(deltas.astype(np.int8), offsets)


def with_prefix_counts(docs: DataFrame, counter: PrefixTokenCounter) -> DataFrame:
    """Add or replace ``prefix_tokens``, where element i is the token count of the text's first i code points.

    Runs row by row, without a shuffle. A null or empty text gives ``[0]``, duplicate rows are counted independently,
    and an empty table stays empty. Runtime is linear in the text length, even for a single very long word.
    """
    return docs.withColumn(
        "prefix_tokens", map_texts(counter, "ARRAY<INT>", chunk_bytes=CHUNK_BYTES)
    )


def token_count(num_chars: Column | int | None = None) -> Column:
    """Return the token count of the whole text, or of its first ``num_chars`` code points if it has that many."""
    total = F.element_at("prefix_tokens", -1)
    if num_chars is None:
        return total
    return F.coalesce(
        F.get("prefix_tokens", F.greatest(F.lit(num_chars), F.lit(0))), total
    )


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix within the token budget.

    Counts are not monotonic (completing a word can lower them), so every prefix is checked.
    """
    valid_lengths = F.transform(
        "prefix_tokens",
        lambda num_tokens, length: F.when(num_tokens <= budget, length).otherwise(0),
    )
    return F.array_max(valid_lengths)


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    return F.left(whole_text(), max_prefix_length(budget))
