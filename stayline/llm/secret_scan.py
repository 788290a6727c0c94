"""Detect passwords, keys and tokens with regex rules, plus a conditional random field (CRF) for what they miss.

The tagger uses each token's shape, its neighbouring words and document-level statistics to assign a BIO tag
(begin, inside or outside a secret). Pass a scanner to ``spans.with_spans`` or ``spans.redact``.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from stayline.llm.arrays import (
    GOLDEN_GAMMA,
    Runs,
    change_mask,
    hash_slices,
    lengths_to_offsets,
    offsets_to_row_ids,
    sum_rows,
)
from stayline.llm.batches import built_once, raw
from stayline.llm.characters import build_byte_table, character_offsets
from stayline.llm.crf import BEGIN, FEATURE_BITS, INSIDE, OUTSIDE, ChainModel, fit_crf
from stayline.llm.secret_examples import generate_synthetic_examples
from stayline.llm.spans import Rule, Span, filter_uncovered_spans, match_rules

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = (
    Rule(
        "assign",
        f"(?i){ASSIGNMENT_PATTERN}",
        f"(?ai){ASSIGNMENT_PATTERN}",
        lambda match: len(match[2]) >= 12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14}", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16}", "[0-9a-f]{16,}"),
)
TAGGED_KIND = "tagged"
TEMPLATE_BITS = FEATURE_BITS - 4

BLANK, WORD, JOINER, SIGN = range(4)
LOWER = 1
UPPER = 2
DIGIT = 4
NOT_HEX = 8
NOT_ASCII = 16
LENGTH_BUCKETS = np.searchsorted(
    [2, 3, 4, 5, 7, 9, 12, 13, 16, 20, 24, 32, 36, 37, 48], np.arange(49), "right"
)

CHAR_CLASSES = build_byte_table(
    {
        rb"[A-Za-z0-9\x80-\xff]": WORD,
        rb"[+/_.=-]": JOINER,
        rb"[^\w\s\x80-\xff+/.=-]": SIGN,
    }
)
CHAR_FLAGS = build_byte_table(
    {
        b"[a-z]": LOWER,
        b"[A-Z]": UPPER,
        b"[0-9]": DIGIT,
        b"[g-zG-Z]": NOT_HEX,
        b"[\x80-\xff]": NOT_ASCII,
    }
)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """Tokenize into alphanumeric runs, runs of joiners (symbols that connect parts of a key) and single symbols."""
    char_classes = CHAR_CLASSES.take(data)
    is_boundary = np.append(change_mask(char_classes) | (char_classes == SIGN), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = char_classes[boundaries[:-1]] != BLANK
    starts = boundaries[:-1][is_token]
    return Runs(starts, boundaries[1:][is_token], np.searchsorted(starts, offsets))


def _compute_token_shapes(
    flags: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the character flags, their transition rate (high in random strings) and the length bucket into an integer."""
    return (
        flags.astype(np.int64) << 3 | 6 * transitions // lengths
    ) << 4 | LENGTH_BUCKETS.take(lengths, mode="clip")


def _extract_features(
    data: np.ndarray, offsets: np.ndarray, tokens: Runs
) -> np.ndarray:
    """Return one row of hashed features per feature template. Features never cross text boundaries."""
    starts = tokens.starts
    ends = tokens.ends
    row_ids = offsets_to_row_ids(tokens.offsets)
    byte_flags = CHAR_FLAGS.take(data)
    token_class = CHAR_CLASSES[data[starts]]
    is_transition = change_mask(byte_flags & (LOWER | UPPER | DIGIT)) & (
        byte_flags != 0
    )
    is_transition[starts] = False
    flags = np.bitwise_or.reduceat(byte_flags, starts)
    transitions = sum_rows(is_transition, np.append(starts, len(data)))
    is_adjacent = ~change_mask(row_ids) & (starts == np.append(0, ends[:-1]))
    shape = (
        _compute_token_shapes(flags, transitions, ends - starts) << 3
        | token_class << 1
        | is_adjacent
    )
    word_hash = (
        hash_slices(data | (byte_flags & UPPER) << 4, starts, ends).view(np.int64)
        ^ is_adjacent
    )
    prefix_hash = hash_slices(data, starts, np.minimum(ends, starts + 3)).view(
        np.int64
    ) ^ (ends - starts >= 16)

    # A compound is a run of adjacent words and joiners, such as a path, a dotted name or a prefixed key.
    is_continuation = (
        is_adjacent
        & (token_class != SIGN)
        & (np.append(SIGN, token_class[:-1]) != SIGN)
    )
    compound_offsets = np.flatnonzero(np.append(~is_continuation, True))
    compound_stats = (
        np.bitwise_or.reduceat(flags, compound_offsets[:-1]),
        sum_rows(transitions, compound_offsets),
        sum_rows(ends - starts, compound_offsets),
    )
    compound_shape = (
        np.repeat(_compute_token_shapes(*compound_stats), np.diff(compound_offsets))
        << 3
        | token_class << 1
        | is_continuation
    )
    compound_start = np.repeat(compound_offsets[:-1], np.diff(compound_offsets))

    # Document-level features: the density of symbols, digits and line breaks.
    masks = (
        token_class != WORD,
        flags & DIGIT != 0,
        (data[starts - 1] == ord("\n")) & (starts > offsets[row_ids]),
    )
    densities = (
        sum_rows(mask, tokens.offsets) / np.maximum(np.diff(tokens.offsets), 1)
        for mask in masks
    )
    doc_profile = sum(
        np.searchsorted([0.03, 0.1, 0.3], density) << 2 * i
        for i, density in enumerate(densities)
    )[row_ids]

    padded_idx = np.arange(len(row_ids)) + 4 * (row_ids + 1)
    padded_words, padded_shapes = np.zeros(
        (2, len(row_ids) + 4 * len(offsets)), np.int64
    )
    padded_words[padded_idx], padded_shapes[padded_idx] = word_hash, shape
    templates = [
        shape,
        compound_shape,
        word_hash,
        prefix_hash,
        prefix_hash[compound_start] ^ is_continuation << 1,
        doc_profile << 8 | compound_shape >> 10 << 1 | is_continuation,
        *(
            padded_words[padded_idx[compound_start] - distance] ^ is_continuation << 1
            for distance in (1, 2, 3)
        ),
        *(padded_words[padded_idx + distance] for distance in (-2, -1, 1)),
        *(padded_shapes[padded_idx + distance] for distance in (-2, 2)),
    ]
    # Each template hashes into its own range, so a rare word cannot collide with a predictive shape and share its weight.
    features = np.empty((len(templates), len(row_ids)), np.int32)
    for template_id, values in enumerate(templates):
        features[template_id] = (
            values.view(np.uint64) * GOLDEN_GAMMA >> 64 - TEMPLATE_BITS
            | template_id << TEMPLATE_BITS
        )
    return features


class SecretScanner:
    """Scanner that returns the rule matches plus any tagger spans not contained in one of them."""

    kinds = (*(rule.kind for rule in RULES), TAGGED_KIND)

    def __init__(self, model: ChainModel):
        self.model = model

    def __call__(self, texts: pa.Array) -> list[list[Span]]:
        results = zip(match_rules(RULES, texts), self.tag(texts))
        return [
            (
                [*rule_spans, *filter_uncovered_spans(rule_spans, crf_spans)]
                if crf_spans
                else rule_spans
            )
            for rule_spans, crf_spans in results
        ]

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans predicted by the CRF tagger alone."""
        data, offsets = raw(texts)
        tokens = _tokens(data, offsets)
        spans = [[] for _ in range(len(texts))]
        if not len(tokens.starts):
            return spans
        sequence_starts = tokens.offsets[tokens.offsets < len(tokens.starts)]
        tags = self.model.viterbi(
            _extract_features(data, offsets, tokens), sequence_starts
        )
        is_continuation = np.append(
            (tags == INSIDE) & (np.append(OUTSIDE, tags[:-1]) != OUTSIDE), False
        )
        is_continuation[sequence_starts] = False
        starts = tokens.starts[(tags != OUTSIDE) & ~is_continuation[:-1]]
        ends = tokens.ends[(tags != OUTSIDE) & ~is_continuation[1:]]

        rows = np.searchsorted(offsets, starts, "right") - 1
        text_starts, starts, ends = np.searchsorted(
            character_offsets(data), [offsets[rows], starts, ends]
        )
        for row, start, end in zip(
            rows, (starts - text_starts).tolist(), (ends - text_starts).tolist()
        ):
            spans[row].append(Span(TAGGED_KIND, start, end, plain=False))
        return spans


def fit_secret_scanner(
    examples: Iterable[tuple[str, list[tuple[int, int]]]],
) -> SecretScanner:
    """Train a scanner on texts labelled with the code point ranges of their secrets."""
    texts, spans_per_text = zip(*examples)
    data, offsets = raw(pa.array(texts, pa.string()))
    tokens = _tokens(data, offsets)
    char_offsets = character_offsets(data)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_start, spans in zip(
        lengths_to_offsets([len(text) for text in texts]), spans_per_text
    ):
        for start, end in spans:
            start_token, end_token = np.searchsorted(
                tokens.ends,
                char_offsets[[text_start + start, text_start + end]],
                "right",
            )
            tags[start_token:end_token] = [
                BEGIN,
                *[INSIDE] * (end_token - start_token),
            ][:-1]
    return SecretScanner(fit_crf(_extract_features(data, offsets, tokens), tags))


@built_once
def bootstrap_secret_scanner() -> SecretScanner:
    """Train a scanner on synthetic data only: random secrets and hard negatives inserted into random prose.

    No corpus text is used. Its secrets are unlabelled, so the more often one had leaked, the more strongly the
    model would learn it as a negative.
    """
    return fit_secret_scanner(generate_synthetic_examples(()))
