"""Test token alignment against a byte-by-byte reference built from both tokenizer libraries' full-text output."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stayline.llm import alignment, diagonal_runs, encoders, queries
from stayline.llm.corpus import read_tokenizer, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    create_docs_df,
    prose,
    sha256,
)
from tests.support import assert_rows, read_rows, collect_rows

WHITESPACE_TEXTS = [
    " ",
    "  ",
    "a ",
    " a",
    "a  b ",
    "a" + " " * 40 + "b",
    "a　 b",
    "a\n \n b",
    "a \n",
    "a▁ b",
    "▁",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=seed % 40))
    for seed in range(400)
]


@pytest.fixture(scope="module")
def aligner():
    return queries.load_byte_piece_aligner()


@pytest.fixture(scope="module")
def plain_alignment():
    tokenizer_a = Tokenizer.from_str(read_tokenizer(queries.BYTE_BPE_JSON_FILE))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(queries.PIECE_BPE_FILE))
    )

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        a_ids, b_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            a_ids, b_ids = [], []
        byte_to_a = [
            index
            for index, token_id in enumerate(a_ids)
            for _ in tokenizer_a.id_to_token(token_id)
        ] + [None]
        byte_to_b = [
            index
            for index, token_id in enumerate(b_ids)
            for _ in get_piece_bytes(token_id)
        ] + [None]
        shared_bytes = Counter(zip(byte_to_a[:-1], byte_to_b))
        groups = [
            {
                "a_end": byte_to_a[offset] + 1,
                "b_end": byte_to_b[offset] + 1,
                "byte_end": offset,
            }
            for offset in range(len(byte_to_a) - 1)
            if byte_to_a[offset] != byte_to_a[offset + 1]
            and byte_to_b[offset] != byte_to_b[offset + 1]
        ]
        notation = ";".join(
            "|".join(
                ",".join(map(str, ids[prev[key] : curr[key]]))
                for ids, key in ((a_ids, "a_end"), (b_ids, "b_end"))
            )
            for prev, curr in pairwise([{"a_end": 0, "b_end": 0}, *groups])
        )
        links = [
            {"a": i, "b": j, "shared_bytes": size}
            for (i, j), size in shared_bytes.items()
        ]
        counts = {
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": len(links),
        }
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "groups": groups,
            "links": links,
            "notation": notation,
        } | counts

    return align_text


def add_support_counts(rows: list[dict]) -> list[dict]:
    pairs_by_row = [
        [(row["a_ids"][link["a"]], row["b_ids"][link["b"]]) for link in row["links"]]
        for row in rows
    ]
    counts = Counter(pair for pairs in pairs_by_row for pair in pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        row
        | {
            "n_best": sum(counts[p] == max_counts[p[1]] for p in pairs),
            "count_sum": sum(map(counts.get, pairs)),
        }
        for row, pairs in zip(rows, pairs_by_row)
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from(["both", "both", "a", "b"]), st.integers(1, 150)),
        max_size=12,
    )
)
def test_run_skipping_finds_every_overlap(runs):
    boundary_sides = [side for side, length in runs for _ in range(length)] + ["both"]
    a_ends, b_ends = (
        np.flatnonzero(np.isin(boundary_sides, ["both", side])) + 1 for side in "ab"
    )
    for actual, ends, other_ends in zip(
        diagonal_runs.overlaps(a_ends, b_ends), (a_ends, b_ends), (b_ends, a_ends)
    ):
        assert actual.closes.tolist() == np.isin(ends, other_ends).tolist()
        expected_links = [
            1 + np.count_nonzero((start < other_ends) & (other_ends < end))
            for start, end in pairwise([0, *ends])
        ]
        assert actual.links.tolist() == expected_links


def test_irregular_groups_that_cancel_out_are_not_skipped():
    a_ends, b_ends = (
        np.array(list(accumulate(widths)))
        for widths in ([1, 1, 1, 1, 1, 2, 1], [1, 1, 1, 2, 1, 1, 1])
    )
    a, b = diagonal_runs.overlaps(a_ends, b_ends)
    assert (a.links.tolist(), b.links.tolist()) == (
        [1, 1, 1, 1, 1, 2, 1],
        [1, 1, 1, 2, 1, 1, 1],
    )


def test_all_fields_match_reference_alignment(spark, aligner, plain_alignment):
    texts = [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_TEXTS,
        *RANDOM_TEXTS,
        "<s> </s><unk> <0x41> <|endoftext|>",
        "漢字" * 20_000,
    ]
    for row in collect_rows(
        alignment.align(create_docs_df(spark, texts), aligner, list(alignment.FIELDS))
    ):
        text = texts[row.pop("doc_id")]
        assert row == {"text": text} | plain_alignment(text), repr(text)


def test_lossy_tokenization_yields_no_tokens(spark, aligner):
    rows = collect_rows(
        alignment.align(
            create_docs_df(spark, ["low ▁ line"]), aligner, ["n_a", "n_b", "notation"]
        )
    )
    assert [(row["n_a"], row["n_b"], row["notation"]) for row in rows] == [(0, 0, "")]


@pytest.mark.parametrize("common_pairs", [10**6, 40, 0])
def test_link_support_is_independent_of_common_pairs_limit(
    spark, aligner, plain_alignment, common_pairs
):
    texts = [
        None,
        "",
        *RANDOM_TEXTS[:60],
        *[" ".join(prose(seed % 4, 80)) for seed in range(9)],
    ]
    expected = add_support_counts(
        [{"doc_id": n} | plain_alignment(text) for n, text in enumerate(texts)]
    )
    assert_rows(
        alignment.compute_link_support(
            create_docs_df(spark, texts), aligner, common_pairs=common_pairs
        ),
        expected,
    )


def test_report_matches_reference_on_sample_corpus(
    spark, sample_folder, plain_alignment
):
    expected = add_support_counts(
        [
            row | plain_alignment(row["text"])
            for row in read_rows(sample_folder, "documents")
        ]
    )
    expected_with_digests = [
        row | {"groups_sha256": row["notation"] and sha256(row["notation"])}
        for row in expected
    ]
    assert_rows(
        queries.tokenizer_alignment(spark, sample_folder), expected_with_digests
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        encoders.load_byte_level_bpe(read_tokenizer(queries.WORD_BPE_FILE))
