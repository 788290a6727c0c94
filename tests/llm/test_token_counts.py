"""Tests that precomputed prefix token counts match encoding each prefix separately."""

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayline.llm import queries, token_counts
from stayline.llm.corpus import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    create_docs_df,
    prose,
)
from tests.support import assert_rows, read_rows, collect_rows


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixTokenCounter(read_tokenizer(queries.WORD_BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(queries.WORD_BPE_FILE))


def count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def count_tokens_per_prefix(tokenizer, text):
    return [count(tokenizer, text[:length]) for length in range(len(text) + 1)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_prefix_counts_match_reference_tokenizer(counter, library, texts):
    assert counter(pa.array(texts)).to_pylist() == [
        count_tokens_per_prefix(library, text) for text in texts
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "unbelievable",
        "漢字",
        "!?",
        "e\N{COMBINING ACUTE ACCENT}",
        "x<|startoftext|>",
    ],
)
def test_prefix_counts_for_long_word(counter, library, unit):
    text = (unit * 300)[:300]
    assert counter(pa.array([text])).to_pylist() == [
        count_tokens_per_prefix(library, text)
    ]


COMBINING_MARKS = [
    *map(
        chr,
        (
            0x300,
            0x301,
            0x313,
            0x323,
            0x334,
            0x344,
            0x345,
            0x64B,
            0x651,
            0xE48,
            0x1DF6,
            0xFE20,
            0x1D165,
        ),
    )
]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([*COMBINING_MARKS, *COMBINING_MARKS, *"aωİ's!1"]),
            st.integers(1, 9),
        ),
        max_size=12,
    )
)
def test_prefix_counts_for_long_runs_of_combining_marks(counter, library, runs):
    text = "".join(character * run_length for character, run_length in runs)
    assert counter(pa.array([text])).to_pylist() == [
        count_tokens_per_prefix(library, text)
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "unbelievab",
        "!?",
        "".join(COMBINING_MARKS[:4]),
        "\N{COMBINING LIGATURE LEFT HALF}",
    ],
)
def test_counts_text_without_whitespace_in_linear_time(counter, library, unit):
    text = "İ" + unit * (200_000 // len(unit))
    start_time = time.process_time()
    assert counter(pa.array([text]))[0][-1].as_py() == count(library, text)
    assert time.process_time() - start_time < 60


def test_counts_every_vocabulary_token_mid_word_and_at_word_end(counter, library):
    words = [
        token.removesuffix("</w>") + suffix
        for token in library.get_vocab()
        for suffix in ("", "q")
    ]
    assert [counts[-1] for counts in counter(pa.array(words)).to_pylist()] == [
        count(library, word) for word in words
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        token_counts.PrefixTokenCounter(read_tokenizer("byte_bpe_50k.json"))


def test_token_count_and_truncation_use_precomputed_prefix_counts(
    spark, counter, library
):
    short_texts = [
        " ".join(prose(1, 12)),
        "we're internationally misunderstood",
        "word " * 9,
    ]
    result_df = token_counts.with_prefix_counts(
        create_docs_df(spark, EDGE_CASE_TEXTS + short_texts), counter
    ).select(
        "text",
        token_counts.token_count().alias("whole"),
        token_counts.token_count(8).alias("first_eight"),
        token_counts.truncate_to_budget(3).alias("fitting"),
    )
    for row in collect_rows(result_df):
        text = row["text"] or ""
        assert (row["whole"], row["first_eight"]) == (
            count(library, text),
            count(library, text[:8]),
        )
        max_prefix_length = max(
            length
            for length, num_tokens in enumerate(
                count_tokens_per_prefix(library, text[:200])
            )
            if num_tokens <= 3
        )
        assert row["fitting"] == text[:max_prefix_length]


def test_report_matches_reference(spark, sample_folder, library):
    expected = [
        row
        | {
            "n_bytes": len(row["text"].encode()),
            "n_tokens": num_tokens,
            "over_limit": num_tokens > 2048,
        }
        for row in read_rows(sample_folder, "documents")
        for num_tokens in [count(library, row["text"])]
    ]
    report_df = queries.token_budget(spark, sample_folder)
    assert report_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert_rows(report_df, expected)
