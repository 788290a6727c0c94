"""Tests for the FM-index and exact substring deduplication against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm import passages, plain_sql, queries, substrings
from stayline.llm.arrays import lengths_to_offsets
from stayline.llm.fm_index import FMIndex
from stayline.llm.substrings import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    create_docs_df,
    prose,
    run_duckdb_query,
    split_words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows,
    collect_rows,
    collect_sorted_tuples,
)

SEQUENCES = st.lists(st.text("0001123", max_size=20), min_size=1, max_size=6)


def to_ragged_array(sequences):
    return np.array(list(map(int, "".join(sequences))), np.int32), lengths_to_offsets(
        list(map(len, sequences))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics(indexed_texts, query_texts, min_occurrences):
    def has_min_occurrences(substring):
        return (
            sum(
                text.startswith(substring, position)
                for text in indexed_texts
                for position in range(len(text))
            )
            >= min_occurrences
        )

    indexed_texts = [*indexed_texts, "0123"]
    expected = [
        sum(
            has_min_occurrences(query[start:end])
            for end in range(start + 1, len(query) + 1)
        )
        for query in query_texts
        for start in range(len(query))
    ]
    index = FMIndex(*to_ragged_array(indexed_texts))
    assert (
        index.matching_statistics(
            *to_ragged_array(query_texts), np.full(len(query_texts), min_occurrences)
        ).tolist()
        == expected
    )


def test_wavelet_tree_size_is_within_one_bit_per_word_of_entropy():
    _, words, counts = np.unique(
        np.random.default_rng(0).zipf(1.3, 100_000),
        return_inverse=True,
        return_counts=True,
    )
    tree = FMIndex(words, np.arange(0, len(words) + 1, 1000)).tree
    entropy = -(counts * np.log2(counts / len(words))).sum()
    assert sum(64 * len(level.words) for level in tree.levels) < entropy + len(words)


def remove_repeated_spans_reference(texts, width):
    word_lists = [split_words(text) for text in texts]
    window_counts = Counter(
        tuple(words[start : start + width])
        for words in word_lists
        for start in range(len(words) - width + 1)
    )
    for words in word_lists:
        repeat_starts = [
            start
            for start in range(len(words) - width + 1)
            if window_counts[tuple(words[start : start + width])] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(width)
        }
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def corpus(width):
    rng = random.Random(0)
    shared_passage = prose(0, 3 * width)
    self_repeated_passage = prose(1, width + 2)
    texts = [
        prose(100 + n, n % 20)
        + shared_passage[: width - 3 + n % 7]
        + prose(300 + n, n % 15)
        for n in range(70)
    ]
    texts += [edited(shared_passage, n % 3, n) for n in range(20)]
    texts += [
        self_repeated_passage + ["between"] + self_repeated_passage,
        ["once"] * width,
        ["twice"] * (width + 1),
        ["ping", "pong"] * width,
    ]
    texts += [rng.choices("ab", k=300), prose(2, width - 1), prose(2, width - 1)]
    return [
        "".join(rng.choice([" ", " ", "\n", "\t\x0b "]) + word for word in words)
        for words in texts
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(("width", "limit"), [(35, 100_000), (35, 8), (12, 8), (1, 8)])
def test_removal_matches_brute_force_window_counts(
    spark, group_limit, monkeypatch, width, limit
):
    group_limit(limit)
    monkeypatch.setattr(passages, "SHARD_WORDS", 2000)
    texts = corpus(width)
    rows = sorted(
        collect_rows(remove_repeats(create_docs_df(spark, texts), width)),
        key=lambda row: row["doc_id"],
    )
    for text, row, expected_words in zip(
        texts, rows, remove_repeated_spans_reference(texts, width), strict=True
    ):
        assert (split_words(row["kept_text"]), row["n_words"]) == (
            expected_words,
            len(split_words(text)),
        )
        assert row["n_removed"] == row["n_words"] - len(expected_words)
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed"]
        )


def test_index_finds_duplicates_exceeding_shard_capacity(
    spark, group_limit, monkeypatch
):
    group_limit(20)
    count_windows = substrings._count_windows
    monkeypatch.setattr(
        substrings, "_count_windows", lambda *args: count_windows(*args).limit(0)
    )
    boilerplate = prose(0, 60)
    texts = [
        *[boilerplate] * 300,
        prose(1, 50) + boilerplate[10:50] + prose(2, 50),
        boilerplate[:34] + prose(3, 50),
        prose(4, 80),
    ]
    texts = list(map(" ".join, texts))
    cleaned_rows = collect_sorted_tuples(
        remove_repeats(create_docs_df(spark, texts)), "doc_id", "kept_text"
    )
    assert [split_words(text) for _, text in cleaned_rows] == list(
        remove_repeated_spans_reference(texts, 35)
    )


def test_frequent_passages_are_extracted_once_even_with_skewed_anchors(
    spark, group_limit, plan, request
):
    group_limit(8)
    request.getfixturevalue("settings")(NO_BROADCAST_CONF)
    cleaned_df = remove_repeats(create_docs_df(spark, corpus(35)))
    assert cleaned_df.collect()
    # One of the two `cut` plan nodes handles the remaining anchors.
    assert plan(cleaned_df).count("MapInArrow cut") == 2


def test_preserves_whitespace_and_allows_null_or_duplicate_ids(spark):
    texts = ["Title\n\na b\nc d end.\n", "x a b c", "p q r", "p q r", "A B C"]
    cleaned_df = remove_repeats(
        create_docs_df(spark, texts, ids=[1, 1, 2, 2, None]), window_words=3
    )
    expected = [(None, "A B C"), (1, "Title\n\nd end.\n"), (1, "x "), (2, ""), (2, "")]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "kept_text") == expected


def test_report_matches_reference_sql(spark, sample_folder):
    report_df = queries.repeated_passages(spark, sample_folder)
    assert report_df.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert_rows(
        report_df, run_duckdb_query(sample_folder, plain_sql.REPEATED_PASSAGES_SQL)
    )
