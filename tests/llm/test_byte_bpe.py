"""Test that byte-level BPE encoding matches tiktoken and that decoding is lossless."""

from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm import byte_bpe, queries
from stayline.llm.batches import to_code_points
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    create_docs_df,
    sha256,
)
from tests.support import assert_rows, read_rows, collect_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_byte_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_pieces_and_token_ids_match_reference(vocabulary, library, texts):
    boundaries = vocabulary.pretokeniser.boundaries(*to_code_points(pa.array(texts)))
    pieces = ["".join(texts)[start:end] for start, end in pairwise(boundaries)]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_encoding_matches_tiktoken_across_unicode_scripts(vocabulary, library):
    text = "".join(
        f"s{chr(code_point)}1"
        for code_point in range(0, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        library.encode_ordinary(text)
    ]


def test_encodes_long_pieces_under_constant_cache_eviction(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 0)
    for text in (
        unit * repeats
        for unit in ("a", " ", "é漢", "=-", "0123")
        for repeats in (15, 17, 127, 129, 3001)
    ):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_decode_raises_on_unknown_token_id(vocabulary):
    for ids in ([None], [vocabulary.size], [-1]):
        with pytest.raises((ValueError, IndexError)):
            vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    docs = create_docs_df(spark, EDGE_CASE_TEXTS)
    for row in collect_rows(byte_bpe.round_trip(docs, vocabulary)):
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
        assert row["token_ends"] == list(
            accumulate(map(len, library.decode_tokens_bytes(row["token_ids"])))
        )

    encoded_df = byte_bpe.encode(docs, vocabulary).selectExpr(
        "text", "nvl2(text, token_ids, NULL) AS ids"
    )
    for row in collect_rows(
        encoded_df.withColumn("decoded", byte_bpe.decode("ids", vocabulary))
    ):
        assert row["decoded"] == (row["text"] or "").encode()


def test_report_matches_tiktoken(spark, sample_folder, library):
    expected = []
    for row in read_rows(sample_folder, "documents"):
        ids = library.encode_ordinary(row["text"])
        digests = {
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(row["text"]),
        }
        expected.append(row | digests | {"n_tokens": len(ids)})
    report = queries.byte_bpe_round_trip(spark, sample_folder)
    assert report.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert_rows(report, expected)
