"""Tests for SpotSigs fingerprints and Jaccard similarity against reference sets of the word chains after stopwords."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm import queries, spotsigs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    edited,
    create_docs_df,
    prose,
)
from tests.support import read_rows, collect_rows, collect_sorted_tuples


def chains(text, length=2, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    content_words = [word for word in words if word not in spotsigs.COMMON_WORDS]
    segments, offset = [[None]], 0
    for word in words:
        (
            segments.append([word])
            if word in spotsigs.COMMON_WORDS
            else segments[-1].append(word)
        )
    for anchor, *segment in segments:
        use_fallback_anchors = (
            len(segments) == 1
            or len("".join(segment).encode()) > spotsigs.MAX_SPAN_LENGTH
        )
        for position, word in enumerate(
            [anchor, *segment * use_fallback_anchors], offset
        ):
            if position < len(content_words):
                signatures.add(
                    (
                        word,
                        *content_words[
                            position
                            + distance
                            - 1 : position
                            + length * distance : distance
                        ],
                    )
                )
        offset += len(segment)
    return signatures or ({" ".join(words)} if words else set())


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


CONTENT_WORDS = ["cat", "Été", "7", "dog,", "!!", "ж" * 20]
TEXT = st.lists(
    st.sampled_from([*spotsigs.COMMON_WORDS[::4], *CONTENT_WORDS * 4]), max_size=15
)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXT.map(" ".join), TEXT.map(" ".join), st.integers(1, 3), st.integers(1, 2))
def test_signatures_match_reference_chains(left, right, length, distance):
    values, offsets = spotsigs.SpotSigs(
        chain_length=length, spot_distance=distance
    ).signatures(pa.array([left, right]))
    a = chains(left, length, distance)
    b = chains(right, length, distance)
    assert (offsets.tolist(), len(set(values))) == (
        [0, len(a), len(a) + len(b)],
        len(a | b),
    )


def test_similarity_is_robust_to_page_boilerplate(spark):
    article = " ".join(prose(0, 200))
    pairs = [
        (article, f"Home | News | Contact {article.upper()} Login | Imprint"),
        (article, " ".join(prose(1, 200))),
    ]
    pairs += [
        (article, article[:600]),
        (None, ""),
        (None, article),
        ("the a", "the of"),
    ]
    pairs_df = spark.createDataFrame(pairs, "text STRING, other STRING").coalesce(1)
    similarity_df = pairs_df.select(
        "*", spotsigs.similarity_columns("text", ["other"]).alias("c")
    ).select("text", "other", "c.*")
    pruned_similarity = spotsigs.jaccard_similarity(
        spotsigs.fingerprint(), "other_fingerprint", at_least=0.8
    )
    results = collect_rows(similarity_df.withColumn("pruned", pruned_similarity))
    assert [row["near_other"] for row in results] == [
        jaccard(chains(a), chains(b)) for a, b in pairs
    ]
    assert [row["pruned"] for row in results] == [
        pytest.approx(0.95, abs=0.05),
        0,
        0,
        1,
        0,
        0,
    ]


def test_sample_document_similarities_match_reference_jaccard(spark, sample_folder):
    texts = [row["text"] for row in read_rows(sample_folder, "documents")]
    rows = [
        (a, a[: -(len(a) // 2)] + b[: len(a) // 2], b) for a, b in zip(texts[1:], texts)
    ]
    similarity_col = spotsigs.similarity_columns("text", ["edited", "next"]).alias("c")
    result_df = spark.createDataFrame(
        rows, "text STRING, edited STRING, next STRING"
    ).select(similarity_col)
    expected = [
        tuple(jaccard(chains(text), chains(other)) for other in others)
        for text, *others in rows
    ]
    assert (
        list(map(tuple, result_df.select("c.near_edited", "c.near_next").collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("letters", "gap"),
    [("абвгдежз", " "), ("山川田人口日月木", "。"), ("bcdfgkpq", " | ")],
)
def test_distinguishes_pages_with_same_heading_and_no_stopwords(spark, letters, gap):
    rng = random.Random(0)
    heading, body_a, body_b = (
        ["".join(rng.choices(letters, k=5)) for _ in range(size)]
        for size in (4, 500, 500)
    )
    pages = [
        heading + body_a,
        heading + body_b,
        heading + body_a[:250] + body_a[253:],
        heading + body_a[:3],
        heading + body_b[:3],
    ]
    clusters_df = spotsigs.similar_documents(
        create_docs_df(spark, [gap.join(page) for page in pages])
    )
    assert [
        component_id
        for _, component_id in collect_sorted_tuples(
            clusters_df, "doc_id", "component_id"
        )
    ] == [0, 1, 0, 3, 4]


def test_clusters_match_all_pairs_comparison(spark):
    texts = [
        " ".join(edited(prose(seed % 4, 100 + 30 * (seed % 4)), seed % 13, seed))
        for seed in range(150)
    ]
    texts += EDGE_CASE_TEXTS
    signature_sets = [chains(text) for text in texts]
    expected = [
        (doc_id, len(signature_sets[doc_id]), component_id)
        for doc_id, component_id in enumerate(
            find_connected_components(signature_sets, 80)
        )
    ]
    assert (
        collect_sorted_tuples(
            spotsigs.similar_documents(create_docs_df(spark, texts), block_sets=8)
        )
        == expected
    )


def test_report_matches_reference(spark, sample_folder):
    docs = sorted(read_rows(sample_folder, "documents"), key=lambda row: row["doc_id"])
    root_indices = find_connected_components([chains(row["text"]) for row in docs], 80)
    expected = [
        (row["doc_id"], docs[root_idx]["doc_id"])
        for row, root_idx in zip(docs, root_indices)
    ]
    assert (
        collect_sorted_tuples(
            queries.similar_pages(spark, sample_folder), "doc_id", "component_id"
        )
        == expected
    )
