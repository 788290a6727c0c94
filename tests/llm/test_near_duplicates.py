"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import plain_sql, queries
from stayline.llm.bottom_k import BottomK, drop_near_duplicates, near_duplicates
from stayline.llm.set_links import assign_cell_blocks, build_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    edited,
    create_docs_df,
    prose,
    run_duckdb_query,
    split_words,
)
from tests.support import assert_rows, collect_sorted_tuples


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def make_near_duplicate_texts():
    base = prose(0, 150)
    boilerplate = prose(1, 60)
    edit_chain = [prose(2, 120)]
    for step in range(25):
        edit_chain.append(edited(edit_chain[-1], 2, step))
    distinct_words = [f"w{n}" for n in range(104)]
    word_lists = [
        *(edited(base, seed % 9, seed) for seed in range(160)),
        *(boilerplate + prose(100 + seed, seed) for seed in range(60)),
        *(
            edited(prose(200 + seed // 3, 40 + seed // 3 * 20), seed % 5, seed)
            for seed in range(60)
        ),
        *edit_chain,
        # Boundary cases: exactly at the similarity threshold, and one shingle below it.
        *(distinct_words, distinct_words[:84], distinct_words[21:]),
    ]
    return [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        "ONE",
        "One\ttwo",
        "one  two ",
        "É",
        "é",
        " ".join(base).upper(),
    ]


@pytest.mark.parametrize(("block_sets", "limit"), [(512, 100_000), (8, 100)])
def test_clusters_match_all_pairs_comparison(spark, group_limit, block_sets, limit):
    group_limit(limit)
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text) for text in texts]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(
            find_connected_components(shingle_sets, 80)
        )
    ]
    assert (
        collect_sorted_tuples(
            near_duplicates(create_docs_df(spark, texts), block_sets=block_sets)
        )
        == expected
    )


def test_salting_exact_duplicates_and_empty_texts_preserves_clusters(
    spark, group_limit
):
    group_limit(20)
    duplicated_words = prose(0, 100)
    texts = [
        *[duplicated_words] * 100,
        *[None, ""] * 50,
        [*duplicated_words, "more"],
        prose(1, 100),
    ]
    clusters = collect_sorted_tuples(
        near_duplicates(create_docs_df(spark, texts)), "doc_id", "component_id"
    )
    assert clusters == list(enumerate([*[0] * 100, *range(100, 200), 0, 201]))


@pytest.mark.parametrize("strays", [3, 45])
def test_tiles_pair_unmatched_docs_with_all_members_without_full_self_join(
    spark, strays
):
    members_df = spark.range(2000).selectExpr(
        "7L AS hub", "id AS doc_id", "100 AS size"
    )
    doc_ids_by_tile = defaultdict(list)
    for tile, doc_id in collect_sorted_tuples(
        build_tiles(
            assign_cell_blocks(members_df, 20, settled=f"doc_id >= {strays}")[0]
        ),
        "tile",
        "doc_id",
    ):
        doc_ids_by_tile[tile].append(doc_id)
    candidate_pairs = {
        pair
        for ids in doc_ids_by_tile.values()
        for pair in combinations(sorted(ids), 2)
    }
    assert candidate_pairs >= {
        (unmatched_id, other_id)
        for unmatched_id in range(strays)
        for other_id in range(unmatched_id + 1, 2000)
    }
    assert sum(map(len, doc_ids_by_tile.values())) <= 2 * 2000 * (strays // 20 + 1)


def test_union_sketch_filters_out_only_dissimilar_sets():
    base, bottom_k = prose(0, 2000), BottomK()
    texts = [
        base,
        edited(base, 40, 1),
        base[:1650],
        base[:300] + prose(1, 1700),
        prose(2, 2000),
    ]
    is_candidate = bottom_k.screen(*bottom_k.shingles(pa.array(map(" ".join, texts))))
    assert is_candidate(0, np.arange(1, 5)).tolist() == [True, True, False, False]


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_ids(spark):
    a = " ".join(prose(0, 50))
    b = " ".join(prose(1, 50))
    docs = create_docs_df(
        spark,
        [a, a, a + " more", b, b, None, None, a],
        ids=[-5, -5, 2**62, 7, 8, 9, 10, None],
    )
    deduplicated_df = drop_near_duplicates(
        docs.selectExpr("'x' AS kept", "text", "doc_id", "map('a', 1) AS `odd.name`")
    )
    assert deduplicated_df.columns == ["kept", "text", "doc_id", "odd.name"]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, a),
        (-5, a),
        (7, b),
        (9, None),
        (10, None),
    ]


def test_report_matches_reference_sql(spark, sample_folder):
    report_df = queries.near_duplicates(spark, sample_folder)
    assert report_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_rows(
        report_df, run_duckdb_query(sample_folder, plain_sql.NEAR_DUPLICATES_SQL)
    )
