"""Test that the q-gram filter finds every match a full alignment finds and that clean documents are retained."""

import random

import pyarrow as pa
import pytest

from stayline.llm import decontamination, qgram_search, queries
from stayline.llm.decontamination import (
    find_benchmark_matches,
    detect_contamination,
    drop_contaminated,
)
from stayline.llm.qgram_search import ProbeIndex, MatchTolerance
from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, prose
from tests.support import read_rows, collect_rows, collect_sorted_tuples


def distance(probe, text, semi_global):
    row = [0] * (len(text) + 1) if semi_global else list(range(len(text) + 1))
    for i, probe_char in enumerate(probe, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (probe_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if semi_global else row[-1]


def add_typos(text, num_edits, rng):
    """Apply random character edits to produce deliberately misspelled test data."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "c", text[pos] + "a"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    ("rate", "q", "hits_at_once"),
    [(0.1, 8, 1 << 18), (0.2, 4, 7), (0.3, 8, 50), (0.0, 3, 50)],
)
def test_search_matches_brute_force_alignment(monkeypatch, rate, q, hits_at_once):
    monkeypatch.setattr(qgram_search, "HITS_AT_ONCE", hits_at_once)
    monkeypatch.setattr(qgram_search, "ALIGNMENTS_AT_ONCE", 100)
    rng = random.Random(q)

    def random_text(length):
        return "".join(rng.choices("abc", k=length))

    items = [random_text(length) for length in (10, 13, 20, 29, 39)] + ["ab" * 8]
    texts = [
        random_text(n % 3 * 9)
        + add_typos(items[n % 6], n % 7, rng)
        + random_text(n % 4 * 5)
        for n in range(130)
    ] + [""]
    matches = ProbeIndex(pa.array(items), MatchTolerance(rate, 20, 10, q)).search(
        pa.array(texts)
    )
    distances = {
        (r, i): distance(item, text, True)
        for r, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert dict(zip(zip(matches["row"], matches["probe"]), matches["edits"])) == {
        (row, item): edits
        for (row, item), edits in distances.items()
        if edits <= rate * len(items[item]) + 1e-9
    }
    for row, item, edits, start, end in zip(*matches.values()):
        assert distance(items[item], texts[row][start:end], False) == edits


def test_matches_do_not_cross_document_boundaries():
    item = "the quick brown fox jumps over the lazy dog"
    assert not len(
        ProbeIndex(pa.array([item]), MatchTolerance()).search(
            pa.array([item[:20], item[20:]])
        )["row"]
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 300])
def test_detects_embedded_reformatted_and_partial_matches(spark, shard_bytes):
    item, other_item, filler = (" ".join(prose(seed, 40)) for seed in range(3))
    contaminated = [
        f"😀 {filler} {item} {filler}",
        item.upper().replace(" ", "!!\n"),
        add_typos(item, len(item) // 12, random.Random(0)),
        f"{filler} {item[40:170]}",
        f"{other_item} {item} " * 300,
    ]
    clean = [
        filler,
        " ".join(sorted(item.split())),
        f"{filler} {item[:40]}",
        "yes",
        *EDGE_CASE_TEXTS,
    ]
    benchmark = create_docs_df(
        spark, [item, item, other_item, None, "", "yes"], ids=[1, 1, None, 3, 4, 5]
    ).toDF("item_id", "text")
    docs = create_docs_df(spark, contaminated + clean)
    rows = collect_rows(
        detect_contamination(
            docs, benchmark, MatchTolerance(shortest_item=24), shard_bytes
        ).orderBy("doc_id")
    )
    assert [row["contaminated"] for row in rows] == [True] * len(contaminated) + [
        False
    ] * len(clean)
    expected_span = {"start": len(filler) + 3, "end": len(filler + item) + 3}
    assert rows[0]["matches"] == [
        {"item_id": 1, **expected_span, "edits": 0, "items": 1}
    ]
    assert [match["item_id"] for match in rows[4]["matches"]] == [None, 1]


def test_detects_short_benchmark_items(spark):
    items = ["Who wrote Hamlet?", "中国的首都是哪一座城市？", "7", "?!"]
    docs = create_docs_df(
        spark,
        [
            "So, who wrote Hamlet, then?",
            "请问中国的首都是哪一座城市呢",
            "7 seas",
            "Who wrote it?!",
        ],
    )
    result_df = detect_contamination(
        docs, create_docs_df(spark, items).toDF("item_id", "text")
    )
    assert collect_sorted_tuples(result_df, "doc_id", "matches.item_id") == [
        (0, [0]),
        (1, [1]),
        (2, [2]),
        (3, []),
    ]


def test_shared_prompt_is_reported_separately_without_per_item_fanout(spark):
    prompt = "Read the following question with care, think step by step, and then answer with a single letter only."
    items = [f"{prompt} {' '.join(prose(seed, 6 + seed % 20))}" for seed in range(2000)]
    docs = create_docs_df(
        spark,
        [f"{prompt} {' '.join(prose(5000 + n, 30))}" for n in range(20)] + [items[77]],
    )
    benchmark = create_docs_df(spark, items).toDF("item_id", "text")
    small_count, large_count = (
        find_benchmark_matches(docs, benchmark.filter(f"item_id < {size}"))[1]
        for size in (200, 2000)
    )
    assert large_count < 2 * small_count and large_count < 10 * docs.count()

    result_df = detect_contamination(docs, benchmark).selectExpr(
        "doc_id", "matches.item_id", "size(prompts) > 0"
    )
    assert collect_sorted_tuples(result_df) == [(n, [], True) for n in range(20)] + [
        (20, [77], True)
    ]
    assert [
        drop_contaminated(docs, benchmark, prompts_too=include_prompts).count()
        for include_prompts in (False, True)
    ] == [20, 0]


@pytest.mark.parametrize(("scan_bytes", "scans"), [(10**6, 1), (6000, 2)])
def test_shards_share_corpus_scans(spark, monkeypatch, scan_bytes, scans):
    monkeypatch.setattr(decontamination, "SCAN_BYTES", scan_bytes)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_docs_df(spark, [prose(seed, 30) for seed in range(40)])
    benchmark = docs.filter("doc_id >= 10").toDF("item_id", "text")
    matches_df, _ = find_benchmark_matches(
        docs.mapInArrow(count_rows, docs.schema), benchmark, shard_bytes=500
    )
    assert (
        set(collect_sorted_tuples(matches_df, "doc_key", "item_id"))
        == {(n, n) for n in range(10, 40)}
        and rows_read.value == 40 * scans
    )


def test_drop_contaminated_handles_null_ids_and_empty_benchmark(spark):
    item = " ".join(prose(0, 30))
    docs = create_docs_df(
        spark, [item, "clean", item, item, None], ids=[None, None, 1, 1, 2]
    )
    benchmark = create_docs_df(spark, [item]).toDF("item_id", "text")
    assert collect_sorted_tuples(drop_contaminated(docs, benchmark)) == [
        (None, "clean"),
        (2, None),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5


def test_report_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_folder
):
    items = [row["text"].upper() for row in read_rows(sample_folder, "benchmark")]
    docs = read_rows(sample_folder, "documents")
    expected = [
        (row["doc_id"], any(item in row["text"].upper() for item in items))
        for row in docs
    ]
    report = queries.benchmark_contamination(spark, sample_folder)
    assert collect_sorted_tuples(report, "doc_id", "contaminated") == sorted(expected)
