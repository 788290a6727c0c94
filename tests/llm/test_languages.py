"""Tests for language identification against a grid search, texts of known composition and held-out documents.

The three languages used here are synthetic.
"""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayline.llm import languages, mixtures, queries
from tests.llm.support import create_docs_df
from tests.support import read_rows, collect_rows, collect_sorted_tuples

SYLLABLES = {
    "north": "sk vor ulf hei dra mø st en".split(),
    "south": "la mi to ra ne ció pa en".split(),
    "signs": list("山川田人口日月木水火"),
}


def words(language: str, count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (" ".join(words(language, 200, seed)), language)
        for language in SYLLABLES
        for seed in range(1, 6)
    ]
    rows += [(None, "north"), ("", "south"), (" ".join(words("north", 5000)), None)]
    return languages.fit_language_model(
        spark.createDataFrame(rows, "text STRING, lang STRING")
    )


def run_language_identification(spark, model, texts, **options) -> list[dict]:
    return collect_rows(
        languages.identify_languages(
            create_docs_df(spark, texts), model, **options
        ).orderBy("doc_id")
    )


def test_mixture_weights_match_grid_search():
    rng = np.random.default_rng(0)
    likelihoods = rng.random((3, 60), np.float32) ** 4 + 0.001
    counts = rng.integers(1, 4, 60).astype(np.float32)
    offsets = np.array([0, 1, 10, 60])
    weights, log_likelihoods = mixtures.fit_mixture_weights(
        mixtures.Evidence(likelihoods, counts, offsets), np.ones((3, 3))
    )
    grid = (
        np.array(
            [
                (x, y, 100 - x - y)
                for x, y in product(range(101), repeat=2)
                if x + y <= 100
            ]
        )
        / 100
    )
    for text_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
        grid_log_likelihoods = (
            np.log(grid @ likelihoods[:, start:end]) @ counts[start:end]
        )
        assert log_likelihoods[text_idx] == pytest.approx(
            grid_log_likelihoods.max(), abs=0.05
        )
        assert weights[:, text_idx] == pytest.approx(
            grid[grid_log_likelihoods.argmax()], abs=0.03
        )


def test_ngram_hash_collision_rate_is_no_worse_than_random():
    vocabulary = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    tokens, _ = languages.WordTokenizer()(pa.array([" ".join(vocabulary)]))
    num_buckets = 1 << languages.NGRAM_BITS
    for width, (hashes, _) in enumerate(
        languages._hash_ngrams(tokens.dictionary, languages.NGRAM_BITS), 1
    ):
        ngrams = [
            f" {word} "[start : start + width]
            for word in vocabulary
            for start in range(7 - width)
        ]
        assert len(set(zip(ngrams, hashes, strict=True))) == len(set(ngrams))
        assert len(set(hashes)) > 0.99 * num_buckets * (
            1 - (1 - 1 / num_buckets) ** len(set(ngrams))
        )


@pytest.mark.parametrize(
    "make_up",
    [
        {"south": 300},
        {"north": 210, "south": 90},
        {"signs": 150, "south": 100, "north": 50},
    ],
)
def test_estimates_language_proportions_of_mixed_text(spark, model, make_up):
    (row,) = run_language_identification(
        spark,
        model,
        [[word for name, count in make_up.items() for word in words(name, count)]],
    )
    assert [component["lang"] for component in row["languages"]] == list(make_up)
    assert [
        300 * component["share"] for component in row["languages"]
    ] == pytest.approx(list(make_up.values()), abs=6)
    assert (row["lang_pred"], row["score"]) == pytest.approx(
        tuple(row["languages"][0].values())
    )


def test_additional_language_requires_gain_above_penalty(spark, model):
    texts = [words("north", 100) + words("south", 3)]
    assert len(run_language_identification(spark, model, texts)[0]["languages"]) == 1
    assert (
        len(
            run_language_identification(spark, model, texts, penalty=0.5)[0][
                "languages"
            ]
        )
        == 2
    )
    assert (
        len(
            run_language_identification(spark, model, texts, penalty=0.5, most=1)[0][
                "languages"
            ]
        )
        == 1
    )


def test_detects_all_languages_in_multilingual_document(spark):
    def generate_text(first_letter, count, seed):
        rng = random.Random(seed)
        return " ".join(
            "".join(chr(ord(first_letter) + rng.randrange(9)) for _ in range(5))
            for _ in range(count)
        )

    first_letters = "aqαаաაא一"
    rows = [
        (generate_text(first_letter, 500, 1), first_letter)
        for first_letter in first_letters
    ]
    model = languages.fit_language_model(
        spark.createDataFrame(rows, "text STRING, lang STRING")
    )
    word_counts = dict(zip(first_letters, range(100, 30, -10)))
    (row,) = run_language_identification(
        spark,
        model,
        [
            [
                generate_text(first_letter, count, 2)
                for first_letter, count in word_counts.items()
            ]
        ],
    )
    estimated_counts = {
        component["lang"]: component["share"] * sum(word_counts.values())
        for component in row["languages"]
    }
    assert estimated_counts == pytest.approx(word_counts, abs=1)


def test_handles_long_texts_and_scripts_without_spaces(spark, model):
    texts = [
        words("north", 100_000) + words("south", 300_000),
        "".join(words("signs", 4000)) + " skvor",
        "LAMITO!",
    ]
    assert [
        row["lang_pred"] for row in run_language_identification(spark, model, texts)
    ] == ["south", "signs", "south"]


def test_text_without_letters_is_undetermined_and_ambiguous_text_scores_low(
    spark, model
):
    *no_letter_rows, unknown_row, ambiguous_row = run_language_identification(
        spark, model, [None, "", " 12 ² \0 😀 _", "ש", "en"]
    )
    assert [
        (row["lang_pred"], row["score"], row["languages"]) for row in no_letter_rows
    ] == [("und", 0, [])] * 3
    assert (
        unknown_row["lang_pred"] in SYLLABLES
        and unknown_row["score"] < 0.6
        and ambiguous_row["score"] < 0.8
    )


def test_result_is_independent_of_other_rows_in_batch(spark, model):
    texts = [words("north", 5 * n, n) + words("south", 40, n) for n in range(12)]
    assert (
        run_language_identification(spark, model, texts)[7] | {"doc_id": 0}
        == run_language_identification(spark, model, texts[7:8])[0]
    )


def test_model_without_labeled_examples_predicts_undetermined(spark):
    model = languages.fit_language_model(
        spark.createDataFrame([("words", None)], "text STRING, lang STRING")
    )
    assert [
        row["lang_pred"]
        for row in run_language_identification(spark, model, ["some words", None])
    ] == ["und", "und"]


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_folder, tmp_path
):
    docs = {row["doc_id"]: row for row in read_rows(sample_folder, "documents")}
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    report = collect_sorted_tuples(queries.document_languages(spark, sample_folder))
    assert {row[0] for row in report if row[1]} == held_out_ids and all(
        0 <= row[3] <= 1 for row in report
    )
    assert sum(row[2] == docs[row[0]]["lang"] for row in report if row[1]) > 0.97 * len(
        held_out_ids
    )

    relabeled_rows = [
        row | {"lang": "xx"} if doc_id in held_out_ids else row
        for doc_id, row in docs.items()
    ]
    pq.write_table(pa.Table.from_pylist(relabeled_rows), tmp_path / "documents.parquet")
    assert (
        collect_sorted_tuples(queries.document_languages(spark, str(tmp_path)))
        == report
    )
