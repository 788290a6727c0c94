"""Test that the quality and toxicity classifiers minimize their loss, generalize and never train on held-out labels."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayline.llm import dual_descent, naive_bayes, quality, queries, toxicity
from stayline.llm.naive_bayes import TrainingConfig
from tests.llm.support import create_docs_df, prose, split_words
from tests.support import read_rows, collect_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    ("loss", "of_margins"),
    [
        (dual_descent.hinge, lambda m: np.maximum(1 - m, 0)),
        (dual_descent.logistic, lambda m: np.logaddexp(0, -m)),
    ],
)
def test_dual_descent_minimizes_primal_objective(loss, of_margins):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 3))
    signs = np.sign(points @ [1, -2, 0.5] + 0.5 + rng.normal(size=40))
    examples = [(np.arange(3), point) for point in points]
    solution = np.append(
        *dual_descent.fit_linear(
            examples, signs.tolist(), [0.5] * 40, 3, loss, 500, tolerance=1e-5
        )
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5 * of_margins(signs * (points @ params[:3] + params[3])).sum()
        )

    assert (
        objective(solution)
        <= min(objective(solution + 0.05 * rng.normal(size=4)) for _ in range(500))
        + 1e-4
    )


@pytest.mark.parametrize(
    ("report", "label", "threshold", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.5, 0.9),
        (queries.toxicity_scores, "toxic", 0.7, 0.85),
    ],
)
def test_held_out_f1_meets_minimum(
    spark, sample_folder, report, label, threshold, least_f1
):
    scored_df = report(spark, sample_folder)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = collect_rows(scored_df)
    labels = {row["doc_id"]: row[label] for row in read_rows(sample_folder, "labels")}
    assert len(rows) == len(read_rows(sample_folder, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )

    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    min_class_correct = min(pairs.count((0, 0)), pairs.count((1, 1)))
    num_errors = sum(a != b for a, b in pairs)
    assert 2 * min_class_correct / (2 * min_class_correct + num_errors) >= least_f1


def test_training_set_excludes_invalid_and_held_out_labels(spark, tmp_path):
    ids = list(range(40))
    labels = [0, 1, None, 2] * 10
    pq.write_table(
        pa.table({"doc_id": ids, "text": list(map(str, ids)), "label": ids}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": ids * 2, "toxic": labels * 2, "text": ids * 2}),
        tmp_path / "labels.parquet",
    )
    expected = [
        (str(n), n % 4)
        for n in ids
        if n % 4 < 2 and zlib.crc32(str(n).encode()) % 3 != 1
    ]
    assert collect_sorted_tuples(
        queries.read_training_texts(spark, str(tmp_path), "toxic")
    ) == sorted(expected)


def test_generalizes_to_insult_variants_despite_small_sample_and_duplicates(spark):
    # The insult is made up for the test.
    texts = [
        prose(n, 30) + ["snargwump"] * (n % 10 == 0) + prose(-n - 1000, 30)
        for n in range(400)
    ]
    texts += [texts[0]] * 300
    train_df = create_docs_df(spark, texts).selectExpr(
        "text", "int(contains(text, 'snargwump')) AS label"
    )
    model = toxicity.fit_toxicity(train_df, training=TrainingConfig(sample_rows=120))
    unseen = [
        prose(900, 40) + ["SNARGWUMPS!!"],
        prose(901, 40) + ["yousnargwump"],
        prose(902, 400),
        prose(0, 30),
        None,
    ]
    assert collect_sorted_tuples(
        toxicity.drop_toxic(create_docs_df(spark, unseen), model), "doc_id"
    ) == [(2,), (3,), (4,)]


def test_polite_words_do_not_mask_toxicity(spark):
    # The insult is made up for the test.
    polite_words = "thank you kindly for your thoughtful question and best wishes from all of us".split()
    texts = [
        prose(n, 40) + (["snargwump"] if n % 3 == 0 else polite_words * (n % 3 - 1))
        for n in range(300)
    ]
    model = toxicity.fit_toxicity(
        create_docs_df(spark, texts).selectExpr("text", "int(doc_id % 3 = 0) AS label")
    )
    unseen = [
        prose(900, 40) + ["snargwump"] + polite_words,
        prose(901, 40) + polite_words,
        prose(902, 40),
    ]
    assert model.ratios.min() > 0
    assert collect_sorted_tuples(
        toxicity.drop_toxic(create_docs_df(spark, unseen), model), "doc_id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize(("label", "predicted"), [("NULL", 1), ("0", 0), ("1", 1)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, label, predicted):
    docs = create_docs_df(spark, [prose(0, 20), prose(1, 20), None])
    model = quality.fit_quality(docs.selectExpr("text", f"int({label}) AS label"))
    assert [
        row[1]
        for row in set(
            collect_sorted_tuples(
                quality.score_quality(docs, model), "score", "predicted"
            )
        )
    ] == [predicted]


def extract_ngrams(tokens, ngram_sizes) -> set:
    return {
        (n, tuple(tokens[i : i + n]))
        for n in ngram_sizes
        for i in range(len(tokens) - n + 1)
    }


def plain_character_grams(text: str) -> set:
    return extract_ngrams(
        " " + re.sub(r"[\W_]+", " ", text.lower() + " ").lstrip(), toxicity.NGRAM_SIZES
    )


def plain_word_grams(text: str) -> set:
    words = split_words(text)
    char_classes = [
        r"[a-z]|[^\0-\x7f]",
        "[A-Z]",
        "[0-9]",
        "[.,]",
        r"[!-+\-/:-@\[-`{-~]",
    ]
    shapes = [
        w == prev or tuple(bool(re.search(c, w)) for c in char_classes)
        for w, prev in zip(words, [None, *words])
    ]
    return extract_ngrams(words, quality.WORD_WIDTHS) | extract_ngrams(
        shapes, quality.SHAPE_WIDTHS
    )


def compute_reference_ratios(examples: set, ngram_fn, one_sided: bool) -> dict:
    counts = [
        Counter(
            ngram
            for text, text_label in examples
            if text_label == label
            for ngram in ngram_fn(text)
        )
        for label in (0, 1)
    ]
    class_shares = [
        (counter.total() + 1) / (counts[0].total() + counts[1].total() + 2)
        for counter in counts
    ]
    ratios = {}
    for ngram, doc_freq in (counts[0] + counts[1]).items():
        observed = [
            (counter[ngram], share) for counter, share in zip(counts, class_shares)
        ]
        g_statistic = 2 * sum(
            count * math.log(count / (share * doc_freq))
            for count, share in observed
            if count
        )
        negative, positive = (
            count / share + TrainingConfig().smoothing for count, share in observed
        )
        if g_statistic >= naive_bayes.SIGNIFICANCE_THRESHOLD and (
            positive > negative or not one_sided
        ):
            ratios[ngram] = math.log(positive / negative)
    return ratios


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_ratios_and_scores_match_reference_model(spark, name):
    fit, score, ngram_fn, loss, slope = {
        "quality": (
            quality.fit_quality,
            quality.score_quality,
            plain_word_grams,
            dual_descent.hinge,
            quality.SLOPE,
        ),
        "toxicity": (
            toxicity.fit_toxicity,
            toxicity.score_toxicity,
            plain_character_grams,
            dual_descent.logistic,
            1,
        ),
    }[name]
    # The vocabulary is small enough to avoid n-gram hash collisions. The insult is made up for the test.
    rng = np.random.default_rng(0)
    vocabulary = [["Tea,", "café", "ok", "ok", "365"], ["SNARG!", "ok", "365", "café"]]
    examples = [
        (
            " ".join(rng.choice(vocabulary[n % 2], 1 + n % 5)),
            int(n % 2 != (n % 17 == 0)),
        )
        for n in range(400)
    ]
    distinct_examples = sorted(set(examples))
    ratios = compute_reference_ratios(
        distinct_examples, ngram_fn, one_sided=name == "toxicity"
    )

    def vectorize(text):
        scaled = np.array(
            [ratio * (ngram in ngram_fn(text)) for ngram, ratio in ratios.items()]
        )
        return scaled / math.sqrt(scaled @ scaled + naive_bayes.LENGTH_FLOOR**2)

    train_df = spark.createDataFrame(examples, "text STRING, label INT")
    model = fit(train_df, cost=1.0)
    assert len(ratios) > 5 and sorted(model.ratios) == pytest.approx(
        sorted(ratios.values())
    )
    vectors, signs = zip(
        *(
            ((np.arange(len(ratios)), vectorize(text)), 2 * label - 1)
            for text, label in distinct_examples
        )
    )
    weights, bias = dual_descent.fit_linear(
        vectors, signs, [1.0] * len(signs), len(ratios), loss, 500, 1e-6
    )
    for row in collect_rows(score(train_df, model)):
        margin = vectorize(row["text"]) @ weights + bias
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-slope * margin)), abs=0.03
        )


def test_keeps_all_significant_ngrams_and_treats_conflicting_labels_as_neutral(spark):
    good, bad = (
        " ".join(f"{prefix}{n}" for n in range(6000)) for prefix in ("good", "bad")
    )
    examples = [
        (f"{text} {n}", label)
        for text, label in ((good, 1), (bad, 0))
        for n in range(12)
    ]
    examples += [("disputed", 1)] * 50 + [("disputed", 0)]
    model = quality.fit_quality(
        spark.createDataFrame(examples, "text STRING, label INT")
    )
    assert len(model.ratios) > 23_500
    scored_df = quality.score_quality(
        create_docs_df(spark, [good, bad, "disputed"]), model
    )
    assert [
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx([0.95, 0.05, 0.5], abs=0.05)
