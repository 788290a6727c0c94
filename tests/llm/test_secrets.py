"""Tests for secret scanning: exact rule matching and CRF tagging of unseen secrets.

All passwords, keys and tokens are synthetic test data.
"""

import random
import re
from itertools import product
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm import crf, queries, secret_scan
from stayline.llm.secret_examples import generate_synthetic_examples
from tests.llm.support import create_docs_df, listed, prose, sha256
from tests.support import assert_rows, read_rows, collect_sorted_tuples

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *" \"':=_ég",
    "token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "AAAA000",
    "0000aaaa",
    "x/y.z",
]


def find_reference_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    return secret_scan.bootstrap_secret_scanner()


def score_all_paths(scores, transitions):
    return {
        path: sum(
            transitions[prev_tag, tag] + score[tag]
            for prev_tag, tag, score in zip((crf.OUTSIDE, *path), path, scores)
        )
        for path in product(crf.TAGS, repeat=len(scores))
    }


def test_viterbi_finds_best_path_per_text():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 5, 3, 6, 4, 1]
    model = crf.ChainModel(
        rng.normal(size=(sum(lengths), 3)), 2 * rng.normal(size=(3, 3))
    )
    start_offsets = np.cumsum([0, *lengths[:-1]])
    path_scores_by_text = [
        score_all_paths(scores, model.transitions)
        for scores in np.split(model.emissions, start_offsets[1:])
    ]
    expected_tags = [
        tag
        for path_scores in path_scores_by_text
        for tag in max(path_scores, key=path_scores.get)
    ]
    assert (
        model.viterbi(np.arange(sum(lengths))[None], start_offsets).tolist()
        == expected_tags
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    expected = np.zeros((4, 3, 3))
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    for path, score in score_all_paths(scores, transitions).items():
        expected[range(4), (crf.OUTSIDE, *path[:-1]), path] += np.exp(score)
    marginals = crf.compute_pair_marginals(
        scores[:, None], transitions, np.array([crf.OUTSIDE])
    )
    assert np.allclose(marginals[:, 0], expected / expected[0].sum())


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_preserves_rule_matches_and_scans_texts_independently(scanner, texts):
    spans_by_text = scanner(pa.array(texts))
    assert spans_by_text[-1:] == scanner(pa.array(texts[-1:]))
    for text, spans in zip(texts, spans_by_text):
        assert sorted(span[:3] for span in spans if span.plain) == sorted(
            find_reference_spans(text)
        )


def test_held_out_precision_and_recall(scanner):
    texts, labeled_spans = zip(
        *generate_synthetic_examples(
            (" ".join(prose(-seed, 200)) for seed in range(1000, 1100)), 50, seed=7
        )
    )
    predicted = {
        (row_idx, span.start, span.end)
        for row_idx, spans in enumerate(scanner.tag(pa.array(texts)))
        for span in spans
    }
    expected = {
        (row_idx, *span)
        for row_idx, spans in enumerate(labeled_spans)
        for span in spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("lead", "secret"),
    [
        ("é😀 Authorization: Bearer ", "Zq81mN0tReaLx7Kp2Vw9Yb4Tc6Hs"),
        ("the passphrase is ", "n0tReaL7xQ2mK9vB"),
        ("clone it with ", "ghp_0MadeUp1For2The3Test4xQ7mK9vB2zL8wN5"),
    ],
)
def test_tagger_detects_secrets_missed_by_rules(scanner, lead, secret):
    assert scanner(pa.array([f"{lead}{secret} and so on"])) == [
        [("tagged", len(lead), len(lead + secret), False)]
    ]


@pytest.mark.parametrize("every", [200, 10, 2])
def test_detects_unknown_format_regardless_of_leak_frequency(spark, tmp_path, every):
    rng, texts, leaks = random.Random(every), [], {}
    for doc_id in range(2000):
        text = " ".join(prose(doc_id, 900 if doc_id % 7 == 0 else 30))
        if doc_id % every == 0:
            text += "\nX-Auth-Key: " + "".join(
                rng.choices(ascii_letters + digits, k=32)
            )
            leaks[doc_id] = f"tagged:{len(text) - 32}:{len(text)}"
        texts.append(f"{text}\nthe end")
    create_docs_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    detected = dict(
        collect_sorted_tuples(
            queries.secrets(spark, str(tmp_path)).filter("spans <> ''"),
            "doc_id",
            "spans",
        )
    )
    assert set(detected) <= set(leaks) and len(
        detected.items() & leaks.items()
    ) >= 0.9 * len(leaks)


def test_report_matches_reference(spark, sample_folder):
    expected = []
    for row in read_rows(sample_folder, "documents"):
        spans = find_reference_spans(row["text"])
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        }
        expected.append(
            row
            | counts
            | {"base_sha256": sha256(listed(spans)), "spans": listed(spans)}
        )
    report_df = queries.secrets(spark, sample_folder)
    assert report_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert_rows(report_df, expected)
