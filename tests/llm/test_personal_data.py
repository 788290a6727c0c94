"""Tests for PII detection: exact matching of plain identifiers and source offsets of obfuscated ones.

All addresses and numbers are synthetic test data.
"""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm import pii, queries
from tests.llm.support import create_docs_df, listed, sha256
from tests.support import assert_rows, read_rows, collect_sorted_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"..@@ -+(a0é😀",
    "1.",
    "255",
    "256",
    "0007",
    "b.org",
    "4111 1111",
    "1111",
    "+1 555",
    "0000",
]


def find_reference_spans(text):
    def is_valid(kind, candidate):
        digits = re.findall("[0-9]", candidate)
        luhn_sum = sum(
            int(char)
            for position, digit in enumerate(digits[::-1])
            for char in str(int(digit) << position % 2)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return {
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    spans = [
        (kind, *m.span())
        for kind in PATTERNS
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(*texts):
    return pii.PersonalDataScanner()(pa.array(texts))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_plain_spans_match_reference_regexes(texts):
    for text, spans in zip(texts, scan(*texts)):
        assert sorted(span[:3] for span in spans if span.plain) == sorted(
            find_reference_spans(text)
        )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim(AT)mail.example.org"),
        ("email", "kim dot lee at example dot org"),
        ("email", "kim.lee at example.org"),
        ("email", "kim AT example.org"),
        ("email", "kim @ example . org"),
        (
            "email",
            "kim＠ex\N{CYRILLIC SMALL LETTER A}mple.\N{GREEK SMALL LETTER OMICRON}rg",
        ),
        ("email", "k\N{ZERO WIDTH SPACE}im@\N{SOFT HYPHEN}example.org"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "４１１１ １１１１ 1111 ١١١١"),
        ("card", "Four" + " one" * 15),
        ("phone", "plus one (555) five-five-five 01 zero zero"),
        ("phone", "+49 fünf fünf fünf null eins null null"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(kind, disguised):
    prefix = "😀 two\N{ZERO WIDTH SPACE} [dot] more: "
    assert scan("", f"{prefix}{disguised}; bye") == [
        [],
        [(kind, len(prefix), len(prefix + disguised), False)],
    ]


def test_no_false_positives_in_ordinary_prose():
    texts = [
        "look at example.org",
        "meet at five dot thirty",
        "anyone left at nine. Then",
        "3 @ 4.50 each",
        "привет",
    ]
    assert scan(*texts) == [[]] * len(texts)


def test_scans_long_runs_in_linear_time():
    runs = [
        "a" * 200_000,
        "7" * 200_000,
        "1." * 100_000 + "x",
        " " * 200_000,
        "+1" + "(" * 200_000,
        "a at " * 40_000,
    ]
    assert all(
        ("email", 0, 7, True) in spans
        for spans in scan(*(f"a@b.org 0.0.0.0, one {run}" for run in runs))
    )


def test_redacts_plain_obfuscated_and_overlapping_spans(spark):
    docs = create_docs_df(
        spark,
        ["é 192.0.2.7@example.org, kim [at] example [dot] org.", "nothing here", None],
    )
    redacted_df = pii.redact_personal_data(docs)
    assert collect_sorted_tuples(redacted_df) == [
        (0, "é [REDACTED], [REDACTED]."),
        (1, "nothing here"),
        (2, None),
    ]


def test_report_matches_reference(spark, sample_folder):
    expected = []
    for row in read_rows(sample_folder, "documents"):
        spans = find_reference_spans(row["text"])
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in PATTERNS
        }
        expected.append(
            row
            | counts
            | {"base_sha256": sha256(listed(spans)), "spans": listed(spans)}
        )
    report_df = queries.personal_data(spark, sample_folder)
    assert report_df.columns == [
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    ]
    assert_rows(report_df, expected)
