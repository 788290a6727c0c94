"""Tests that every operator handles empty tables, unusual or very long texts, duplicate rows and column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayline.llm import (
    alignment,
    bottom_k,
    byte_bpe,
    decontamination,
    languages,
    merkle,
    pii,
    quality,
    queries,
    secret_scan,
    spans,
    spotsigs,
    substrings,
    token_counts,
    toxicity,
)
from stayline.llm.corpus import read_tokenizer
from tests.llm.support import BOOK, EDGE_CASE_TEXTS, create_docs_df, prose
from tests.support import collect_rows

CONFLICTING_COLUMN_NAMES = """size members digest original component_id kept crowded value start end anchor version doc_key places
    spans score predicted label token_ids decoded prefix_tokens item_id matches result count is_prompt lang_pred
    languages a_ids links pair n_best leaf""".split()


def add_labels(docs):
    return docs.selectExpr("text", "int(doc_id % 2) AS label")


def benchmark(docs):
    return create_docs_df(docs.sparkSession, [prose(0, 30), "ab " * 20]).toDF(
        "item_id", "text"
    )


def verified(docs):
    docs_with_metadata = docs.withColumns(
        {name: F.lit(None).cast("string") for name in ("source", "lang", "n_chars")}
    )
    return merkle.verify_documents(
        docs_with_metadata, merkle.build_manifest(docs_with_metadata)
    )


OPERATORS = {
    "fingerprints": lambda docs: docs.select(
        "doc_id", spotsigs.fingerprint(), spotsigs.similarity_columns("text", ["label"])
    ),
    "spotsigs": spotsigs.similar_documents,
    "personal_data": pii.find_personal_data,
    "byte_bpe": lambda docs: byte_bpe.round_trip(docs, queries.load_byte_vocabulary()),
    "substrings": substrings.remove_repeats,
    "bottom_k": bottom_k.near_duplicates,
    "decontamination": lambda docs: decontamination.detect_contamination(
        docs, benchmark(docs)
    ),
    "drop_contaminated": lambda docs: decontamination.drop_contaminated(
        docs, benchmark(docs).limit(0)
    ),
    "redaction": pii.redact_personal_data,
    "quality": lambda docs: quality.score_quality(
        docs, quality.fit_quality(add_labels(docs))
    ),
    "secrets": lambda docs: spans.with_spans(
        docs, secret_scan.bootstrap_secret_scanner()
    ),
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(add_labels(docs))
    ),
    "token_counts": lambda docs: token_counts.with_prefix_counts(
        docs, token_counts.PrefixTokenCounter(read_tokenizer(queries.WORD_BPE_FILE))
    ),
    "languages": lambda docs: languages.identify_languages(
        docs,
        languages.fit_language_model(
            add_labels(docs).withColumnRenamed("label", "lang")
        ),
    ),
    "alignment": lambda docs: alignment.compute_link_support(
        docs, queries.load_byte_piece_aligner()
    ),
    "merkle": verified,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_gives_duplicates_identical_results(spark, name):
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), -1, -1, None]
    docs = create_docs_df(
        spark, [*EDGE_CASE_TEXTS, BOOK, prose(0, 50), prose(0, 50), prose(1, 50)], ids
    )
    rows = collect_rows(
        OPERATORS[name](
            docs.withColumns(
                {
                    column: F.lit(None).cast("date")
                    for column in CONFLICTING_COLUMN_NAMES
                }
            )
        )
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(ids)
    first, second = (row for row in rows if row["doc_id"] == -1)
    assert first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        collect_rows(
            OPERATORS[name](create_docs_df(spark, []).withColumn("label", F.lit("")))
        )
        == []
    )
