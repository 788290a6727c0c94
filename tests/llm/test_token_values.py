"""Tests for projecting per-token values between tokenizers against a byte-level reference."""

import math
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from stayline.llm import alignment, queries
from stayline.llm.token_values import project_token_values
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    create_docs_df,
    prose,
)
from tests.support import collect_rows


@pytest.mark.parametrize(("origin", "to"), ["ab", "ba"])
def test_projected_totals_and_means_match_byte_level_reference(spark, origin, to):
    aligner = queries.load_byte_piece_aligner()
    token_widths = dict(zip("ab", (widths.tolist() for widths in aligner.widths)))
    aligned_df = alignment.align(
        create_docs_df(
            spark, [*EDGE_CASE_TEXTS, "".join(EDGE_CASE_FRAGMENTS), prose(1, 300)]
        ),
        aligner,
    )
    source_values = F.expr(f"transform({origin}_ids, (id, at) -> (id + at) % 7)")
    value_columns = {
        "given": source_values,
        "totals": project_token_values(source_values, to),
        "means": project_token_values(source_values, to, additive=False),
    }

    for row in collect_rows(
        aligned_df.withColumns(value_columns).drop("groups", "links")
    ):
        source_widths = [token_widths[origin][token] for token in row[f"{origin}_ids"]]
        per_byte = [
            (value, width)
            for value, width in zip(row["given"], source_widths)
            for _ in range(width)
        ]
        target_spans = pairwise(
            accumulate(
                (token_widths[to][token] for token in row[f"{to}_ids"]), initial=0
            )
        )
        for (start, end), total, mean in zip(
            target_spans, row["totals"], row["means"], strict=True
        ):
            assert math.isclose(
                total, sum(value / width for value, width in per_byte[start:end])
            )
            assert math.isclose(
                mean, sum(value for value, _ in per_byte[start:end]) / (end - start)
            )
        assert sum(row["totals"]) == pytest.approx(sum(row["given"]))


def test_handles_nulls_and_length_mismatches(spark):
    links = [(0, 0, 1), (0, 1, 3), (1, 1, 2), (2, 2, 1)]
    cases = [
        (links, [8, 1], None),
        (links, [8, 1, 5], [2, 7, 5]),
        (links, None, None),
        (None, [], None),
        ([], [], []),
        (links, [8, None, 5], [2, None, 5]),
    ]
    cases_df = spark.createDataFrame(
        cases,
        f"links {alignment.FIELDS['links'][0]}, loss ARRAY<INT>, expected ARRAY<INT>",
    )
    for input_df in (cases_df, cases_df.coalesce(1), cases_df.limit(0)):
        for row in collect_rows(
            input_df.withColumn("loss", project_token_values("loss", "b"))
        ):
            assert row["loss"] == row["expected"]
