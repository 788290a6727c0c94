"""Text spans found by scanners: rule-based matching, annotation and redaction."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.batches import map_texts

SPANS_SQL_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, plain: BOOLEAN>>"
SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "plain": pa.bool_()}
)


class Span(NamedTuple):
    """Code point range ``[start, end)``. ``plain`` is true if a rule matched the unmodified text."""

    kind: str
    start: int
    end: int
    plain: bool


class Rule(NamedTuple):
    """Regex rule that selects the leftmost non-overlapping matches of ``pattern`` that satisfy ``accepts``.

    ``cue`` is a prefilter regex that must match every text containing such a match. It runs in native code, so most
    texts skip the slower Python matching.
    """

    kind: str
    cue: str
    pattern: str
    accepts: Callable[[re.Match], object] = bool


class Scanner(Protocol):
    kinds: Sequence[str]

    def __call__(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans of each text, in any order."""


def iter_matching_texts(pattern: str, texts: pa.Array) -> Iterator[tuple[int, str]]:
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    return zip(rows.tolist(), texts.take(rows).to_pylist())


def match_rules(rules: Iterable[Rule], texts: pa.Array) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for rule in rules:
        for row, text in iter_matching_texts(rule.cue, texts):
            matches = filter(rule.accepts, re.finditer(rule.pattern, text))
            spans[row] += (
                Span(rule.kind, *match.span(), plain=True) for match in matches
            )
    return spans


def filter_uncovered_spans(
    plain_spans: list[Span], candidates: list[Span]
) -> Iterator[Span]:
    """Yield the candidates that are not contained in any of the plain spans."""
    max_end = 0
    for span in sorted(
        plain_spans + candidates, key=lambda span: (span.start, not span.plain)
    ):
        if span.plain:
            max_end = max(max_end, span.end)
        elif span.end > max_end:
            yield span


def with_spans(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Add or replace ``spans``, sorted by start offset and then by the order of ``scanner.kinds``.

    Runs row by row, without a shuffle. A null or empty text has no spans, duplicate rows are scanned independently,
    and empty input gives empty output. Spans of different kinds may overlap.
    """

    def sort_key(span: Span) -> tuple:
        return span.start, scanner.kinds.index(span.kind), span.end

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sorted(spans, key=sort_key) for spans in scanner(texts)],
            pa.list_(SPAN_ARROW_TYPE),
        )

    return docs.withColumn("spans", map_texts(scan_batch, SPANS_SQL_TYPE))


def redact(docs: DataFrame, scanner: Scanner, marker: str = "[REDACTED]") -> DataFrame:
    """Replace each span in ``text``, or each group of overlapping spans, with ``marker``. A null text stays null."""

    def redact_text(text: str, spans: list[Span]) -> str:
        segments, max_end = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.start >= max_end:
                segments.append(text[max_end : span.start])
            max_end = max(max_end, span.end)
        return marker.join([*segments, text[max_end:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        row_spans = enumerate(scanner(texts))
        return pa.array(
            [
                redact_text(texts[row].as_py(), spans) if spans else None
                for row, spans in row_spans
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts(redact_batch, "STRING"), F.col("text"))
    )
