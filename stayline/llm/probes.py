"""Splits a benchmark into the distinct probes to search for in a corpus.

Many items may share an instruction. With naive splitting, it would be aligned once per item in every document that
quotes it. To avoid this, windows shared by many items are found first, and a probe that is mostly shared text is
replaced by its most widely shared window. An item left with only prompt probes gets an extra probe for its unique
text, padded with enough preceding context to fill a window.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import aliased_columns
from stayline.llm.arrays import hash_windows, lengths_to_offsets, concat_ranges
from stayline.llm.batches import (
    to_binary_array,
    split_batches,
    to_code_points,
    to_list_array,
    map_texts,
)
from stayline.llm.characters import TextNormalizer, character_offsets
from stayline.llm.qgram_search import MatchTolerance
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint

PROMPT_WINDOW = 32
# With less unique text, the edit tolerance and chance matches would let a probe match anything after the prompt.
MIN_UNIQUE_FRACTION = 0.5


def build_distinct_probes(benchmark: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return each ``probe`` with its ``is_prompt`` flag, lowest ``item_id`` and the number of ``items`` that have it."""
    normalized_text = map_texts(partial(_normalize_texts, TextNormalizer()), "STRING")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), normalized_text.alias("text")
    ).distinct()
    items = checkpoint(
        items.groupBy("text").agg(
            *aliased_columns(item_id="min(item_id)", items="count(*)", key="md5(text)")
        )
    )
    items = items.filter(F.length("text") >= max(tolerance.shortest_item, 1))

    windows = items.select(
        "key",
        F.posexplode(map_texts(_hash_text_windows, "ARRAY<BIGINT>")).alias(
            "at", "window"
        ),
    )
    window_counts = windows.groupBy("window").agg(
        *aliased_columns(uses="count(DISTINCT key)")
    )
    shared_windows = attach(
        windows,
        window_counts.filter(f"uses >= {tolerance.prompt_items}"),
        "window",
        "inner",
    ).groupBy("key")
    shared_windows = shared_windows.agg(
        *aliased_columns(shared="sort_array(collect_list(array(at, uses, window)))")
    )

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            records = [
                (row, *probe)
                for row, item in enumerate(batch.to_pylist())
                for probe in _split_into_probes(item, tolerance)
            ]
            rows, probes, prompt_flags = map(pa.array, zip(*records))
            item_columns = {
                name: batch[name].take(rows) for name in ("item_id", "items")
            }
            yield pa.record_batch(
                {"probe": probes, "is_prompt": prompt_flags} | item_columns
            )

    return (
        items.join(shared_windows, "key", "left")
        .mapInArrow(
            generate_probes,
            "probe STRING, is_prompt BOOLEAN, item_id BIGINT, items BIGINT",
        )
        .groupBy("probe", "is_prompt")
        .agg(*aliased_columns(item_id="min(item_id)", items="sum(items)"))
    )


def _normalize_texts(fold: TextNormalizer, texts: pa.Array) -> pa.Array:
    code_points, offsets, _ = fold(*to_code_points(texts))
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    return pc.utf8_rtrim(
        to_binary_array(data, character_offsets(data)[offsets]).cast(pa.string()), " "
    )


def _hash_text_windows(texts: pa.Array) -> pa.Array:
    code_points, offsets = to_code_points(texts)
    window_counts = np.maximum(np.diff(offsets) - PROMPT_WINDOW + 1, 0)
    hashes = hash_windows(code_points.astype(np.uint64), PROMPT_WINDOW).view(np.int64)
    return to_list_array(
        hashes[concat_ranges(offsets[:-1], window_counts)],
        lengths_to_offsets(window_counts),
    )


def _split_into_probes(item: dict, tolerance: MatchTolerance) -> set[tuple[str, bool]]:
    """Split an item's ``text`` into ``(probe, is_prompt)`` pairs, given its ``shared`` windows."""
    text = item["text"]
    shared_windows = np.array(item["shared"] or [], np.int64).reshape(-1, 3)
    num_segments = 2 * max(len(text) // tolerance.probe_chars, 1)
    spans = [
        (i * len(text) // num_segments, (i + 2) * len(text) // num_segments)
        for i in range(num_segments - 1)
    ]
    is_unique = np.ones(len(text), bool)
    is_unique[shared_windows[:, :1] + np.arange(PROMPT_WINDOW)] = False

    probes = set()
    for start, end in spans:
        span_windows = shared_windows[
            slice(
                *np.searchsorted(shared_windows[:, 0], [start, end - PROMPT_WINDOW + 1])
            )
        ]
        if len(span_windows) and is_unique[start:end].mean() < MIN_UNIQUE_FRACTION:
            window_start = span_windows[
                np.lexsort((span_windows[:, 2], span_windows[:, 1]))[-1], 0
            ]
            probes.add((text[window_start : window_start + PROMPT_WINDOW], True))
        else:
            probes.add((text[start:end], False))
    if is_unique.any() and all(is_prompt for _, is_prompt in probes):
        start, end = max(spans, key=lambda span: is_unique[slice(*span)].sum())
        first, last = start + np.flatnonzero(is_unique[start:end])[[0, -1]]
        first = max(min(first, last + 1 - PROMPT_WINDOW), 0)
        probes.add((text[first : max(last + 1, first + PROMPT_WINDOW)], False))
    return probes
