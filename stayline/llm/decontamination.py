"""Detect and remove documents that contain benchmark text, tolerating case, punctuation and small edits.

The corpus is searched without a shuffle. Null and empty texts never match, in either the corpus or the benchmark.
Duplicate benchmark items are reported under the lowest id, rows with the same id share their matches, and other
columns are ignored. If the benchmark is empty, no document is contaminated.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import columns, aliased_columns
from stayline.llm.arrays import iter_row_slices
from stayline.llm.batches import split_batches, raw, whole_text
from stayline.llm.characters import TextNormalizer
from stayline.llm.probes import build_distinct_probes
from stayline.llm.qgram_search import ProbeIndex, MatchTolerance
from stayline.operators.joins import broadcast_if_small, union_by_name
from stayline.operators.lineage import checkpoint_with_metrics, write_scratch

# Approximate probe bytes sent to each task per corpus scan. Probes can be up to twice the size of their items.
SCAN_BYTES = 256 << 20
# Probe bytes indexed at a time (using up to 120 MB), and the number of text chunks searched with each index.
SHARD_BYTES = 8_000_000
CHUNKS_PER_INDEX = 128
MATCH_SCHEMA = "doc_key BIGINT, is_prompt BOOLEAN, item_id BIGINT, items BIGINT, edits INT, start INT, end INT"
# Rows with a null id are keyed by a hash of their text.
DOC_KEY = "coalesce(doc_id, xxhash64(text))"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, int]:
    """Return the best match per document for each distinct probe of ``(item_id, text)``, and the match count.

    The total probe size is computed first. The corpus is scanned once, plus once per ``SCAN_BYTES`` of probes.
    """
    probes, metrics = checkpoint_with_metrics(
        build_distinct_probes(benchmark, tolerance), size="sum(octet_length(probe))"
    )
    num_scans = 1 + (metrics["size"] or 0) // SCAN_BYTES
    texts = docs.select(*aliased_columns(doc_key=DOC_KEY), whole_text().alias("text"))
    scan_results = [
        write_scratch(
            _search(
                texts,
                probes.filter(f"pmod(xxhash64(probe), {num_scans}) = {scan}"),
                tolerance,
                shard_bytes,
            )
        )
        for scan in range(num_scans)
    ]
    return union_by_name(matches for matches, _ in scan_results), sum(
        count for _, count in scan_results
    )


def _search(
    texts: DataFrame, probes: DataFrame, tolerance: MatchTolerance, shard_bytes: int
) -> DataFrame:
    normalizer = TextNormalizer()
    probe_cols = dict(
        zip(probes.columns, (column.combine_chunks() for column in probes.toArrow()))
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = list(iter_row_slices(raw(probe_cols["probe"])[1], shard_bytes))
        for batch_group in (
            batched(split_batches(batches), CHUNKS_PER_INDEX)
            if len(shards) != 1
            else [split_batches(batches)]
        ):
            for shard in shards:
                index = ProbeIndex(probe_cols["probe"][shard], tolerance, normalizer)
                for batch in batch_group:
                    matches = index.search(batch["text"])
                    keys, probe_ids = {
                        "doc_key": batch["doc_key"].take(matches.pop("row"))
                    }, matches.pop("probe")
                    keys |= {
                        name: probe_cols[name][shard].take(probe_ids)
                        for name in ("is_prompt", "item_id", "items")
                    }
                    yield pa.record_batch(
                        keys
                        | {
                            name: values.astype(np.int32)
                            for name, values in matches.items()
                        }
                    )

    return texts.mapInArrow(search_partition, MATCH_SCHEMA)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``matches`` and ``prompts`` (prompt matches, listed separately) per row.

    Each match holds the item id, the code point span from its first to its last matched probe, and the minimum
    ``edits`` and ``items`` (number of items sharing a probe) over those probes. A prompt match alone does not mark
    a document as contaminated.
    """
    matches, _ = find_benchmark_matches(docs, benchmark, tolerance, shard_bytes)
    item_aggs = aliased_columns(
        start="min(start)", end="max(end)", edits="min(edits)", items="min(items)"
    )
    item_matches = matches.groupBy("doc_key", "is_prompt", "item_id").agg(*item_aggs)
    collect_sql = "sort_array(collect_list(struct(item_id, start, end, edits, items)) FILTER (WHERE {}))"
    doc_aggs = aliased_columns(
        matches=collect_sql.format("NOT is_prompt"),
        prompts=collect_sql.format("is_prompt"),
    )
    return (
        docs.select("doc_id", *aliased_columns(doc_key=DOC_KEY))
        .join(item_matches.groupBy("doc_key").agg(*doc_aggs), "doc_key", "left")
        .withColumns(
            columns(
                matches="coalesce(matches, array())",
                prompts="coalesce(prompts, array())",
            )
        )
        .select(
            "doc_id",
            *aliased_columns(contaminated="size(matches) > 0"),
            "matches",
            "prompts",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    prompts_too: bool = False,
) -> DataFrame:
    """Return the rows with no benchmark match, preserving all columns."""
    matches, match_count = find_benchmark_matches(docs, benchmark, tolerance)
    keys = broadcast_if_small(
        matches.filter(~matches.is_prompt | F.lit(prompts_too))
        .select("doc_key")
        .distinct(),
        match_count,
    )
    return docs.join(keys, F.expr(DOC_KEY) == keys["doc_key"], "anti")
