"""Near-duplicate detection with bottom-k sketches of word shingles.

All shingles are hashed with a single function, and a document's sketch is its k smallest hashes. An inverted index
on sketch values generates candidate pairs, the sketch of each pair's union estimates its Jaccard similarity, and
the full shingle sets verify the match. Full sets are materialized only for documents that have a candidate.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import aliased_columns
from stayline.llm.arrays import (
    GOLDEN_GAMMA,
    hash_rows,
    hash_slices,
    hash_windows,
    mix,
    lengths_to_offsets,
    concat_ranges,
    sum_rows,
)
from stayline.llm.batches import (
    to_binary_array,
    to_list_array,
    map_texts,
    split_words,
    to_struct_array,
)
from stayline.llm.set_links import (
    SETS_PER_BLOCK,
    as_fraction,
    assign_cell_blocks,
    deduplicate_sets,
    min_overlap_sql,
    find_tile_links,
    build_prefix_postings,
    prune_candidates,
    build_tiles,
    with_components,
    with_hubs,
)
from stayline.llm.set_tiles import make_overlap_counter, to_sorted_sets
from stayline.operators.joins import broadcast_if_small
from stayline.operators.lineage import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    write_scratch,
)

# Above this many blocks per cell, comparing all block pairs costs more than re-indexing the members by their full sets.
SKEW_THRESHOLD_BLOCKS = 4


@dataclass(frozen=True)
class BottomK:
    """Bottom-k sketch settings. ``miss_chance`` bounds the per-pair false negative rate; there are no false positives."""

    threshold: float = 0.8
    shingle_words: int = 5
    k: int = 64
    miss_chance: float = 1e-12

    @property
    def similarity(self) -> Fraction:
        return as_fraction(self.threshold)

    @cached_property
    def least_shared(self) -> np.ndarray:
        """Minimum overlap of two similar sets among their union's m smallest values, indexed by m.

        The bound holds except with probability ``miss_chance``.
        """
        p = self.threshold
        tail_prob = self.miss_chance / (2 * self.k + 1)
        min_overlaps = []
        binomial_pmf = np.ones(1)
        for _ in range(2 * self.k + 1):
            min_overlaps.append(np.count_nonzero(np.cumsum(binomial_pmf) <= tail_prob))
            binomial_pmf = np.convolve(binomial_pmf, [1 - p, p])
        return np.maximum(min_overlaps, 1)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted set of shingle hashes. A text with too few words is hashed as a single shingle."""
        data, words = split_words(pc.ascii_lower(texts))
        hashes = hash_slices(data, words.starts, words.ends)
        word_counts = np.diff(words.offsets)
        shingle_hashes = np.zeros(len(hashes) + 1, np.uint64)
        windows = hash_windows(hashes, self.shingle_words)
        shingle_hashes[: len(windows)] = windows
        short_rows = np.flatnonzero(
            (word_counts > 0) & (word_counts < self.shingle_words)
        )
        sequences = hashes[
            concat_ranges(words.offsets[short_rows], word_counts[short_rows])
        ]
        shingle_hashes[words.offsets[short_rows]] = hash_rows(
            sequences, lengths_to_offsets(word_counts[short_rows])
        )
        sizes = np.maximum(word_counts - self.shingle_words + 1, word_counts > 0)
        return to_sorted_sets(
            shingle_hashes[concat_ranges(words.offsets[:-1], sizes)],
            lengths_to_offsets(sizes),
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and k smallest values of each text's shingle set."""
        values, offsets = self.shingles(texts)
        digest_halves = [
            sum_rows(hashes, offsets)
            for hashes in (
                values.view(np.uint64),
                mix(values.view(np.uint64) + GOLDEN_GAMMA),
            )
        ]
        sketch_sizes = np.minimum(np.diff(offsets), self.k)
        return to_struct_array(
            size=np.diff(offsets).astype(np.int32),
            digest=to_binary_array(
                np.column_stack(digest_halves).ravel(), 2 * np.arange(len(offsets))
            ),
            members=to_list_array(
                values[concat_ranges(offsets[:-1], sketch_sizes)],
                lengths_to_offsets(sketch_sizes),
            ),
        )

    def screen(self, values: np.ndarray, offsets: np.ndarray):
        """Build a predicate that prefilters candidate pairs by sketch overlap.

        Two sketches sample their sets' union up to the lower of their cutoffs. A pair passes if enough of that
        sample is in both sets.
        """
        sentinel = np.iinfo(np.int64).max
        sketch_sizes = np.minimum(np.diff(offsets), self.k)
        sketches = np.full((len(sketch_sizes), self.k), sentinel)
        sketch_values = sketches[np.arange(self.k) < sketch_sizes[:, None]] = values[
            concat_ranges(offsets[:-1], sketch_sizes)
        ]
        count_overlaps = make_overlap_counter(
            sketch_values, lengths_to_offsets(sketch_sizes)
        )

        def has_min_overlap(probe: int, candidates: np.ndarray) -> np.ndarray:
            probe_counts = np.minimum(
                np.searchsorted(sketches[probe], sketches[candidates, -1], "right"),
                sketch_sizes[probe],
            )
            candidate_counts = np.minimum(
                np.count_nonzero(sketches[candidates] <= sketches[probe, -1], axis=1),
                sketch_sizes[candidates],
            )
            overlaps = count_overlaps(probe, candidates)
            return (
                overlaps
                >= self.least_shared[probe_counts + candidate_counts - overlaps]
            )

        return has_min_overlap


def near_duplicates(
    docs: DataFrame, method: BottomK = BottomK(), block_sets: int = SETS_PER_BLOCK
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are ASCII-lowercased and split on ASCII whitespace. Similar pairs form connected components; the smallest
    id in each is its ``component_id`` and is marked ``kept``. ``block_sets`` affects only the execution plan.

    A null, empty or whitespace-only text has no shingles and matches nothing. Rows with the same id are treated as
    one document with the matches of all their texts. A row with a null id has a null component and is kept.
    """
    texts = docs.select("doc_id", "text")
    threshold = method.similarity
    sketch = map_texts(method.sketch, "size INT, digest BINARY, members ARRAY<BIGINT>")
    sketches, _ = write_scratch(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    distinct, num_distinct = deduplicate_sets(sketches)
    min_overlap = (
        f"least({method.least_shared[method.k]}, {min_overlap_sql(threshold)})"
    )
    postings = write_scratch(
        build_prefix_postings(distinct, method.k * num_distinct, min_overlap)
    )
    candidates, num_candidates = assign_cell_blocks(with_hubs(*postings), block_sets)

    members = map_texts(
        lambda chunk: to_list_array(*method.shingles(chunk)), "ARRAY<BIGINT>"
    ).alias("members")
    sets = texts.join(
        broadcast_if_small(candidates, num_candidates), "doc_id", "semi"
    ).select("doc_id", members)
    sets = write_scratch(sets.withColumn("size", F.size("members")))[0].filter(
        "size > 0"
    )

    skewed_ids = candidates.filter(f"blocks > {SKEW_THRESHOLD_BLOCKS}").select("doc_id")
    skewed_ids, num_skewed = checkpoint_with_count(skewed_ids)
    links = []
    tiles = build_tiles(candidates.filter(f"blocks <= {SKEW_THRESHOLD_BLOCKS}"))
    if num_skewed:
        skewed_sets = sets.join(
            broadcast_if_small(skewed_ids, num_skewed), "doc_id", "semi"
        )
        skewed_links, skewed_tiles = prune_candidates(
            skewed_sets, threshold, block_sets, method.screen
        )
        links = [skewed_links]
        tiles = tiles.union(skewed_tiles)
    links.append(find_tile_links(tiles, sets, threshold, method.screen))

    output_cols = aliased_columns(
        n_shingles="CAST(size AS BIGINT)",
        component_id="component_id",
        kept="doc_id <=> component_id",
    )
    return with_components(sketches, distinct, links).select("doc_id", *output_cols)


def drop_near_duplicates(docs: DataFrame, method: BottomK = BottomK()) -> DataFrame:
    """Keep one row per component, with all its columns. Rows with the same id are deduplicated by lowest row hash."""
    grouped = (
        near_duplicates(docs, method).filter("doc_id IS NOT NULL").groupBy("doc_id")
    )
    duplicates = grouped.agg(
        *aliased_columns(kept="bool_or(kept)", rows="count(*)")
    ).filter("NOT kept OR rows > 1")
    duplicates, metrics = checkpoint_with_metrics(
        duplicates, rows="count(*)", repeated="count_if(kept)"
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id"), metrics["rows"]),
        "doc_id",
        "anti",
    )
    if metrics["repeated"]:
        duplicate_id_rows = docs.join(
            broadcast_if_small(*checkpoint_with_count(duplicates.filter("kept"))),
            "doc_id",
            "semi",
        )
        representatives = duplicate_id_rows.groupBy("doc_id").agg(
            *aliased_columns(row="min_by(struct(*), xxhash64(to_json(struct(*))))")
        )
        deduplicated = deduplicated.unionByName(representatives.select("row.*"))
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))
