"""Exact substring deduplication: remove every word sequence that occurs more than once in a corpus.

Searching every shard's FM-index for every document would be quadratic, so the data is sharded by content instead.
Passages are partitioned by anchor, which co-locates all occurrences of their windows. Passages whose anchor occurs
only once cannot be duplicates and are never shuffled. Each shard indexes its passages, streams them through the
index using backward search, and reports the intervals whose matching statistics reach the window length.

Boilerplate would cause skew, since all its copies go to one shard. Passages with a hot anchor are therefore grouped
with their copies first. Each distinct passage is searched once, and its interval is joined back to those groups.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import columns, aliased_columns
from stayline.llm import passages
from stayline.llm.batches import whole_text
from stayline.llm.passages import KEY_COLUMNS, WindowHasher
from stayline.operators.joins import attach
from stayline.operators.lineage import write_scratch
from stayline.session import get_group_limit

# An anchor with more passages than this is treated as a hot key (flagged ``popular``).
MAX_RARE_OCCURRENCES = 256
LOCATION_SCHEMA = "doc_key BIGINT, version INT, anchor BIGINT, start INT, length INT"
RESULT_COLUMN_TYPES = {
    "kept_text": "STRING",
    "n_words": "BIGINT",
    "n_removed": "BIGINT",
    "removed": "ARRAY<STRUCT<start: INT, end: INT>>",
}


def remove_repeats(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove repeated word sequences from each document.

    Returns ``doc_id``, ``kept_text``, ``n_words``, ``n_removed`` and the ``removed`` word intervals for each row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it lies in a window that also
    occurs at another position, in the same document or a different one. Repeats are detected on the original input,
    and all occurrences are removed.

    A null or empty text has no words, and nothing is removed from a text shorter than one window. Duplicate rows count
    as repeats. Ids may be null or non-unique. Other columns are ignored, and an empty table returns no rows.
    """
    windows = WindowHasher(window_words)
    texts = docs.select("doc_id", whole_text().alias("text"))
    texts = texts.withColumns(
        columns(doc_key="coalesce(doc_id, xxhash64(text))", version="hash(text)")
    )

    locations = _find_shared_anchor_locations(texts, windows)
    repeats = _find_repeats_by_shard(
        _extract_passages(texts, locations.filter("NOT popular")), KEY_COLUMNS, windows
    )
    if not locations.filter("popular").isEmpty():
        repeats = repeats.union(
            _find_hot_anchor_repeats(
                _extract_passages(texts, locations.filter("popular")), windows
            )
        )
    intervals = repeats.groupBy(*KEY_COLUMNS).agg(
        *aliased_columns(intervals="collect_set(struct(start, end))")
    )

    remove_udf = F.arrow_udf(
        passages.remove, ", ".join(map(" ".join, RESULT_COLUMN_TYPES.items()))
    )
    deduplicated = texts.join(intervals, KEY_COLUMNS, "left").select(
        "doc_id", remove_udf("text", "intervals").alias("result")
    )
    return deduplicated.select("doc_id", "result.*")


def _find_shared_anchor_locations(texts: DataFrame, windows: WindowHasher) -> DataFrame:
    """Collect candidate repeat locations (``places``), grouped by text and by whether the anchor is hot (``popular``)."""
    hot_threshold = min(MAX_RARE_OCCURRENCES, _compute_shard_limit(texts, windows))
    locations = texts.mapInArrow(windows.anchors, f"{LOCATION_SCHEMA}, recurs BOOLEAN")
    anchor_counts = (
        locations.groupBy("anchor")
        .agg(*aliased_columns(uses="sum(IF(recurs, 2, 1))"))
        .filter("uses > 1")
    )
    shared = attach(
        locations,
        anchor_counts.select(
            "anchor", *aliased_columns(popular=f"uses > {hot_threshold}")
        ),
        "anchor",
        "inner",
    )
    grouped = shared.groupBy(*KEY_COLUMNS, "popular").agg(
        *aliased_columns(places="collect_set(struct(anchor, start, length))")
    )
    return write_scratch(grouped)[0]


def _compute_shard_limit(rows: DataFrame, windows: WindowHasher) -> int:
    """Return the maximum number of passages per anchor allowed in a shard."""
    return min(windows.passages_per_anchor, get_group_limit(rows.sparkSession))


def _extract_passages(texts: DataFrame, places: DataFrame) -> DataFrame:
    return texts.join(places, KEY_COLUMNS).mapInArrow(
        passages.cut, f"{LOCATION_SCHEMA}, passage STRING"
    )


def _find_repeats_by_shard(
    passages_df: DataFrame, key: Sequence[str], windows: WindowHasher
) -> DataFrame:
    """Return the ``key`` of each passage containing a repeated window, with the repeat's ``start`` and ``end``."""
    schema = f"{passages_df.select(*key).schema.toDDL()}, start INT, end INT"
    sharded = passages_df.repartition("anchor").sortWithinPartitions("anchor")
    return sharded.mapInArrow(partial(windows.repeats, key=key), schema)


def _find_hot_anchor_repeats(
    passages_df: DataFrame, windows: WindowHasher
) -> DataFrame:
    """Find repeated intervals for hot anchors, searching each distinct passage only once.

    Copies of a passage are grouped by ``share``, a salt that matches the texts' shuffle partition. Groups are built
    before the next shuffle and never joined with each other, so no task receives all copies. Every downstream step
    needs the complete groups and has no nulls to filter, which lets Spark extract the passages once and reuse them.
    """
    num_partitions = passages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    passage_cols = ["anchor", "length", "passage"]
    key_sql = ", ".join(KEY_COLUMNS)
    digest_col = columns(digest="md5(passage)")
    salted_groups = (
        passages_df.fillna(0)
        .fillna("")
        .groupBy(
            *passage_cols,
            *aliased_columns(share=f"pmod(hash({key_sql}), {num_partitions})"),
        )
    )
    salted_groups = salted_groups.agg(
        *aliased_columns(holders=f"collect_list(struct({key_sql}, start))")
    )
    distinct = salted_groups.groupBy(*passage_cols).agg(
        *aliased_columns(spread="collect_list(struct(share, size(holders) AS held))")
    )
    # Cap the count at two, which is enough to detect a repeat.
    distinct = distinct.withColumns(
        digest_col | columns(copies="IF(size(spread) > 1 OR spread[0].held > 1, 2, 1)")
    )

    matches = (
        _find_repeats_in_distinct_passages(distinct, windows)
        .toDF("digest", "first", "end")
        .join(distinct, "digest")
    )
    matches = matches.select(
        "digest", "first", "end", *aliased_columns(share="explode(spread.share)")
    )
    occurrences = attach(
        salted_groups.withColumns(digest_col), matches, ["digest", "share"], "inner"
    )
    occurrences = occurrences.selectExpr("inline(holders)", "first", "end")
    return occurrences.select(
        *KEY_COLUMNS, *aliased_columns(start="start + first", end="start + end")
    )


def _find_repeats_in_distinct_passages(
    distinct: DataFrame, windows: WindowHasher
) -> DataFrame:
    """Return the ``digest`` of each passage containing a repeated window, with passage-relative ``start`` and ``end``."""
    anchor_counts = distinct.groupBy("anchor").agg(*aliased_columns(load="sum(copies)"))
    oversized_anchors = anchor_counts.filter(
        f"load > {_compute_shard_limit(distinct, windows)}"
    ).select("anchor")
    indexable = attach(distinct, oversized_anchors, "anchor", "anti").withColumns(
        columns(start="explode(array_repeat(0, copies))")
    )
    oversized_repeats = _count_windows(
        attach(distinct, oversized_anchors, "anchor", "semi"), windows
    )
    return (
        _find_repeats_by_shard(indexable.drop("spread"), ["digest"], windows)
        .distinct()
        .union(oversized_repeats)
    )


def _count_windows(distinct: DataFrame, windows: WindowHasher) -> DataFrame:
    """Find repeated intervals for anchors over the shard limit, using window counts pre-aggregated before the shuffle."""
    tokenized = distinct.select(
        "digest", "copies", *aliased_columns(words="split(passage, ' ')")
    )
    window_hash = f"unhex(md5(array_join(slice(words, first, {windows.words}), ' ')))"
    window_hashes = f"transform(sequence(1, size(words) - {windows.words - 1}), first -> {window_hash})"
    occurrences = tokenized.selectExpr(
        "digest", "copies", f"posexplode({window_hashes}) AS (shift, window)"
    )
    repeated_windows = (
        occurrences.groupBy("window")
        .agg(*aliased_columns(total="sum(copies)"))
        .filter("total > 1")
    )
    partial_repeats = attach(
        occurrences.filter("copies = 1"), repeated_windows, "window", "semi"
    ).groupBy("digest")
    partial_repeats = partial_repeats.agg(
        *aliased_columns(start="min(shift)", end=f"max(shift) + {windows.words}")
    )
    return partial_repeats.union(
        distinct.filter("copies > 1").select(
            "digest", *aliased_columns(start="0", end="length")
        )
    )
