"""Exact edit-distance self-join that uses segment blocking to avoid comparing all pairs.

If a string is split into ``edits + 1`` segments, any string within that distance contains one of the segments
unchanged, at nearly the same position. Strings that share a segment form a block, and only small blocks are compared
pairwise. An oversized block, such as that of a common email domain, is split recursively: two similar strings remain
similar once their shared segment is removed, so the same argument applies to the remainders.
"""

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, aliased_columns
from stayline.operators.joins import attach, broadcast_if_small, union_by_name
from stayline.operators.lineage import checkpoint_with_count, write_scratch
from stayline.session import get_group_limit

# Up to this many comparisons per string, comparing a block pairwise is cheaper than splitting it again.
FEW_COMPARISONS = 64


def find_similar_pairs(texts: DataFrame, column: str, edits: int) -> DataFrame:
    """Return each unordered pair of strings ``(a, b)`` whose Levenshtein ``distance`` is between 1 and ``edits``.

    An edit inserts, deletes or replaces one code point. The input must be deduplicated; strings may have any length.
    """
    # Each string is indexed under its own length, and probes every length it could be derived from by deletions.
    entry_structs = ", ".join(
        [
            "(false, length(text))",
            *(f"(true, length(text) + {deletions})" for deletions in range(edits + 1)),
        ]
    )
    entries = texts.select(*aliased_columns(text=column)).selectExpr(
        "text", f"inline(array({entry_structs})) AS (probes, size)"
    )
    entries = entries.withColumns(columns(block="bigint(size)", rest="text"))
    limit = get_group_limit(texts.sparkSession)
    pair_dfs = []
    blocks_remaining = True
    while blocks_remaining:
        entries, _ = write_scratch(_block_by_segment(entries, edits))
        side_counts = aliased_columns(
            listed="count_if(NOT probes)", probing="count_if(probes)"
        )
        blocks = (
            entries.groupBy("block", "size")
            .agg(*side_counts)
            .filter(f"size > {edits} AND listed > 0 AND probing > 0")
        )
        entry_count = "(listed + probing)"
        is_oversized = f"{entry_count} > {limit} OR double(listed) * probing > {FEW_COMPARISONS} * {entry_count}"
        oversized, blocks_remaining = checkpoint_with_count(
            blocks.filter(is_oversized).select("block")
        )
        oversized = broadcast_if_small(oversized, blocks_remaining)
        pair_dfs.append(
            _compare(attach(entries, oversized, "block", "left_anti"), edits)
        )
        entries = attach(entries, oversized, "block", "left_semi")
    return union_by_name(pair_dfs).distinct()


def _block_by_segment(entries: DataFrame, edits: int) -> DataFrame:
    """Explode each entry into a sub-block per segment, removing that segment from its ``rest``.

    ``size`` is the length of ``rest`` for a block's indexed entries. A similar string always has an unchanged segment
    with no more edits than segments before it, and likewise after it. This bounds the shifts that a probe must check.
    """
    remaining_edits = f"({edits} - segment)"
    shifts = f"filter(sequence(-segment, segment), shift -> abs(length(rest) - size - shift) <= {remaining_edits})"
    return (
        entries.withColumns(columns(segment=f"explode(sequence(0, {edits}))"))
        .withColumns(columns(first=f"int(size * segment DIV {edits + 1})"))
        .withColumns(
            columns(width=f"int(size * (segment + 1) DIV {edits + 1}) - first")
        )
        .withColumns(columns(shift=f"explode(IF(probes, {shifts}, array(0)))"))
        .withColumns(columns(at="first + shift"))
        .filter("at >= 0 AND at + width <= length(rest)")
        .selectExpr(
            "xxhash64(block, segment, substr(rest, at + 1, width)) AS block",
            "size - width AS size",
            "left(rest, at) || substr(rest, at + width + 1) AS rest",
            "probes",
            "text",
        )
    )


def _compare(entries: DataFrame, edits: int) -> DataFrame:
    indexed = entries.filter("NOT probes").selectExpr("block", "text AS a")
    probes = entries.filter("probes").selectExpr(
        "block", "text AS b", "length(rest) < size AS is_shorter"
    )
    distance = f"levenshtein(a, b, {edits})"
    matches = attach(
        probes, indexed, "block", "inner", f"(is_shorter OR a < b) AND {distance} > 0"
    )
    return matches.select("a", "b", *aliased_columns(distance=distance))
