"""Operators on half-open intervals per key. Two intervals overlap if each starts strictly before the other ends."""

from pyspark.sql import DataFrame

from stayline.functions.sql import aliased_columns
from stayline.operators.joins import attach, union_by_name
from stayline.operators.lineage import checkpoint_with_count
from stayline.operators.ordered import (
    Ordering,
    over_preceding,
    with_running_aggregates,
    cumulative,
)
from stayline.operators.spans import aggregate_matching_spans


def count_overlaps(
    probes: DataFrame, intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Add ``overlap_count``: the number of ``intervals`` with the same key that each probe overlaps.

    The same overlap predicate applies to empty and reversed intervals.
    """
    spans = intervals.select(
        key, *aliased_columns(since="NULL", until=end, level=start, overlap_count="1")
    )
    return aggregate_matching_spans(
        probes, spans, [key], at=start, below=end, overlap_count="sum"
    )


def with_islands(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Add ``island``: the earliest start in each group of transitively overlapping, non-empty intervals."""
    starts, row_count = checkpoint_with_count(_max_end_by_start(df, key, start, end))
    ordering = Ordering(starts, [key], [start], row_count)
    with_max_end = ordering.scan(starts, _reach=over_preceding("max", "_end"))
    islands = ordering.scan(
        with_max_end, island=cumulative("max", f"IF(_reach > {start}, NULL, {start})")
    )
    return attach(df, islands.select(key, start, "island"), [key, start])


def find_gaps(
    resources: DataFrame, occupied: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return the free intervals of every key in ``resources`` as ``gap_start`` and ``gap_end``; null means unbounded.

    ``last_start`` is the start of the interval preceding the gap. An interval overlaps no ``occupied`` interval
    if and only if it lies in a gap and ends after that gap's ``last_start``. The second condition matters only
    when ``occupied`` contains reversed intervals, where it makes the matching gap unique.
    """
    starts = union_by_name(
        [_max_end_by_start(occupied, key, start, end), resources.select(key)]
    )
    return (
        with_running_aggregates(
            starts,
            [key],
            [f"{start} IS NULL", start],
            gap_start=over_preceding("max", "_end"),
            last_start=over_preceding("max", start),
        )
        .select(key, "gap_start", "last_start", *aliased_columns(gap_end=start))
        .filter("(gap_start < gap_end) IS NOT FALSE")
        .transform(attach, resources, key, "inner")
    )


def _max_end_by_start(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    return df.groupBy(key, start).agg(*aliased_columns(_end=f"max({end})"))
