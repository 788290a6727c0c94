"""A range join followed by an aggregation, in near-linear time regardless of key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from stayline.functions.sql import columns, aliased_columns
from stayline.operators.joins import attach, broadcast_if_small, union_by_name
from stayline.operators.lineage import checkpoint, checkpoint_with_count
from stayline.operators.ordered import (
    over_preceding,
    with_running_aggregates,
    cumulative,
)
from stayline.session import get_group_limit

# Up to this many spans per key, comparing a probe with every span is cheaper than using the segment tree.
SMALL_SPAN_COUNT = 1024
# A key with many probes also uses the segment tree, once its comparisons cost a task more than a full group of rows.
MAX_COMPARISONS_PER_ROW = 100


def aggregate_matching_spans(
    probes: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    at: str,
    below: str,
    **measures: str,
) -> DataFrame:
    """Add to each probe the ``sum``, ``min`` or ``max`` of the given span columns over its matching spans.

    A span matches probes with the same key where ``since <= at < until`` and ``level < below``. A null
    ``since``, ``until`` or ``level`` disables that condition. ``at`` and ``below`` are expressions over
    the probe; if either is null, nothing matches. ``measures`` maps span columns to aggregate functions.
    A sum over no spans is 0. Probes must be distinct rows, and both inputs are read twice.
    """
    limit = get_group_limit(spans.sparkSession)
    all_keys = union_by_name(
        [probes.select(*keys), spans.select(*keys, *aliased_columns(_is_span="true"))]
    )
    key_counts = all_keys.groupBy(*keys).agg(
        *aliased_columns(spans="count(_is_span)", probes="count_if(_is_span IS NULL)")
    )
    is_skewed = f"spans > {min(SMALL_SPAN_COUNT, limit)} OR probes * spans > {MAX_COMPARISONS_PER_ROW * limit}"
    skewed_keys, num_skewed = checkpoint_with_count(
        key_counts.filter(is_skewed).select(*keys)
    )
    probes = probes.withColumns(columns(_at=at, _below=below))
    spans = spans.select(
        *keys,
        *aliased_columns(_since="since", _until="until", _level="level"),
        *measures,
    )

    if num_skewed:
        skewed_keys, probes = broadcast_if_small(skewed_keys, num_skewed), checkpoint(
            probes
        )
        result_df = union_by_name(
            strategy(
                attach(probes, skewed_keys, keys, join_type),
                attach(spans, skewed_keys, keys, join_type),
                keys,
                measures,
            )
            for strategy, join_type in (
                (_aggregate_by_range_join, "left_anti"),
                (_aggregate_by_segment_tree, "left_semi"),
            )
        )
    else:
        result_df = _aggregate_by_range_join(probes, spans, keys, measures)
    coalesced_sums = {
        name: f"coalesce({name}, 0)"
        for name, function in measures.items()
        if function == "sum"
    }
    return result_df.withColumns(columns(**coalesced_sums)).drop("_at", "_below")


def _build_aggregates(measures: Mapping[str, str]) -> list[Column]:
    return aliased_columns(
        **{name: f"{function}({name})" for name, function in measures.items()}
    )


def _aggregate_by_range_join(
    probes: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    join_condition = """_at IS NOT NULL AND _below IS NOT NULL
        AND (_since <= _at) IS NOT FALSE AND (_at < _until) IS NOT FALSE AND (_level < _below) IS NOT FALSE"""
    return (
        attach(probes, spans, keys, where=join_condition)
        .groupBy(*probes.columns)
        .agg(*_build_aggregates(measures))
    )


def _aggregate_by_segment_tree(
    probes: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Rewrite the range condition as an equality on tree nodes, and the level condition as a running aggregate.

    The endpoints of a key's spans divide its axis into the leaves of a segment tree. A span is assigned
    to the few nodes that cover it exactly, and a probe to its leaf and every ancestor. They share
    exactly one node if the probe lies in the span, and none otherwise.
    """
    spans = checkpoint(
        spans.groupBy(*keys, "_since", "_until", "_level").agg(
            *_build_aggregates(measures)
        )
    )
    points = checkpoint(probes.select(*keys, "_at", "_below").dropna().distinct())

    endpoints = spans.select(
        *keys, *aliased_columns(_at="explode(array(_since, _until))", _is_bound="1")
    ).dropna()
    positions = (
        union_by_name([endpoints, points.select(*keys, "_at")])
        .groupBy(*keys, "_at")
        .agg(*aliased_columns(_new="max(_is_bound)"))
    )
    leaves = checkpoint(
        with_running_aggregates(
            positions, keys, ["_at"], _leaf=cumulative("sum", "_new")
        ).drop("_new")
    )
    depths = leaves.groupBy(*keys).agg(
        *aliased_columns(_depth="IF(max(_leaf) = 0, 0, length(bin(max(_leaf))))")
    )

    def explode_by_height(df: DataFrame, **position_columns: str) -> DataFrame:
        for name, position in position_columns.items():
            df = attach(
                df,
                leaves.withColumnsRenamed({"_at": position, "_leaf": name}),
                [*keys, position],
            )
        return attach(df, depths, keys).withColumns(
            columns(_height="explode(sequence(0, _depth))")
        )

    # At each height a span covers the nodes in [_left, _right). Keep only those whose parent it does not cover.
    node_keys = [*keys, "_height", "_node"]
    span_nodes = (
        explode_by_height(spans, _first="_since", _stop="_until")
        .withColumns(
            columns(
                _left="shiftright(coalesce(_first, 0) - 1, _height) + 1",
                _right="shiftright(coalesce(_stop, shiftleft(1L, _depth)), _height)",
            )
        )
        .filter("_left < _right")
        .withColumns(
            columns(
                _node="explode(array(IF(_left % 2 = 1, _left, -1), IF(_right % 2 = 1, _right - 1, -1)))"
            )
        )
        .filter("_node >= 0")
        .groupBy(*node_keys, "_level")
        .agg(*_build_aggregates(measures))
    )
    point_nodes = explode_by_height(points, _leaf="_at").select(
        *keys,
        "_height",
        "_at",
        *aliased_columns(_node="shiftright(_leaf, _height)", _level="_below"),
    )
    running_aggs = {
        name: over_preceding(function, name) for name, function in measures.items()
    }
    point_results = (
        with_running_aggregates(
            union_by_name([span_nodes, point_nodes]),
            node_keys,
            ["_level", "_at IS NULL", "_at"],
            **running_aggs,
        )
        .filter("_at IS NOT NULL")
        .groupBy(*keys, "_at", *aliased_columns(_below="_level"))
        .agg(*_build_aggregates(measures))
    )
    return attach(probes, point_results, [*keys, "_at", "_below"])
