"""Weighted interval scheduling: the maximum-weight set of non-overlapping intervals per key.

The dynamic program sorts intervals by end. The best total up to an interval either excludes it, or adds its weight to
the best total up to the last interval that ends before it starts. Islands (connected groups of overlapping intervals)
are solved in parallel. An island larger than the group limit is split into slices of that size. Each slice takes one
pass and joins in the totals of earlier slices, so that no task ever holds more than one slice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import columns, aliased_columns
from stayline.operators import in_task
from stayline.operators.joins import attach, union_by_name
from stayline.operators.lineage import checkpoint_with_count, write_scratch
from stayline.operators.ordered import Ordering, over_preceding, cumulative
from stayline.session import get_group_limit, new_scratch_path


def select_max_weight_intervals(
    intervals: DataFrame, key: str, start: str, end: str, weight: str, by: str
) -> DataFrame:
    """Return the unique id (``by``) of each interval in a maximum-weight set per key. The result is deterministic.

    Intervals must be half-open and non-empty, and ``weight`` must be a bigint. Intervals with the same key and bounds
    are deduplicated by highest weight, then lowest ``by``. Intervals with zero or negative weight are never selected.
    """
    spark = intervals.sparkSession
    best_expr = f"min(struct(-({weight}) AS cost, {by}))"
    deduplicated_df = (
        intervals.filter(f"{weight} > 0")
        .groupBy(key, start, end)
        .agg(*aliased_columns(best=best_expr))
    )
    steps = _steps(
        deduplicated_df.select(
            *aliased_columns(
                key=key, start=start, end=end, weight="-best.cost", id=f"best.{by}"
            )
        )
    )

    limit = get_group_limit(spark)
    scratch_path = new_scratch_path(spark, "slices")
    steps = steps.withColumns(columns(slice=f"(place - island - 1) DIV {limit}"))
    steps.write.partitionBy("slice").parquet(scratch_path)
    steps = spark.read.schema(steps.schema).parquet(scratch_path)
    earliest_dependency = aliased_columns(
        earliest=f"min((nvl(nullif(previous, 0), place) - island - 1) DIV {limit})"
    )
    solved_slices = []
    for slice_index, earliest in sorted(
        steps.groupBy("slice").agg(*earliest_dependency).collect()
    ):
        solved_slices.append(
            _best_totals(
                steps.filter(f"slice = {slice_index}"),
                solved_slices[min(earliest, slice_index - 1) :],
            )
        )
    selected_df = union_by_name(
        [steps.select("place").limit(0), *_backtrack(solved_slices)]
    )
    return steps.join(selected_df, "place", "left_semi").select(
        *aliased_columns(**{by: "id"})
    )


def _steps(intervals: DataFrame) -> DataFrame:
    """Assign each interval a global position, ``place``, ordered by key and end.

    ``island`` is the position just before the island's first interval. ``previous`` is the position of the last
    earlier interval in the same island that does not overlap this one, or 0 if there is none.
    """
    endpoints, row_count = checkpoint_with_count(
        intervals.selectExpr("*", "stack(2, start, 1, end, -1) AS (at, opens)")
    )
    ordering = Ordering(
        endpoints, [], ["key", "at", "opens", "start", "end"], row_count
    )
    endpoints = ordering.scan(
        endpoints,
        ended=cumulative("sum", "IF(opens < 0, 1, 0)"),
        open=over_preceding("sum", "opens"),
    )
    endpoints = ordering.scan(
        endpoints, island=cumulative("max", "IF(open = 0, ended, NULL)")
    )
    position_columns = aliased_columns(
        place="max(ended)", previous="IF(min(ended) > island, min(ended), 0)"
    )
    return endpoints.groupBy("id", "island", "weight").agg(*position_columns)


def _best_totals(steps: DataFrame, earlier: list[DataFrame]) -> DataFrame:
    """Compute the best totals for one slice of every island, given the ``earlier`` solved slices."""
    for name, position_expr in (("carried", "place - 1"), ("base", "previous")):
        if earlier:
            totals = union_by_name(earlier).select(
                *aliased_columns(_place="place", **{name: "total"})
            )
            steps = attach(
                steps.withColumns(columns(_place=position_expr)), totals, "_place"
            ).fillna(0, [name])
        else:
            steps = steps.withColumns(columns(**{name: "0L"}))
    steps = (
        steps.select(*in_task.Step._fields)
        .repartition("island")
        .sortWithinPartitions("place")
    )
    output_schema = (
        "island BIGINT, place BIGINT, previous BIGINT, total BIGINT, improves BOOLEAN"
    )
    return write_scratch(steps.mapInArrow(in_task.best_totals, output_schema))[0]


def _backtrack(solved_slices: list[DataFrame]) -> list[DataFrame]:
    """Backtrack from the last slice: select the last interval that improves the total, then resume at its ``previous``."""
    selections, resume_positions = [], None
    for slice_index, steps in reversed(list(enumerate(solved_slices))):
        steps = steps.filter("improves").select("island", "place", "previous")
        if resume_positions is not None:
            steps = attach(
                steps,
                resume_positions.toDF("island", "reached"),
                "island",
                "left_anti",
                "place > reached",
            )
        steps = steps.repartition("island").sortWithinPartitions(F.desc("place"))
        selected_df, _ = write_scratch(
            steps.mapInArrow(in_task.trace_back, steps.schema)
        )
        selections.append(selected_df.select("place"))
        if slice_index:
            predecessors = union_by_name(
                [
                    selected_df.drop("place"),
                    *([] if resume_positions is None else [resume_positions]),
                ]
            )
            resume_positions, _ = write_scratch(
                predecessors.groupBy("island").agg(
                    *aliased_columns(previous="min(previous)")
                )
            )
    return selections
