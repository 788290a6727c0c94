"""Skew-resistant running aggregates.

A window function sends all rows of a key to one task. This module samples the data to find skewed keys
and splits their rows into ordered slices. Each slice uses a regular window, and per-slice totals carry
the aggregate across slice boundaries. Sampling only affects the boundaries, never the results. A global
ordering is always split. If no key is skewed, this reduces to a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType

from stayline.functions.sql import columns, aliased_columns
from stayline.operators.lineage import checkpoint, checkpoint_with_count
from stayline.session import get_group_limit

# These limits bound the sample, the slice boundaries and the broadcast slice totals, regardless of data size.
MIN_SLICES = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """``sum``, ``min``, ``max`` or ``last`` (the nearest non-null value) over a window frame within a key.

    With no input values, ``sum`` returns 0 and the others return null.
    """

    function: str
    value: str
    own_row: bool = False
    backwards: bool = False

    def over(self, keys: Sequence[str], by: Sequence[str]) -> str:
        partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
        order = ", ".join(f"{term} DESC" if self.backwards else term for term in by)
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if self.own_row else '1 PRECEDING'}"
        null_handling = "IGNORE NULLS" if self.function == "last" else ""
        window = f"{self.function}({self.value}) {null_handling} OVER ({partition} ORDER BY {order} {frame})"
        return f"coalesce({window}, 0)" if self.function == "sum" else window

    def total(self, by: Sequence[str]) -> str:
        if self.function != "last":
            return f"{self.function}({self.value})"
        sort_key = f"IF(({self.value}) IS NULL, NULL, struct({', '.join(by)}))"
        return f"{'min_by' if self.backwards else 'max_by'}({self.value}, {sort_key})"

    def combine(self, local: str, carry: str, result_type: DataType) -> str:
        if self.function != "sum":
            return f"{dict(min='least', max='greatest', last='coalesce')[self.function]}({local}, {carry})"
        # Adding two maximum-precision decimals would lose a digit of scale.
        term_type = (
            f"DECIMAL(37, {result_type.scale})"
            if isinstance(result_type, DecimalType)
            else result_type.simpleString()
        )
        return f"CAST(CAST({local} AS {term_type}) + CAST(coalesce({carry}, 0) AS {term_type}) AS {result_type.simpleString()})"


def over_preceding(function: str, value: str) -> RunningAggregate:
    """Aggregate over the key's preceding rows, excluding the current row."""
    return RunningAggregate(function, value)


def cumulative(function: str, value: str) -> RunningAggregate:
    """Aggregate over the key's preceding rows and the current row."""
    return RunningAggregate(function, value, own_row=True)


def over_following(function: str, value: str) -> RunningAggregate:
    """Aggregate over the key's following rows, excluding the current row."""
    return RunningAggregate(function, value, backwards=True)


ROW_NUMBER = cumulative("sum", "1")


class Ordering:
    """Rows partitioned by ``keys`` and sorted by ``by``, ascending with nulls first. No keys means a global ordering.

    ``source`` is sampled, and counted unless ``rows`` is given, so it should be cheap to read. ``by`` must be
    unique within a key, because ties cannot be split across slices. ``limit`` overrides the session's group limit.
    """

    def __init__(
        self,
        source: DataFrame,
        keys: Sequence[str],
        by: Sequence[str],
        rows: int | None = None,
        limit: int | None = None,
    ):
        self.source = source
        self.keys = list(keys)
        self.by = list(by)
        self._key_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
        self._part = f"struct({', '.join([*keys, '_slice'])})"
        sort_fields = ", ".join(
            f"{term} AS by{position}" for position, term in enumerate(by)
        )
        self._place = f"struct({self._key_hash} AS key_hash, {sort_fields})"
        self._cuts = self._find_cuts(source.count() if rows is None else rows, limit)

    def scan(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one column per measure to ``df``, which must be the source or derived from it."""

        def build_window_columns(keys: list[str]) -> dict[str, Column]:
            return columns(
                **{
                    name: measure.over(keys, self.by)
                    for name, measure in measures.items()
                }
            )

        if not self._cuts:
            return df.withColumns(build_window_columns(self.keys))

        sliced_df = self._with_slice(df if df is self.source else checkpoint(df))
        local_df = sliced_df.withColumns(build_window_columns([*self.keys, "_slice"]))
        carry_df = F.broadcast(self._other_slices(sliced_df, measures))
        combined_exprs = {
            name: m.combine(name, f"_far.{name}", local_df.schema[name].dataType)
            for name, m in measures.items()
        }
        return (
            local_df.join(carry_df, F.expr(f"_part = {self._part}"), "left")
            .withColumns(columns(**combined_exprs))
            .drop("_slice", "_part", "_far")
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, using a binary search of one bit per step."""
        sort_key_type = df.selectExpr(self._place).schema[0].dataType
        df = df.withColumns(columns(_place=self._place, _slice="0"))
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = ",".join(
                boundary.json for boundary in self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            pivot = F.get(
                F.from_json(F.lit(f"[{pivots}]"), ArrayType(sort_key_type)), "_slice"
            )
            df = df.withColumn(
                "_slice",
                F.col("_slice") * 2 + F.when(pivot <= F.col("_place"), 1).otherwise(0),
            )
        return df.drop("_place")

    def _other_slices(
        self, sliced_df: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a skewed key, aggregate the slices that precede it in each measure's direction."""
        skewed_key_hashes = ", ".join(
            sorted({f"{boundary.key_hash}L" for boundary in self._cuts})
        )
        slice_totals = (
            sliced_df.filter(f"{self._key_hash} IN ({skewed_key_hashes})")
            .groupBy(*self.keys, "_slice")
            .agg(
                *aliased_columns(
                    **{
                        name: measure.total(self.by)
                        for name, measure in measures.items()
                    }
                )
            )
        )
        carry_exprs = (
            f"{replace(measure, value=name, own_row=False).over(self.keys, ['_slice'])} AS {name}"
            for name, measure in measures.items()
        )
        return slice_totals.select(
            *aliased_columns(_part=self._part, _far=f"struct({', '.join(carry_exprs)})")
        )

    def _find_cuts(self, rows: int, limit: int | None) -> list[Row]:
        """Return sorted, evenly spaced slice boundaries within skewed keys, as rows of ``key_hash`` and ``json``."""
        spark = self.source.sparkSession
        limit = limit or get_group_limit(spark)
        if rows <= (limit if self.keys else MIN_SLICES):
            return []
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_slices = max(
            MIN_SLICES, min(4 * num_partitions, 2 * rows // limit, MAX_SLICES)
        )
        step = min(SAMPLES_PER_SLICE, max(rows // num_slices, 1))
        sample_df = self.source.select(*aliased_columns(place=self._place)).sample(
            min(step * num_slices / rows, 1.0), seed=0
        )
        is_boundary = (
            f"i % {step} = 0 AND place.key_hash = get(places, i - {step}).key_hash"
        )
        return (
            sample_df.agg(*aliased_columns(places="sort_array(collect_list(place))"))
            .select(
                *aliased_columns(
                    cut=f"explode(filter(places, (place, i) -> {is_boundary}))"
                )
            )
            .select("cut.key_hash", *aliased_columns(json="to_json(cut)"))
            .collect()
        )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], **measures: RunningAggregate
) -> DataFrame:
    """Add running aggregates to a DataFrame, checkpointing it first so that an expensive input is computed once."""
    source, row_count = checkpoint_with_count(df)
    return Ordering(source, keys, by, row_count).scan(source, **measures)


def as_of(
    rows: DataFrame, events: DataFrame, key: str, by: str, **values: str
) -> DataFrame:
    """As-of join: add the latest non-null ``values`` from events with the same key at or before each row's ``by``.

    ``values`` maps output column names to expressions over ``events``.
    """
    events = events.filter(f"{key} IS NOT NULL").select(
        key, by, *aliased_columns(**values, _is_event="true")
    )
    timeline = rows.unionByName(events, allowMissingColumns=True)
    latest = {name: over_preceding("last", name) for name in values}
    return (
        with_running_aggregates(timeline, [key], [by, "_is_event IS NULL"], **latest)
        .filter("_is_event IS NULL")
        .drop("_is_event")
    )
