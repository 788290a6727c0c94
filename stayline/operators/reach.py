"""Pruning scans of a large table to the rows that can match a batch's keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import batched, pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import any_of, aliased_columns
from stayline.operators.joins import BROADCAST_KEYS, union_by_name
from stayline.operators.lineage import checkpoint_with_count

# Maximum number of rows for which a batch's keys are inlined in the filter as literals.
LISTED_KEYS = 5000
# Parquet checks Bloom filters for every value of an IN list, but checks statistics only for lists up to this size.
PARQUET_LIST = 10
# Up to this many keys are therefore split into short IN lists. Larger sets use one list plus a few covering ranges.
SHORT_LISTED_KEYS = 500
MAX_FILTER_RANGES = 32


@dataclass(frozen=True)
class BatchKeyFilter:
    """A batch, its row count (``rows``) and, per key column, a predicate that all of its values satisfy."""

    batch: DataFrame
    rows: int
    conditions: Mapping[str, str]

    @property
    def is_broadcast(self) -> bool:
        """Whether every job that reads a result of ``within`` rebroadcasts the batch's keys."""
        return LISTED_KEYS < self.rows <= BROADCAST_KEYS

    def within(self, table: DataFrame, *shared: str) -> DataFrame:
        """Return a superset of the table's rows that match the batch on any of the ``shared`` columns.

        The predicates are pushed down to the scan, which skips files using statistics and Bloom filters. A
        size-bounded broadcast then filters the scanned rows, so that joining them to the batch shuffles little data.
        """
        predicates = [self.conditions[name] for name in shared]
        if self.rows <= LISTED_KEYS:
            # Parquet cannot combine one column's statistics with another's Bloom filter, so scan once per column.
            return union_by_name(
                table.filter(f"{pred} AND {any_of(predicates[:i])} IS NOT TRUE")
                for i, pred in enumerate(predicates)
            )
        table = table.filter(any_of(predicates))
        if not self.is_broadcast:
            return table
        matches = (
            key_hash.isin(F.broadcast(self.batch.select(key_hash).distinct()))
            for key_hash in map(F.xxhash64, shared)
        )
        return table.filter(reduce(or_, matches))


def build_key_filter(batch: DataFrame, *keys: str) -> BatchKeyFilter:
    """Build a filter from a batch's integer or string key columns. The batch should be cheap to read."""
    min_max_columns = aliased_columns(
        **{name: f"array(min({name}), max({name}))" for name in keys}
    )
    row_count, *bounds = batch.agg(F.count("*"), *min_max_columns).first()
    if row_count <= LISTED_KEYS:
        distinct_values = (
            sorted(set(column.drop_null().to_pylist()))
            for column in batch.select(*keys).toArrow().columns
        )
        predicates = (
            _in_list_with_ranges(name, values)
            for name, values in zip(keys, distinct_values)
        )
    else:
        predicates = (
            _between_predicate(name, *min_max) for name, min_max in zip(keys, bounds)
        )
    return BatchKeyFilter(batch, row_count, dict(zip(keys, predicates)))


def prune_to_batch(
    table: DataFrame, batch: DataFrame, key: str, always_thin: bool = False
) -> DataFrame:
    """Return a superset of the table's rows whose ``key`` is in the batch.

    A batch too large to broadcast is pruned only by its key range, unless ``always_thin`` requests a semi join too.
    """
    key_filter = build_key_filter(batch, key)
    pruned_df = key_filter.within(table, key)
    return (
        pruned_df.join(batch, key, "left_semi")
        if always_thin and key_filter.rows > BROADCAST_KEYS
        else pruned_df
    )


def get_distinct_keys(batch: DataFrame, key: str) -> DataFrame:
    """Return a batch's distinct non-null keys, with a join hint that avoids a sort and, for few keys, a shuffle."""
    keys_df, key_count = checkpoint_with_count(batch.select(key).dropna().distinct())
    return keys_df.hint("broadcast" if key_count <= BROADCAST_KEYS else "shuffle_hash")


def _in_list_with_ranges(name: str, values: list) -> str:
    if len(values) <= SHORT_LISTED_KEYS:
        return any_of(
            _in_predicate(name, chunk) for chunk in batched(values, PARQUET_LIST)
        )
    if isinstance(values[0], str):
        return _in_predicate(name, values)
    widest_gaps = nlargest(
        MAX_FILTER_RANGES - 1,
        range(1, len(values)),
        lambda i: values[i] - values[i - 1],
    )
    index_ranges = pairwise([0, *sorted(widest_gaps), len(values)])
    range_predicate = any_of(
        _between_predicate(name, values[start], values[stop - 1])
        for start, stop in index_ranges
    )
    return f"({_in_predicate(name, values)} AND {range_predicate})"


def _in_predicate(name: str, values: Sequence) -> str:
    return f"{name} IN ({', '.join(map(_sql_literal, values))})"


def _between_predicate(name: str, low: int | str | None, high: int | str | None) -> str:
    return (
        "false"
        if low is None
        else f"{name} >= {_sql_literal(low)} AND {name} <= {_sql_literal(high)}"
    )


def _sql_literal(value: int | str) -> str:
    # Hex-encode strings, because Spark applies variable substitution to plain string literals.
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
    )
