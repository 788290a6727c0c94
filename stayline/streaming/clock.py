"""A stream's event-time clock: the running maximum of ``request_ts``, ordered by ``request_seq``.

Spark's watermark advances only between micro-batches, so the rows it drops depend on batch boundaries. This clock
is evaluated per request and persisted in the store between batches. Across batches, arrival order applies.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import columns
from stayline.functions.times import interval_literal, micros_to_timestamp, micros
from stayline.operators.joins import broadcast_if_small
from stayline.operators.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from stayline.operators.ordered import Ordering, over_preceding
from stayline.operators.reach import prune_to_batch
from stayline.plans.requests import as_requests
from stayline.sources.store import Snapshot, Update

# Break ties on request_seq by timestamp, so that requests with the same sequence number cannot make each other late.
_ORDER_COLUMNS = ["request_seq", "request_ts", "kind"]
_DEDUP_KEYS = ["request_seq", "kind"]


def _clock_marker_name(stream_name: str) -> str:
    """Return the name of the marker holding a stream's clock in epoch microseconds, unset until the first request."""
    return f"{stream_name}_clock"


def late_table_name(stream_name: str) -> str:
    return f"{stream_name}_late"


def read_clock(store: Snapshot, stream_name: str, update: Update = Update()) -> str:
    """Return a SQL expression for the clock after ``update``. It is null before the first request."""
    markers = {**store.marks, **update.marks}
    return micros_to_timestamp(
        f"bigint({markers.get(_clock_marker_name(stream_name), 'NULL')})"
    )


def with_clock(
    store: Snapshot, stream_name: str, requests_df: DataFrame
) -> tuple[DataFrame, Update]:
    """Add ``clock_before`` and ``clock`` to deduplicated requests, and return the update that advances the clock."""
    requests_df, metrics = checkpoint_with_metrics(
        requests_df, rows="count(*)", latest=micros("max(request_ts)")
    )
    clocked_df = Ordering(requests_df, [], _ORDER_COLUMNS, metrics["rows"]).scan(
        requests_df, clock_before=over_preceding("max", "request_ts")
    )
    clocked_df = clocked_df.withColumns(
        columns(
            clock_before=f"greatest(clock_before, {read_clock(store, stream_name)})"
        )
    )
    clock_advances = metrics["rows"] and not store.has_passed(
        _clock_marker_name(stream_name), metrics["latest"]
    )
    update = Update(
        marks=(
            {_clock_marker_name(stream_name): metrics["latest"]}
            if clock_advances
            else {}
        )
    )
    return (
        checkpoint(
            clocked_df.withColumns(columns(clock="greatest(clock_before, request_ts)"))
        ),
        update,
    )


def filter_new_on_time_requests(
    store: Snapshot,
    stream_name: str,
    log_df: DataFrame,
    lateness: timedelta,
    *extra_columns: str,
) -> tuple[DataFrame, Update]:
    """Return the previously unseen requests that are at most ``lateness`` behind the stream's clock, and an update.

    Only the ordering columns and ``extra_columns`` (names or expressions) are shuffled, sorted and returned. The
    update records the keys of all new requests, so duplicates are dropped however late they arrive, and appends
    late requests with all their columns to the late table.
    """
    seen_table = f"{stream_name}_seen"
    full_df = as_requests(log_df).fillna("", ["kind"])
    requests_df = full_df.selectExpr(*_ORDER_COLUMNS, *extra_columns).dropDuplicates(
        _DEDUP_KEYS
    )
    if seen_table in store:
        requests_df = requests_df.join(
            prune_to_batch(store[seen_table], log_df, "request_seq"),
            _DEDUP_KEYS,
            "left_anti",
        )
    requests_df, clock_update = with_clock(store, stream_name, requests_df)
    is_late = f"request_ts < clock_before - {interval_literal(lateness)}"
    late_df = _with_full_columns(requests_df.filter(is_late), full_df)
    tracking_update = Update(
        append={
            seen_table: requests_df.select(_DEDUP_KEYS),
            late_table_name(stream_name): late_df,
        }
    )
    return (
        requests_df.filter(f"({is_late}) IS NOT TRUE"),
        clock_update | tracking_update,
    )


def _with_full_columns(late_df: DataFrame, full_df: DataFrame) -> DataFrame:
    """Return the late requests with all their original columns, plus ``clock_before``."""
    late_df = broadcast_if_small(
        *checkpoint_with_count(late_df.select(*_ORDER_COLUMNS, "clock_before"))
    )
    join_condition = " AND ".join(
        f"whole.{column} <=> late.{column}" for column in _ORDER_COLUMNS
    )
    joined_df = full_df.alias("whole").join(
        late_df.alias("late"), F.expr(join_condition)
    )
    return joined_df.select("whole.*", "clock_before").dropDuplicates(_DEDUP_KEYS)
