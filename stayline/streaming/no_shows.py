"""Alerts for room bookings that are still CONFIRMED after a grace period from their start.

Every booking awaiting check-in has a deadline in the streaming state, which each write to it resets or clears. An
alert therefore needs no request for its booking, and no batch scans the bookings for overdue ones. A booking's
versions within one batch are evaluated up front and reduced to one event, however often the booking is written.

Each state key costs a Python call, so bookings are hashed into shards with one event-time timer each.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import interval_literal, timestamp_literal
from stayline.operators import in_task
from stayline.operators.joins import union_by_name
from stayline.operators.lineage import checkpoint_with_count
from stayline.operators.ordered import Ordering, over_following, with_running_aggregates
from stayline.operators.reach import prune_to_batch
from stayline.plans.requests import decide_requests
from stayline.rooms.changes import APPLY_BOOKING_CHANGES
from stayline.sources.store import Snapshot, Update
from stayline.streaming.clock import read_clock, with_clock
from stayline.streaming.watch import StreamMonitor, event_micros_sql

# The shard count is fixed on the first batch from the number of bookings. The minimum leaves room for growth.
BOOKINGS_PER_SHARD = 1000
MIN_SHARDS = 1024

# Marker that persists the shard count, so that a booking always hashes to the same shard.
_SHARDS_TABLE = "room_no_show_alerts_shares"
# The writes that advanced the clock, used to timestamp alerts.
_MOVES_TABLE = "room_no_show_alerts_moves"
# A booking's state after one write. request_seq and clock (as of that write) are null for a preexisting booking.
_VERSION_COLUMN_TYPES = dict.fromkeys(
    ("booking_id", "member_id", "room_id", "request_seq"), "BIGINT"
)
_VERSION_COLUMN_TYPES |= dict.fromkeys(("start_date", "clock"), "TIMESTAMP_NTZ")


@dataclass(frozen=True)
class NoShows(StreamMonitor):
    """Detects no-shows while applying and auditing direct writes like ``apply_booking_changes``.

    No write is dropped as late. After each write, accepted or not, a booking is overdue if it is CONFIRMED, ends
    after ``since`` and started more than ``grace`` before the clock. A booking gets one alert, for the first such
    write, and the alert is never retracted.
    """

    name = "room_no_show_alerts"
    since: datetime
    grace: timedelta = timedelta(hours=24)

    @property
    def _deadline(self) -> str:
        return f"start_date + {interval_literal(self.grace)}"

    def screen(self, store: Snapshot, log_df: DataFrame) -> tuple[DataFrame, Update]:
        decision = decide_requests(store, APPLY_BOOKING_CHANGES, log_df)
        writes_df, clock_update = with_clock(store, self.name, decision.verdicts)
        current_clock = read_clock(store, self.name, clock_update)

        awaits_check_in = (
            f"status = 'CONFIRMED' AND end_date > {timestamp_literal(self.since)}"
        )
        flag_columns = aliased_columns(
            is_awaited=f"op <> 'DELETE' AND {awaits_check_in}"
        )
        versions = [
            writes_df.where("accepted").select(
                *_VERSION_COLUMN_TYPES, "clock_before", *flag_columns
            )
        ]
        if _MOVES_TABLE not in store:
            existing_df = store["room_bookings"].where(awaits_check_in)
            versions.append(
                existing_df.selectExpr(
                    "booking_id",
                    "member_id",
                    "room_id",
                    "start_date",
                    "true AS is_awaited",
                )
            )
        versions, row_count = checkpoint_with_count(union_by_name(versions))
        num_shards = store.marks.get(
            _SHARDS_TABLE, max(row_count // BOOKINGS_PER_SHARD, MIN_SHARDS)
        )
        ordering = Ordering(versions, ["booking_id"], ["request_seq"], row_count)
        versions = ordering.scan(
            versions, next=over_following("last", "struct(clock_before)")
        )

        # Select each booking's first overdue version, or else its latest version if that still awaits check-in.
        is_overdue = f"({self._deadline} < IF(next IS NULL, {current_clock}, next.clock_before)) IS TRUE"
        version_struct = (
            f"struct({', '.join(_VERSION_COLUMN_TYPES)}, {is_overdue} AS is_overdue)"
        )
        sort_key = f"IF(is_awaited AND (next IS NULL OR {is_overdue}), struct(request_seq), NULL)"
        bookings_df = versions.groupBy("booking_id").agg(
            *aliased_columns(
                it=f"min_by({version_struct}, {sort_key})", met="min(clock_before)"
            )
        )
        event_columns = aliased_columns(
            subject="booking_id",
            # One null would make pandas cast a shard's IDs to floats, so group null booking IDs with the heartbeats.
            share=f"nvl2(booking_id, pmod(xxhash64(booking_id), {num_shards}), NULL)",
            moment=f"coalesce({current_clock}, {timestamp_literal(datetime.min)})",
            reset_at=f"coalesce({event_micros_sql('met')}, 0)",
            deadline=f"coalesce({event_micros_sql(f'it.{self._deadline}')}, 0)",
            is_overdue="it.is_overdue IS TRUE",
            message="to_json(it)",
        )
        advances_df = writes_df.where("clock IS DISTINCT FROM clock_before").select(
            "request_seq", "clock"
        )
        state_update = Update(
            append={_MOVES_TABLE: advances_df}, marks={_SHARDS_TABLE: num_shards}
        )
        return (
            bookings_df.select(*event_columns),
            decision.update | clock_update | state_update,
        )

    def follow(self, events_df: DataFrame) -> DataFrame:
        # Event times pass through pandas, whose timestamps end in 2262. Scaled down to timer steps, every date fits.
        # They run one step ahead of the clock, so the watermark equals the clock and no event falls behind it.
        event_time = f"timestamp_millis({event_micros_sql('moment')} DIV {in_task.TIMER_STEP_MICROS} + 1)"
        return (
            events_df.withColumns(columns(event_time=event_time))
            .drop("moment")
            .withWatermark("event_time", "1 millisecond")
            .groupBy("share")
            .applyInPandasWithState(
                in_task.keep_deadlines,
                outputStructType="message STRING",
                stateStructType="subjects ARRAY<BIGINT>, deadlines ARRAY<BIGINT>, messages ARRAY<STRING>",
                outputMode="append",
                timeoutConf=GroupStateTimeout.EventTimeTimeout,
            )
        )

    def results(self, store: Snapshot, emitted_df: DataFrame) -> DataFrame:
        ddl = ", ".join(map(" ".join, _VERSION_COLUMN_TYPES.items()))
        overdue_df = emitted_df.selectExpr(
            f"inline(array(from_json(message, '{ddl}')))"
        )
        if self.name in store:
            overdue_df = overdue_df.join(
                prune_to_batch(store[self.name], overdue_df, "booking_id"),
                "booking_id",
                "left_anti",
            )

        # A version that was not overdue when written became overdue at the first clock advance past its deadline.
        is_overdue_on_write = f"({self._deadline} < clock)"
        deferred_df = (
            overdue_df.where(f"{is_overdue_on_write} IS NOT TRUE")
            .withColumns(columns(clock=self._deadline))
            .drop("request_seq")
        )
        advances_df = store[_MOVES_TABLE]
        advances_df = advances_df.where(
            advances_df.clock > deferred_df.selectExpr("min(clock)").scalar()
        )
        next_advance = over_following(
            "min", "nvl2(request_seq, struct(request_seq, clock), NULL)"
        )
        timestamped_df = with_running_aggregates(
            union_by_name([deferred_df, advances_df]),
            [],
            ["clock", "booking_id"],
            move=next_advance,
        ).where("booking_id IS NOT NULL")
        booking_columns = ["booking_id", "member_id", "room_id", "start_date"]
        alerts_df = union_by_name(
            [
                overdue_df.where(is_overdue_on_write),
                timestamped_df.select(*booking_columns, "move.*"),
            ]
        )
        return alerts_df.select(
            *booking_columns, "request_seq", *aliased_columns(alerted_at="clock")
        )
