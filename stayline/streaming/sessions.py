"""Sessionization of service members' requests by inactivity gap."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import aliased_columns
from stayline.functions.times import seconds_between
from stayline.operators.joins import attach, union_by_name
from stayline.operators.reach import prune_to_batch
from stayline.sources.store import Snapshot, Update
from stayline.streaming.clock import filter_new_on_time_requests
from stayline.streaming.watch import (
    MICROSECOND,
    StreamMonitor,
    event_micros_sql,
    with_watermark,
)

_COUNT_AGGREGATES = {
    "num_requests": "count(*)",
    "book_requests": "count_if(kind = 'BOOK')",
    "cancel_requests": "count_if(kind = 'CANCEL')",
}


@dataclass(frozen=True)
class MemberSessions(StreamMonitor):
    """Sessionizes all requests, valid or not, by ``member_id``, falling back to the member of the stored booking.

    A pause longer than ``gap`` ends a session. A request up to ``lateness`` behind the clock can still extend a
    session or merge two, so a session is written only once it is final, or when the stream ends. Requests further
    behind go to the late table.
    """

    name = "service_sessions"
    gap: timedelta = timedelta(minutes=30)
    lateness: timedelta = timedelta(days=5)

    def screen(self, store: Snapshot, log_df: DataFrame) -> tuple[DataFrame, Update]:
        on_time_df, update = filter_new_on_time_requests(
            store, self.name, log_df, self.lateness, "member_id", "booking_id"
        )
        missing_member_df = on_time_df.filter(
            "member_id IS NULL AND booking_id IS NOT NULL"
        ).drop("member_id")
        member_lookup_df = prune_to_batch(
            store["service_bookings"], missing_member_df, "booking_id"
        ).select("booking_id", "member_id")
        requests_df = union_by_name(
            [
                on_time_df.filter("member_id IS NOT NULL"),
                attach(missing_member_df, member_lookup_df, "booking_id", "inner"),
            ]
        )
        # Requests in one gap-sized time bucket share a session, so pre-aggregating caps a member's events per day.
        time_bucket = aliased_columns(
            slot=f"{event_micros_sql('request_ts')} DIV {self.gap // MICROSECOND}"
        )
        aggregates = aliased_columns(
            moment="min(request_ts)", until="max(request_ts)", **_COUNT_AGGREGATES
        )
        return (
            requests_df.groupBy("member_id", *time_bucket)
            .agg(*aggregates)
            .drop("slot"),
            update,
        )

    def follow(self, events_df: DataFrame) -> DataFrame:
        gap_duration = F.make_interval(
            secs=F.expr(
                f"{seconds_between('moment', 'until')} + {self.gap.total_seconds():f}"
            )
        )
        counts = {name: f"sum({name})" for name in _COUNT_AGGREGATES}
        return (
            with_watermark(events_df, "event_time", self.lateness)
            .groupBy("member_id", F.session_window("event_time", gap_duration))
            .agg(
                *aliased_columns(
                    session_start="min(moment)", session_end="max(until)", **counts
                )
            )
            .drop("session_window")
        )

    def results(self, store: Snapshot, emitted_df: DataFrame) -> DataFrame:
        return emitted_df.filter("member_id IS NOT NULL")
