"""Alerts for guests who have made no payment within a grace period after check-in.

A payment of any earlier date settles a check-in, so a plain stream-stream join could never evict payments from state.
Instead, each check-in is first matched against the payments known when it arrives. Payments that arrive afterwards
cannot be much older than the check-in without being late, which bounds the outer join's time range and its state.
A payment enters that join only if it could meet the deadline of a check-in from an earlier batch.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import aliased_columns
from stayline.functions.times import interval_literal
from stayline.operators.joins import attach, union_by_name
from stayline.operators.lineage import checkpoint
from stayline.operators.reach import build_key_filter
from stayline.rooms.payments import PAYMENT_VALUES, validate_payments
from stayline.sources.store import Snapshot, Update
from stayline.streaming.clock import read_clock, filter_new_on_time_requests
from stayline.streaming.watch import StreamMonitor, with_watermark

# A booking's check-ins are salted across this many join keys, and its payments are replicated to each of them.
NUM_SHARDS = 8
# Spark adds intervals to event times in the session time zone, so the join range is padded for daylight saving.
_TIMEZONE_MARGIN = timedelta(hours=2)
# The earliest payment time per booking in each micro-batch.
_PAID_TABLE = "room_unpaid_alerts_paid"
_IS_CHECK_IN = "op = 'UPDATE' AND status = 'CHECKED_IN'"
_CHECK_IN_COLUMNS = ("request_seq", "booking_id", "member_id", "room_id")


@dataclass(frozen=True)
class UnpaidCheckInMonitor(StreamMonitor):
    """Flags check-ins of stored bookings with no positive payment, either stored or requested by check-in + ``grace``.

    Payment requests are validated as in ``add_payments`` but not applied. Rows more than ``lateness`` behind the
    clock go to the late table. Alerts are never retracted, so one is written only once no on-time payment can still
    arrive, or when the stream ends if it is due by then.
    """

    name = "room_unpaid_alerts"
    grace: timedelta = timedelta(hours=24)
    lateness: timedelta = timedelta(days=5)

    def screen(self, store: Snapshot, log_df: DataFrame) -> tuple[DataFrame, Update]:
        extra_columns = (
            "booking_id",
            "member_id",
            "room_id",
            "amount",
            "method",
            f"{_IS_CHECK_IN} AS is_check_in",
        )
        on_time_df, update = filter_new_on_time_requests(
            store, self.name, log_df, self.lateness, *extra_columns
        )
        key_filter = build_key_filter(
            on_time_df.filter("kind = 'PAY' OR is_check_in"), "booking_id"
        )
        bookings_df, stored_payments_df = (
            key_filter.within(store[name], "booking_id")
            for name in ("room_bookings", "room_payments")
        )

        payment_requests_df = validate_payments(
            {"room_bookings": bookings_df}, on_time_df.filter("kind = 'PAY'")
        )
        payment_requests_df = payment_requests_df.filter(
            f"reason IS NULL AND {PAYMENT_VALUES['amount']} > 0"
        )
        first_payments_df = checkpoint(
            payment_requests_df.groupBy("booking_id").agg(
                *aliased_columns(moment="min(request_ts)")
            )
        )
        known_payments = [
            first_payments_df,
            stored_payments_df.filter("amount > 0").selectExpr(
                "booking_id", "true AS is_stored"
            ),
        ]
        known_payments += (
            [key_filter.within(store[_PAID_TABLE], "booking_id")]
            if _PAID_TABLE in store
            else []
        )
        known_payments = (
            union_by_name(known_payments)
            .groupBy("booking_id")
            .agg(*aliased_columns(paid_at="min(moment)", is_stored="any(is_stored)"))
        )

        time_columns = aliased_columns(
            moment="request_ts", due_at=f"request_ts + {interval_literal(self.grace)}"
        )
        check_ins_df = on_time_df.filter("is_check_in").select(
            *_CHECK_IN_COLUMNS, *time_columns
        )
        check_ins_df = attach(
            check_ins_df, bookings_df.select("booking_id"), "booking_id", "left_semi"
        )
        check_ins_df = attach(
            check_ins_df,
            known_payments,
            "booking_id",
            "left_anti",
            "is_stored OR paid_at <= due_at",
        )
        # Check-ins from earlier batches are never later than the clock at the start of this batch.
        eligible_payments_df = first_payments_df.filter(
            f"moment <= {read_clock(store, self.name)} + {interval_literal(self.grace)}"
        )
        return union_by_name([check_ins_df, eligible_payments_df]), update | Update(
            append={_PAID_TABLE: first_payments_df}
        )

    def follow(self, events_df: DataFrame) -> DataFrame:
        # Heartbeats go to both sides. The join keys are structs, which are never null, or Spark would filter them out.
        salted_key = f"struct(booking_id, int(pmod(xxhash64(request_seq), {NUM_SHARDS})) AS share)"
        check_ins_df = events_df.filter(
            "due_at IS NOT NULL OR booking_id IS NULL"
        ).select("*", *aliased_columns(key=salted_key))
        payments_df = events_df.filter("due_at IS NULL").select(
            "*", *aliased_columns(share=f"explode(sequence(0, {NUM_SHARDS - 1}))")
        )
        payments_df = with_watermark(payments_df, "paid_time", self.lateness).select(
            "paid_time",
            *aliased_columns(paid_key="struct(booking_id, share)", paid_at="moment"),
        )
        join_condition = f"""key = paid_key AND paid_at <= due_at
            AND paid_time >= event_time - {interval_literal(self.lateness + _TIMEZONE_MARGIN)}
            AND paid_time <= event_time + {interval_literal(self.grace + _TIMEZONE_MARGIN)}"""
        joined_df = with_watermark(check_ins_df, "event_time", self.lateness).join(
            payments_df, F.expr(join_condition), "left"
        )
        return joined_df.filter("paid_at IS NULL").select(
            *_CHECK_IN_COLUMNS, *aliased_columns(checked_in_at="moment"), "due_at"
        )

    def results(self, store: Snapshot, emitted_df: DataFrame) -> DataFrame:
        return emitted_df.filter(f"due_at < {read_clock(store, self.name)}")
