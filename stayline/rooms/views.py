"""Member lifetime value and room occupancy views.

Room revenue intentionally has three definitions. Lifetime value excludes cancelled bookings and those
with a null status. The outlook includes all payments, without proration, for every booking that overlaps
its window. A statement includes every payment a member made.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from stayline.errors import INVALID_PERIOD_ERROR, RuleError
from stayline.functions.numbers import as_money, safe_divide, divide_and_round
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import (
    SECONDS_PER_DAY,
    Period,
    seconds_to_days,
    format_day,
)
from stayline.operators.reach import prune_to_batch
from stayline.schema import IS_HOLDING, Tables

# Also filters out rows with a null status.
COUNTS_AS_REVENUE = "status <> 'CANCELLED'"


def with_payments(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid`` and ``num_payments`` to each booking. Both are 0 if it has no payments."""
    payment_totals = payments.groupBy("booking_id").agg(
        *aliased_columns(paid="sum(amount)", num_payments="count(*)")
    )
    return bookings.join(payment_totals, "booking_id", "left").withColumns(
        columns(paid=as_money("paid"), num_payments="coalesce(num_payments, 0)")
    )


def members_with_ltv(tables: Tables) -> DataFrame:
    """Return the members table with ``total_bookings``, ``total_revenue`` and ``last_booking_date`` added."""
    aggregates = aliased_columns(
        total_bookings="count(*)",
        total_revenue=f"sum(paid) FILTER (WHERE {COUNTS_AS_REVENUE})",
        last_booking_date="max(start_date)",
    )
    member_totals = (
        with_payments(tables["room_bookings"], tables["room_payments"])
        .groupBy("member_id")
        .agg(*aggregates)
    )
    zero_defaults = columns(
        total_bookings="coalesce(total_bookings, 0)",
        total_revenue=as_money("total_revenue"),
    )
    return (
        tables["room_members"]
        .join(member_totals, "member_id", "left")
        .withColumns(zero_defaults)
    )


def member_ltv(tables: Tables) -> DataFrame:
    """Return each member's booking count, revenue and latest start date.

    Cancelled bookings are counted but contribute no revenue.
    """
    return members_with_ltv(tables).selectExpr(
        "member_id",
        "full_name AS member_name",
        "membership_level",
        "status AS member_status",
        "total_bookings",
        "total_revenue",
        "last_booking_date",
    )


def top_members(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top ``n`` members by lifetime revenue, breaking ties by most bookings, then lowest ID."""
    return (
        member_ltv(tables)
        .orderBy(
            "total_revenue",
            "total_bookings",
            "member_id",
            ascending=[False, False, True],
        )
        .limit(n)
        .withColumns(columns(last_booking_date=format_day("last_booking_date")))
    )


def room_type_outlook(tables: Tables, as_of: datetime, days: int = 30) -> DataFrame:
    """Return reserved nights and revenue per room type for the next ``days`` days.

    ``booked_room_nights`` matches the legacy front desk metric, which counts a booking once per payment.
    ``nights_counted_once`` is the correct value, without that double counting.
    """
    return _outlook_seconds_by_room_type(
        tables, Period.next_days(as_of, days)
    ).selectExpr(
        "room_type",
        "num_rooms",
        f"{seconds_to_days('seconds_per_payment')} AS booked_room_nights",
        f"{seconds_to_days('seconds')} AS nights_counted_once",
        "booked_revenue",
    )


def room_type_occupancy(
    tables: Tables, as_of: datetime, days: int = 30, count_nights_once: bool = False
) -> DataFrame:
    """Return the outlook with an occupancy percentage, which can exceed 100 unless ``count_nights_once`` is set."""
    seconds_col = "seconds" if count_nights_once else "seconds_per_payment"
    occupancy_pct = divide_and_round(
        f"100 * {seconds_col}", f"num_rooms * {days * SECONDS_PER_DAY}", 2
    )
    return (
        _outlook_seconds_by_room_type(tables, Period.next_days(as_of, days))
        .selectExpr(
            "room_type",
            "num_rooms",
            f"{seconds_to_days(seconds_col)} AS booked_room_nights",
            f"CAST({occupancy_pct} AS DECIMAL(18, 2)) AS occupancy_pct",
            "booked_revenue",
        )
        .orderBy("room_type")
    )


def _outlook_seconds_by_room_type(tables: Tables, period: Period) -> DataFrame:
    period_bookings = tables["room_bookings"].filter(
        period.touches("start_date", "end_date")
    )
    reserved_seconds = (
        f"IF({IS_HOLDING}, {period.seconds_of('start_date', 'end_date')}, 0)"
    )
    room_totals = (
        with_payments(
            period_bookings,
            prune_to_batch(tables["room_payments"], period_bookings, "booking_id"),
        )
        .groupBy("room_id")
        .agg(
            *aliased_columns(
                once=f"sum({reserved_seconds})",
                repeated=f"sum({reserved_seconds} * greatest(num_payments, 1))",
                paid="sum(paid)",
            )
        )
    )
    room_type_aggregates = aliased_columns(
        num_rooms="count(*)",
        seconds="coalesce(sum(once), 0)",
        seconds_per_payment="coalesce(sum(repeated), 0)",
        booked_revenue=as_money("sum(paid)"),
    )
    return (
        tables["rooms"]
        .join(room_totals, "room_id", "left")
        .groupBy("room_type")
        .agg(*room_type_aggregates)
    )


def room_booked_seconds(tables: Tables, period: Period) -> DataFrame:
    """Return each room's booked ``seconds`` within the period, including bookings of any status."""
    if period.end <= period.start:
        raise RuleError(*INVALID_PERIOD_ERROR)
    room_totals = (
        tables["room_bookings"]
        .filter(period.touches("start_date", "end_date"))
        .groupBy("room_id")
        .agg(
            *aliased_columns(
                seconds=f"sum({period.seconds_of('start_date', 'end_date')})"
            )
        )
    )
    return (
        tables["rooms"]
        .join(room_totals, "room_id", "left")
        .selectExpr(
            "room_type", "room_id", "room_number", "coalesce(seconds, 0) AS seconds"
        )
    )


def room_booked_nights(tables: Tables, period: Period) -> DataFrame:
    """Return each room's booked nights within the period, including cancelled and overlapping bookings."""
    return (
        room_booked_seconds(tables, period)
        .withColumns(columns(booked_nights=seconds_to_days("seconds")))
        .drop("seconds")
    )


def period_occupancy(tables: Tables, period: Period) -> DataFrame:
    """Return booked nights per room type as a percentage of available nights, or 0 for a period within one day."""
    return (
        room_booked_seconds(tables, period)
        .groupBy("room_type")
        .agg(
            *aliased_columns(
                num_rooms="count(*)",
                period_days=str(period.days),
                booked_nights=seconds_to_days("sum(seconds)"),
            )
        )
        .withColumns(
            columns(
                occupancy_pct=f"coalesce({safe_divide('100 * booked_nights', 'period_days * num_rooms')}, 0)"
            )
        )
    )
