"""Financial reports for the rooms system: revenue, outstanding balances and duplicate payments."""

from datetime import datetime

from pyspark.sql import DataFrame

from stayline.functions.numbers import as_money, safe_divide, divide_and_round
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import (
    SECONDS_PER_DAY,
    seconds_to_days,
    interval_last_day,
    format_month,
    seconds_between,
    overlap_seconds_on_day,
    timestamp_literal,
)
from stayline.operators.joins import attach, union_by_name
from stayline.operators.ordered import Ordering, over_preceding
from stayline.rooms.views import COUNTS_AS_REVENUE, with_payments
from stayline.schema import STAY_COLUMNS, Tables


def daily_room_performance(tables: Tables) -> DataFrame:
    """Compute occupancy, revenue and average rate per room type and day, prorating payments over each stay.

    Stays are pre-aggregated by room type, first day and last day before being exploded into days, so the
    number of exploded rows depends on the date range rather than on the number of bookings.
    """
    rooms = tables["rooms"].select("room_id", "room_type")
    bookings = tables["room_bookings"].filter(
        f"{COUNTS_AS_REVENUE} AND end_date > start_date"
    )
    stays = attach(
        with_payments(bookings, tables["room_payments"]), rooms, "room_id", "inner"
    )
    rate_per_second = safe_divide("paid", seconds_between(*STAY_COLUMNS))
    stays = stays.withColumns(
        columns(
            first_day="date(start_date)",
            last_day=interval_last_day("end_date"),
            rate=rate_per_second,
        )
    )
    seconds_by_day_type = {
        "first": overlap_seconds_on_day("first_day", *STAY_COLUMNS),
        "last": overlap_seconds_on_day("last_day", *STAY_COLUMNS),
        "whole": SECONDS_PER_DAY,
    }
    day_type_aggs = {
        f"on_{day_type}": f"struct(double(sum({seconds})) AS seconds, sum({seconds} * rate) AS revenue)"
        for day_type, seconds in seconds_by_day_type.items()
    }
    daily_share = "CASE stay_date WHEN first_day THEN on_first WHEN last_day THEN on_last ELSE on_whole END"
    daily_totals = (
        stays.groupBy("room_type", "first_day", "last_day")
        .agg(*aliased_columns(**day_type_aggs))
        .withColumns(columns(stay_date="explode(sequence(first_day, last_day))"))
        .withColumns(columns(share=daily_share))
        .groupBy("room_type", "stay_date")
        .agg(
            *aliased_columns(
                booked_nights=seconds_to_days("sum(share.seconds)"),
                revenue="sum(share.revenue)",
            )
        )
    )
    return daily_totals.join(
        rooms.groupBy("room_type").agg(*aliased_columns(num_rooms="count(*)")),
        "room_type",
    ).selectExpr(
        "room_type",
        "stay_date",
        "num_rooms",
        "booked_nights",
        "revenue",
        "100 * booked_nights / num_rooms AS occupancy_pct",
        "revenue / booked_nights AS avg_nightly_rate",
    )


def booking_balances(tables: Tables, as_of: datetime) -> DataFrame:
    """Return bookings whose payments differ from the charge (room rate times stay length), with days overdue."""
    bookings = with_payments(tables["room_bookings"], tables["room_payments"])
    price = divide_and_round(
        f"base_rate * {seconds_between(*STAY_COLUMNS)}", str(SECONDS_PER_DAY), 2
    )
    return (
        attach(
            bookings, tables["rooms"].select("room_id", "base_rate"), "room_id", "inner"
        )
        .withColumns(
            columns(
                charge=as_money(
                    f"IF(status = 'CANCELLED' OR end_date <= start_date, 0, {price})"
                )
            )
        )
        .filter("charge <> paid")
        .selectExpr(
            "booking_id",
            "member_id",
            "charge",
            "paid",
            f"{as_money('charge - paid')} AS balance",
            f"IF(charge > paid, greatest(datediff({timestamp_literal(as_of)}, end_date), 0), 0) AS days_overdue",
        )
    )


def duplicate_payments(tables: Tables, within_seconds: int = 600) -> DataFrame:
    """Find payments made within ``within_seconds`` of the previous one with the same booking, amount and method.

    ``original_payment_id`` is the first payment in each run of duplicates.
    """
    payments = (
        tables["room_payments"]
        .filter("amount > 0 AND paid_date IS NOT NULL")
        .drop("note")
    )
    ordering = Ordering(
        payments, ["booking_id", "amount", "method"], ["paid_date", "payment_id"]
    )
    seconds_since_previous = seconds_between("previous_date", "paid_date")
    is_duplicate = f"{seconds_since_previous} <= {within_seconds:d}"
    with_previous_date = ordering.scan(
        payments, previous_date=over_preceding("max", "paid_date")
    )
    return (
        ordering.scan(
            with_previous_date,
            original_payment_id=over_preceding(
                "last", f"IF({is_duplicate}, NULL, payment_id)"
            ),
        )
        .filter(is_duplicate)
        .selectExpr(
            "payment_id",
            "booking_id",
            "amount",
            "original_payment_id",
            f"bigint({seconds_since_previous}) AS seconds_after",
        )
    )


def payment_method_totals(tables: Tables) -> DataFrame:
    """Aggregate payments by month and method, with subtotals and the amount paid on cancelled bookings."""
    booking_totals = (
        tables["room_payments"]
        .groupBy(
            "booking_id",
            *aliased_columns(paid_month=format_month("paid_date")),
            "method",
        )
        .agg(*aliased_columns(payments="count(*)", paid="sum(amount)"))
    )
    cancelled_bookings = (
        tables["room_bookings"]
        .filter("status = 'CANCELLED'")
        .selectExpr("booking_id", "true AS cancelled")
    )
    total_aggs = aliased_columns(
        total_level="array('month_method', 'month', 'method', 'all')[int(grouping_id())]",
        num_payments="sum(payments)",
        num_bookings="count(DISTINCT booking_id)",
        amount=as_money("sum(paid)"),
        cancelled_amount=as_money("sum(paid) FILTER (WHERE cancelled)"),
    )
    # A cube over empty input returns no rows, so add a placeholder to guarantee a grand total.
    placeholder_row = booking_totals.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS payments"
    )
    return (
        union_by_name(
            [
                booking_totals.join(cancelled_bookings, "booking_id", "left"),
                placeholder_row,
            ]
        )
        .cube("paid_month", "method")
        .agg(*total_aggs)
        .filter("num_payments > 0 OR total_level = 'all'")
        .select(
            "total_level",
            "paid_month",
            "method",
            "num_payments",
            "num_bookings",
            "amount",
            "cancelled_amount",
        )
    )
