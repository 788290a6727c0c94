"""Booking totals, member lifetime value and the management reports built on them. Amounts are never rounded.

A member's segment is based on all their bookings, including cancelled and future ones, so date and
status filters must not be applied before it is computed.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from stayline.functions.numbers import safe_divide, as_exact_amount
from stayline.functions.sql import columns, first_true_name, aliased_columns
from stayline.functions.times import Period, format_day, month_start, format_month
from stayline.operators.joins import attach
from stayline.schema import IS_BILLABLE, IS_OPEN, Tables

LINE_TOTAL = "quantity * unit_price * (100 - discount_pct) * 0.01"

# Lifetime spend threshold for each segment. Members who meet none of them are New.
SEGMENT_THRESHOLDS = {"Gold": ">= 5000", "Silver": ">= 1000", "Bronze": "> 0"}
SEGMENTS = (*SEGMENT_THRESHOLDS, "New")


def value_segment(spend: str) -> str:
    conditions = {
        segment: f"{spend} {threshold}"
        for segment, threshold in SEGMENT_THRESHOLDS.items()
    }
    return f"coalesce({first_true_name(**conditions)}, 'New')"


def item_totals(items: DataFrame) -> DataFrame:
    """Compute ``booking_total`` and ``item_count`` per booking. Pre-aggregating avoids join skew from large bookings."""
    return items.groupBy("booking_id").agg(
        *aliased_columns(booking_total=f"sum({LINE_TOTAL})", item_count="count(*)")
    )


def with_totals(bookings: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``booking_total`` and ``item_count`` to each booking, defaulting to 0 if it has no items."""
    zero_filled_totals = columns(
        booking_total=as_exact_amount("booking_total"),
        item_count="coalesce(item_count, 0)",
    )
    return bookings.join(item_totals(items), "booking_id", "left").withColumns(
        zero_filled_totals
    )


def booking_totals(tables: Tables, predicate: str = "true") -> DataFrame:
    """Return the bookings matching ``predicate`` with their totals, including those of unknown members."""
    return with_totals(
        tables["service_bookings"].filter(predicate), tables["service_items"]
    )


def filter_known_members(df: DataFrame, tables: Tables) -> DataFrame:
    return attach(
        df, tables["service_members"].select("member_id"), "member_id", "left_semi"
    )


def booking_overview(tables: Tables) -> DataFrame:
    """Return every booking of a known member, with its total, its item count and the member's name and email."""
    members = tables["service_members"].select("member_id", "full_name", "email")
    return attach(booking_totals(tables), members, "member_id", "inner").select(
        "booking_id",
        "member_id",
        "start_time",
        "end_time",
        "status",
        "full_name",
        "email",
        "booking_total",
        "item_count",
    )


def member_value(tables: Tables) -> DataFrame:
    """Compute each member's lifetime spend, latest booking end time, booking count and segment."""
    per_member = (
        booking_totals(tables)
        .groupBy("member_id")
        .agg(
            *aliased_columns(
                spend="sum(booking_total)",
                last_booking_at="max(end_time)",
                bookings="count(*)",
            )
        )
    )
    return (
        tables["service_members"]
        .join(per_member, "member_id", "left")
        .selectExpr(
            *("member_id", "full_name", "email", "status", "created_at"),
            f"{as_exact_amount('spend')} AS lifetime_spend",
            "last_booking_at",
            "coalesce(bookings, 0) AS total_bookings",
            f"{value_segment('spend')} AS value_segment",
        )
    )


def aggregate_member_periods(
    tables: Tables, predicate: str, period_expr: str
) -> DataFrame:
    """Aggregate ``bookings``, ``items`` and ``spend`` per known member and period, and add the member's segment.

    Bookings that do not match ``predicate`` are grouped into a null period, so one scan of the items yields both
    the period totals and the lifetime spend, and each member's window partition has at most one row per period.
    """
    return (
        booking_totals(tables)
        .groupBy(
            "member_id",
            *aliased_columns(period=f"IF({predicate}, {period_expr}, NULL)"),
        )
        .agg(
            *aliased_columns(
                bookings="count(*)", items="sum(item_count)", spend="sum(booking_total)"
            )
        )
        .withColumns(columns(lifetime_spend="sum(spend) OVER (PARTITION BY member_id)"))
        .filter("period IS NOT NULL")
        .join(tables["service_members"].select("member_id", "full_name"), "member_id")
        .withColumns(columns(value_segment=value_segment("lifetime_spend")))
    )


def segment_monthly_revenue(tables: Tables, as_of: datetime) -> DataFrame:
    """Aggregate billable bookings by month and current segment, from February of last year through this month."""
    report_period = Period(datetime(as_of.year - 1, 2, 1), month_start(as_of, 1))
    metrics = aliased_columns(
        num_bookings="sum(bookings)",
        revenue=as_exact_amount("sum(spend)"),
        avg_booking_value=safe_divide("sum(spend)", "sum(bookings)"),
    )
    return (
        aggregate_member_periods(
            tables,
            f"{IS_BILLABLE} AND {report_period.contains('start_time')}",
            "trunc(start_time, 'MM')",
        )
        .groupBy(*aliased_columns(month=format_month("period")), "value_segment")
        .agg(*metrics)
        .orderBy("month", "value_segment")
    )


def upcoming_daily_load(tables: Tables, as_of: datetime, days: int = 14) -> DataFrame:
    """Aggregate open bookings per upcoming day, including all of today, with distinct member counts per segment."""
    report_period = Period.next_days(as_of, days)
    metrics = aliased_columns(
        num_bookings="sum(bookings)",
        total_items="sum(items)",
        revenue=as_exact_amount("sum(spend)"),
        avg_value=safe_divide("sum(spend)", "sum(bookings)"),
        **{
            f"{segment.lower()}_members": f"count_if(value_segment = '{segment}')"
            for segment in SEGMENTS
        },
    )
    return (
        aggregate_member_periods(
            tables,
            f"{IS_OPEN} AND {report_period.contains('start_time')}",
            "date(start_time)",
        )
        .groupBy(*aliased_columns(booking_date=format_day("period")))
        .agg(*metrics)
        .orderBy("booking_date")
    )
