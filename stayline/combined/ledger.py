"""Financial totals for both systems, aggregated per booking and per calendar day."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.numbers import as_money, as_exact_amount
from stayline.functions.sql import columns, aliased_columns, quote
from stayline.operators.joins import union_by_name
from stayline.rooms.views import COUNTS_AS_REVENUE, with_payments
from stayline.schema import IS_BILLABLE, Tables
from stayline.services.views import booking_totals

# Fixed-date holidays as (month, day).
HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Valentine's Day": (2, 14),
    "May Day": (5, 1),
    "Christmas Eve": (12, 24),
    "Christmas Day": (12, 25),
    "New Year's Eve": (12, 31),
}


def booking_ledger(tables: Tables) -> DataFrame:
    """Return each booking's entry count and total amount: payments for rooms, priced items for services."""

    def select_ledger_columns(
        table_name: str, bookings: DataFrame, count_col: str, amount_col: str
    ) -> DataFrame:
        metrics = aliased_columns(
            num_entries=count_col, amount=as_exact_amount(amount_col)
        )
        return bookings.select(
            *aliased_columns(table_name=quote(table_name)),
            "booking_id",
            "member_id",
            "status",
            *metrics,
        )

    room_bookings = with_payments(tables["room_bookings"], tables["room_payments"])
    return select_ledger_columns(
        "room_bookings", room_bookings, "num_payments", "paid"
    ).union(
        select_ledger_columns(
            "service_bookings", booking_totals(tables), "item_count", "booking_total"
        )
    )


def build_yearly_calendar(
    spark: SparkSession,
    years: Iterable[int],
    occasions: Mapping[str, tuple[int, int]] = HOLIDAYS,
) -> DataFrame:
    """Return a ``day`` and ``occasion`` row per year and occasion, skipping dates that do not exist in that year."""
    rows = [
        (f"{year:04d}-{month}-{day}", name)
        for year in years
        for name, (month, day) in occasions.items()
    ]
    calendar_df = spark.createDataFrame(rows, "day STRING, occasion STRING")
    return calendar_df.withColumns(columns(day="try_cast(day AS DATE)")).dropna()


def calendar_figures(tables: Tables, calendar: DataFrame) -> DataFrame:
    """Join daily metrics to the calendar on ``day``, filling days without activity with zeros.

    ``arrivals`` counts revenue-generating room bookings starting that day, and ``takings`` sums that day's payments.
    ``appointments`` counts billable service bookings starting that day, including those with an unknown member.
    """
    arrivals = (
        tables["room_bookings"]
        .filter(COUNTS_AS_REVENUE)
        .selectExpr("date(start_date) AS day", "1 AS stay")
    )
    payments = tables["room_payments"].selectExpr("date(paid_date) AS day", "amount")
    appointments = booking_totals(tables, IS_BILLABLE).selectExpr(
        "date(start_time) AS day", "booking_total"
    )
    aggregations = aliased_columns(
        arrivals="count(stay)",
        takings="sum(amount)",
        appointments="count(booking_total)",
        service_revenue="sum(booking_total)",
    )
    daily_totals = (
        union_by_name([arrivals, payments, appointments])
        .groupBy("day")
        .agg(*aggregations)
    )
    amount_cols = columns(
        takings=as_money("takings"), service_revenue=as_exact_amount("service_revenue")
    )
    return (
        calendar.join(daily_totals, "day", "left")
        .fillna(0, ["arrivals", "appointments"])
        .withColumns(amount_cols)
    )
