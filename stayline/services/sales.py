"""Sales analytics: revenue per service, booking value quantiles and services frequently booked together."""

from math import ceil

from pyspark.sql import DataFrame

from stayline.functions.numbers import safe_divide, as_exact_amount
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.text import normalize_key
from stayline.functions.times import format_month
from stayline.operators.itemsets import find_frequent_itemsets
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint, checkpoint_with_count
from stayline.operators.ordered import (
    ROW_NUMBER,
    Ordering,
    over_following,
    over_preceding,
    cumulative,
)
from stayline.schema import IS_BILLABLE, Tables
from stayline.services.views import LINE_TOTAL, booking_totals, filter_known_members


def get_service_usage(tables: Tables) -> DataFrame:
    """Return one row per billable booking and service, with the booking's member ID and start time."""
    bookings = (
        tables["service_bookings"]
        .filter(IS_BILLABLE)
        .select("booking_id", "member_id", "start_time")
    )
    services = tables["service_items"].select("booking_id", "service_name").distinct()
    return attach(services, bookings, "booking_id", "inner")


def service_revenue(tables: Tables) -> DataFrame:
    """Compute monthly revenue, share and rank per service, ignoring case and surrounding spaces in service names."""
    per_booking = (
        tables["service_items"]
        .groupBy(
            "booking_id", *aliased_columns(service_key=normalize_key("service_name"))
        )
        .agg(
            *aliased_columns(
                listed="sum(quantity * unit_price)", earned=f"sum({LINE_TOTAL})"
            )
        )
    )
    booking_months = (
        tables["service_bookings"]
        .filter(IS_BILLABLE)
        .select("booking_id", *aliased_columns(month=format_month("start_time")))
    )
    sales, row_count = checkpoint_with_count(
        attach(per_booking, booking_months, "booking_id", "inner")
        .groupBy("month", "service_key")
        .agg(
            *aliased_columns(
                num_bookings="count(*)",
                list_value=as_exact_amount("sum(listed)"),
                revenue=as_exact_amount("sum(earned)"),
            )
        )
    )
    # Avoid ranking with a plain window: high-cardinality service names can make a month partition as large as the input.
    ordering = Ordering(sales, ["month"], ["-revenue", "service_key"], row_count)
    numbered = ordering.scan(
        sales,
        place=ROW_NUMBER,
        next_best=over_preceding("min", "revenue"),
        above=cumulative("sum", "revenue"),
        below=over_following("sum", "revenue"),
    )
    return ordering.scan(
        numbered, rank=cumulative("max", "IF(revenue = next_best, NULL, place)")
    ).selectExpr(
        *("month", "service_key", "num_bookings", "list_value"),
        f"{as_exact_amount('list_value - revenue')} AS discount_given",
        "revenue",
        f"{safe_divide('revenue', as_exact_amount('above') + ' + ' + as_exact_amount('below'))} AS revenue_share",
        "int(rank) AS revenue_rank",
    )


def approx_booking_value_quantiles(
    tables: Tables, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of billable booking totals for each month."""
    quantiles = f"percentile_approx(double(booking_total), array(0.5, 0.9, 0.99), {round(1 / rank_error)})"
    return (
        filter_known_members(booking_totals(tables, IS_BILLABLE), tables)
        .groupBy(*aliased_columns(month=format_month("start_time")))
        .agg(*aliased_columns(num_bookings="count(*)", q=quantiles))
        .selectExpr(
            "month", "num_bookings", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def service_bundles(
    tables: Tables, min_bookings: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find service pairs and triples in at least ``min_bookings`` billable bookings, with support >= ``1 / one_in``."""
    basket_items = checkpoint(
        get_service_usage(tables).selectExpr(
            "booking_id AS basket", "service_name AS item"
        )
    )
    basket_count = basket_items.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        basket_items, max(min_bookings, ceil(basket_count / one_in))
    )
    expected_support = (
        f"aggregate(items, 1D, (share, item) -> share * item.baskets / {basket_count})"
    )
    return itemsets.withColumns(
        columns(support=safe_divide("baskets", str(basket_count)))
    ).selectExpr(
        "items[0].item AS service_a",
        "items[1].item AS service_b",
        "get(items, 2).item AS service_c",
        "baskets AS num_bookings",
        "support",
        f"support / {expected_support} AS lift",
    )
