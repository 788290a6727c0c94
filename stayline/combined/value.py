"""Lifetime value per person across both systems. Their member IDs are unrelated, so accounts are matched by email."""

from pyspark.sql import DataFrame

from stayline.functions.numbers import as_money, as_exact_amount
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.text import normalize_key
from stayline.operators.joins import union_by_name
from stayline.rooms.views import members_with_ltv
from stayline.schema import Tables
from stayline.services.views import member_value


def combined_member_value(tables: Tables) -> DataFrame:
    """Aggregate accounts, bookings and revenue per email, using a union rather than a join to avoid double counting."""
    room_accounts = members_with_ltv(tables).select(
        "email", "total_bookings", "total_revenue"
    )
    service_accounts = member_value(tables).select(
        "email", "total_bookings", "lifetime_spend"
    )
    aggregations = aliased_columns(
        room_accounts="count(total_revenue)",
        service_accounts="count(lifetime_spend)",
        total_bookings="sum(total_bookings)",
        room_revenue=as_money("sum(total_revenue)"),
        service_spend=as_exact_amount("sum(lifetime_spend)"),
    )
    return (
        union_by_name([room_accounts, service_accounts])
        .groupBy(*aliased_columns(email_key=normalize_key("email")))
        .agg(*aggregations)
        .withColumns(
            columns(total_value=as_exact_amount("room_revenue + service_spend"))
        )
    )
