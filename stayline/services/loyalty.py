"""Member loyalty analytics: segment milestones, cohort retention and identity resolution."""

from datetime import datetime

from pyspark.sql import DataFrame

from stayline.functions.numbers import as_exact_amount
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.text import normalize_key
from stayline.functions.times import format_month, timestamp_literal
from stayline.operators.components import connected_components
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint
from stayline.operators.ordered import (
    ROW_NUMBER,
    over_preceding,
    with_running_aggregates,
)
from stayline.schema import IS_BILLABLE, Tables
from stayline.services.views import (
    SEGMENT_THRESHOLDS,
    booking_totals,
    filter_known_members,
)


def segment_milestones(tables: Tables) -> DataFrame:
    """Return the booking at which each member's cumulative spend, across all statuses, first reached each segment."""
    bookings = booking_totals(tables).select(
        "member_id", "start_time", "booking_id", "booking_total"
    )
    order_by = ["start_time", "booking_id"]
    running_totals = with_running_aggregates(
        bookings,
        ["member_id"],
        order_by,
        booking_no=ROW_NUMBER,
        earlier=over_preceding("sum", "booking_total"),
    )
    running_totals = running_totals.withColumns(
        columns(
            spend_so_far=as_exact_amount(
                f"{as_exact_amount('earlier')} + booking_total"
            )
        )
    )
    milestone = "struct(booking_id, start_time AS reached_at, booking_no, spend_so_far)"
    crossed_segments = ", ".join(
        f"IF(spend_so_far {threshold} AND NOT earlier {threshold}, '{segment}', NULL)"
        for segment, threshold in SEGMENT_THRESHOLDS.items()
    )
    # Negative booking totals can make a member cross a threshold more than once, so keep the first crossing.
    first_crossings = (
        running_totals.withColumns(
            columns(value_segment=f"explode(array({crossed_segments}))")
        )
        .filter("value_segment IS NOT NULL")
        .groupBy("member_id", "value_segment")
        .agg(*aliased_columns(milestone=f"min_by({milestone}, booking_no)"))
    )
    return filter_known_members(first_crossings, tables).select(
        "member_id", "value_segment", "milestone.*"
    )


def member_cohort_retention(tables: Tables, as_of: datetime) -> DataFrame:
    """Return member retention and revenue by cohort (month of first billable booking) and months elapsed."""
    member_months = (
        booking_totals(
            tables, f"{IS_BILLABLE} AND start_time < {timestamp_literal(as_of)}"
        )
        .groupBy("member_id", *aliased_columns(month="trunc(start_time, 'MM')"))
        .agg(*aliased_columns(spend="sum(booking_total)"))
        .join(tables["service_members"].select("member_id"), "member_id", "left_semi")
    )
    months_since = "(year(month) - year(cohort)) * 12 + month(month) - month(cohort)"
    # In both windows, each partition has at most one row per calendar month.
    return (
        member_months.withColumns(
            columns(cohort="min(month) OVER (PARTITION BY member_id)")
        )
        .groupBy(
            *aliased_columns(
                cohort_month=format_month("cohort"), months_since=months_since
            )
        )
        .agg(
            *aliased_columns(
                active_members="count(*)", revenue=as_exact_amount("sum(spend)")
            )
        )
        .withColumns(
            columns(cohort_size="max(active_members) OVER (PARTITION BY cohort_month)")
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_members",
            "revenue",
            "active_members / cohort_size AS retention",
        )
    )


def member_identity_groups(tables: Tables, placeholder_above: int = 50) -> DataFrame:
    """Group accounts that are transitively linked by a shared email or phone number.

    Phone numbers are ignored if they have fewer than seven digits or are shared by more than
    ``placeholder_above`` members.
    """
    members = tables["service_members"]
    phone_digits = "regexp_replace(phone, '[^0-9]', '')"
    contacts = members.selectExpr(
        "member_id",
        f"stack(2, false, {normalize_key('email')}, true, {phone_digits}) AS (is_phone, contact)",
    ).filter("length(contact) >= IF(is_phone, 7, 1)")
    shared_contacts = (
        contacts.groupBy("contact", "is_phone")
        .agg(*aliased_columns(hub="min(member_id)", holders="count(*)"))
        .filter(f"holders > 1 AND NOT (is_phone AND holders > {placeholder_above:d})")
    )
    edges = attach(
        contacts, shared_contacts, ["contact", "is_phone"], "inner"
    ).selectExpr("member_id AS a", "hub AS b")
    member_components = checkpoint(
        connected_components(edges).withColumnRenamed("node", "member_id")
    )
    component_stats = member_components.groupBy("component").agg(
        *aliased_columns(lowest="min(member_id)", size="count(*)")
    )
    return members.join(
        attach(member_components, component_stats, "component"), "member_id", "left"
    ).selectExpr(
        "member_id",
        "coalesce(lowest, member_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
