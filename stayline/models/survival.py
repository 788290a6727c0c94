"""Survival analysis of room booking cancellations, accounting for right-censored bookings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import (
    SECONDS_PER_DAY,
    Period,
    seconds_between,
    timestamp_literal,
)
from stayline.operators.joins import attach, union_by_name
from stayline.schema import Tables


def kaplan_meier(
    lifetimes: DataFrame, keys: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier ``survival`` estimate and the at-risk, event and censored counts per key and duration.

    Rows censored at a duration still count as at risk at that duration. Lifetimes are pre-aggregated, so the windows
    process one row per distinct duration regardless of how many rows a key has.
    """
    counts = aliased_columns(
        num_ended=f"count_if({event_col})", num_censored=f"count_if(NOT {event_col})"
    )
    duration_window = Window.partitionBy(*keys).orderBy(duration_col)
    at_risk = F.sum(F.col("num_ended") + F.col("num_censored")).over(
        duration_window.orderBy(F.desc(duration_col))
    )
    event_table = (
        lifetimes.groupBy(*keys, duration_col)
        .agg(*counts)
        .withColumn("at_risk", at_risk)
    )
    survival = (
        F.product(1 - F.col("num_ended") / F.col("at_risk"))
        .over(duration_window)
        .alias("survival")
    )
    return event_table.select(
        *keys, duration_col, "at_risk", "num_ended", "num_censored", survival
    )


def time_to_cancellation(tables: Tables, as_of: datetime) -> DataFrame:
    """Estimate the share of bookings not yet cancelled, per room type and number of full days since booking.

    A booking is censored at its start or the report date, whichever is earlier. The event is its first timestamped
    cancellation in the audit trail, even if it was later reinstated. Bookings with no creation time, or cancelled
    with no cancellation time, are excluded.
    """
    audit = tables["room_audit"].filter("new_status = 'CANCELLED'")
    cancellations = audit.groupBy("booking_id").agg(
        *aliased_columns(cancelled_at="min(action_ts)")
    )
    bookings = (
        tables["room_bookings"]
        .withColumns(columns(horizon=f"least(start_date, {timestamp_literal(as_of)})"))
        .filter("created_at <= horizon")
        .join(cancellations, "booking_id", "left")
        .filter("cancelled_at IS NOT NULL OR status IS DISTINCT FROM 'CANCELLED'")
    )
    duration_days = _full_days_between("created_at", "least(cancelled_at, horizon)")
    outcome_cols = aliased_columns(
        days_since_booking=duration_days, cancelled="(cancelled_at <= horizon) IS TRUE"
    )
    with_room_type = attach(
        bookings, tables["rooms"].select("room_id", "room_type"), "room_id", "inner"
    )
    curves = kaplan_meier(
        with_room_type.select("room_type", *outcome_cols),
        ["room_type"],
        "days_since_booking",
        "cancelled",
    )
    return curves.withColumnRenamed("num_ended", "num_cancelled")


def expected_arrivals(tables: Tables, as_of: datetime, days: int = 30) -> DataFrame:
    """Count confirmed bookings per room type and upcoming arrival date, and estimate how many will not be cancelled.

    A booking's arrival probability is conditional on its current age: survival at its start divided by survival now.
    A null or future creation time is treated as ``as_of``, and the curve is flat where it has no data. ``std_dev``
    assumes that the curve is exact and that bookings are independent.
    """
    now = timestamp_literal(as_of)
    created_at = f"least(created_at, {now})"
    in_forecast_period = Period.next_days(as_of, days).contains("start_date")
    upcoming = tables["room_bookings"].filter(
        f"status = 'CONFIRMED' AND start_date > {now} AND {in_forecast_period}"
    )
    with_room_type = attach(
        upcoming, tables["rooms"].select("room_id", "room_type"), "room_id", "inner"
    )
    cohort_keys = {
        "arrival_date": "date(start_date)",
        "age": _full_days_between(created_at, now),
        "lead": _full_days_between(created_at, "start_date"),
    }
    cohorts = with_room_type.groupBy("room_type", *aliased_columns(**cohort_keys)).agg(
        *aliased_columns(size="count(*)")
    )

    # Look up the curve at each cohort's age and lead time. Both inputs are pre-aggregated, so the window size is bounded.
    lookups = cohorts.selectExpr("*", "explode(array(age, lead)) AS days_since_booking")
    curves = time_to_cancellation(tables, as_of).select(
        "room_type", "days_since_booking", "survival"
    )
    filled_survival = columns(
        level="coalesce(min(survival) OVER (PARTITION BY room_type ORDER BY days_since_booking), 1)"
    )
    lookups = (
        union_by_name([lookups, curves])
        .withColumns(filled_survival)
        .filter("size IS NOT NULL")
    )
    arrival_probability = aliased_columns(
        chance="coalesce(try_divide(min(level), max(level)), 1)"
    )
    totals = aliased_columns(
        num_booked="sum(size)",
        num_expected="sum(size * chance)",
        std_dev="sqrt(sum(size * chance * (1 - chance)))",
    )
    return (
        lookups.groupBy(cohorts.columns)
        .agg(*arrival_probability)
        .groupBy("room_type", "arrival_date")
        .agg(*totals)
    )


def _full_days_between(start: str, end: str) -> str:
    return f"int(greatest({seconds_between(start, end)} DIV {SECONDS_PER_DAY}, 0))"
