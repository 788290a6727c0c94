"""Daily service load metrics: peak concurrency and rolling active members."""

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import interval_days, start_of_day, overlap_seconds_on_day
from stayline.operators.ordered import over_preceding, with_running_aggregates
from stayline.schema import IS_BILLABLE, IS_OPEN, Tables

# HyperLogLog sketches with 2^15 registers have a standard error of 0.6%.
SKETCH_BITS = 15


def peak_service_load(tables: Tables) -> DataFrame:
    """Return each day's peak number of concurrent bookings, when it is first reached, and the total booked hours.

    Start and end events are pre-aggregated by timestamp, so the sweep line scales with the number of distinct
    timestamps rather than the number of bookings.
    """
    load_deltas = (
        tables["service_bookings"]
        .filter(f"({IS_OPEN} OR {IS_BILLABLE}) AND end_time > start_time")
        .selectExpr("stack(2, start_time, 1, end_time, -1) AS (until, change)")
        .groupBy("until")
        .agg(*aliased_columns(change="sum(change)"))
    )
    load_intervals = with_running_aggregates(
        load_deltas,
        [],
        ["until"],
        since=over_preceding("max", "until"),
        bookings=over_preceding("sum", "change"),
    )
    daily_aggregates = aliased_columns(
        peak_bookings="max(bookings)",
        peak_at=f"min_by(greatest(since, {start_of_day('load_date')}), struct(-bookings, since))",
        booked_hours=f"double(sum(bookings * {overlap_seconds_on_day('load_date', 'since', 'until')})) / 3600",
    )
    return (
        load_intervals.filter("bookings > 0")
        .withColumns(columns(load_date=f"explode({interval_days('since', 'until')})"))
        .groupBy("load_date")
        .agg(*daily_aggregates)
    )


def approx_active_members(tables: Tables, days: int = 30) -> DataFrame:
    """Return exact billable booking counts and approximate distinct members over a trailing ``days``-day window.

    Only days with a billable booking are returned. One HyperLogLog sketch is built per day, so only the sketches,
    not the bookings, are replicated across windows.
    """
    approx_member_count = "hll_sketch_estimate(hll_union_agg(members))"
    return (
        tables["service_bookings"]
        .filter(IS_BILLABLE)
        .groupBy(*aliased_columns(day="date(start_time)"))
        .agg(
            *aliased_columns(
                bookings="count(*)", members=f"hll_sketch_agg(member_id, {SKETCH_BITS})"
            )
        )
        .withColumns(columns(age=f"explode(sequence(0, {days - 1:d}))"))
        .groupBy(*aliased_columns(activity_date="day + age"))
        .agg(
            *aliased_columns(
                num_bookings="sum(bookings)",
                active_members=approx_member_count,
                newest="min(age)",
            )
        )
        .filter("newest = 0")
        .drop("newest")
    )
