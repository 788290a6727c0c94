"""Daily demand forecast per service."""

from collections import Counter
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, aliased_columns
from stayline.operators.lineage import checkpoint
from stayline.schema import Tables
from stayline.services.sales import get_service_usage

WEEKS_PER_YEAR = 52
# Estimate the level from the last quarter, and seasonality from the two months around the same date last year.
LEVEL_WEEKS = 13
SEASON_WEEKS = slice(WEEKS_PER_YEAR - 5, WEEKS_PER_YEAR + 3)
# The service and weekday mix is stable, so the weight of older bookings decays slowly.
MIX_HALF_LIFE_WEEKS = 26


def service_demand_forecast(
    tables: Tables, first_day: date, days: int = 14, min_history: int = 20
) -> DataFrame:
    """Forecast daily bookings for each service with enough history, alongside the actual bookings.

    The forecast is the expected weekly demand across all services, multiplied by the service's share and the
    weekday's share. Pooling is more stable than fitting one model per service, since most services are booked
    less than once a day.
    """
    start = f"DATE '{first_day}'"
    daily_demand = checkpoint(
        get_service_usage(tables)
        .filter(f"start_time < {start} + {days:d}")
        .groupBy("service_name", *aliased_columns(day="date(start_time)"))
        .agg(*aliased_columns(bookings="count(*)"))
    )
    # Decay weights by whole weeks to avoid biasing any weekday.
    history = daily_demand.filter(f"day < {start}").withColumns(
        columns(weeks_ago=f"(datediff({start}, day) - 1) DIV 7")
    )
    decay_weight = f"CAST(pow(0.5, weeks_ago / {MIX_HALF_LIFE_WEEKS}) AS DECIMAL(7, 6))"
    aggregates = aliased_columns(
        history="sum(bookings)", mix=f"double(sum(bookings * {decay_weight}))"
    )

    weekly_totals, weekday_mix = Counter(), [0.0] * 7
    # The collect is bounded: at most one row per day for the last two years, plus seven for all earlier history.
    group_cols = aliased_columns(
        week=f"least(weeks_ago, {2 * WEEKS_PER_YEAR})", weekday="weekday(day)"
    )
    for row in sorted(history.groupBy(*group_cols).agg(*aggregates).collect()):
        weekly_totals[row.week] += row.history
        weekday_mix[row.weekday] += row.mix
    weekly_forecast = _forecast_weekly_demand(
        [weekly_totals[week] for week in range(max(weekly_totals, default=0) + 1)]
    )
    weekday_factors = ", ".join(
        f"{mix and weekly_forecast * mix / sum(weekday_mix) ** 2!r}D"
        for mix in weekday_mix
    )

    return (
        history.groupBy("service_name")
        .agg(*aggregates)
        .filter(f"history >= {min_history:d}")
        .withColumns(columns(day=f"explode(sequence({start}, {start} + {days - 1:d}))"))
        .join(daily_demand, ["service_name", "day"], "left")
        .selectExpr(
            "service_name",
            "day AS forecast_date",
            "coalesce(bookings, 0) AS actual_bookings",
            f"mix * array({weekday_factors})[weekday(day)] AS forecast_bookings",
        )
    )


def _forecast_weekly_demand(weekly_totals: list[int]) -> float:
    """Forecast weekly demand from past totals (latest first) by scaling the recent level by last year's seasonal ratio."""
    level = _trimmed_mean(weekly_totals[:LEVEL_WEEKS])
    prior_year_totals = weekly_totals[WEEKS_PER_YEAR : WEEKS_PER_YEAR + LEVEL_WEEKS]
    if len(prior_year_totals) < LEVEL_WEEKS or not all(prior_year_totals):
        return level
    return (
        level
        * _trimmed_mean(weekly_totals[SEASON_WEEKS])
        / _trimmed_mean(prior_year_totals)
    )


def _trimmed_mean(weekly_totals: list[int]) -> float:
    """Return the mean excluding the highest and lowest week, so that a one-off event or closure does not skew it."""
    return fmean(sorted(weekly_totals)[1:-1] or weekly_totals)
