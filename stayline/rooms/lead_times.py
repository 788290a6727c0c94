"""Lead time statistics for room bookings."""

from pyspark.sql import DataFrame

from stayline.functions.sql import aliased_columns
from stayline.functions.times import seconds_to_days, format_month, seconds_between
from stayline.operators.joins import attach
from stayline.schema import Tables

LEAD_DAYS = seconds_to_days(seconds_between("created_at", "start_date"))


def approx_lead_time_quantiles(tables: Tables, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate quantiles of the days between booking and arrival, per room type and arrival month."""
    bookings = tables["room_bookings"].filter("created_at IS NOT NULL")
    quantiles = (
        f"percentile_approx({LEAD_DAYS}, array(0.1, 0.5, 0.9), {round(1 / rank_error)})"
    )
    return (
        attach(
            bookings, tables["rooms"].select("room_id", "room_type"), "room_id", "inner"
        )
        .groupBy("room_type", *aliased_columns(month=format_month("start_date")))
        .agg(*aliased_columns(num_bookings="count(*)", q=quantiles))
        .selectExpr(
            "room_type",
            "month",
            "num_bookings",
            "q[0] AS p10",
            "q[1] AS p50",
            "q[2] AS p90",
        )
    )
