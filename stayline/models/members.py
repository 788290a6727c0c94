"""Behavioural segmentation and spend forecasting for members."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.numbers import safe_divide, as_exact_amount
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import Period, timestamp_literal
from stayline.models.clustering import with_cluster
from stayline.operators.lineage import checkpoint
from stayline.schema import IS_BILLABLE, Tables
from stayline.services.views import booking_totals

# A visit's weight halves every HALF_LIFE_DAYS. To stabilize estimates for members with little history, each
# gets a prior of PRIOR_DAYS days at the average visit rate and PRIOR_VISITS visits at the average spend.
HALF_LIFE_DAYS = 180
PRIOR_DAYS = 60
PRIOR_VISITS = 20


def member_behaviour_clusters(tables: Tables, as_of: datetime, k: int = 4) -> DataFrame:
    """Segment members who visited before the report date by recency, frequency and spend (RFM)."""
    report_date = timestamp_literal(Period.next_days(as_of, 1).start)
    rfm_metrics = {
        "recency_days": f"datediff({report_date}, max(start_time))",
        "num_visits": "count(*)",
        "spend": as_exact_amount("sum(booking_total)"),
    }
    members = checkpoint(
        booking_totals(tables, f"{IS_BILLABLE} AND start_time < {report_date}")
        .groupBy("member_id")
        .agg(*aliased_columns(**rfm_metrics))
        .join(tables["service_members"].select("member_id"), "member_id", "left_semi")
    )
    scaled_features = _standardise(
        members, [f"log1p(greatest(double({name}), 0))" for name in rfm_metrics]
    )
    features_df = members.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_features)})"))
    )
    return with_cluster(features_df, k, maxIter=40, tol=0.005)


def member_spend_forecast(tables: Tables, period: Period) -> DataFrame:
    """Predict each existing member's spend in the period from their earlier visits, alongside the actual spend.

    The prediction is the member's recency-weighted daily visit rate, multiplied by the days in the period and
    their spend per visit. Both estimates are shrunk towards the averages across all members.
    """
    members = checkpoint(_build_visit_history(tables, period))
    # Decimal sums are deterministic regardless of partitioning, unlike sums of doubles.
    average_cols = aliased_columns(
        rate=safe_divide("sum(recent_visits)", "sum(recent_days)"),
        value=safe_divide("sum(spend)", "sum(visits)"),
    )
    priors = members.agg(*average_cols).first()
    visit_rate = _smoothed_rate(
        "recent_visits", "recent_days", priors.rate or 0.0, PRIOR_DAYS
    )
    spend_per_visit = _smoothed_rate(
        "spend", "visits", priors.value or 0.0, PRIOR_VISITS
    )
    return members.select(
        "member_id",
        "actual_spend",
        *aliased_columns(
            predicted_spend=f"{visit_rate} * {period.days} * {spend_per_visit}"
        ),
    )


def _build_visit_history(tables: Tables, period: Period) -> DataFrame:
    """Return members who joined before the period, with their prior visit metrics and actual spend in the period."""
    start = timestamp_literal(period.start)
    history_filter = f"FILTER (WHERE start_time < {start})"

    def decay_weight(timestamp_expr: str) -> str:
        return f"pow(0.5, datediff({start}, {timestamp_expr}) / {HALF_LIFE_DAYS})"

    aggregates = aliased_columns(
        first_visit=f"min(start_time) {history_filter}",
        visits=f"count(*) {history_filter}",
        recent_visits=f"sum(CAST({decay_weight('start_time')} AS DECIMAL(10, 9))) {history_filter}",
        spend=f"sum(greatest(booking_total, 0)) {history_filter}",
        actual_spend=f"sum(booking_total) FILTER (WHERE start_time >= {start})",
    )
    visits = booking_totals(
        tables, f"{IS_BILLABLE} AND start_time < {timestamp_literal(period.end)}"
    )
    # Exposure: the sum of decay weights over all days on which the member could have visited.
    exposure_days = f"CAST((1 - {decay_weight('least(created_at, first_visit)')}) * {HALF_LIFE_DAYS} / ln(2) AS DECIMAL(12, 6))"
    return (
        tables["service_members"]
        .filter(f"created_at < {start}")
        .select("member_id", "created_at")
        .join(visits.groupBy("member_id").agg(*aggregates), "member_id", "left")
        .withColumns(
            columns(
                recent_days=exposure_days, actual_spend=as_exact_amount("actual_spend")
            )
        )
    )


def _smoothed_rate(
    numerator: str, denominator: str, prior_mean: float, prior_weight: int
) -> str:
    """Return SQL for ``numerator / denominator``, smoothed with ``prior_weight`` pseudo-observations of ``prior_mean``."""
    return f"((double(coalesce({numerator}, 0)) + {prior_mean * prior_weight!r}D) / (coalesce({denominator}, 0) + {prior_weight}))"


def _standardise(df: DataFrame, exprs: list[str]) -> list[str]:
    """Scale each expression to zero mean and unit variance over ``df``. Constant expressions become 0."""
    moments = df.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in exprs)
    ).first()
    return [
        f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for expr, (mean, stddev) in zip(exprs, moments)
    ]
