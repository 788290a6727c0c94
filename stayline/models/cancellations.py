"""Which room bookings will be cancelled."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from stayline.functions.sql import aliased_columns
from stayline.functions.times import seconds_to_days, seconds_between, timestamp_literal
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint
from stayline.rooms.lead_times import LEAD_DAYS
from stayline.schema import MEMBERSHIP_LEVELS, ROOM_TYPES, STAY_COLUMNS, Tables


def _log_bucket(days: str) -> str:
    return f"round(log1p(greatest({days}, 0)) * 4) / 4"


# Every feature takes few values, so any number of bookings collapses into a small weighted training set.
FEATURES = (
    _log_bucket(LEAD_DAYS),
    "created_at IS NULL",
    _log_bucket(seconds_to_days(seconds_between(*STAY_COLUMNS))),
    "num_guests > 2",
    *(f"membership_level <=> '{level}'" for level in MEMBERSHIP_LEVELS),
    *(f"room_type <=> '{room_type}'" for room_type in ROOM_TYPES),
)


def cancellation_risk(tables: Tables, learn_before: datetime) -> DataFrame:
    """Fit a logistic regression to the earlier stays, and give each later booking its ``risk`` and its label."""
    levels = tables["room_members"].select("member_id", "membership_level")
    bookings = attach(tables["room_bookings"], levels, "member_id")
    bookings = attach(
        bookings, tables["rooms"].select("room_id", "room_type"), "room_id"
    )
    is_earlier = f"start_date < {timestamp_literal(learn_before)}"
    risk = _fit_probability_expr(
        bookings.filter(f"{is_earlier} AND status IS NOT NULL")
    )
    return bookings.filter(f"NOT {is_earlier}").select(
        "booking_id", *aliased_columns(cancelled="status = 'CANCELLED'", risk=risk)
    )


def _fit_probability_expr(bookings: DataFrame) -> str:
    """The fitted probability as an expression, so that scoring stays in generated code."""
    features = [f"double({feature})" for feature in FEATURES]
    cases = aliased_columns(
        inputs=f"array({', '.join(features)})", label="double(status = 'CANCELLED')"
    )
    training = checkpoint(
        bookings.groupBy(*cases).agg(*aliased_columns(weight="double(count(*))"))
    )
    weights = dict(training.groupBy("label").sum("weight").collect())
    if len(weights) < 2:
        return f"{(weights.get(1.0, 0) + 1) / (sum(weights.values()) + 2)!r}D"

    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(training.withColumn("features", array_to_vector("inputs")))
    slopes = model.coefficients.toArray().tolist()
    terms = " + ".join(
        f"{slope!r}D * {feature}" for slope, feature in zip(slopes, features)
    )
    return f"1 / (1 + exp(-({model.intercept!r}D + {terms})))"
