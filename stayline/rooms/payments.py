"""Validate and apply payment requests for room bookings."""

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, first_true_name
from stayline.operators.ids import allocate_ids
from stayline.operators.joins import attach
from stayline.plans.requests import ROOM_SYSTEM, Command, Decision
from stayline.schema import ROOM_IDS, ROOM_PAYMENTS, Tables
from stayline.sources.store import Update

_ROUNDED_AMOUNT = "try_cast(amount AS DECIMAL(10, 2))"

# Expects a request row with a ``booking`` struct, which is null if the booking does not exist. The sign is
# checked before rounding. Zero amounts, overpayments and bookings with a null status are all accepted.
PAYMENT_REJECTION_REASON = first_true_name(
    negative_amount="amount < 0",
    booking_not_found="booking IS NULL",
    booking_cancelled="booking.status = 'CANCELLED'",
    missing_value=ROOM_PAYMENTS.missing("amount"),
    too_large=f"{_ROUNDED_AMOUNT} IS NULL",
    too_long=ROOM_PAYMENTS.too_long("method"),
    not_listed=f"method <> '' AND {ROOM_PAYMENTS.not_listed('method')}",
)

# Expressions for the column values stored for an accepted request.
PAYMENT_VALUES = {
    "amount": _ROUNDED_AMOUNT,
    "method": "coalesce(nullif(method, ''), 'CARD')",
    "paid_date": "request_ts",
}


def validate_payments(tables: Tables, requests: DataFrame) -> DataFrame:
    """Set ``reason`` to each request's first failed check. Payments are validated independently of each other."""
    bookings = tables["room_bookings"].selectExpr(
        "booking_id", "struct(status) AS booking"
    )
    return (
        attach(requests, bookings, "booking_id")
        .withColumns(columns(reason=PAYMENT_REJECTION_REASON))
        .drop("booking")
    )


def build_payment_rows(accepted: DataFrame) -> DataFrame:
    """Build the payment rows for accepted requests with an allocated ``payment_id``."""
    return accepted.withColumns(columns(**PAYMENT_VALUES, note="string(NULL)")).select(
        ROOM_PAYMENTS.columns
    )


def add_payments(tables: Tables, requests: DataFrame, room_ids: int) -> Decision:
    """Append valid requests to the payments table, allocating IDs in request order."""
    outcomes, room_ids = allocate_ids(
        validate_payments(tables, requests),
        ["request_seq"],
        "nvl2(reason, 0, 1)",
        room_ids,
    )
    outcomes = outcomes.withColumnRenamed("drawn_id", "payment_id")
    payments = build_payment_rows(outcomes.filter("reason IS NULL"))
    return Decision(
        outcomes,
        Update(append={"room_payments": payments}, marks={ROOM_IDS.name: room_ids}),
    )


ADD_PAYMENTS = Command(
    ROOM_SYSTEM,
    ("PAY",),
    add_payments,
    reads={"room_bookings": ["booking_id"]},
    counters={ROOM_IDS: None},
)
