"""Cancel service bookings on request or when their member is deactivated."""

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, first_true_name, aliased_columns
from stayline.functions.text import format_template
from stayline.functions.times import format_day
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint
from stayline.operators.spans import aggregate_matching_spans
from stayline.plans.requests import SERVICE_SYSTEM, Command, Decision
from stayline.schema import SERVICE_BOOKINGS, Tables
from stayline.services.bookings import upsert_bookings
from stayline.sources.store import Update

# Log of every cancellation and the request that triggered it.
CANCELLATIONS = "service_cancellations"
MIN_REQUEST_SEQ = f"{-(2**63)}L"

REQUESTED_REASON = "coalesce(nullif(cancellation_reason, ''), 'Cancelled by user')"
DEACTIVATION_REASON = format_template(
    "Auto-cancel due to member deactivation on {day}", day=format_day("request_ts")
)
REASON_TOO_LONG = SERVICE_BOOKINGS.too_long("cancellation_reason")

# Expects request rows with a ``booking`` struct (null if the booking is not found) and ``cancelled_seq``, the
# sequence number of the request that cancels that booking.
CANCEL_REJECTION_REASON = first_true_name(
    booking_not_found="booking IS NULL",
    already_cancelled="booking.status = 'CANCELLED' OR cancelled_seq < request_seq",
    already_completed="booking.status = 'COMPLETED'",
    already_started="booking.start_time <= request_ts",
    too_long=REASON_TOO_LONG,
)


def validate_cancellations(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add each request's rejection ``reason``.

    The first valid request for a booking is accepted; later ones are rejected as already cancelled.
    """
    bookings = tables["service_bookings"].selectExpr(
        "booking_id", "struct(member_id, status, start_time) AS booking"
    )
    enriched_requests = checkpoint(attach(requests, bookings, "booking_id"))
    first_valid_requests = (
        enriched_requests.withColumns(columns(cancelled_seq="NULL"))
        .filter(f"{CANCEL_REJECTION_REASON} IS NULL")
        .groupBy("booking_id")
        .agg(*aliased_columns(cancelled_seq="min(request_seq)"))
    )
    return (
        attach(enriched_requests, first_valid_requests, "booking_id")
        .withColumns(
            columns(reason=CANCEL_REJECTION_REASON, member_id="booking.member_id")
        )
        .drop("booking", "cancelled_seq")
    )


def with_first_cancellation(
    bookings: DataFrame,
    requests: DataFrame,
    key: str,
    reason_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the first request matching on ``key`` that follows the booking's ``written_seq`` and precedes its start.

    Requests are ordered by ``request_seq``, but each one's ``request_ts`` determines whether the booking has started.
    """
    cancellation = f"struct(request_seq, request_ts AS updated_at, {reason_expr} AS cancellation_reason)"
    spans = requests.select(
        key,
        *aliased_columns(
            since="NULL",
            until="request_seq",
            level="request_ts",
            **{output_col: cancellation},
        ),
    )
    return aggregate_matching_spans(
        bookings,
        spans,
        [key],
        at="written_seq",
        below="start_time",
        **{output_col: "min"},
    )


def cascade_deactivations(
    open_bookings: DataFrame, deactivations: DataFrame
) -> DataFrame:
    """Return cancellations for the future open bookings of members who became INACTIVE."""
    candidates = attach(
        open_bookings,
        deactivations.select("member_id").distinct(),
        "member_id",
        "left_semi",
    )
    candidates = candidates.selectExpr(
        "booking_id", "member_id", "start_time", f"{MIN_REQUEST_SEQ} AS written_seq"
    )
    return (
        with_first_cancellation(
            candidates, deactivations, "member_id", DEACTIVATION_REASON, "cancellation"
        )
        .filter("cancellation IS NOT NULL")
        .select("booking_id", "member_id", "cancellation.*")
    )


def build_cancellation_writes(cancellations: DataFrame) -> DataFrame:
    return cancellations.withColumns(columns(status="'CANCELLED'"))


def record_cancellations(bookings: DataFrame, cancellations: DataFrame) -> Update:
    """Build an update that marks the bookings CANCELLED and appends to the cancellation log."""
    upserts = upsert_bookings(bookings, build_cancellation_writes(cancellations))
    return Update(
        merge={"service_bookings": upserts}, append={CANCELLATIONS: cancellations}
    )


def cancel_bookings(tables: Tables, requests: DataFrame) -> Decision:
    """Cancel the requested bookings, unless they are unknown, cancelled, completed or already started."""
    verdicts = checkpoint(validate_cancellations(tables, requests))
    cancellations = verdicts.filter("reason IS NULL").select(
        "booking_id",
        "member_id",
        "request_seq",
        *aliased_columns(updated_at="request_ts", cancellation_reason=REQUESTED_REASON),
    )
    return Decision(
        verdicts, record_cancellations(tables["service_bookings"], cancellations)
    )


CANCEL_BOOKINGS = Command(
    SERVICE_SYSTEM,
    ("CANCEL",),
    cancel_bookings,
    reads={"service_bookings": ["booking_id"]},
)
