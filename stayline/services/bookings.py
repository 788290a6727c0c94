"""Validate and upsert service bookings. Open bookings require an active member and must not overlap per member."""

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, first_true_name, aliased_columns
from stayline.operators.claims import find_blocked_claims, build_claims, holds
from stayline.operators.ids import fill_missing_ids
from stayline.operators.intervals import count_overlaps
from stayline.operators.joins import attach, upsert_rows
from stayline.operators.lineage import checkpoint
from stayline.plans.requests import SERVICE_SYSTEM, Command, Decision
from stayline.schema import (
    IS_OPEN,
    SERVICE_BOOKING_IDS,
    SERVICE_BOOKINGS,
    SLOT_COLUMNS,
    Tables,
)
from stayline.sources.store import Update

_STATUS_OR_DEFAULT = "coalesce(nullif(status, ''), 'PENDING')"


def member_conflicts(tables: Tables, requests: DataFrame) -> DataFrame:
    """For each open request, count the member's other existing open bookings that overlap it."""
    open_bookings = tables["service_bookings"].filter(IS_OPEN)
    requested_slots = requests.selectExpr(
        "request_seq",
        "member_id",
        "booking_id",
        *SLOT_COLUMNS,
        f"{_STATUS_OR_DEFAULT} AS status",
    )
    existing_slots = open_bookings.selectExpr(
        "booking_id", "struct(member_id, start_time, end_time) AS own"
    )
    overlaps_itself = "own.member_id = member_id AND own.end_time > start_time AND own.start_time < end_time"
    return attach(
        count_overlaps(requested_slots, open_bookings, "member_id", *SLOT_COLUMNS),
        existing_slots,
        "booking_id",
    ).selectExpr(
        "request_seq",
        "member_id",
        f"IF({IS_OPEN}, overlap_count - IF({overlaps_itself}, 1, 0), 0) AS overlap_count",
    )


def precheck_bookings(requests: DataFrame) -> DataFrame:
    """Run row-level validation and add each request's rejection ``reason``.

    Expects a ``member_status`` column that is null for unknown members. The overlap rule takes precedence over
    column constraints, but a request that violates one of them cannot overlap anything.
    """
    rejection_reason = first_true_name(
        bad_interval="start_time >= end_time",
        member_not_found="member_status IS NULL",
        member_not_active=f"{IS_OPEN} AND member_status <> 'ACTIVE'",
        missing_value=SERVICE_BOOKINGS.missing(*SLOT_COLUMNS),
        not_listed=SERVICE_BOOKINGS.not_listed(),
    )
    return (
        requests.withColumns(columns(status=_STATUS_OR_DEFAULT))
        .withColumns(columns(reason=rejection_reason))
        .drop("member_status")
    )


def reject_overlaps(
    prechecked: DataFrame, existing_bookings: DataFrame, until: str = "NULL"
) -> DataFrame:
    """Reject open requests that overlap another of the member's open bookings, evaluated in request order.

    A booking holds its slot until an accepted request overwrites it or the request sequence reaches ``until``.
    """
    claim_options = dict(during=SLOT_COLUMNS, owner="booking_id", until=until)
    claims = build_claims(
        prechecked.filter("reason IS NULL"),
        "request_seq",
        f"IF({IS_OPEN}, member_id, NULL)",
        **claim_options,
    )
    blocked_claims = find_blocked_claims(
        claims,
        holds(existing_bookings.filter(IS_OPEN), "member_id", **claim_options),
        tied_by="owner",
    )
    return (
        prechecked.join(
            blocked_claims.selectExpr(
                "seq AS request_seq", "'member_overlap' AS overlap"
            ),
            "request_seq",
            "left",
        )
        .withColumns(columns(reason="coalesce(reason, overlap)"))
        .drop("overlap")
    )


def build_booking_writes(accepted: DataFrame) -> DataFrame:
    """Select the booking columns to write from accepted requests."""
    return accepted.select(
        "request_seq",
        "booking_id",
        "member_id",
        *SLOT_COLUMNS,
        "status",
        *aliased_columns(updated_at="request_ts"),
    )


def upsert_bookings(existing_bookings: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert bookings in request order. A new booking takes its ``created_at`` from its first write."""
    return upsert_rows(
        existing_bookings, writes, "request_seq", created_at="updated_at"
    )


def admit_service_bookings(
    tables: Tables, requests: DataFrame, service_booking_ids: int
) -> Decision:
    """Process booking requests in order. A request for an existing booking overwrites it, which can free a slot."""
    existing_bookings = tables["service_bookings"]
    members = tables["service_members"].selectExpr(
        "member_id", "status AS member_status"
    )
    verdicts = reject_overlaps(
        checkpoint(precheck_bookings(attach(requests, members, "member_id"))),
        existing_bookings,
    )
    verdicts, last_id = fill_missing_ids(
        verdicts, "booking_id", "request_seq", "reason IS NULL", service_booking_ids
    )
    upserts = upsert_bookings(
        existing_bookings, build_booking_writes(verdicts.filter("reason IS NULL"))
    )
    return Decision(
        verdicts,
        Update(
            merge={"service_bookings": upserts},
            marks={SERVICE_BOOKING_IDS.name: last_id},
        ),
    )


ADMIT_SERVICE_BOOKINGS = Command(
    SERVICE_SYSTEM,
    ("BOOK",),
    admit_service_bookings,
    reads={
        "service_members": ["member_id"],
        "service_bookings": ["booking_id", "member_id"],
    },
    counters={SERVICE_BOOKING_IDS: "booking_id"},
)
