"""Validate and apply room booking requests. Unlike direct writes, these never double-book a room."""

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, first_true_name
from stayline.operators.claims import find_blocked_claims, build_claims, holds
from stayline.operators.ids import allocate_ids
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint
from stayline.plans.requests import ROOM_SYSTEM, Command, Decision
from stayline.rooms.changes import audit_rows, with_capacity
from stayline.schema import IS_HOLDING, ROOM_BOOKINGS, ROOM_IDS, STAY_COLUMNS, Tables
from stayline.sources.store import Update

# A new booking uses two consecutive IDs: one for the booking row and the next for its audit row.
IDS_PER_BOOKING = 2


def get_stored_holds(tables: Tables) -> DataFrame:
    return holds(
        tables["room_bookings"].filter(IS_HOLDING), "room_id", during=STAY_COLUMNS
    )


def precheck_booking_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add row-level validation errors: ``reason`` takes precedence over an overlap, while ``late_reason`` does not.

    A member with a null status is treated as active. Room status and past dates are not checked.
    """
    members = tables["room_members"].selectExpr(
        "member_id", "coalesce(status, 'ACTIVE') AS member_status"
    )
    pre_overlap_reason = first_true_name(
        member_not_found="member_status IS NULL",
        member_not_active="member_status <> 'ACTIVE'",
        room_not_found="capacity IS NULL",
        over_capacity="num_guests > capacity",
        bad_interval="end_date <= start_date",
        missing_value=ROOM_BOOKINGS.missing(*STAY_COLUMNS),
    )
    post_overlap_reason = first_true_name(
        missing_value=ROOM_BOOKINGS.missing("num_guests"),
        out_of_range=ROOM_BOOKINGS.out_of_range("num_guests"),
    )
    enriched = with_capacity(attach(requests, members, "member_id"), tables["rooms"])
    return enriched.withColumns(
        columns(reason=pre_overlap_reason, late_reason=post_overlap_reason)
    )


def find_conflicting_requests(
    requests: DataFrame, existing_holds: DataFrame | None = None, until: str = "NULL"
) -> DataFrame:
    """Return the requests that ``overlap`` an existing hold or an earlier accepted request."""
    claims = build_claims(requests, "request_seq", "room_id", STAY_COLUMNS, until=until)
    return find_blocked_claims(claims, existing_holds).selectExpr(
        "seq AS request_seq", "'room_unavailable' AS overlap"
    )


def validate_booking_requests(
    tables: Tables, requests: DataFrame, existing_holds: DataFrame
) -> DataFrame:
    """Set ``reason`` to each request's first failed check, including overlaps with ``existing_holds``."""
    prechecked = checkpoint(precheck_booking_requests(tables, requests))
    conflicts = find_conflicting_requests(
        prechecked.filter("reason IS NULL"),
        existing_holds,
        until="nvl2(late_reason, request_seq, NULL)",
    )
    return prechecked.join(conflicts, "request_seq", "left").selectExpr(
        *requests.columns, "coalesce(reason, overlap, late_reason) AS reason"
    )


def build_booking_rows(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the booking rows and audit rows for accepted requests with allocated IDs."""
    rows = accepted.withColumns(
        columns(
            status="'CONFIRMED'",
            cancel_reason="string(NULL)",
            created_at="request_ts",
            op="'INSERT'",
            old="CAST(NULL AS STRUCT<status: STRING, start_date: TIMESTAMP_NTZ, end_date: TIMESTAMP_NTZ>)",
        )
    )
    return rows.select(ROOM_BOOKINGS.columns), audit_rows(rows)


def create_bookings(tables: Tables, requests: DataFrame, room_ids: int) -> Decision:
    """Process booking requests in order, creating a CONFIRMED booking and an audit row for each accepted one."""
    outcomes = validate_booking_requests(tables, requests, get_stored_holds(tables))
    outcomes, room_ids = allocate_ids(
        outcomes, ["request_seq"], f"nvl2(reason, 0, {IDS_PER_BOOKING})", room_ids
    )
    outcomes = outcomes.withColumns(
        columns(booking_id="drawn_id - 1", audit_id="drawn_id")
    )
    bookings, audit = build_booking_rows(outcomes.filter("reason IS NULL"))
    update = Update(
        append={"room_bookings": bookings, "room_audit": audit},
        marks={ROOM_IDS.name: room_ids},
    )
    return Decision(outcomes, update)


CREATE_BOOKINGS = Command(
    ROOM_SYSTEM,
    ("BOOK",),
    create_bookings,
    reads={
        "room_members": ["member_id"],
        "rooms": ["room_id"],
        "room_bookings": ["room_id"],
    },
    counters={ROOM_IDS: None},
)
