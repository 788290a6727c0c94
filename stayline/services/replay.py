"""Replay all four service request types together, in request order.

Members do not depend on bookings, so they are processed first, and each booking request then gets its
member's status through an as-of join. The event that would cancel a booking version, unless overwritten, is also
independent of other booking requests. It is precomputed so the overlap check knows when the slot is released. New
IDs are allocated above every ID in the log, so no request can reference an ID generated in the same batch.
"""

from pyspark.sql import DataFrame

from stayline.functions.sql import columns
from stayline.operators.ids import fill_missing_ids
from stayline.operators.joins import attach, union_by_name
from stayline.operators.lineage import checkpoint
from stayline.operators.ordered import (
    over_following,
    as_of,
    over_preceding,
    with_running_aggregates,
)
from stayline.operators.reach import get_distinct_keys
from stayline.plans.requests import SERVICE_SYSTEM, Command, Decision
from stayline.schema import (
    IS_OPEN,
    SERVICE_BOOKING_IDS,
    SERVICE_MEMBER_IDS,
    SLOT_COLUMNS,
    Tables,
)
from stayline.services.bookings import (
    build_booking_writes,
    precheck_bookings,
    reject_overlaps,
    upsert_bookings,
)
from stayline.services.cancellations import (
    MIN_REQUEST_SEQ,
    CANCEL_REJECTION_REASON,
    CANCELLATIONS,
    DEACTIVATION_REASON,
    REASON_TOO_LONG,
    REQUESTED_REASON,
    build_cancellation_writes,
    with_first_cancellation,
)
from stayline.services.members import (
    IS_DEACTIVATION,
    track_member_status,
    validate_upserts,
    apply_member_writes,
)
from stayline.sources.store import Update

_VERSION_COLUMNS = ("booking_id", "member_id", *SLOT_COLUMNS, "status")


def replay_service_log(
    tables: Tables,
    requests: DataFrame,
    service_member_ids: int,
    service_booking_ids: int,
) -> Decision:
    """Validate interleaved bookings, cancellations, upserts and status changes, and build the table updates."""
    members = tables["service_members"]
    bookings = tables["service_bookings"]
    cancel_requests = checkpoint(requests.filter("kind = 'CANCEL'"))

    upserts, last_member_id = validate_upserts(
        members, requests.filter("kind = 'UPSERT'"), service_member_ids
    )
    member_results = track_member_status(
        members, union_by_name([upserts, requests.filter("kind = 'STATUS'")])
    )

    prechecked = checkpoint(
        precheck_bookings(
            _with_member_status(
                requests.filter("kind = 'BOOK'"), members, member_results
            )
        )
    )
    versions = _with_cancellation(
        _build_booking_versions(bookings, prechecked, cancel_requests),
        cancel_requests,
        member_results.filter(IS_DEACTIVATION),
    )
    stored_versions = versions.filter("request_seq IS NULL")
    requested_versions = versions.filter("request_seq IS NOT NULL").select(
        "request_seq", "cancellation"
    )
    prechecked = prechecked.join(requested_versions, "request_seq", "left")
    booking_results = reject_overlaps(
        prechecked, stored_versions, until="cancellation.request_seq"
    )
    booking_results, last_booking_id = fill_missing_ids(
        booking_results,
        "booking_id",
        "request_seq",
        "reason IS NULL",
        service_booking_ids,
    )

    accepted = booking_results.filter("reason IS NULL")
    history = union_by_name([stored_versions, accepted]).select(
        "request_seq", *_VERSION_COLUMNS, "cancellation"
    )
    cancel_results, cancellations = _resolve_cancellations(history, cancel_requests)
    writes = union_by_name(
        [build_booking_writes(accepted), build_cancellation_writes(cancellations)]
    )
    update = Update(
        merge={
            "service_members": apply_member_writes(members, member_results),
            "service_bookings": upsert_bookings(bookings, writes),
        },
        append={CANCELLATIONS: cancellations},
        marks={
            SERVICE_MEMBER_IDS.name: last_member_id,
            SERVICE_BOOKING_IDS.name: last_booking_id,
        },
    )
    return Decision(
        union_by_name(
            [member_results, booking_results.drop("cancellation"), cancel_results]
        ),
        update,
    )


def replayed_rows(tables: Tables, batch: DataFrame) -> dict[str, DataFrame]:
    """Return the members, and the bookings that are either open or referenced by a request in the batch."""
    referenced_ids = get_distinct_keys(batch, "booking_id").withColumns(
        columns(is_named="true")
    )
    bookings = (
        tables["service_bookings"]
        .join(referenced_ids, "booking_id", "left")
        .filter(f"is_named OR {IS_OPEN}")
    )
    return {
        "service_members": tables["service_members"],
        "service_bookings": bookings.drop("is_named"),
    }


def _with_member_status(
    requests: DataFrame, members: DataFrame, member_results: DataFrame
) -> DataFrame:
    requests = attach(
        requests,
        members.selectExpr("member_id", "status AS member_status"),
        "member_id",
    )
    return (
        as_of(
            requests,
            member_results.filter("reason IS NULL"),
            "member_id",
            "request_seq",
            newer_status="status",
        )
        .withColumns(columns(member_status="coalesce(newer_status, member_status)"))
        .drop("newer_status")
    )


def _build_booking_versions(
    bookings: DataFrame, prechecked: DataFrame, cancel_requests: DataFrame
) -> DataFrame:
    """Return all candidate versions of the relevant bookings: stored rows and requests that passed the precheck."""
    referenced_ids = cancel_requests.select("booking_id").distinct()
    closed_bookings = attach(
        bookings.filter(f"NOT {IS_OPEN}"), referenced_ids, "booking_id", "left_semi"
    )
    return union_by_name(
        [bookings.filter(IS_OPEN), closed_bookings, prechecked.filter("reason IS NULL")]
    ).select("request_seq", *_VERSION_COLUMNS)


def _with_cancellation(
    versions: DataFrame, cancel_requests: DataFrame, deactivations: DataFrame
) -> DataFrame:
    """Add the earliest ``cancellation`` of each version, which applies unless a later write supersedes it first."""
    versions = versions.withColumns(
        columns(written_seq=f"coalesce(request_seq, {MIN_REQUEST_SEQ})")
    )
    valid_cancel_requests = cancel_requests.filter(f"{REASON_TOO_LONG} IS NOT TRUE")
    versions = checkpoint(
        with_first_cancellation(
            versions, valid_cancel_requests, "booking_id", REQUESTED_REASON, "asked"
        )
    )
    versions = with_first_cancellation(
        versions, deactivations, "member_id", DEACTIVATION_REASON, "forced"
    )
    first_cancellation = f"least(IF(status IN ('CANCELLED', 'COMPLETED'), NULL, asked), IF({IS_OPEN}, forced, NULL))"
    return checkpoint(
        versions.selectExpr(
            "request_seq", *_VERSION_COLUMNS, f"{first_cancellation} AS cancellation"
        )
    )


def _resolve_cancellations(
    history: DataFrame, cancel_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the results of the cancel requests, and the cancellations that precede their booking's next write."""
    version = "struct(member_id, status, start_time, cancellation)"
    timeline = with_running_aggregates(
        union_by_name(
            [
                cancel_requests,
                history.selectExpr(
                    "booking_id", "request_seq", f"{version} AS version"
                ),
            ]
        ),
        ["booking_id"],
        ["request_seq"],
        booking=over_preceding("last", "version"),
        replaced_seq=over_following("min", "nvl2(version, request_seq, NULL)"),
    )
    timeline = checkpoint(timeline)
    results = (
        timeline.filter("version IS NULL")
        .withColumns(
            columns(
                cancelled_seq="booking.cancellation.request_seq",
                member_id="booking.member_id",
            )
        )
        .selectExpr(*cancel_requests.columns, f"{CANCEL_REJECTION_REASON} AS reason")
    )
    precedes_next_write = "version.cancellation IS NOT NULL AND (version.cancellation.request_seq < replaced_seq) IS NOT FALSE"
    return results, timeline.filter(precedes_next_write).select(
        "booking_id", "version.member_id", "version.cancellation.*"
    )


REPLAY_SERVICE_LOG = Command(
    SERVICE_SYSTEM,
    ("BOOK", "CANCEL", "UPSERT", "STATUS"),
    replay_service_log,
    reads={
        "service_members": ["member_id", "email"],
        "service_bookings": ["booking_id", "member_id"],
    },
    counters={SERVICE_MEMBER_IDS: "member_id", SERVICE_BOOKING_IDS: "booking_id"},
    narrow=replayed_rows,
)
