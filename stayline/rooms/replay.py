"""Replay booking requests, payment requests and direct writes together in global request order.

The request kinds interact in only two ways. Payments and writes interact through a booking: a payment
requires it to exist and not be cancelled, and prevents it from being deleted afterwards. Booking requests
are blocked by the room holds that earlier writes leave in place. New IDs are allocated above every ID
referenced in the logs, so a request cannot refer to a booking whose ID was allocated in the same batch.
"""

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, aliased_columns
from stayline.operators.claims import holds
from stayline.operators.ids import allocate_ids
from stayline.operators.joins import union_by_name
from stayline.operators.lineage import checkpoint
from stayline.operators.ordered import Ordering, over_following, over_preceding
from stayline.plans.requests import ROOM_SYSTEM, Command, Decision
from stayline.rooms.bookings import (
    IDS_PER_BOOKING,
    validate_booking_requests,
    build_booking_rows,
)
from stayline.rooms.changes import (
    IDS_PER_WRITE,
    REQUEST_ORDER,
    audit_rows,
    booking_timeline,
    follow_writes,
    with_faults,
    written_bookings,
)
from stayline.rooms.payments import PAYMENT_REJECTION_REASON, build_payment_rows
from stayline.schema import IS_HOLDING, ROOM_IDS, STAY_COLUMNS, Tables
from stayline.sources.store import Update


def replay_room_logs(tables: Tables, requests: DataFrame, room_ids: int) -> Decision:
    """Validate all three request kinds together and allocate their IDs from the shared counter in request order."""
    writes, payments, booking_requests = _split_by_kind(requests)
    write_and_payment_outcomes = _validate_writes_and_payments(tables, writes, payments)
    booking_requests = validate_booking_requests(
        tables,
        booking_requests,
        _build_holds(
            tables,
            write_and_payment_outcomes.filter("kind = 'WRITE' AND reason IS NULL"),
        ),
    )

    ids_per_request = f"CASE kind WHEN 'BOOK' THEN {IDS_PER_BOOKING} WHEN 'WRITE' THEN {IDS_PER_WRITE} ELSE 1 END"
    outcomes, room_ids = allocate_ids(
        union_by_name([write_and_payment_outcomes, booking_requests]),
        REQUEST_ORDER,
        f"nvl2(reason, 0, {ids_per_request})",
        room_ids,
    )
    outcomes = outcomes.withColumns(
        columns(
            booking_id="coalesce(IF(kind = 'BOOK', NULL, booking_id), drawn_id - 1)",
            payment_id="IF(kind = 'PAY', drawn_id, NULL)",
            audit_id="IF(kind = 'PAY', NULL, drawn_id)",
        )
    )
    accepted_writes, accepted_payments, accepted_bookings = _split_by_kind(
        outcomes.filter("reason IS NULL")
    )
    bookings, audit = build_booking_rows(accepted_bookings)
    update = Update(
        merge={
            "room_bookings": union_by_name(
                [written_bookings(accepted_writes), bookings]
            )
        },
        append={
            "room_payments": build_payment_rows(accepted_payments),
            "room_audit": union_by_name([audit_rows(accepted_writes), audit]),
        },
        marks={ROOM_IDS.name: room_ids},
    )
    return Decision(outcomes, update)


def _split_by_kind(requests: DataFrame) -> list[DataFrame]:
    return [requests.filter(f"kind = '{kind}'") for kind in ("WRITE", "PAY", "BOOK")]


def _validate_writes_and_payments(
    tables: Tables, writes: DataFrame, payments: DataFrame
) -> DataFrame:
    """Validate direct writes and payments in at most two passes.

    The first pass ignores the effect of new payments on deletes. It is correct up to each booking's first accepted
    payment, which is enough to identify that payment. It is skipped unless a delete targets a booking without payments.
    """
    timeline = booking_timeline(
        tables["room_bookings"], union_by_name([with_faults(tables, writes), payments])
    )

    def validate(events: DataFrame) -> DataFrame:
        with_booking_state = follow_writes(timeline, events).withColumns(
            columns(booking="old")
        )
        return with_booking_state.withColumns(
            columns(reason=f"IF(kind = 'PAY', {PAYMENT_REJECTION_REASON}, reason)")
        )

    events = timeline.source
    if not events.filter("op = 'DELETE' AND NOT has_payments").isEmpty():
        first_pass = timeline.scan(
            validate(events),
            newly_paid=over_preceding("max", "kind = 'PAY' AND reason IS NULL"),
        )
        events = first_pass.withColumns(
            columns(has_payments="has_payments OR newly_paid IS TRUE")
        ).select(events.columns)
    return checkpoint(
        validate(events).select(*writes.columns, "reason", "old", "created_at")
    )


def _build_holds(tables: Tables, accepted_writes: DataFrame) -> DataFrame:
    """Build room holds from stored and written booking states, each valid until the next accepted write takes effect."""
    stored_bookings = tables["room_bookings"].filter(IS_HOLDING)
    effective_seq = "coalesce(try_add(request_seq, 1), request_seq)"
    first_writes = accepted_writes.groupBy("booking_id").agg(
        *aliased_columns(next_write=f"min({effective_seq})")
    )
    next_write = over_following("min", f"nvl2(booking_id, {effective_seq}, NULL)")
    written_states = Ordering(accepted_writes, ["booking_id"], ["request_seq"]).scan(
        accepted_writes, next_write=next_write
    )
    states = union_by_name(
        [
            stored_bookings.join(first_writes, "booking_id", "left"),
            written_states.filter(f"op <> 'DELETE' AND {IS_HOLDING}"),
        ]
    )
    return holds(
        states, "room_id", effective_seq, during=STAY_COLUMNS, until="next_write"
    )


REPLAY_ROOM_LOGS = Command(
    ROOM_SYSTEM,
    ("BOOK", "PAY", "WRITE"),
    replay_room_logs,
    reads={
        "room_members": ["member_id"],
        "rooms": ["room_id"],
        "room_bookings": ["booking_id", "room_id"],
    },
    counters={ROOM_IDS: "booking_id"},
)
