"""Incrementally maintain the member lifetime value (LTV) table from new bookings and payments."""

from pyspark.sql import DataFrame

from stayline.functions.numbers import as_money
from stayline.functions.sql import aliased_columns
from stayline.operators.joins import union_by_name
from stayline.operators.lineage import checkpoint
from stayline.operators.reach import prune_to_batch
from stayline.plans.totals import add_to_totals
from stayline.rooms.views import COUNTS_AS_REVENUE
from stayline.sources.store import Snapshot, Update

MEMBER_LTV = "room_member_ltv"
# State tables: the booking-to-member lookup for later payments, and payments that arrived before their booking.
_LOADED_BOOKINGS = "room_member_ltv_bookings"
_PENDING_PAYMENTS = "room_member_ltv_waiting_payments"


def merge_into_ltv(
    store: Snapshot, load_no: int, bookings: DataFrame, payments: DataFrame
) -> Snapshot:
    """Merge an incremental load into the LTV table. A ``load_no`` at or below the last one applied is a no-op."""
    if store.has_passed(MEMBER_LTV, load_no):
        return store
    new_bookings = bookings.selectExpr(
        "booking_id", "member_id", f"{COUNTS_AS_REVENUE} AS earns"
    )
    known_bookings = new_bookings
    pending_payments = payments.selectExpr(
        "booking_id", f"{as_money('amount')} AS paid"
    )
    if MEMBER_LTV in store:
        known_bookings = union_by_name([known_bookings, store[_LOADED_BOOKINGS]])
        pending_payments = union_by_name([pending_payments, store[_PENDING_PAYMENTS]])

    pending_payments = checkpoint(
        pending_payments.groupBy("booking_id").agg(
            *aliased_columns(paid=as_money("sum(paid)"))
        )
    )
    enriched_payments = checkpoint(
        pending_payments.join(
            prune_to_batch(known_bookings, pending_payments, "booking_id"),
            "booking_id",
            "left",
        )
    )
    deltas = union_by_name(
        [
            bookings.selectExpr(
                "member_id", "1L AS total_bookings", "start_date AS last_booking_date"
            ),
            enriched_payments.filter("earns").selectExpr(
                "member_id", "paid AS total_revenue"
            ),
        ]
    )
    totals = add_to_totals(
        store,
        MEMBER_LTV,
        deltas,
        "member_id",
        total_bookings="sum(total_bookings)",
        total_revenue=as_money("sum(total_revenue)"),
        last_booking_date="max(last_booking_date)",
    )
    return store.commit(
        Update(
            merge={MEMBER_LTV: totals},
            append={_LOADED_BOOKINGS: new_bookings},
            replace={
                _PENDING_PAYMENTS: enriched_payments.filter("member_id IS NULL").select(
                    "booking_id", "paid"
                )
            },
            marks={MEMBER_LTV: load_no},
        )
    )


def read_stored_ltv(store: Snapshot, members: DataFrame) -> DataFrame:
    """Return the stored LTV of every member, with zero totals for members without bookings."""
    return members.join(store[MEMBER_LTV], "member_id", "left").selectExpr(
        "member_id",
        "coalesce(total_bookings, 0) AS total_bookings",
        f"{as_money('total_revenue')} AS total_revenue",
        "last_booking_date",
    )


def find_ltv_changes(
    old_snapshot: Snapshot, new_snapshot: Snapshot, members: DataFrame
) -> DataFrame:
    """Return the members whose booking count or revenue differs between two snapshots."""
    old_ltv = read_stored_ltv(old_snapshot, members).selectExpr(
        "member_id", "total_bookings AS old_bookings", "total_revenue AS old_revenue"
    )
    return old_ltv.join(read_stored_ltv(new_snapshot, members), "member_id").filter(
        "total_bookings <> old_bookings OR total_revenue <> old_revenue"
    )
