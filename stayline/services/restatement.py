"""Restate previously reported revenue after corrections to line items.

A correction changes its booking's total, and may also move the member into another segment, which reclassifies
their revenue for every month. ``close_books`` snapshots the bookings, totals and segments as reported. After that,
``restate_revenue`` updates them incrementally from the item change ledger, without rescanning the items table.
"""

from pyspark.sql import DataFrame

from stayline.errors import RuleError
from stayline.functions.numbers import as_exact_amount
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import format_month
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint
from stayline.operators.reach import prune_to_batch
from stayline.schema import IS_BILLABLE, Tables
from stayline.services.items import ITEM_BATCHES, ITEM_LEDGER
from stayline.services.views import booking_totals, filter_known_members, value_segment
from stayline.sources.store import Snapshot, Update

BOOKING_TOTALS = "service_booking_totals"
MEMBER_SEGMENTS = "service_member_segments"
RESTATEMENT = "service_revenue_restatement"


def close_books(store: Snapshot) -> Snapshot:
    """Snapshot the current booking totals and member segments. ``month`` is null for non-billable bookings."""
    bookings = filter_known_members(booking_totals(store), store)
    baseline_columns = aliased_columns(
        month=f"IF({IS_BILLABLE}, {format_month('start_time')}, NULL)",
        old_total="booking_total",
    )
    bookings = checkpoint(
        bookings.select("booking_id", "member_id", *baseline_columns, "booking_total")
    )
    segment = value_segment("sum(booking_total)")
    members = bookings.groupBy("member_id").agg(
        *aliased_columns(
            old_segment=segment,
            lifetime_spend=as_exact_amount("sum(booking_total)"),
            value_segment=segment,
        )
    )
    high_water_marks = {BOOKING_TOTALS: store.marks.get(ITEM_BATCHES.name, 0)}
    update = Update(
        replace={BOOKING_TOTALS: bookings, MEMBER_SEGMENTS: members},
        marks=high_water_marks,
        drop=(RESTATEMENT,),
    )
    return store.commit(update)


def restate_revenue(store: Snapshot) -> Snapshot:
    """Apply each new ledger batch to the totals and segments exactly once, then publish the restatement."""
    if BOOKING_TOTALS not in store:
        raise RuleError(
            None, "There is nothing to restate until the books have been closed."
        )
    latest_batch = store.marks.get(ITEM_BATCHES.name, 0)
    if not store.has_passed(BOOKING_TOTALS, latest_batch):
        new_entries = store[ITEM_LEDGER].filter(
            f"batch_no > {store.marks[BOOKING_TOTALS]}"
        )
        bookings = checkpoint(
            _apply_ledger_deltas(
                store[BOOKING_TOTALS], new_entries, "booking_id", "booking_total"
            )
        )
        members = _apply_ledger_deltas(
            store[MEMBER_SEGMENTS], bookings, "member_id", "lifetime_spend"
        )
        members = members.withColumns(
            columns(value_segment=value_segment("lifetime_spend"))
        )
        upserts = {
            BOOKING_TOTALS: bookings.drop("change"),
            MEMBER_SEGMENTS: members.drop("change"),
        }
        store = store.commit(
            Update(merge=upserts, marks={BOOKING_TOTALS: latest_batch})
        )
    return store.commit(Update(replace={RESTATEMENT: _build_restatement(store)}))


def _apply_ledger_deltas(
    stored: DataFrame, entries: DataFrame, key: str, total_column: str
) -> DataFrame:
    """Return the stored rows that match the entries on ``key``, with their net ``change`` and updated total."""
    deltas = entries.groupBy(key).agg(
        *aliased_columns(change=as_exact_amount("sum(change)"))
    )
    affected_rows = prune_to_batch(stored, entries, key).join(deltas, key)
    return affected_rows.withColumns(
        columns(**{total_column: as_exact_amount(f"{total_column} + change")})
    )


def _build_restatement(tables: Tables) -> DataFrame:
    """Split the revenue change of each affected month and segment into item edit and segment change effects."""
    totals = aliased_columns(
        old=as_exact_amount("sum(old_total)"), new=as_exact_amount("sum(booking_total)")
    )
    per_member = (
        tables[BOOKING_TOTALS]
        .filter("month IS NOT NULL")
        .groupBy("member_id", "month")
        .agg(*totals)
    )
    unpivoted_segments = "stack(2, old_segment, true, value_segment, false) AS (value_segment, as_reported)"
    return (
        attach(per_member, tables[MEMBER_SEGMENTS], "member_id", "inner")
        .selectExpr("month", "old", "new", unpivoted_segments)
        .groupBy("month", "value_segment")
        .agg(
            *aliased_columns(
                old_revenue=as_exact_amount("sum(old) FILTER (WHERE as_reported)"),
                item_effect=as_exact_amount(
                    "sum(new - old) FILTER (WHERE as_reported)"
                ),
                segment_effect=as_exact_amount("sum(IF(as_reported, -new, new))"),
                new_revenue=as_exact_amount("sum(new) FILTER (WHERE NOT as_reported)"),
            )
        )
        .filter("item_effect <> 0 OR segment_effect <> 0")
    )
