"""Aggregate tables maintained incrementally by streams. Each step looks up stored rows by the keys in its batch."""

from dataclasses import replace

from pyspark.sql import DataFrame

from stayline.functions.numbers import as_money, as_exact_amount
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import (
    Period,
    seconds_to_days,
    interval_days,
    overlap_seconds_on_day,
)
from stayline.operators.joins import attach, latest, union_by_name
from stayline.operators.lineage import checkpoint
from stayline.operators.reach import prune_to_batch
from stayline.plans.requests import Decision
from stayline.plans.totals import add_to_totals
from stayline.rooms.history import HOLDS_ROOM_AFTER_CHANGE
from stayline.rooms.payments import ADD_PAYMENTS, add_payments
from stayline.schema import Tables
from stayline.services.views import item_totals, value_segment
from stayline.sources.store import Snapshot, Update

DAILY_PAYMENT_TOTALS = "room_daily_takings"
MEMBER_SPEND = "service_member_spend"
ROOM_OUTLOOK = "room_outlook"
_BOOKING_STATES = "room_outlook_bookings"


def post_payments(tables: Tables, requests: DataFrame, room_ids: int) -> Decision:
    """Add the payments and, in the same commit, update the totals by day and payment method."""
    decision = add_payments(tables, requests, room_ids)
    totals_df = decision.update.append["room_payments"].selectExpr(
        "date(paid_date) AS paid_day",
        "method",
        "1L AS num_payments",
        "amount",
        "paid_date AS last_paid_at",
    )
    if DAILY_PAYMENT_TOTALS in tables:
        totals_df = totals_df.unionByName(tables[DAILY_PAYMENT_TOTALS])
    totals_df = totals_df.groupBy("paid_day", "method").agg(
        *aliased_columns(
            num_payments="sum(num_payments)",
            amount=as_money("sum(amount)"),
            last_paid_at="max(last_paid_at)",
        )
    )
    return Decision(
        decision.verdicts,
        decision.update | Update(replace={DAILY_PAYMENT_TOTALS: totals_df}),
    )


POST_PAYMENTS = replace(
    ADD_PAYMENTS,
    decide=post_payments,
    treatment="applied and added to the daily takings",
)


def add_items_to_member_spend(
    store: Snapshot, items: DataFrame, batch_id: int
) -> Snapshot:
    """Update member spend and value segments from priced items. The batch ID makes retries idempotent."""
    if store.has_passed(MEMBER_SPEND, batch_id):
        return store
    booking_totals_df = item_totals(items).withColumnRenamed(
        "booking_total", "lifetime_spend"
    )
    bookings_df = prune_to_batch(store["service_bookings"], items, "booking_id").select(
        "booking_id", "member_id"
    )
    deltas_df = checkpoint(booking_totals_df.join(bookings_df, "booking_id"))
    members_df = prune_to_batch(
        store["service_members"], deltas_df, "member_id"
    ).select("member_id")
    totals_df = add_to_totals(
        store,
        MEMBER_SPEND,
        attach(deltas_df, members_df, "member_id", "left_semi"),
        "member_id",
        item_count="sum(item_count)",
        lifetime_spend=as_exact_amount("sum(lifetime_spend)"),
        value_segment=value_segment("sum(lifetime_spend)"),
    )
    return store.commit(
        Update(merge={MEMBER_SPEND: totals_df}, marks={MEMBER_SPEND: batch_id})
    )


def add_audit_to_outlook(
    store: Snapshot, audit_df: DataFrame, window: Period
) -> Snapshot:
    """Update the booked nights for each day in the window, using each booking's row with the highest audit ID.

    A booking's new state is added and its previous state retracted, in exact seconds. If the window has
    changed since the last batch, the outlook is rebuilt from the stored states.
    """
    stay_struct = f"IF({HOLDS_ROOM_AFTER_CHANGE}, struct(new_start_date AS start_date, new_end_date AS end_date), NULL)"
    states_df = latest(
        audit_df.select("booking_id", "audit_id", *aliased_columns(stay=stay_struct)),
        "booking_id",
        "audit_id",
    )
    states_df = checkpoint(states_df)
    window_markers = {
        f"{ROOM_OUTLOOK}_first_day": window.start.toordinal(),
        f"{ROOM_OUTLOOK}_days": window.days,
    }
    day_offsets_df = store.spark.range(window.days, numPartitions=1)
    input_dfs = [
        day_offsets_df.selectExpr(
            f"DATE '{window.start.date()}' + int(id) AS stay_date"
        )
    ]

    if _BOOKING_STATES in store:
        stored_df = store[_BOOKING_STATES]
        incoming_df = states_df.selectExpr("booking_id", "audit_id AS arrived")
        matched_df = checkpoint(
            prune_to_batch(stored_df, states_df, "booking_id").join(
                incoming_df, "booking_id"
            )
        )
        states_df = states_df.join(
            matched_df.filter("audit_id >= arrived"), "booking_id", "left_anti"
        )
        is_same_window = window_markers.items() <= store.marks.items()
        input_dfs.append(
            store[ROOM_OUTLOOK]
            if is_same_window
            else _explode_daily_deltas(stored_df, window, 1)
        )
        input_dfs.append(
            _explode_daily_deltas(matched_df.filter("audit_id < arrived"), window, -1)
        )

    outlook_df = (
        union_by_name([*input_dfs, _explode_daily_deltas(states_df, window, 1)])
        .groupBy("stay_date")
        .agg(
            *aliased_columns(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in ("num_bookings", "seconds", "arrivals")
                }
            )
        )
        .withColumns(columns(booked_nights=seconds_to_days("seconds")))
    )
    return store.commit(
        Update(
            merge={_BOOKING_STATES: states_df},
            replace={ROOM_OUTLOOK: outlook_df},
            marks=window_markers,
        )
    )


def _explode_daily_deltas(states_df: DataFrame, window: Period, sign: int) -> DataFrame:
    stay_bounds = ("stay.start_date", "stay.end_date")
    return (
        states_df.filter(window.touches(*stay_bounds))
        .withColumns(
            columns(stay_date=f"explode({interval_days(*window.clip(*stay_bounds))})")
        )
        .selectExpr(
            "stay_date",
            f"{sign}L AS num_bookings",
            f"{sign} * {overlap_seconds_on_day('stay_date', *stay_bounds)} AS seconds",
            f"IF(date(stay.start_date) = stay_date, {sign}L, 0) AS arrivals",
        )
    )
