"""Process member requests, booking requests and item changes from one combined log, and update billing.

Member and booking rules do not depend on items, so those requests are processed first. Each item change is then
validated against the bookings created up to its ``request_seq``. Bills and segments are updated incrementally in the
same commit: a batch reads the previous bill of each affected booking, never that booking's other items.
"""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame

from stayline.functions.numbers import as_exact_amount
from stayline.functions.sql import aliased_columns
from stayline.operators.joins import attach, union_by_name
from stayline.operators.lineage import checkpoint
from stayline.operators.reach import get_distinct_keys, prune_to_batch
from stayline.plans.publish import cluster_tables
from stayline.plans.requests import SERVICE_SYSTEM, Command, Decision
from stayline.plans.totals import add_to_totals
from stayline.schema import (
    BILLS,
    SERVICE_BOOKING_IDS,
    SERVICE_ITEM_CHANGES,
    SERVICE_REQUESTS,
    SLOT_COLUMNS,
    MEMBER_STATS,
    Tables,
)
from stayline.services.items import APPLY_ITEM_CHANGES, apply_item_changes
from stayline.services.replay import (
    REPLAY_SERVICE_LOG,
    replay_service_log,
    replayed_rows,
)
from stayline.services.views import LINE_TOTAL, value_segment
from stayline.session import run_concurrently
from stayline.sources.store import Snapshot, Update

_PARENT_TABLES = ("service_members", "service_bookings")
_BILL_AGGREGATES = {
    "booking_total": as_exact_amount("sum(booking_total)"),
    "item_count": "coalesce(sum(item_count), 0)",
}
_MEMBER_STATS_AGGREGATES = {
    "lifetime_spend": as_exact_amount("sum(lifetime_spend)"),
    "value_segment": value_segment("sum(lifetime_spend)"),
}


def open_bills(store: Snapshot) -> Snapshot:
    """Rebuild bills and member stats from the full tables, unless incremental billing has kept them up to date."""
    if BILLS in store.marks:
        return store
    line_items = store["service_items"].select(
        "booking_id", *aliased_columns(booking_total=LINE_TOTAL, item_count="1L")
    )
    bill_rows = union_by_name(
        [store["service_bookings"].select("booking_id", "member_id"), line_items]
    )
    bills = checkpoint(
        bill_rows.groupBy("booking_id").agg(
            *aliased_columns(member_id="max(member_id)", **_BILL_AGGREGATES)
        )
    )
    spend_rows = union_by_name(
        [store["service_members"].select("member_id"), _compute_spend_deltas(bills)]
    )
    rebuilt_tables = {
        BILLS: bills,
        MEMBER_STATS: spend_rows.groupBy("member_id").agg(
            *aliased_columns(**_MEMBER_STATS_AGGREGATES)
        ),
    }
    return cluster_tables(store, rebuilt_tables, rebuilt_tables)


def bill_service_logs(
    tables: Tables,
    requests: DataFrame,
    service_member_ids: int,
    service_booking_ids: int,
    **item_counters: int,
) -> Decision:
    """Validate requests from both logs together and propagate the accepted changes to bills and segments."""
    spark = requests.sparkSession
    item_columns = set(SERVICE_ITEM_CHANGES.columns) - set(SERVICE_REQUESTS.columns)
    service_requests = requests.filter("kind <> 'ITEM'").drop(*item_columns)
    replay_decision = replay_service_log(
        tables, service_requests, service_member_ids, service_booking_ids
    )

    item_changes = requests.filter("kind = 'ITEM'").select(
        "kind", *SERVICE_ITEM_CHANGES.columns
    )
    accepted_bookings = replay_decision.verdicts.filter(
        "kind = 'BOOK' AND reason IS NULL"
    )
    item_decision, members, bookings = run_concurrently(
        spark,
        partial(
            apply_item_changes,
            tables,
            item_changes,
            **item_counters,
            made=accepted_bookings,
        ),
        *(
            partial(checkpoint, replay_decision.update.merge[name])
            for name in _PARENT_TABLES
        ),
    )

    bill_deltas = item_decision.moved.selectExpr(
        "booking_id", "change AS booking_total", "lines AS item_count"
    )
    bill_updates = checkpoint(
        union_by_name(
            [bill_deltas, bookings.selectExpr("booking_id", "member_id AS owner")]
        )
    )
    old_bills = checkpoint(
        prune_to_batch(tables[BILLS], bill_updates, "booking_id", always_thin=True)
    )
    bill_aggregates = aliased_columns(
        member_id="coalesce(max(owner), max(member_id))", **_BILL_AGGREGATES
    )
    new_bills = checkpoint(
        union_by_name([old_bills, bill_updates])
        .groupBy("booking_id")
        .agg(*bill_aggregates)
    )
    spend_deltas = union_by_name(
        [
            members.select("member_id"),
            _compute_spend_deltas(new_bills),
            _compute_spend_deltas(old_bills, sign="-"),
        ]
    )
    member_stats = add_to_totals(
        tables, MEMBER_STATS, spend_deltas, "member_id", **_MEMBER_STATS_AGGREGATES
    )

    upserts = {
        "service_members": members,
        "service_bookings": bookings,
        BILLS: new_bills,
        MEMBER_STATS: member_stats,
    }
    verdicts = union_by_name(
        [
            replay_decision.verdicts,
            item_decision.verdicts.select(*item_changes.columns, "reason"),
        ]
    )
    return Decision(
        verdicts,
        replay_decision.update
        | item_decision.update
        | Update(merge=upserts, marks={BILLS: 1}),
    )


def _select_billing_inputs(tables: Tables, batch: DataFrame) -> dict[str, DataFrame]:
    """Select the rows needed by member and booking requests, plus the items referenced by item changes."""
    items = tables["service_items"].join(
        get_distinct_keys(batch, "booking_item_id"), "booking_item_id", "left_semi"
    )
    return replayed_rows(tables, batch) | {"service_items": items}


def _compute_spend_deltas(bills: DataFrame, sign: str = "") -> DataFrame:
    return bills.filter("member_id IS NOT NULL").select(
        "member_id", *aliased_columns(lifetime_spend=f"{sign}booking_total")
    )


def read_billed_bookings(store: Snapshot) -> DataFrame:
    """Return bookings of known members joined to their bills and member stats, without scanning the items table."""
    bookings = store["service_bookings"].select(
        "booking_id", "member_id", *SLOT_COLUMNS, "status"
    )
    members = (
        store["service_members"]
        .select("member_id", "full_name", "email")
        .join(store[MEMBER_STATS], "member_id")
    )
    billed_bookings = attach(
        bookings.join(store[BILLS].drop("member_id"), "booking_id"),
        members,
        "member_id",
        "inner",
    )
    return billed_bookings.select(
        *bookings.columns,
        "full_name",
        "email",
        *_BILL_AGGREGATES,
        *_MEMBER_STATS_AGGREGATES,
    )


BILL_SERVICE_LOGS = Command(
    SERVICE_SYSTEM,
    REPLAY_SERVICE_LOG.kinds + APPLY_ITEM_CHANGES.kinds,
    bill_service_logs,
    reads={**APPLY_ITEM_CHANGES.reads, **REPLAY_SERVICE_LOG.reads},
    # On an item change, booking_id is only a foreign key, so it does not advance the ID sequence.
    counters={
        **REPLAY_SERVICE_LOG.counters,
        **APPLY_ITEM_CHANGES.counters,
        SERVICE_BOOKING_IDS: "nvl2(op, NULL, booking_id)",
    },
    treatment="applied and billed",
    prepare=open_bills,
    narrow=_select_billing_inputs,
    key_columns=("member_id", "email", "booking_id", "booking_item_id", "op"),
)
