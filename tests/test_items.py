"""Tests that item changes match sequential processing and the revenue restatement matches a full recomputation."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from stayline.plans.requests import apply_requests
from stayline.schema import SERVICE_TABLES
from stayline.services import queries
from stayline.services.items import APPLY_ITEM_CHANGES
from stayline.services.restatement import (
    BOOKING_TOTALS,
    MEMBER_SEGMENTS,
    RESTATEMENT,
    close_books,
    restate_revenue,
)
from stayline.sources.exports import Exports
from stayline.sources.store import create_scratch_store
from tests.one_at_a_time import ITEM_VALUE_COLUMNS, ServiceReferenceModel
from tests.support import (
    assert_rows,
    read_exports,
    collect_rows,
    collect_sorted_tuples,
    write_exports,
)


def test_each_change_returns_resulting_item_state(spark, folder):
    tables = read_exports(folder)
    outcomes = ServiceReferenceModel(tables).run(tables["service_item_changes"], "ITEM")
    expected = [
        outcome | outcome.get("item", dict.fromkeys(ITEM_VALUE_COLUMNS))
        for outcome in outcomes
    ]
    assert_rows(queries.apply_item_changes(spark, folder), expected)


def compute_totals_and_segments(model):
    totals, spend = Counter(), Counter()
    for item in model.items.values():
        totals[item["booking_id"]] += (
            item["quantity"] * item["unit_price"] * (100 - item["discount_pct"]) / 100
        )
    for booking_id, booking in model.bookings.items():
        spend[booking["member_id"]] += totals[booking_id]
    segments = ("New", "Bronze", "Silver", "Gold")
    return totals, {
        member: segments[(total > 0) + (total >= 1000) + (total >= 5000)]
        for member, total in spend.items()
    }


def test_restatement_matches_full_recomputation(spark, folder):
    tables = read_exports(folder)
    metrics = defaultdict(Counter)
    model = ServiceReferenceModel(tables)
    old_totals, old_segments = compute_totals_and_segments(model)
    model.run(tables["service_item_changes"], "ITEM")
    new_totals, new_segments = compute_totals_and_segments(model)
    for key, booking in model.bookings.items():
        month = f"{booking['start_time']:%Y-%m}"
        member = booking["member_id"]
        if booking["status"] in ("CONFIRMED", "COMPLETED") and member in model.members:
            metrics[month, old_segments[member]].update(
                old_revenue=old_totals[key],
                item_effect=new_totals[key] - old_totals[key],
            )
            metrics[month, new_segments[member]].update(new_revenue=new_totals[key])

    expected = []
    for key, sums in sorted(metrics.items()):
        effects = (
            sums["item_effect"],
            sums["new_revenue"] - sums["old_revenue"] - sums["item_effect"],
        )
        expected += [(*key, sums["old_revenue"], *effects, sums["new_revenue"])] * any(
            effects
        )
    assert (
        expected
        and collect_sorted_tuples(queries.revenue_restatement(spark, folder))
        == expected
    )


def test_one_cent_change_reassigns_member_segment_in_all_months(spark, tmp_path):
    visits = [
        (1, "2025-01-05", "COMPLETED", "400"),
        (2, "2025-02-05", "CONFIRMED", "500"),
    ]
    visits.append((3, "2025-03-05", "CANCELLED", "99.99"))
    folder = write_exports(
        tmp_path,
        service_members=[{"member_id": 7}],
        service_bookings=[
            dict(booking_id=n, member_id=7, start_time=day, status=s)
            for n, day, s, _ in visits
        ],
        service_items=[
            dict(
                booking_item_id=n,
                booking_id=n,
                quantity=1,
                unit_price=price,
                discount_pct=0,
            )
            for n, _, _, price in visits
        ],
        service_item_changes=[
            dict(request_seq=1, op="UPDATE", booking_item_id=1, unit_price="400.005")
        ]
        * 2,
    )
    cent = Decimal("0.01")
    january_revenue = Decimal("400.01")
    assert collect_sorted_tuples(queries.revenue_restatement(spark, folder)) == [
        ("2025-01", "Bronze", 400, cent, -january_revenue, 0),
        ("2025-01", "Silver", 0, 0, january_revenue, january_revenue),
        ("2025-02", "Bronze", 500, 0, -500, 0),
        ("2025-02", "Silver", 0, 0, 500, 500),
    ]


def test_restatement_is_idempotent_for_partial_and_replayed_logs(spark, awkward_folder):
    changes = Exports(spark, awkward_folder)["service_item_changes"]
    store = close_books(create_scratch_store(spark, awkward_folder, SERVICE_TABLES))
    store = restate_revenue(
        apply_requests(
            store, APPLY_ITEM_CHANGES, changes.filter("request_seq < 150e9")
        ).tables
    )
    for _ in range(2):
        store = apply_requests(store, APPLY_ITEM_CHANGES, changes).tables
    store = restate_revenue(store)
    rerun = restate_revenue(store)
    recomputed = close_books(rerun)
    assert collect_sorted_tuples(rerun[RESTATEMENT]) == collect_sorted_tuples(
        store[RESTATEMENT]
    )
    assert_rows(
        rerun[BOOKING_TOTALS].drop("old_total"),
        collect_rows(recomputed[BOOKING_TOTALS]),
    )
    assert_rows(
        rerun[MEMBER_SEGMENTS].drop("old_segment"),
        collect_rows(recomputed[MEMBER_SEGMENTS]),
    )
    assert restate_revenue(recomputed)[RESTATEMENT].isEmpty()


@pytest.mark.parametrize(
    "query", [queries.apply_item_changes, queries.revenue_restatement]
)
def test_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()
