"""Check that incrementally updated bills and segments match a full recomputation after every batch."""

from dataclasses import replace
from datetime import timedelta

import pytest

from stayline.operators import reach
from stayline.operators.joins import union_by_name
from stayline.plans.publish import append_rows
from stayline.plans.requests import apply_requests, decide_requests
from stayline.schema import SERVICE_LOGS, SERVICE_TABLES, MEMBER_STATS
from stayline.services import views
from stayline.services.billing import (
    BILL_SERVICE_LOGS,
    read_billed_bookings,
    open_bills,
)
from stayline.sources.exports import Exports
from stayline.sources.store import create_scratch_store
from stayline.streaming import jobs, queries
from tests.awkward import NOW
from tests.one_at_a_time import ServiceReferenceModel
from tests.support import (
    assert_rows,
    count_reads,
    read_exports,
    collect_rows,
    collect_sorted_tuples,
    write_exports,
)
from tests.test_streams import backfill_with_crash_after_each_batch

LOG_TABLES = ("service_requests", "service_item_changes")


def recompute_overview(tables):
    member_value_df = views.member_value(tables).select(
        "member_id", "lifetime_spend", "value_segment"
    )
    return collect_rows(
        views.booking_overview(tables).join(member_value_df, "member_id")
    )


@pytest.fixture
def one_at_a_time(spark, tmp_path):
    def replay(folder):
        tables = read_exports(folder)
        model = ServiceReferenceModel(tables)
        outcomes = model.run(
            [row for log in LOG_TABLES for row in tables[log]], *BILL_SERVICE_LOGS.kinds
        )
        return (
            recompute_overview(
                Exports(spark, write_exports(tmp_path / "replayed", **model.tables()))
            ),
            outcomes,
        )

    return replay


def test_stream_matches_reference_model(spark, sample_folder, one_at_a_time):
    assert_rows(
        queries.stream_service_billing(spark, sample_folder),
        one_at_a_time(sample_folder)[0],
    )


def test_interrupted_stream_bills_each_change_exactly_once(
    spark, awkward_folder, tmp_path, one_at_a_time
):
    logs_df = union_by_name(Exports(spark, awkward_folder)[log] for log in LOG_TABLES)
    input_dir = tmp_path / "inbox"
    store = backfill_with_crash_after_each_batch(
        spark, awkward_folder, jobs.SERVICE_BILLING, logs_df, input_dir, 2
    )
    bills, outcomes = one_at_a_time(awkward_folder)
    assert_rows(read_billed_bookings(store), bills)
    assert_rows(
        store["service_outcomes"].select("request_seq", "kind", "reason", "error_code"),
        outcomes,
    )
    assert store["service_rejects"].count() == sum(
        not outcome["accepted"] for outcome in outcomes
    )


def test_items_require_earlier_booking_and_bills_move_with_reassigned_booking(
    spark, tmp_path
):
    def make_book_request(seq, member_id, booking_id, days):
        interval = {
            "start_time": NOW + timedelta(days),
            "end_time": NOW + timedelta(days + 1),
        }
        return {
            "request_seq": seq,
            "kind": "BOOK",
            "member_id": member_id,
            "booking_id": booking_id,
            **interval,
        }

    def make_item(seq, booking_id, price):
        return dict(
            request_seq=seq,
            op="INSERT",
            booking_id=booking_id,
            service_name="Spa",
            unit_price=price,
        )

    requests = [
        make_book_request(2, 1, 50, 1),
        make_book_request(4, 1, None, 2),
        make_book_request(11, 2, 50, 1),
        make_book_request(12, 1, 40, 3),
    ]
    requests += [
        {"request_seq": 6, "kind": "CANCEL", "booking_id": 50},
        {"request_seq": 7, "kind": "ITEM"},
    ]
    changes = [
        make_item(1, 50, "7"),
        make_item(2, 50, "1000"),
        make_item(3, 51, "7"),
        make_item(7, 51, "4000"),
        make_item(8, 999, "7"),
    ]
    folder = write_exports(
        tmp_path,
        service_members=[
            {"member_id": n, "email": f"{n}", "status": "ACTIVE"} for n in (1, 2, 3)
        ],
        service_items=[
            make_item(0, 40, "5")
            | {"booking_item_id": 1, "quantity": 1, "discount_pct": 0}
        ],
        **{
            log: [row | {"request_ts": NOW} for row in rows]
            for log, rows in zip(LOG_TABLES, (requests, changes))
        },
    )
    store = create_scratch_store(spark, folder, SERVICE_TABLES)
    log_dfs = [Exports(spark, folder)[log] for log in LOG_TABLES]

    store = apply_requests(
        store, BILL_SERVICE_LOGS, *(df.filter("request_seq < 10") for df in log_dfs)
    ).tables
    assert collect_sorted_tuples(store["service_rejects"], "request_seq", "reason") == [
        (seq, "no_parent") for seq in (1, 3, 8)
    ]
    assert collect_sorted_tuples(store[MEMBER_STATS]) == [
        (1, 5000, "Gold"),
        (2, 0, "New"),
        (3, 0, "New"),
    ]
    store = apply_requests(store, BILL_SERVICE_LOGS, *log_dfs).tables
    assert collect_sorted_tuples(store[MEMBER_STATS]) == [
        (1, 4005, "Silver"),
        (2, 1000, "Silver"),
        (3, 0, "New"),
    ]
    assert_rows(read_billed_bookings(store), recompute_overview(store))

    appended_store = append_rows(
        store, "service_items", Exports(spark, folder)["service_items"].replace(1, 99)
    )
    assert MEMBER_STATS not in appended_store and collect_sorted_tuples(
        open_bills(appended_store)[MEMBER_STATS]
    )[0] == (1, 4500, "Silver")


def test_large_batch_prunes_tables_to_open_and_referenced_rows(
    spark, tmp_path, monkeypatch, one_at_a_time
):
    def spy_decide(tables, requests, **counters):
        captured_tables.update(
            {name: tables[name] for name in ("service_bookings", "service_items")}
        )
        return BILL_SERVICE_LOGS.decide(tables, requests, **counters)

    def make_booking(n, status):
        interval = {
            "start_time": NOW + timedelta(n),
            "end_time": NOW + timedelta(n + 1),
        }
        return {
            "booking_id": n,
            "member_id": 1,
            "status": status,
            "created_at": NOW,
            **interval,
        }

    def make_log(first_seq, *rows):
        return [
            row | {"request_seq": seq, "request_ts": NOW}
            for seq, row in enumerate(rows, first_seq)
        ]

    monkeypatch.setattr(reach, "LISTED_KEYS", 1)
    monkeypatch.setattr(reach, "BROADCAST_KEYS", 1)
    line_item = {
        "service_name": "Spa",
        "quantity": 1,
        "unit_price": 200,
        "discount_pct": 0,
    }
    overlapping = make_booking(5, "PENDING") | {"booking_id": None}
    reopened = make_booking(1, "PENDING")
    requests = make_log(
        1,
        overlapping | {"kind": "BOOK"},
        reopened | {"kind": "BOOK"},
        {"kind": "CANCEL", "booking_id": 9},
    )
    changes = make_log(
        4,
        {"op": "UPDATE", "booking_item_id": 2, "booking_id": 3},
        {"op": "DELETE", "booking_item_id": 8},
    )
    folder = write_exports(
        tmp_path / "exports",
        service_members=[{"member_id": 1, "email": "1", "status": "ACTIVE"}],
        service_bookings=[
            make_booking(n, "CONFIRMED" if n == 5 else "COMPLETED")
            for n in range(1, 10)
        ],
        service_items=[
            line_item | {"booking_item_id": n, "booking_id": n} for n in range(1, 10)
        ],
        service_requests=requests,
        service_item_changes=changes,
    )
    store = create_scratch_store(spark, folder, SERVICE_TABLES)
    captured_tables = {}
    command = replace(BILL_SERVICE_LOGS, decide=spy_decide)
    store = apply_requests(
        store, command, *(Exports(spark, folder)[name] for name in LOG_TABLES)
    ).tables

    bills, outcomes = one_at_a_time(folder)
    assert_rows(read_billed_bookings(store), bills)
    assert_rows(store["service_outcomes"].select("request_seq", "reason"), outcomes)
    assert collect_sorted_tuples(captured_tables["service_bookings"], "booking_id") == [
        (1,),
        (3,),
        (5,),
        (9,),
    ]
    assert collect_sorted_tuples(
        captured_tables["service_items"], "booking_item_id"
    ) == [(2,), (8,)]


def test_batch_is_scanned_twice_and_item_changes_are_computed_once(
    spark, awkward_folder, monkeypatch, plan, one_at_a_time
):
    monkeypatch.setattr(reach, "LISTED_KEYS", 1)
    logs_df = union_by_name(
        Exports(spark, awkward_folder)[log] for log in LOG_TABLES
    ).select(SERVICE_LOGS.columns)
    batch_df, rows_read = count_reads(logs_df)
    store = open_bills(create_scratch_store(spark, awkward_folder, SERVICE_TABLES))
    update = decide_requests(store, BILL_SERVICE_LOGS, batch_df).update
    assert_rows(
        read_billed_bookings(store.commit(update)), one_at_a_time(awkward_folder)[0]
    )
    assert rows_read.value == 2 * logs_df.count()
    assert "Exchange" not in plan(update.merge["service_items"]) + plan(
        update.append["service_item_ledger"]
    )
