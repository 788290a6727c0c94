"""Tests that a batch of requests produces the same outcomes and tables as sequential processing."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from stayline.errors import RuleError
from stayline.operators.joins import union_by_name
from stayline.plans.requests import apply_requests
from stayline.rooms import queries as rooms
from stayline.rooms.payments import ADD_PAYMENTS
from stayline.schema import ROOM_TABLES
from stayline.services import queries as services
from stayline.sources.exports import Exports
from stayline.sources.store import open_store, create_scratch_store
from stayline.streaming.totals import POST_PAYMENTS
from tests.one_at_a_time import RoomReferenceModel, ServiceReferenceModel
from tests.support import assert_rows, read_exports, round_half_up


def test_strict_mode_raises_on_first_rejection_and_commits_nothing(
    spark, awkward_folder
):
    tables = read_exports(awkward_folder)
    first_rejection = next(
        outcome
        for outcome in RoomReferenceModel(tables).run(tables["room_requests"], "PAY")
        if outcome["reason"]
    )
    store = create_scratch_store(spark, awkward_folder, ROOM_TABLES)
    with pytest.raises(RuleError) as exc_info:
        apply_requests(
            store,
            ADD_PAYMENTS,
            Exports(spark, awkward_folder)["room_requests"],
            strict=True,
        )
    assert exc_info.value.code == first_rejection["error_code"]
    assert open_store(spark, store.folder).version == store.version


@pytest.mark.parametrize(
    ("first", "second", "log"),
    [(ADD_PAYMENTS, POST_PAYMENTS, "room_requests")],
)
def test_store_rejects_conflicting_commands_for_same_request_kind(
    spark, awkward_folder, first, second, log
):
    requests = Exports(spark, awkward_folder)[log]
    store = apply_requests(
        create_scratch_store(spark, awkward_folder, ROOM_TABLES), first, requests
    ).tables
    with pytest.raises(
        RuleError, match=f"are {first.treatment}, not {second.treatment}"
    ):
        apply_requests(store, second, requests)


@pytest.mark.parametrize(
    ("query", "logs", "kinds"),
    [
        (rooms.create_bookings, ["room_requests"], ["BOOK"]),
        (rooms.add_payments, ["room_requests"], ["PAY"]),
        (
            rooms.replay_room_logs,
            ["room_requests", "room_changes"],
            ["BOOK", "PAY", "WRITE"],
        ),
    ],
)
def test_room_query_outcomes_match_reference_model(
    spark, awkward_folder, query, logs, kinds
):
    tables = read_exports(awkward_folder)
    requests = [request for log in logs for request in tables[log]]
    outcomes = RoomReferenceModel(tables, requests if "WRITE" in kinds else []).run(
        requests, *kinds
    )
    null_payment_fields = dict.fromkeys(["amount", "method", "paid_date"])
    assert_rows(
        query(spark, awkward_folder),
        [o if o["accepted"] else o | null_payment_fields for o in outcomes],
    )


def test_upserts_cancel_bookings_of_deactivated_members(spark, sample_folder):
    tables = read_exports(sample_folder)
    model = ServiceReferenceModel(tables)
    model.run(tables["service_requests"], "UPSERT")
    assert model.cancellations
    assert_rows(
        services.upsert_deactivation_cascade(spark, sample_folder), model.cancellations
    )


def test_turned_away_demand(spark, folder):
    tables = read_exports(folder)
    model = RoomReferenceModel(tables)
    weekly_totals = defaultdict(Counter)
    for outcome in model.run(tables["room_requests"], "BOOK"):
        if outcome["reason"] in (None, "room_unavailable") and outcome[
            "num_guests"
        ] in range(1, 11):
            room = model.rooms[outcome["room_id"]]
            arrival_date = outcome["start_date"].date()
            is_rejected = not outcome["accepted"]
            lost_seconds = is_rejected * int(
                (outcome["end_date"] - outcome["start_date"]).total_seconds()
            )
            metrics = dict(
                num_calls=1,
                turned_away=is_rejected,
                lost_nights=lost_seconds / 86400,
                value=room["base_rate"] * lost_seconds,
            )
            weekly_totals[
                room["room_type"], arrival_date - timedelta(arrival_date.weekday())
            ].update(metrics)
    expected = [
        {
            **totals,
            "room_type": room_type,
            "arrival_week": week,
            "lost_revenue": round_half_up(totals["value"] / 86400),
        }
        for (room_type, week), totals in weekly_totals.items()
    ]
    assert_rows(rooms.turned_away_demand(spark, folder), expected)
