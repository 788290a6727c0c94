"""Worked examples with hand-computed results. All member data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stayline.combined.queries import rejected_requests
from stayline.errors import RuleError
from stayline.functions.numbers import dollar_text, divide_and_round
from stayline.rooms import queries as rooms
from stayline.rooms.views import room_type_occupancy
from stayline.services import queries as services
from stayline.sources.exports import REPORT_DATE, Exports
from tests.support import read_exports, collect_sorted_tuples, write_exports


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def log(*batches: list[dict]) -> list[dict]:
    requests = (request for batch in batches for request in batch)
    return [
        request | {"request_seq": seq, "request_ts": REPORT_DATE}
        for seq, request in enumerate(requests, 1)
    ]


def add_one_hour_end_time(rows: list[dict]) -> list[dict]:
    return [
        row
        | {"end_time": datetime.fromisoformat(row["start_time"]) + timedelta(hours=1)}
        for row in rows
    ]


@pytest.fixture(scope="module")
def hotel(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("hotel"),
        room_members=table(
            "member_id status",
            (1, "ACTIVE"),
            (2, "INACTIVE"),
            (3, None),
            full_name="Guest",
        ),
        rooms=table(
            "room_id room_type capacity status",
            (101, "STANDARD", 2),
            (102, "STANDARD", 2, "MAINTENANCE"),
            (201, "SUITE", 4),
            (301, "DELUXE", 3),
        ),
        room_bookings=table(
            "booking_id member_id room_id start_date end_date status",
            (1001, 1, 101, "2025-09-10", "2025-09-12", "CONFIRMED"),
            (1002, 1, 201, "2025-09-20", "2025-09-23", "CANCELLED"),
            (1003, 2, 201, "2025-09-08", "2025-09-11 12:00", "CHECKED_IN"),
            (1004, 2, 101, "2025-10-09", "2025-10-14", "CONFIRMED"),
            (1005, 2, 101, "2025-09-05", "2025-09-10", "CHECKED_OUT"),
        ),
        room_payments=table(
            "payment_id booking_id amount",
            (1, 1001, 199.99),
            (2, 1001, 50.01),
            (3, 1002, 80),
            (4, 1004, 300),
            (5, 1005, 40),
        ),
        room_requests=log(
            table(
                "member_id room_id start_date end_date num_guests",
                (1, 101, "2025-09-12", "2025-09-14", 2),
                (1, 101, "2025-09-13", "2025-09-16", 1),
                (1, 101, "2025-09-15", "2025-09-17", 1),
                (2, 999, "2025-09-20", "2025-09-21", 1),
                (9, 101, "2025-09-20", "2025-09-21", 1),
                (1, 101, "2025-09-20", "2025-09-19", 3),
                (1, 101, "2025-09-20", "2025-09-20", 1),
                (3, 102, "2025-09-20", "2025-09-21", 1),
                (1, 201, "2025-09-20", "2025-09-22", 0),
                (1, 201, "2025-09-20", "2025-09-22", 4),
                (1, 201, "2025-09-21", "2025-09-22", 0),
                kind="BOOK",
            ),
            table(
                "booking_id amount method",
                (1001, 0, None),
                (9999, -1, "CASH"),
                (9999, 5, "CASH"),
                (1002, 5, "CASH"),
                (1001, 5, "CHEQUE"),
                (1001, None, "CASH"),
                kind="PAY",
            ),
        ),
    )


@pytest.fixture(scope="module")
def spa(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("spa"),
        service_members=table(
            "member_id full_name email status",
            (1000, "Ada", "ada@example.test", "ACTIVE"),
            (1001, "Ben", "ben@example.test", "ACTIVE"),
            (1002, "Cy", "cy@example.test", "SUSPENDED"),
            (1003, "Dev", "dev@example.test", "ACTIVE"),
        ),
        service_bookings=add_one_hour_end_time(
            table(
                "booking_id member_id start_time status",
                (1, 1000, "2025-09-11 09:00", "CONFIRMED"),
                (2, 1000, "2025-08-01 09:00", "CANCELLED"),
                (3, 1001, "2024-02-01 00:00", "COMPLETED"),
                (4, 1001, "2025-09-10 08:00", "CONFIRMED"),
                (5, 1002, "2024-01-31 09:00", "COMPLETED"),
                (6, 1001, "2025-09-24 00:00", "PENDING"),
            )
        ),
        service_items=table(
            "booking_item_id booking_id quantity unit_price discount_pct",
            (1, 1, 2, 50, 10),
            (2, 1, 1, 910, 0),
            (3, 2, 1, 4000, 0),
            (4, 3, 4, 250, 0),
            (5, 5, 1.25, 19.99, 12.35),
            (6, 6, 1, 30, 100),
        ),
        service_requests=log(
            add_one_hour_end_time(
                table(
                    "member_id status",
                    *[
                        (1000, "PENDING"),
                        (1000, "COMPLETED"),
                        (1002, "PENDING"),
                        (9, "PENDING"),
                    ],
                    kind="BOOK",
                    start_time="2025-09-11 09:30",
                )
            ),
            table(
                "member_id status",
                (1001, "INACTIVE"),
                (1000, "SUSPENDED"),
                kind="STATUS",
            ),
            table(
                "member_id email",
                (1001, "ada@example.test"),
                (1000, "moved@example.test"),
                (1001, "ada@example.test"),
                (None, "ben@example.test"),
                kind="UPSERT",
                full_name="Renamed",
            ),
            table("booking_id", (1,), (1,), (3,), (4,), (99,), kind="CANCEL"),
        ),
    )


def collect_in_request_order(outcomes, column: str) -> list:
    return [
        value for _, value in collect_sorted_tuples(outcomes, "request_seq", column)
    ]


def test_room_type_occupancy_counts_nights_once_per_payment_by_default(spark, hotel):
    assert rooms.room_type_occupancy(spark, hotel).collect() == [
        ("DELUXE", 1, 0, 0, 0),
        ("STANDARD", 2, 5, Decimal("8.33"), 550),
        ("SUITE", 1, 1.5, 5, 80),
    ]
    deduplicated = room_type_occupancy(
        Exports(spark, hotel), REPORT_DATE, count_nights_once=True
    )
    assert deduplicated.collect()[1] == ("STANDARD", 2, 3, 5, 550)


def test_period_occupancy_counts_every_status(spark, hotel):
    nights = collect_sorted_tuples(
        rooms.room_booked_nights(spark, hotel), "room_id", "booked_nights"
    )
    assert nights == [(101, 7), (102, 0), (201, 6.5), (301, 0)]
    percentages = dict(
        collect_sorted_tuples(
            rooms.period_occupancy(spark, hotel), "room_type", "occupancy_pct"
        )
    )
    assert percentages == pytest.approx(
        {"DELUXE": 0, "STANDARD": 12.07, "SUITE": 22.41}, abs=0.005
    )


def test_booking_requests_fail_on_first_rule_violation(spark, hotel):
    outcomes = rooms.create_bookings(spark, hotel)
    expected_codes = [
        None,
        -20004,
        None,
        -20001,
        -20005,
        -20002,
        -20003,
        None,
        -2290,
        None,
        -20004,
    ]
    assert collect_in_request_order(outcomes, "error_code") == expected_codes
    assert collect_in_request_order(outcomes.filter("accepted"), "booking_id") == [
        1006,
        1008,
        1010,
        1012,
    ]


def test_payment_requests_fail_on_first_rule_violation(spark, hotel):
    outcomes = rooms.add_payments(spark, hotel)
    assert collect_in_request_order(outcomes, "error_code") == [
        None,
        -20006,
        -20008,
        -20007,
        -2290,
        -1400,
    ]
    assert collect_sorted_tuples(
        outcomes.filter("accepted"), "payment_id", "amount", "method"
    ) == [(1006, 0, "CARD")]
    with pytest.raises(RuleError, match="-20006: Amount cannot be negative."):
        rejected_requests(spark, hotel, strict=True)


def test_segment_thresholds_are_inclusive(spark, spa):
    assert collect_sorted_tuples(
        services.member_value(spark, spa),
        "full_name",
        "lifetime_spend",
        "value_segment",
    ) == [
        ("Ada", 5000, "Gold"),
        ("Ben", 1000, "Silver"),
        ("Cy", Decimal("21.90154375"), "Bronze"),
        ("Dev", 0, "New"),
    ]


def test_management_report_windows_include_start_and_exclude_end(spark, spa):
    assert services.segment_monthly_revenue(spark, spa).collect() == [
        ("2024-02", "Silver", 1, 1000, 1000),
        ("2025-09", "Gold", 1, 1000, 1000),
        ("2025-09", "Silver", 1, 0, 0),
    ]
    assert services.upcoming_daily_load(spark, spa).collect() == [
        ("2025-09-10", 1, 0, 0, 0, 0, 1, 0, 0),
        ("2025-09-11", 1, 2, 1000, 1000, 1, 0, 0, 0),
    ]


def test_only_open_bookings_require_active_member_and_no_overlap(spark, spa):
    reasons = collect_in_request_order(
        services.admit_service_bookings(spark, spa), "reason"
    )
    assert reasons == ["member_overlap", None, "member_not_active", "member_not_found"]


def test_deactivation_cancels_future_bookings_but_suspension_does_not(spark, spa):
    updated = services.cancel_on_deactivation(spark, spa).filter(
        "updated_at IS NOT NULL"
    )
    assert collect_sorted_tuples(
        updated, "booking_id", "status", "cancellation_reason"
    ) == [(6, "CANCELLED", "Auto-cancel due to member deactivation on 2025-09-10")]


def test_upsert_can_reuse_email_released_in_same_batch(spark, spa):
    emails = dict(
        collect_sorted_tuples(services.upsert_members(spark, spa), "member_id", "email")
    )
    assert [emails[member].split("@")[0] for member in (1000, 1001, 1004)] == [
        "moved",
        "ada",
        "ben",
    ]


def test_booking_can_only_be_cancelled_once_and_before_start(spark, spa):
    reasons = collect_in_request_order(services.cancel_bookings(spark, spa), "reason")
    assert reasons == [
        None,
        "already_cancelled",
        "already_completed",
        "already_started",
        "booking_not_found",
    ]


def test_replay_shares_state_across_request_kinds(spark, spa, tmp_path):
    book = {
        "kind": "BOOK",
        "member_id": 1000,
        "start_time": "2025-09-11 09:00",
        "end_time": "2025-09-11 10:00",
    }
    deactivate, reactivate = (
        {"kind": "STATUS", "member_id": 1000, "status": status}
        for status in ("INACTIVE", "ACTIVE")
    )
    requests = log(
        [
            book,
            {"kind": "CANCEL", "booking_id": 1},
            book,
            book,
            deactivate,
            book,
            reactivate,
            book,
        ]
    )
    folder = write_exports(
        tmp_path, **read_exports(spa) | {"service_requests": requests}
    )
    outcomes = services.replay_service_log(spark, folder)
    assert collect_sorted_tuples(
        outcomes, "request_seq", "reason", "booking_id", "member_id"
    ) == [
        (1, "member_overlap", None, 1000),
        (2, None, 1, 1000),
        (3, None, 7, 1000),
        (4, "member_overlap", None, 1000),
        (5, None, None, 1000),
        (6, "member_not_active", None, 1000),
        (7, None, None, 1000),
        (8, None, 8, 1000),
    ]


def test_identity_groups_ignore_phone_shared_by_too_many_members(spark, tmp_path):
    members = [
        {"member_id": n, "email": f"{n}@example.test", "phone": f"555010{int(n > 50)}"}
        for n in range(101)
    ]
    groups = services.member_identity_groups(
        spark, write_exports(tmp_path, service_members=members)
    )
    assert collect_sorted_tuples(groups) == [
        (n, 51, 50) if n > 50 else (n, n, 1) for n in range(101)
    ]


def test_amounts_round_half_away_from_zero_without_double_rounding(spark):
    just_under_half = divide_and_round(
        "CAST(4999999.99999999 AS DECIMAL(36, 8))", "1000000000L", 2
    )
    amounts = [
        "0.125",
        "-0.004",
        "-5.0",
        "999.995",
        "-1234567.885",
        divide_and_round("-1.0", "8", 2),
        just_under_half,
    ]
    formatted = spark.range(1).selectExpr(*map(dollar_text, amounts)).first()
    assert formatted == (
        "$0.13",
        "$0.00",
        "-$5.00",
        "$1,000.00",
        "-$1,234,567.89",
        "-$0.13",
        "$0.00",
    )
