"""Tests for the cancellation survival curve against hand-computed values."""

from datetime import timedelta

import pytest

from stayline.models import queries
from tests.awkward import NOW
from tests.support import collect_sorted_tuples, write_exports

CREATED_AT = NOW - timedelta(days=10)


def test_ties_censoring_and_missing_times(spark, tmp_path):
    # Each case is (lead time in days, stored status, days from creation to each cancellation event).
    cases = [
        (5, "CANCELLED", [-3]),
        (5, "CANCELLED", [2.99]),
        (5, "CONFIRMED", [None, 4, 2]),
        (2, "CHECKED_OUT", []),
        (2.5, "CANCELLED", [2.51]),
        (4, "CANCELLED", [4]),
        (30, None, []),
        (30, "CANCELLED", [10]),
        (5, "CANCELLED", [None]),
        (5, "CANCELLED", []),
        (-1, "CONFIRMED", []),
    ]
    bookings = [
        {
            "booking_id": n,
            "room_id": 1,
            "created_at": CREATED_AT,
            "start_date": CREATED_AT + timedelta(lead_days),
            "status": status,
        }
        for n, (lead_days, status, _) in enumerate(cases)
    ]
    audit = [
        {
            "booking_id": n,
            "new_status": "CANCELLED",
            "action_ts": days and CREATED_AT + timedelta(days),
        }
        for n, (_, _, cancellations) in enumerate(cases)
        for days in cancellations
    ]
    overrides = [{"created_at": None}, {"room_id": 9}, {"room_id": 2}]
    folder = write_exports(
        tmp_path,
        rooms=[
            {"room_id": 1, "room_type": "SUITE"},
            {"room_id": 2, "room_type": "suite"},
        ],
        room_bookings=bookings
        + [
            bookings[3] | {"booking_id": 20 + n} | override
            for n, override in enumerate(overrides)
        ],
        room_audit=[
            *audit,
            audit[1] | {"booking_id": 6, "new_status": "cancelled"},
            audit[0] | {"booking_id": 22},
        ],
    )
    assert collect_sorted_tuples(queries.time_to_cancellation(spark, folder)) == [
        ("SUITE", 0, 8, 1, 0, pytest.approx(7 / 8)),
        ("SUITE", 2, 7, 2, 2, pytest.approx(5 / 8)),
        ("SUITE", 4, 3, 1, 0, pytest.approx(5 / 12)),
        ("SUITE", 10, 2, 1, 1, pytest.approx(5 / 24)),
        ("suite", 0, 1, 1, 0, 0),
    ]


def test_expected_arrivals_apply_hazard_only_to_remaining_days(spark, tmp_path):
    def make_booking(age_days, days_ahead, **overrides):
        created_at = None if age_days is None else NOW - timedelta(age_days)
        start_date = NOW + timedelta(days_ahead)
        return {
            "room_id": 1,
            "status": "CONFIRMED",
            "created_at": created_at,
            "start_date": start_date,
        } | overrides

    # Of the bookings still at risk, 1 in 5 was cancelled on day 2, 1 in 3 on day 5, and the last on day 20.
    past_by_cancel_day = {
        2: make_booking(100, -70),
        5: make_booking(100, -70),
        20: make_booking(100, -70),
        None: make_booking(100, -90),
    }
    upcoming = [
        make_booking(3, 4),
        make_booking(0, 4),
        make_booking(None, 6),
        make_booking(-1, 1),
        make_booking(1, 25),
        make_booking(None, 6, room_id=2),
    ]
    excluded = [
        make_booking(0, 0),
        make_booking(0, 30),
        make_booking(0, 4, status=None),
        make_booking(0, 4, room_id=9),
    ]
    audit = [
        {
            "booking_id": n,
            "new_status": "CANCELLED",
            "action_ts": row["created_at"] + timedelta(days),
        }
        for n, (days, row) in enumerate(past_by_cancel_day.items())
        if days
    ]
    folder = write_exports(
        tmp_path,
        rooms=[
            {"room_id": 1, "room_type": "DELUXE"},
            {"room_id": 2, "room_type": "SUITE"},
        ],
        room_bookings=[
            row | {"booking_id": n}
            for n, row in enumerate(
                [*past_by_cancel_day.values(), *upcoming, *excluded]
            )
        ],
        room_audit=audit,
    )

    def make_expected_row(room_type, days_ahead, *probabilities):
        mean_and_stddev = (
            sum(probabilities),
            sum(p * (1 - p) for p in probabilities) ** 0.5,
        )
        return (
            room_type,
            (NOW + timedelta(days_ahead)).date(),
            len(probabilities),
            *map(pytest.approx, mean_and_stddev),
        )

    assert collect_sorted_tuples(queries.expected_arrivals(spark, folder)) == [
        make_expected_row("DELUXE", 1, 1),
        make_expected_row("DELUXE", 4, 2 / 3, 4 / 5),
        make_expected_row("DELUXE", 6, 4 / 5 * 2 / 3),
        make_expected_row("DELUXE", 25, 0),
        make_expected_row("SUITE", 6, 1),
    ]
