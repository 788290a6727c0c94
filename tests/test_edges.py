"""Edge cases with hand-computed results: adjacent intervals, ties, thresholds and nulls."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stayline.combined import queries as combined
from stayline.rooms import queries as rooms
from stayline.services import queries as services
from stayline.streaming import queries as streams
from tests.support import collect_sorted_tuples, write_exports


def day(days: float, seconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from the start of the report date."""
    return datetime(2025, 9, 10) + timedelta(days, seconds)


def table(names: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(names.split(), row)) for row in rows]


def make_room_bookings(*rows: tuple) -> list[dict]:
    return table(
        "booking_id room_id start_date end_date status",
        *rows,
        status="CONFIRMED",
        member_id=1,
        num_guests=2
    )


def slots(*rows: tuple) -> list[dict]:
    return table(
        "booking_id member_id start_time end_time status", *rows, status="CONFIRMED"
    )


def payments(*rows: tuple) -> list[dict]:
    return table("payment_id booking_id amount paid_date method", *rows)


def items(*rows: tuple) -> list[dict]:
    names = "booking_item_id booking_id unit_price service_name discount_pct quantity"
    numbered = enumerate(rows)
    return table(
        names,
        *((n, *row) for n, row in numbered),
        service_name="Yoga",
        discount_pct=0,
        quantity=1
    )


def make_audit_rows(*rows: tuple) -> list[dict]:
    names = "audit_id booking_id action action_ts new_status old_status new_start_date new_end_date"
    return table(
        names,
        *rows,
        new_start_date=day(0),
        new_end_date=day(1),
        old_start_date=day(0),
        old_end_date=day(1)
    )


ROOMS = table(
    "room_id capacity base_rate",
    (1, 2, "99.99"),
    (2, 2, 80),
    (3, 4, 80),
    (4, 1, 10),
    room_type="SUITE",
)
# The names and email addresses are synthetic test data.
MEMBER_TUPLES = [(1, "Bz", "A@x.test"), (2, "Ba", " a@x.test"), (3, "a", "c")]
MEMBERS = table("member_id full_name email", *MEMBER_TUPLES, status="ACTIVE")


@pytest.fixture
def given(spark, tmp_path, settings):
    """Provide a factory that writes input tables and returns a function to run a query and collect chosen columns."""
    settings({"spark.sql.shuffle.partitions": "2"})

    def write_tables(**tables):
        folder = write_exports(
            tmp_path,
            rooms=ROOMS,
            room_members=MEMBERS,
            service_members=MEMBERS,
            **tables
        )
        return lambda query, names="": collect_sorted_tuples(
            query(spark, folder), *names.split()
        )

    return write_tables


def test_adjacent_stays_do_not_conflict_but_one_second_overlap_does(given):
    requests = [
        (1, day(0), day(1)),
        (2, day(0), day(1, 1)),
        (3, day(2, -1), day(9)),
        (4, day(0), None),
    ]
    run = given(
        room_bookings=make_room_bookings(
            (1, 1, day(1), day(2)),
            (2, 1, day(2), day(4)),
            (3, 1, day(4, -1), day(6), "CHECKED_IN"),
            (4, 1, day(5), day(40)),
            (5, 2, day(0), day(9), "CANCELLED"),
            (6, 2, day(1, 1), day(30)),
        ),
        room_requests=table(
            "request_seq start_date end_date",
            *requests,
            kind="BOOK",
            room_id=1,
            num_guests=2
        ),
    )
    assert run(rooms.room_conflicts, "request_seq overlap_count") == [
        (1, 0),
        (2, 1),
        (3, 4),
        (4, 0),
    ]
    assert run(rooms.double_booked_rooms, "booking_id overlap_count group_id") == [
        (2, 1, 2),
        (3, 2, 2),
        (4, 1, 2),
    ]
    assert run(rooms.room_alternatives, "request_seq free_rooms best_room_id") == [
        (2, 2, 2),
        (3, 1, 3),
    ]
    assert run(rooms.room_free_gaps, "room_id gap_end") == [
        (1, day(1)),
        (2, day(1, 1)),
        (3, day(30)),
        (4, day(30)),
    ]


def test_detects_duplicate_payments_within_600_seconds(given):
    offsets = [(1, 0), (2, 0), (3, 600), (4, 1200), (5, 1801)]
    non_duplicates = [
        (6, 7, 50, day(0), "CASH"),
        (7, 7, 0, day(0)),
        (8, 7, 0, day(0)),
        (9, 7, 50, None),
    ]
    run = given(
        room_payments=payments(
            *((n, 7, 50, day(0, seconds)) for n, seconds in offsets), *non_duplicates
        )
    )
    duplicates = [(2, 1, 0), (3, 1, 600), (4, 1, 600)]
    assert (
        run(rooms.duplicate_payments, "payment_id original_payment_id seconds_after")
        == duplicates
    )


def test_null_month_or_method_is_not_treated_as_subtotal(given):
    run = given(
        room_bookings=make_room_bookings((1, 1, day(0), day(1), "CANCELLED")),
        room_payments=payments(
            (1, 1, 10, day(0), None), (2, 1, 5, None, "CARD"), (3, 9, 1, None, "CARD")
        ),
    )
    assert run(rooms.payment_method_totals) == [
        ("all", None, None, 3, 2, 16, 15),
        ("method", None, None, 1, 1, 10, 10),
        ("method", None, "CARD", 2, 2, 6, 5),
        ("month", None, None, 2, 2, 6, 5),
        ("month", "2025-09", None, 1, 1, 10, 10),
        ("month_method", None, "CARD", 2, 2, 6, 5),
        ("month_method", "2025-09", None, 1, 1, 10, 10),
    ]


def test_history_handles_null_and_out_of_order_timestamps(given):
    june = datetime(2025, 6, 1)
    july = datetime(2025, 7, 1)
    september = datetime(2025, 9, 1)
    run = given(
        room_audit=make_audit_rows(
            (1, 1, "INSERT", None, "CONFIRMED"),
            (2, 1, "UPDATE", july, "CONFIRMED"),
            (3, 1, "UPDATE", june, "CHECKED_IN"),
            (4, 1, "DELETE", september, None),
            (5, 2, "INSERT", None, "CONFIRMED"),
            (6, 3, "INSERT", september, "CONFIRMED"),
        )
    )
    assert run(
        rooms.booking_history, "audit_id version_no valid_from valid_to is_current"
    ) == [
        (1, 1, None, july, False),
        (3, 2, july, september, False),
        (5, 1, None, None, True),
        (6, 1, september, None, True),
    ]
    assert run(rooms.bookings_as_of, "booking_id status") == [
        (1, "CHECKED_IN"),
        (2, "CONFIRMED"),
    ]
    assert run(rooms.booking_pace)[-2:] == [
        (date(2025, 8, 1), 0, 0, 0),
        (september.date(), 1, 1, 1),
    ]


def test_audit_reconciliation_reports_each_discrepancy_type(given):
    run = given(
        room_bookings=make_room_bookings(
            *((n, 1, day(0), day(1), None) for n in (1, 2, 3, 4, 6))
        ),
        room_audit=make_audit_rows(
            (10, 1, "INSERT", None, None),
            (11, 1, "UPDATE", None, None, None),
            (30, 3, "UPDATE", None, "CONFIRMED"),
            (40, 4, "INSERT", None, "CONFIRMED"),
            (41, 4, "DELETE", None, None, "confirmed"),
            (50, 5, "INSERT", None, None),
            (60, 6, "INSERT", None, None),
        ),
    )
    assert run(rooms.audit_reconciliation) == [
        (2, "no_trail", None),
        (3, "no_insert", 30),
        (3, "stale_trail", 30),
        (4, "broken_chain", 41),
        (4, "deleted_but_stored", 41),
        (5, "missing_booking", 50),
    ]


def test_adjacent_overlapping_and_unclosed_bookings(given):
    requests = [
        (1, None, day(-1), day(0)),
        (2, None, day(0), day(2), ""),
        (3, 2, day(0), day(2)),
    ]
    requests.append((4, None, day(0), day(2), "COMPLETED"))
    run = given(
        room_bookings=make_room_bookings(
            (1, 4, day(-3), day(-2)), (2, 1, day(0), day(0.5, 1), "CHECKED_IN")
        ),
        service_bookings=slots(
            (1, 1, day(0), day(0.5)),
            (2, 1, day(0.5), day(1)),
            (3, 1, day(1, -1), day(2)),
        ),
        service_requests=table(
            "request_seq booking_id start_time end_time status",
            *requests,
            kind="BOOK",
            member_id=1
        ),
    )
    assert run(services.member_conflicts, "request_seq overlap_count") == [
        (1, 0),
        (2, 3),
        (3, 2),
        (4, 0),
    ]
    violations = [(1, "over_capacity"), (2, "member_overlap"), (3, "member_overlap")]
    assert run(combined.stored_rule_breaches, "row_key reason") == violations
    assert run(combined.unclosed_bookings, "missing_step days_since_end") == [
        ("check_in", 2),
        ("complete", 0),
    ]
    assert run(services.peak_service_load, "peak_bookings peak_at") == [
        (1, day(1)),
        (2, day(1, -1)),
    ]


def test_thresholds_ties_and_shared_emails(given):
    high_value_items = [(5, 2000, "Yoga", 50), (5, 4000, "Golf"), (5, 1, "Tea")]
    run = given(
        service_bookings=slots(
            (1, 1, day(-70)),
            (2, 1, day(-9)),
            (3, 1, day(-9)),
            (4, 2, day(-41)),
            (5, 2, day(0.5)),
        ),
        service_items=items(
            (2, "999.99", "Swim"), (3, "0.01", " swim"), *high_value_items
        ),
    )
    milestones = [
        (1, "Bronze", 2),
        (1, "Silver", 3),
        (2, "Bronze", 2),
        (2, "Gold", 2),
        (2, "Silver", 2),
    ]
    assert (
        run(services.segment_milestones, "member_id value_segment booking_no")
        == milestones
    )
    ranks = [(1, "golf", 0), (2, "swim", 0), (2, "yoga", 1000), (4, "tea", 0)]
    assert (
        run(services.service_revenue, "revenue_rank service_key discount_given")
        == ranks
    )
    assert run(services.member_cohort_retention) == [
        ("2025-07", 0, 2, 2, 0, 1),
        ("2025-07", 2, 2, 1, 1000, 0.5),
    ]
    assert run(combined.combined_member_value) == [
        ("a@x.test", 2, 2, 5, 0, 6001, 6001),
        ("c", 1, 1, 0, 0, 0, 0),
    ]


def test_bundle_requires_minimum_support_of_five_baskets(given):
    baskets = ["abc"] * 4 + ["aab"] + ["d"] * 5
    run = given(
        service_bookings=slots(
            *((n, 1) for n in range(10)), (10, 1, None, None, "PENDING")
        ),
        service_items=items(
            *(
                (n, 1, name)
                for n, basket in enumerate([*baskets, "abc"])
                for name in basket
            )
        ),
    )
    assert run(services.service_bundles) == [("a", "b", None, 5, 0.5, 2)]


def test_streaming_queries_at_day_boundaries(given):
    pay_rows = [
        (1, day(1, -1), "0.005", ""),
        (2, day(0), "1", "CARD"),
        (3, day(1), "2", None),
        (4, day(0), "-0.004"),
    ]
    status_changes = [
        (1, day(0), "SUSPENDED"),
        (2, day(1), "INACTIVE"),
        (3, day(0), "INACTIVE"),
    ]
    run = given(
        room_bookings=make_room_bookings((1, 1, day(0), day(1), None)),
        room_requests=table(
            "request_seq request_ts amount method",
            *pay_rows,
            *pay_rows,
            kind="PAY",
            booking_id=1
        ),
        room_audit=make_audit_rows(
            (2, 1, "UPDATE", None, "CHECKED_IN", None, day(-1), day(1)),
            (1, 1, "DELETE"),
            (3, 2, "INSERT", None, "CONFIRMED", None, day(0.75), day(1.5)),
        ),
        service_bookings=slots((1, 1, day(1), day(2)), (2, 1, day(1, 1), day(2))),
        service_items=items((1, 4000), (2, 1000), (9, 1)),
        service_requests=table(
            "request_seq request_ts status", *status_changes, kind="STATUS", member_id=1
        ),
    )
    assert run(streams.stream_daily_payments, "amount last_paid_at") == [
        (Decimal("1.01"), day(1, -1)),
        (2, day(1)),
    ]
    assert run(combined.rejected_requests, "request_seq error_code") == [(4, -20006)]
    assert [row[1:] for row in run(streams.stream_room_outlook)[:3]] == [
        (2, 1.25, 1),
        (1, 0.5, 0),
        (0, 0, 0),
    ]
    assert run(streams.stream_member_deactivation, "booking_id request_seq") == [(2, 2)]
    assert run(streams.stream_member_value) == [(1, 2, 5000, "Gold")]
