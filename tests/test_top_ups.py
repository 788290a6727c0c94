"""Tests that incremental loads match the source, preserve the storage layout, and add no duplicate rows."""

from datetime import date

import pytest

from stayline.cli import main
from stayline.combined.ledger import booking_ledger, calendar_figures
from stayline.errors import RuleError
from stayline.layouts.buckets import open_bucketed, top_up_bucketed, write_bucketed
from stayline.layouts.changes import find_new_rows
from stayline.layouts.months import open_monthly, top_up_monthly, write_monthly
from stayline.sources.exports import Exports
from tests.support import NO_BROADCAST_CONF, collect_sorted_tuples, write_exports


def booking(booking_id, month, **overrides):
    times = {
        "start_time": f"2025-{month:02}-05 10:00",
        "end_time": f"2025-{month:02}-05 11:00",
    }
    return (
        {"booking_id": booking_id, "member_id": 1, "status": "COMPLETED"}
        | times
        | overrides
    )


def items(booking_id, count):
    base_item = {
        "booking_id": booking_id,
        "service_name": "Sauna",
        "quantity": 1,
        "unit_price": 10,
        "discount_pct": 0,
    }
    return [
        base_item | {"booking_item_id": 1000 * booking_id + n} for n in range(count)
    ]


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


@pytest.fixture
def exports(spark, tmp_path_factory):
    def make_exports(bookings, line_items):
        members = [
            {
                "member_id": 1,
                "email": "member@example.test",
                "full_name": "A Member",
                "status": "ACTIVE",
            }
        ]
        tables = {
            "service_members": members,
            "service_bookings": bookings,
            "service_items": line_items,
        }
        return Exports(
            spark, write_exports(tmp_path_factory.mktemp("exports"), **tables)
        )

    return make_exports


def test_incremental_load_preserves_bucketing_and_resumes_after_partial_load(
    spark, exports, tmp_path, plan, settings
):
    write_bucketed(
        exports([booking(1, 1), booking(2, 2)], items(1, 2) + items(3, 1)),
        str(tmp_path),
        buckets=4,
    )
    source = exports(
        [booking(n, n) for n in range(1, 10)],
        [item for n in range(1, 10) for item in items(n, 3)],
    )
    initial_mtimes = get_data_file_mtimes(tmp_path)

    duplicated_items_df = source["service_items"].union(source["service_items"])
    assert top_up_bucketed(
        spark, str(tmp_path), {"service_items": duplicated_items_df}
    ) == {"service_items": 24}
    assert top_up_bucketed(spark, str(tmp_path), source) == {"service_bookings": 7}
    assert initial_mtimes.items() < get_data_file_mtimes(tmp_path).items()

    settings(NO_BROADCAST_CONF)
    ledger_df = open_bucketed(spark, str(tmp_path)).per_booking(booking_ledger)
    assert collect_sorted_tuples(ledger_df) == collect_sorted_tuples(
        booking_ledger(source)
    )
    assert "Join" in plan(ledger_df) and "Exchange" not in plan(ledger_df)


def test_incremental_load_isolates_new_skewed_bookings_without_moving_existing(
    spark, exports, tmp_path, group_limit
):
    group_limit(10)
    write_bucketed(exports([booking(1, 1)], items(1, 2)), str(tmp_path), buckets=4)
    skewed_items = items(1, 30) + items(2, 30)
    source = exports(
        [booking(n, n) for n in (1, 2, 3)], items(1, 30) + items(2, 31) + items(3, 1)
    )
    top_up_bucketed(
        spark,
        str(tmp_path),
        {"service_items": exports([], skewed_items)["service_items"]},
    )
    top_up_bucketed(
        spark,
        str(tmp_path),
        {name: source[name] for name in ("service_bookings", "service_items")},
    )

    target = open_bucketed(spark, str(tmp_path))
    for name in ("service_bookings", "service_items"):
        assert set(
            collect_sorted_tuples(target.part("crowded")[name], "booking_id")
        ) == {(2,)}
        assert collect_sorted_tuples(target[name]) == collect_sorted_tuples(
            source[name]
        )
    assert collect_sorted_tuples(
        target.per_booking(booking_ledger)
    ) == collect_sorted_tuples(booking_ledger(source))


@pytest.mark.parametrize(
    "bookings", [[booking(None, 1)], [booking(5, 1), booking(5, 2)]]
)
def test_find_new_rows_rejects_null_or_duplicate_keys(spark, exports, bookings):
    with pytest.raises(RuleError, match="booking_id of its own"):
        find_new_rows(
            spark,
            exports([], []),
            {"service_bookings": exports(bookings, [])["service_bookings"]},
        )


def test_incremental_load_resolves_drift_only_for_missing_rows(
    spark, exports, tmp_path, monkeypatch, capsys
):
    reports = []
    monkeypatch.setattr("stayline.cli.build_session", lambda: spark)
    monkeypatch.setattr(
        "stayline.cli._deliver",
        lambda result, output: reports.append(collect_sorted_tuples(result)),
    )
    write_monthly(exports([booking(n, n) for n in (1, 2, 3)], []), str(tmp_path))
    source = exports(
        [
            booking(1, 1),
            booking(2, 2, status="CANCELLED", cancellation_reason="Ill"),
            booking(4, 4),
        ],
        [],
    )
    assert [
        main([job, source.folder, str(tmp_path)])
        for job in ("drift", "top-up", "drift")
    ] == [0, 0, 0]
    assert capsys.readouterr().out == "service_bookings: 1 added\n"
    changed_row = ("service_bookings", 2, "changed", "status,cancellation_reason")
    unresolved_drift = [changed_row, ("service_bookings", 3, "deleted", None)]
    assert reports == [
        [*unresolved_drift, ("service_bookings", 4, "missing", None)],
        unresolved_drift,
    ]
