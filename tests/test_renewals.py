"""Tests that a refreshed copy matches its source, keeps its layout and leaves the previous version unchanged."""

from datetime import date

import pytest

from stayline.cli import main
from stayline.combined.ledger import booking_ledger
from stayline.errors import RuleError
from stayline.layouts import months, queries
from stayline.layouts.buckets import merge_buckets, refresh_bucketed, write_bucketed
from stayline.layouts.changes import drift, get_change_sets
from stayline.plans.requests import apply_requests
from stayline.schema import SERVICE_TABLES
from stayline.sources.exports import Exports
from tests.support import NO_BROADCAST_CONF, collect_sorted_tuples, write_exports
from tests.test_top_ups import booking, get_data_file_mtimes, items

KEY_SCHEMA = "table_name STRING, row_key BIGINT"


@pytest.fixture
def exports(spark, tmp_path_factory):
    def create_exports(bookings, line_items):
        folder = tmp_path_factory.mktemp("exports")
        return Exports(
            spark,
            write_exports(folder, service_bookings=bookings, service_items=line_items),
        )

    return create_exports


@pytest.fixture
def applied(monkeypatch):
    """Capture the service tables produced when a built-in query applies its requests."""
    tables = {}

    def apply_and_capture(*args):
        result = apply_requests(*args)
        tables.update(
            {table.name: result.tables[table.name] for table in SERVICE_TABLES}
        )
        return result

    monkeypatch.setattr(queries, "apply_requests", apply_and_capture)
    return tables


@pytest.mark.parametrize("broadcast_keys", [1000, 1])
def test_bucketed_refresh_applies_updates_moves_and_deletes(
    spark, exports, tmp_path, group_limit, settings, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("stayline.operators.joins.BROADCAST_KEYS", broadcast_keys)
    group_limit(10)
    # With these settings, a shuffle of the merged rows would show up as multiple files per bucket.
    settings(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    unchanged_items = [item for n in range(5, 30) for item in items(n, 2)]
    old_source = exports(
        [booking(n, n) for n in (1, 2, 3, 4)],
        items(1, 30) + items(2, 2) + items(3, 3) + unchanged_items,
    )
    moved, repriced, _ = items(3, 3)
    line_items = [
        *items(1, 2),
        *items(2, 30),
        moved | {"booking_id": 5},
        repriced | {"unit_price": 99},
        *unchanged_items,
    ]
    new_source = exports(
        [
            booking(1, 1),
            booking(2, 2),
            booking(3, 3, status="CANCELLED"),
            booking(5, 5),
        ],
        line_items,
    )
    old_copy = write_bucketed(old_source, str(tmp_path / "old"), buckets=4)
    original_mtimes = get_data_file_mtimes(tmp_path / "old")

    new_copy = refresh_bucketed(
        old_copy, new_source, drift(old_copy, new_source), str(tmp_path / "new")
    )
    for name in ("service_bookings", "service_items"):
        assert collect_sorted_tuples(new_copy[name]) == collect_sorted_tuples(
            new_source[name]
        )
        assert [
            set(collect_sorted_tuples(copy.part("crowded")[name], "booking_id"))
            for copy in (old_copy, new_copy)
        ] == [{(1,)}, {(2,)}]
    assert collect_sorted_tuples(
        new_copy.per_booking(booking_ledger)
    ) == collect_sorted_tuples(booking_ledger(new_source))
    assert len(get_data_file_mtimes(tmp_path / "new" / "service_items_bucketed")) == 4
    assert get_data_file_mtimes(tmp_path / "old") == original_mtimes
    with pytest.raises(RuleError, match="not empty"):
        refresh_bucketed(
            old_copy, new_source, drift(old_copy, new_source), str(tmp_path / "old")
        )


def test_bucket_merge_shuffles_only_changed_rows(
    spark, exports, tmp_path, plan, settings
):
    settings(NO_BROADCAST_CONF)
    items_df = exports([], [item for n in range(20) for item in items(n, 2)])[
        "service_items"
    ]
    items_df.filter("booking_id < 15").write.bucketBy(4, "booking_id").saveAsTable(
        "merged", path=str(tmp_path / "table")
    )
    deleted_keys = items_df.filter("booking_item_id % 2 = 1").select(
        "booking_id", "booking_item_id"
    )
    merged_df = merge_buckets(
        spark.table("merged"), deleted_keys, items_df.filter("booking_id >= 15"), 4
    )

    assert sorted(merged_df.collect()) == sorted(
        items_df.filter("booking_item_id % 2 = 0 OR booking_id >= 15").collect()
    )
    above_exchange, below_exchange = plan(merged_df).split("Exchange")
    assert "Bucketed: true" in above_exchange and "merged" not in below_exchange


@pytest.mark.parametrize("broadcast_keys", [months.BROADCAST_KEYS, 1])
def test_items_move_to_month_partition_of_their_booking(
    spark, exports, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(months, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr("stayline.cli.build_session", lambda: spark)
    old_path, new_path, changes_path = (
        str(tmp_path / name) for name in ("old", "new", "changed")
    )
    line_items = [item for n in range(1, 6) for item in items(n, 2)]
    months.write_monthly(
        exports([booking(n, n) for n in (1, 2, 3)], line_items), old_path
    )
    months.top_up_monthly(
        spark,
        old_path,
        {"service_bookings": exports([booking(4, 4)], [])["service_bookings"]},
    )

    # Booking 2 moves to July, 3 is deleted and 5 is new. One item of booking 1 is deleted; the other moves to booking 2.
    bookings = [booking(1, 1), booking(2, 7), booking(4, 4), booking(5, 5)]
    new_source = exports(bookings, [line_items[1] | {"booking_id": 2}, *line_items[2:]])
    changed_keys = [("service_bookings", n) for n in (2, 2, 3, 5, 99, None)] + [
        ("service_items", n) for n in (1000, 1001)
    ]
    spark.createDataFrame(changed_keys, KEY_SCHEMA).write.parquet(changes_path)
    assert (
        main(
            ["renew", new_source.folder, old_path, new_path, "--changed", changes_path]
        )
        == 0
    )

    new_copy = months.open_monthly(spark, new_path)
    assert (
        drift(new_copy, new_source).isEmpty() and new_copy["service_items"].count() == 9
    )
    item_partitions = set(
        collect_sorted_tuples(
            new_copy.with_month("service_items"), "booking_id", "month"
        )
    )
    assert item_partitions == {
        (2, date(2025, 7, 1)),
        (3, None),
        (4, date(2025, 4, 1)),
        (5, date(2025, 5, 1)),
    }


def count_shuffled_rows(df):
    """Execute the DataFrame and return the number of shuffle records written. AQE must be disabled for its plan."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("broadcast_keys", [3, 1])
def test_large_change_set_does_not_shuffle_unaffected_months(
    spark, exports, tmp_path, monkeypatch, settings, broadcast_keys
):
    def append_spy(folder, name, df):
        shuffle_counts.append(count_shuffled_rows(df))
        original_append(folder, name, df)

    monkeypatch.setattr(months, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr("stayline.operators.joins.BROADCAST_KEYS", broadcast_keys)
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    line_items = items(1, 500) + [item for n in range(2, 6) for item in items(n, 2)]
    old_source = exports(
        [booking(1, 1), booking(2, 2), booking(3, 2), booking(4, 4, start_time=None)],
        line_items,
    )
    new_source = exports(
        [
            booking(1, 1),
            booking(2, 7),
            booking(3, 2),
            *(booking(n, n) for n in range(4, 9)),
        ],
        line_items,
    )
    old_copy = months.write_monthly(old_source, str(tmp_path / "old"))
    changed_keys = spark.createDataFrame(
        [("service_bookings", n) for n in (2, *range(4, 9))], KEY_SCHEMA
    )

    shuffle_counts = []
    original_append = months._append
    monkeypatch.setattr(months, "_append", append_spy)
    new_copy = months.refresh_monthly(
        old_copy, new_source, changed_keys, str(tmp_path / "new")
    )
    for name in ("service_bookings", "service_items"):
        assert collect_sorted_tuples(new_copy[name]) == collect_sorted_tuples(
            new_source[name]
        )
    item_partitions = {
        (n, month_start.month)
        for n, month_start in collect_sorted_tuples(
            new_copy.with_month("service_items"), "booking_id", "month"
        )
    }
    assert (
        item_partitions == {(1, 1), (2, 7), (3, 2), (4, 4), (5, 5)}
        and sum(shuffle_counts) < 100
    )


@pytest.mark.parametrize("name", ["guests", "rooms", None])
def test_changes_to_missing_source_table_raise_instead_of_deleting(
    spark, exports, name
):
    copy = exports([], [])
    with pytest.raises(RuleError, match=f"no table {name}"):
        get_change_sets(
            copy,
            {"service_items": copy["service_items"]},
            spark.createDataFrame([(name, 1)], KEY_SCHEMA),
        )


def test_corrected_ledger_matches_ledger_of_updated_tables(spark, folder, applied):
    ledger = collect_sorted_tuples(queries.corrected_booking_ledger(spark, folder))
    exports = Exports(spark, folder)
    assert (
        ledger
        == collect_sorted_tuples(booking_ledger(dict(exports) | applied))
        != collect_sorted_tuples(booking_ledger(exports))
    )
