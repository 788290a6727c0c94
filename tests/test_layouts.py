"""Tests that bucketed and month-partitioned copies preserve the source rows and avoid unneeded shuffles and scans."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from stayline.catalog import PER_BOOKING_REPORTS, PERIOD_REPORTS
from stayline.combined.ledger import (
    booking_ledger,
    calendar_figures,
    build_yearly_calendar,
)
from stayline.errors import RuleError
from stayline.functions.times import Period
from stayline.layouts.buckets import open_bucketed, write_bucketed
from stayline.layouts.months import open_monthly, write_monthly
from stayline.rooms.finance import booking_balances
from stayline.schema import ENTITY_TABLES
from stayline.sources.exports import REPORT_DATE, Exports
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows,
    read_rows,
    collect_sorted_tuples,
)


def assert_same_tables(tables, source_folder):
    for table in ENTITY_TABLES:
        assert tables[table.name].columns == table.columns
        assert_rows(tables[table.name], read_rows(source_folder, table.name))


@pytest.fixture(scope="module")
def bucketed_folder(spark, sample_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("buckets"))
    write_bucketed(Exports(spark, sample_folder), folder, "sample_buckets", buckets=4)
    return folder


def test_bucketing_preserves_rows_and_writes_one_file_per_bucket(
    spark, bucketed_folder, sample_folder
):
    assert_same_tables(open_bucketed(spark, bucketed_folder), sample_folder)
    assert len(list(Path(bucketed_folder).glob("service_items_bucketed/part-*"))) == 4


def test_bucketed_joins_avoid_shuffle_after_tables_are_reregistered(
    spark, bucketed_folder, plan, settings
):
    settings(NO_BROADCAST_CONF)
    for name in ("room_bookings", "service_items"):
        spark.sql(f"DROP VIEW sample_buckets.{name}")
        spark.sql(f"DROP TABLE sample_buckets.{name}_bucketed")
    bucketed = open_bucketed(spark, bucketed_folder)
    joins = [
        bucketed.per_booking(booking_ledger),
        bucketed["room_bookings"]
        .join(bucketed["room_payments"], "booking_id")
        .join(bucketed["room_audit"], "booking_id"),
        spark.sql(
            "FROM sample_buckets.service_bookings JOIN sample_buckets.service_items USING (booking_id)"
        ),
    ]
    for joined in joins:
        assert joined.collect()
        assert "Join" in plan(joined) and "Exchange" not in plan(joined)


def test_point_lookup_prunes_to_one_bucket(spark, bucketed_folder, plan):
    total = (
        open_bucketed(spark, bucketed_folder)["room_payments"]
        .filter("booking_id = 7")
        .groupBy("booking_id")
        .sum()
    )
    assert "SelectedBucketsCount: 1 out of 4" in plan(total)


def test_skewed_bookings_are_stored_outside_buckets(
    spark, awkward_folder, tmp_path, group_limit, plan, settings
):
    group_limit(50)
    exports = Exports(spark, awkward_folder)
    bucketed = write_bucketed(exports, str(tmp_path))
    assert_same_tables(bucketed, awkward_folder)
    for name in ("room_bookings", "room_payments", "service_items"):
        assert set(
            collect_sorted_tuples(
                spark.table(f"{bucketed.database}.{name}_crowded"), "booking_id"
            )
        ) == {(1,)}
    for report in PER_BOOKING_REPORTS:
        job = (
            partial(report, as_of=REPORT_DATE) if report is booking_balances else report
        )
        assert collect_sorted_tuples(
            bucketed.per_booking(job)
        ) == collect_sorted_tuples(job(exports))

    settings(NO_BROADCAST_CONF)
    assert plan(bucketed.per_booking(booking_ledger)).count("Bucketed: true") == 4


@pytest.mark.parametrize(
    ("write", "open_copy"),
    [(write_bucketed, open_bucketed), (write_monthly, open_monthly)],
)
def test_write_requires_empty_folder_and_open_requires_complete_copy(
    spark, empty_folder, tmp_path, write, open_copy
):
    (tmp_path / "rooms").mkdir()
    with pytest.raises(RuleError, match="not empty"):
        write(Exports(spark, empty_folder), str(tmp_path))
    with pytest.raises(RuleError, match="no finished"):
        open_copy(spark, str(tmp_path))


def test_partitioning_preserves_null_dates_orphans_and_skewed_bookings(
    spark, awkward_folder, tmp_path, group_limit
):
    group_limit(50)
    assert_same_tables(
        write_monthly(Exports(spark, awkward_folder), str(tmp_path)), awkward_folder
    )


def corrupt_other_month_partitions(spark, source_folder, output_path, months):
    """Return a month-partitioned copy with every partition outside `months` corrupted, so scanning one fails."""
    write_monthly(Exports(spark, source_folder), str(output_path))
    other_files = [
        path
        for path in output_path.glob("*/month=*/part-*")
        if path.parent.name[len("month=") : -3] not in months
    ]
    for path in other_files:
        path.write_text("not Parquet")
    assert len(other_files) > 100
    return open_monthly(spark, str(output_path))


def test_calendar_join_uses_dynamic_partition_pruning(
    spark, sample_folder, tmp_path, plan, settings
):
    settings(NO_BROADCAST_CONF)
    monthly = corrupt_other_month_partitions(
        spark, sample_folder, tmp_path, {"2024-12", "2025-07"}
    )
    days = [
        (date(2024, 12, 31), "party"),
        (date(2025, 7, 1), "fair"),
        (date(2025, 7, 1), "sale"),
        (None, "open"),
    ]
    calendar = spark.createDataFrame(days, "day DATE, occasion STRING")

    metrics = calendar_figures(monthly.on_days(calendar), calendar)
    scans = [
        line
        for line in plan(metrics).splitlines()
        if "FileScan" in line and "struct<day:" not in line
    ]
    assert len(scans) == 4 and all(
        "dynamicpruningexpression(month" in scan for scan in scans
    )
    expected = collect_sorted_tuples(
        calendar_figures(Exports(spark, sample_folder), calendar)
    )
    assert (
        collect_sorted_tuples(metrics) == expected
        and all(expected[-1][2:])
        and not any(expected[0][2:])
    )


def test_period_reports_prune_partitions_outside_period(spark, sample_folder, tmp_path):
    period = Period(datetime(2025, 7, 31, 18), datetime(2025, 9, 1))
    tables = corrupt_other_month_partitions(
        spark, sample_folder, tmp_path, {"2025-07", "2025-08"}
    ).during(period)
    for report in PERIOD_REPORTS:
        assert collect_sorted_tuples(report(tables, period)) == collect_sorted_tuples(
            report(Exports(spark, sample_folder), period)
        )


def test_yearly_calendar_skips_leap_day_in_non_leap_years(spark):
    assert collect_sorted_tuples(
        build_yearly_calendar(spark, [2023, 2024], {"leap": (2, 29)})
    ) == [(date(2024, 2, 29), "leap")]
