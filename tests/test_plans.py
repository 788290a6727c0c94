"""Tests for the physical plan properties that scalability depends on."""

import re
from dataclasses import replace

import pyarrow as pa
import pytest
from stayline.functions.sql import columns
from stayline.operators import reach
from stayline.operators.joins import attach
from stayline.operators.ordered import ROW_NUMBER, Ordering
from stayline.plans.publish import cluster_tables
from stayline.plans.requests import apply_requests, get_last_ids
from stayline.plans.totals import add_to_totals
from stayline.rooms import queries as rooms
from stayline.schema import SEQUENCE_BY_TABLE, SERVICE_TABLES
from stayline.services import queries as services
from stayline.services.cancellations import CANCEL_BOOKINGS
from stayline.sources.exports import Exports
from stayline.sources.store import Update, create_scratch_store
from tests.support import (
    NO_BROADCAST_CONF,
    count_reads,
    collect_sorted_tuples,
    write_exports,
)


@pytest.fixture
def skewed(spark):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS k", "md5(string(id)) AS v"
    )


@pytest.mark.parametrize(
    "query",
    [
        rooms.top_members,
        rooms.daily_room_performance,
        rooms.booking_pace,
        services.booking_overview,
        services.segment_monthly_revenue,
        services.approx_active_members,
    ],
)
def test_views_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, sample_folder, plan, settings, query
):
    settings(NO_BROADCAST_CONF)
    plan_text = plan(query(spark, sample_folder))
    assert not any(
        operator in plan_text
        for operator in ("Python", "Arrow", "Cartesian", "Broadcast")
    )


def test_date_filters_and_column_pruning_are_pushed_down(spark, sample_folder, plan):
    plan_text = plan(rooms.room_booked_nights(spark, sample_folder))
    assert "GreaterThan(end_date," in plan_text and "LessThan(start_date," in plan_text
    assert (
        "struct<room_id:bigint,start_date:timestamp_ntz,end_date:timestamp_ntz>"
        in plan_text
    )


def test_upcoming_daily_load_scans_items_once(spark, sample_folder, plan):
    assert (
        plan(services.upcoming_daily_load(spark, sample_folder)).count(
            "service_items.parquet"
        )
        == 1
    )


def test_join_to_own_aggregate_splits_skewed_partition(skewed, plan, settings):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    result = (
        attach(skewed, skewed.groupBy("k").count(), "k")
        .groupBy("k")
        .agg({"v": "max", "count": "sum"})
    )
    result.collect()
    assert "skew=true" in plan(result)


@pytest.mark.parametrize("keys", [["k"], []])
def test_ordered_scan_spreads_hot_key_across_tasks(skewed, settings, group_limit, keys):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    group_limit(1000)
    numbered_df = Ordering(skewed, keys, ["id"]).scan(skewed, place=ROW_NUMBER)
    task_counts = (
        numbered_df.filter("place > 0")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row_count for _, row_count in task_counts.collect()) < 90_000 / 10


@pytest.mark.parametrize(
    "lowered", ["PARQUET_LIST", "SHORT_LISTED_KEYS", "LISTED_KEYS"]
)
def test_key_filter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, lowered
):
    monkeypatch.setattr(reach, lowered, 5)
    table = spark.range(5000).selectExpr("id", "concat('$', '{x}\\'', id) AS email")
    batch = spark.range(40).selectExpr(
        "nullif(id * 100, 0) AS id", "concat('$', '{x}\\'', id * 100 + 1) AS email"
    )
    matched_ids = {
        row[0]
        for row in collect_sorted_tuples(
            reach.build_key_filter(batch, "id", "email").within(table, "id", "email")
        )
    }
    assert {*range(100, 4000, 100), *range(1, 4000, 100)} <= matched_ids and len(
        matched_ids
    ) < 120


def test_batch_too_large_to_broadcast_falls_back_to_range_filter(
    spark, monkeypatch, plan
):
    monkeypatch.setattr(reach, "LISTED_KEYS", 5)
    monkeypatch.setattr(reach, "BROADCAST_KEYS", 20)
    pruned_df = reach.prune_to_batch(
        spark.range(5000), spark.range(100, 4000, 100), "id"
    )
    assert collect_sorted_tuples(pruned_df) == [
        (n,) for n in range(100, 3901)
    ] and "Broadcast" not in plan(pruned_df)


@pytest.mark.parametrize(
    ("listed", "broadcast", "joins"), [(9, 9, 0), (1, 9, 1), (1, 1, 1)]
)
def test_stored_totals_are_semi_joined_to_batch_at_most_once(
    spark, monkeypatch, plan, listed, broadcast, joins
):
    monkeypatch.setattr(reach, "LISTED_KEYS", listed)
    monkeypatch.setattr(reach, "BROADCAST_KEYS", broadcast)
    stored = spark.createDataFrame(
        [(key, 100) for key in (*range(9), None)], "key BIGINT, spend BIGINT"
    )
    changes = spark.createDataFrame(
        [(2, 1), (2, 1), (7, 1), (20, 1), (None, 1)], stored.schema
    )
    totals = add_to_totals(
        {"totals": stored}, "totals", changes, "key", spend="sum(spend)"
    )
    assert plan(totals).count("LeftSemi") == joins
    assert set(totals.collect()) == {(2, 102), (7, 101), (20, 1), (None, 1)}


def test_command_steps_do_not_rebroadcast_batch(spark, tmp_path, monkeypatch, plan):
    def decide(tables, requests):
        captured_dfs.extend([tables["service_bookings"], requests])
        return CANCEL_BOOKINGS.decide(tables, requests)

    monkeypatch.setattr(reach, "LISTED_KEYS", 1)
    bookings = [
        {"booking_id": n, "status": "PENDING", "start_time": "2025-02-01"}
        for n in range(9)
    ]
    cancel_requests = [
        {
            "request_seq": n,
            "request_ts": "2025-01-01",
            "kind": "CANCEL",
            "booking_id": n,
        }
        for n in (1, 4, 7)
    ]
    folder = write_exports(
        tmp_path, service_bookings=bookings, service_requests=cancel_requests
    )
    store = create_scratch_store(spark, folder, SERVICE_TABLES)
    log = Exports(spark, folder)["service_requests"]
    captured_dfs = []
    for batch in (log.filter("request_seq < 7"), log):
        store = apply_requests(
            store, replace(CANCEL_BOOKINGS, decide=decide), batch
        ).tables

    assert collect_sorted_tuples(
        store["service_outcomes"], "booking_id", "accepted"
    ) == [(1, True), (4, True), (7, True)]
    assert len(captured_dfs) == 4 and not any(
        "Broadcast" in plan(df) for df in captured_dfs
    )


@pytest.mark.parametrize(
    ("stored", "logged", "expected"),
    [
        ([3, 2000, None], [5, 5, None], [2000, 2000, 2000]),
        ([3, 7], [2000, 5], [2000, 2000, 2000]),
        ([-7, -3], [-5], [999, -3, -3]),
        ([-7, None], [None], [999, -7, -7]),
        ([], [], [999, 0, 0]),
    ],
)
def test_last_ids_for_all_sequences_scan_log_once(spark, stored, logged, expected):
    def create_id_df(values, column):
        return spark.createDataFrame([(value,) for value in values], f"{column} BIGINT")

    store = create_scratch_store(spark).commit(
        Update(
            replace={
                table.name: create_id_df(stored, table.key) for table in SERVICE_TABLES
            }
        )
    )
    log, read_count = count_reads(create_id_df(logged, "named_id"))
    column_by_sequence = {
        SEQUENCE_BY_TABLE[table.name]: "named_id" for table in SERVICE_TABLES
    }
    assert list(
        get_last_ids(store, column_by_sequence, log).values()
    ) == expected and read_count.value == len(logged)


def test_recent_keys_with_outliers_scan_few_rows(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    spark.range(400_000, numPartitions=40).write.parquet(str(tmp_path / "table"))
    batch = spark.range(394_000, 400_000, 2).union(spark.range(5, 10**6, 150_000))
    pruned_df = reach.prune_to_batch(
        spark.read.parquet(str(tmp_path / "table")), batch, "id"
    )
    assert len(pruned_df.collect()) == 3003
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_small_batch_scans_few_rows_by_room_and_booking_id(
    spark, sample_folder, plan, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    )
    bookings = Exports(spark, sample_folder)["room_bookings"]
    store = cluster_tables(
        create_scratch_store(spark), {"room_bookings": bookings}, ["room_bookings"]
    )
    booking_id, room_id = bookings.selectExpr(
        "percentile_approx(booking_id, 0.5)", "max(room_id)"
    ).first()
    batch = spark.createDataFrame(
        [(booking_id, room_id)], "booking_id BIGINT, room_id BIGINT"
    )
    key_filter = reach.build_key_filter(batch, *batch.columns)

    pruned_df = key_filter.within(store["room_bookings"], *batch.columns)
    assert (
        len(pruned_df.collect())
        == bookings.filter(f"booking_id = {booking_id} OR room_id = {room_id}").count()
    )
    scans = pruned_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        sum(scans.apply(n).metrics().apply("numOutputRows").value() for n in range(2))
        < bookings.count() / 4
    )

    patched_df = store.commit(Update(merge={"room_bookings": bookings.limit(3)}))[
        "room_bookings"
    ]
    plan_text = plan(key_filter.within(patched_df, *batch.columns))
    assert (
        min(
            plan_text.count(f"EqualTo(booking_id,{booking_id})"),
            plan_text.count(f"EqualTo(room_id,{room_id})"),
        )
        >= 2
    )


def test_room_type_occupancy_pushes_booking_filter_to_payments_scan(
    spark, sample_folder, plan
):
    plan_text = plan(rooms.room_type_occupancy(spark, sample_folder))
    assert re.search(
        r"room_payments.*PushedFilters: .*(In|GreaterThanOrEqual)\(booking_id",
        plan_text,
    )
    assert not any(
        operator in plan_text for operator in ("Python", "Arrow", "Cartesian")
    )
