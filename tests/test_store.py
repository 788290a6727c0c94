"""Tests that commits are atomic across tables and that written data round-trips unchanged."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from stayline.plans import publish
from stayline.rooms import queries as rooms
from stayline.rooms.refresh import merge_into_ltv, read_stored_ltv
from stayline.schema import ENTITY_TABLES, ROOMS
from stayline.session import get_shared_folder
from stayline.sources.exports import Exports
from stayline.sources.store import DELETED, StoredTable, Update, open_store
from tests.support import (
    assert_rows,
    read_exports,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
    write_exports,
)


@pytest.fixture
def store(spark, tmp_path):
    return open_store(spark, str(tmp_path / "store"))


def create_range_df(spark, start, end, label):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"'{label}' AS label"
    )


def test_appends_merges_and_deletes_accumulate_until_compaction(spark, store):
    first_snapshot = store.commit(
        Update(
            replace={"t": create_range_df(spark, 0, 4, "a")}, marks={"counter": 2**62}
        )
    )
    store = first_snapshot.commit(
        Update(
            merge={
                "t": create_range_df(spark, 1, 5, "b").selectExpr(
                    "*", f"id IN (1, 2) AS {DELETED}"
                )
            }
        )
    )
    store = store.commit(Update(append={"t": create_range_df(spark, 9, 10, "c")}))
    store = store.commit(Update(merge={"t": create_range_df(spark, 2, 4, "d")}))

    expected = [(0, "a"), (2, "d"), (3, "d"), (4, "b"), (9, "c")]
    assert collect_sorted_tuples(open_store(spark, store.folder)["t"]) == expected
    compacted = publish.compact(store)
    assert (
        collect_sorted_tuples(compacted["t"]) == expected
        and len(compacted.stored["t"].parts) == 1
    )
    assert open_store(spark, store.folder).marks == {"counter": 2**62}
    assert collect_sorted_tuples(first_snapshot["t"]) == [(n, "a") for n in range(4)]


def test_deleted_key_can_be_appended_again(spark, store):
    store = store.commit(Update(replace={"t": create_range_df(spark, 0, 2, "old")}))
    store = store.commit(
        Update(
            merge={
                "t": create_range_df(spark, 0, 2, "old").selectExpr(
                    "*", f"true AS {DELETED}"
                )
            }
        )
    )
    assert collect_sorted_tuples(
        store.commit(Update(append={"t": create_range_df(spark, 1, 2, "new")}))["t"]
    ) == [(1, "new")]


def test_small_merges_keep_write_size_stable_and_do_not_rewrite_base(spark, store):
    store = store.commit(
        Update(replace={"t": create_range_df(spark, 0, 50_000, "old")})
    )
    base_part = store.stored["t"].parts[0]
    expected = dict.fromkeys(range(50_000), "old")
    write_sizes = []
    for batch in range(20):
        start, label = 7 * batch, f"{batch:02d}"
        changes_df = create_range_df(spark, start, start + 10, label).selectExpr(
            "*", f"id = {start + 8 * (batch % 2)} AS {DELETED}"
        )
        expected |= dict.fromkeys(range(start, start + 10), label)
        del expected[start + 8 * (batch % 2)]
        store = store.commit(Update(merge={"t": changes_df}))
        write_sizes.append(store.stored["t"].parts[-1].size)
        store = publish.compact_by_size(store)
        assert (
            store.stored["t"].parts[0] == base_part
            and len(store.stored["t"].parts) <= publish.NEWER_PARTS + 2
        )
    assert max(write_sizes) < 1.1 * min(write_sizes)
    assert collect_sorted_tuples(store["t"]) == sorted(expected.items())


def test_table_is_fully_compacted_once_changes_reach_base_size(spark, store):
    for batch in range(publish.NEWER_PARTS + 1):
        assert (
            len(publish.compact_by_size(store).stored.get("t", StoredTable("")).parts)
            == batch
        )
        store = store.commit(Update(merge={"t": create_range_df(spark, 0, 3, batch)}))
    store = publish.compact_by_size(store)
    assert [part.is_patch for part in store.stored["t"].parts] == [False]
    assert collect_sorted_tuples(store["t"]) == [
        (n, str(publish.NEWER_PARTS)) for n in range(3)
    ]


def test_failed_commit_leaves_no_partial_changes(spark, store):
    store = store.commit(Update(replace={"t": create_range_df(spark, 0, 1, "old")}))
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS label")
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            Update(
                replace={"t": create_range_df(spark, 0, 1, "new"), "u": failing_df},
                marks={"counter": 1},
            )
        )
    reopened = open_store(spark, store.folder)
    assert (list(reopened), reopened.marks, collect_sorted_tuples(reopened["t"])) == (
        ["t"],
        {},
        [(0, "old")],
    )


def test_commit_from_stale_version_is_rejected(store):
    store.commit(Update(marks={"counter": 1}))
    with pytest.raises(FileExistsError):
        store.commit(Update(marks={"counter": 2}))


def test_declared_table_is_empty_before_first_write(store):
    assert store["rooms"].columns == ROOMS.columns and store["rooms"].count() == 0


def test_republishing_writes_exact_copies_and_drops_derived_state(
    spark, store, awkward_folder
):
    exports = Exports(spark, awkward_folder)
    store = publish.publish_tables(store, exports)
    store = store.commit(
        Update(
            replace={"room_outcomes": create_range_df(spark, 0, 1, "old")},
            marks={"room_ids": 5},
        )
    )
    store = publish.publish_tables(store, exports)
    assert (set(store), store.marks) == ({table.name for table in ENTITY_TABLES}, {})
    for name, rows in read_exports(awkward_folder).items():
        if name in store:
            assert store[name].dtypes == exports[name].dtypes
            assert_rows(store[name], rows)


def test_clustered_files_are_sorted_disjoint_and_split_hot_keys(
    spark, store, awkward_folder, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables = [table for table in ENTITY_TABLES if table.lookup]
    store = publish.cluster_tables(
        store, Exports(spark, awkward_folder), [table.name for table in tables]
    )
    for table in tables:
        paths = sorted(
            Path(store.folder, store.stored[table.name].parts[0].folder).glob("part-*")
        )
        rows_per_file = [
            pq.read_table(path, columns=list(table.lookup)).to_pylist()
            for path in paths
        ]
        keys = [tuple(row.values()) for rows in rows_per_file for row in rows]
        assert keys == sorted(keys)
        assert max(map(len, rows_per_file)) < len(keys) / 4
        assert_rows(store[table.name], read_rows(awkward_folder, table.name))


def test_incremental_ltv_loads_are_idempotent_and_match_full_recompute(
    spark, store, awkward_folder
):
    tables = Exports(spark, awkward_folder)
    for load_no in (0, 1, 1, 2, 0):
        bookings = tables["room_bookings"].filter(f"booking_id % 3 = {load_no}")
        store = merge_into_ltv(
            store,
            load_no,
            bookings,
            tables["room_payments"].filter(f"payment_id % 3 = {load_no}"),
        )
    assert_rows(
        read_stored_ltv(store, tables["room_members"]),
        collect_rows(rooms.member_ltv(spark, awkward_folder)),
    )


def test_ltv_refresh_returns_changed_members(spark, folder, tmp_path):
    tables = read_exports(folder)
    for name, timestamp_col in (
        ("room_bookings", "created_at"),
        ("room_payments", "paid_date"),
    ):
        tables[name] = [
            row
            for row in tables[name]
            if row[timestamp_col] and row[timestamp_col] < rooms.LAST_LTV_LOAD
        ]
    previous_df = rooms.member_ltv(spark, write_exports(tmp_path, **tables))
    previous_df = previous_df.selectExpr(
        "member_id", "total_bookings AS old_bookings", "total_revenue AS old_revenue"
    )
    joined_df = previous_df.join(rooms.member_ltv(spark, folder), "member_id")
    changed_df = joined_df.filter(
        "old_bookings <> total_bookings OR old_revenue <> total_revenue"
    )
    assert_rows(rooms.refresh_member_ltv(spark, folder), collect_rows(changed_df))


def test_shared_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
