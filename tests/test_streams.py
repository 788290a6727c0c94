"""Tests that streaming results match batch results regardless of micro-batch boundaries, redelivery or restarts."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stayline.operators.joins import union_by_name
from stayline.plans import publish
from stayline.rooms.bookings import CREATE_BOOKINGS
from stayline.schema import ENTITY_TABLES
from stayline.sources.exports import REPORT_DATE, Exports
from stayline.sources.store import open_store, create_scratch_store
from stayline.streaming import feed, jobs, queries
from stayline.streaming.totals import DAILY_PAYMENT_TOTALS, MEMBER_SPEND, ROOM_OUTLOOK
from tests.one_at_a_time import RoomReferenceModel, ServiceReferenceModel
from tests.support import (
    assert_rows,
    read_exports,
    collect_rows,
    run_duckdb_query,
    write_table,
)

SQL_DIR = Path(queries.__file__).parent / "sql"


def test_room_bookings(spark, folder):
    tables = read_exports(folder)
    model = RoomReferenceModel(tables)
    accepted = [
        outcome
        for outcome in model.run(tables["room_requests"], "BOOK")
        if outcome["accepted"]
    ]
    assert_rows(
        queries.stream_room_bookings(spark, folder),
        [model.bookings[o["booking_id"]] for o in accepted],
    )


def test_booking_audit(spark, folder):
    tables = read_exports(folder)
    model = RoomReferenceModel(tables, ids_above=tables["room_changes"])
    model.run(tables["room_changes"], "WRITE")
    assert_rows(
        queries.stream_booking_audit(spark, folder),
        model.audit[len(tables["room_audit"]) :],
    )


def test_booking_admission(spark, folder):
    tables = read_exports(folder)
    model = ServiceReferenceModel(tables)
    model.run(tables["service_requests"], "BOOK")
    assert_rows(
        queries.stream_booking_admission(spark, folder), list(model.bookings.values())
    )


@pytest.mark.parametrize(
    "check", [test_room_bookings, test_booking_audit, test_booking_admission]
)
def test_new_ids_continue_from_negative_max_id(spark, check, negative_folder):
    check(spark, negative_folder)


def test_member_upserts(spark, folder):
    tables = read_exports(folder)
    outcomes = ServiceReferenceModel(tables).run(tables["service_requests"], "UPSERT")
    assert_rows(
        queries.stream_member_upserts(spark, folder),
        [o | {"outcome": o["reason"] or o["effect"]} for o in outcomes],
    )


def test_service_log(spark, awkward_folder):
    tables = read_exports(awkward_folder)
    outcomes = ServiceReferenceModel(tables).run(
        tables["service_requests"], "BOOK", "CANCEL", "UPSERT", "STATUS"
    )
    assert_rows(queries.stream_service_log(spark, awkward_folder), outcomes)


def replay_room_requests(folder):
    tables = read_exports(folder)
    requests = tables["room_requests"] + tables["room_changes"]
    model = RoomReferenceModel(tables, ids_above=requests)
    return model, model.run(requests, "BOOK", "PAY", "WRITE")


def test_room_logs(spark, folder):
    model = replay_room_requests(folder)[0]
    expected = []
    for booking_id, booking in model.bookings.items():
        amounts = [
            payment["amount"]
            for payment in model.payments
            if payment["booking_id"] == booking_id
        ]
        audit_ids = [
            row["audit_id"] for row in model.audit if row["booking_id"] == booking_id
        ]
        metrics = {
            "num_payments": len(amounts),
            "total_paid": sum(amounts),
            "num_audit_rows": len(audit_ids),
        }
        expected.append(
            booking | metrics | {"last_audit_id": max(audit_ids, default=None)}
        )
    assert_rows(queries.stream_room_logs(spark, folder), expected)


def backfill_with_crash_after_each_batch(
    spark, folder, job, backlog, inbox, num_batches
):
    """Crash a backfill once after each batch, resuming with the backlog until the final restart, which omits it."""
    store = create_scratch_store(spark, folder, ENTITY_TABLES)
    crashed_batch_ids = []

    def crash_once_per_batch(store, batch_df, batch_id):
        store = job.step(store, batch_df, batch_id)
        if batch_id in crashed_batch_ids:
            return store
        crashed_batch_ids.append(batch_id)
        raise OSError("power cut")

    for _ in range(num_batches):
        with pytest.raises(StreamingQueryException, match="power cut"):
            feed.backfill(
                open_store(spark, store.folder),
                replace(job, step=crash_once_per_batch),
                backlog,
                str(inbox),
                num_batches,
            )
    feed.start(spark, job, str(inbox), store.folder).awaitTermination()
    return open_store(spark, store.folder)


def test_interrupted_backfill_counts_each_item_exactly_once(
    spark, awkward_folder, tmp_path
):
    items = Exports(spark, awkward_folder)["service_items"]
    store = backfill_with_crash_after_each_batch(
        spark, awkward_folder, jobs.MEMBER_VALUE, items, tmp_path, 3
    )
    assert_rows(
        store[MEMBER_SPEND],
        run_duckdb_query(
            awkward_folder, (SQL_DIR / "stream_member_value.sql").read_text()
        ),
    )


def test_interrupted_room_feed_matches_single_replay(spark, awkward_folder, tmp_path):
    logs = union_by_name(
        Exports(spark, awkward_folder)[name]
        for name in ("room_requests", "room_changes")
    )
    store = backfill_with_crash_after_each_batch(
        spark, awkward_folder, jobs.ROOM_LOG_FEED, logs, tmp_path, 3
    )
    model, outcomes = replay_room_requests(awkward_folder)
    assert_rows(
        store["room_outcomes"].drop("member_id", "booking_item_id", "effect"), outcomes
    )
    assert store["room_rejects"].filter("message <> ''").count() == sum(
        not outcome["accepted"] for outcome in outcomes
    )
    for name, rows in model.tables().items():
        assert_rows(store[name], rows)


def test_file_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    batch_sizes = []
    job = replace(
        jobs.MEMBER_VALUE,
        step=lambda store, batch_df, _: batch_sizes.append(batch_df.count()) or store,
    )
    for n in range(5):
        file_size = (
            Path(
                write_table(
                    tmp_path / f"{n}.parquet", "service_items", [{"booking_item_id": n}]
                )
            )
            .stat()
            .st_size
        )
    batch_limit = dict.fromkeys(feed.BATCH_LIMIT, str(2 * file_size))
    feed.start(
        spark,
        job,
        str(tmp_path),
        create_scratch_store(spark).folder,
        batch_limit=batch_limit,
    ).awaitTermination()
    assert batch_sizes == [2, 2, 1]


class StreamTestHarness:
    """Writes files to a job's input directory and runs the job until all available data is processed."""

    def __init__(self, spark, folder, tmp_path):
        self.spark = spark
        self.inbox = tmp_path / "inbox"
        self.files = 0
        self.folder = create_scratch_store(spark, folder, ENTITY_TABLES).folder

    def deliver(self, job, rows):
        self.files += 1
        write_table(self.inbox / f"{self.files}.parquet", job.source.name, rows)
        return self.resume(job)

    def resume(self, job):
        feed.start(self.spark, job, str(self.inbox), self.folder).awaitTermination()
        return open_store(self.spark, self.folder)

    def deliver_and_crash(self, job, rows):
        """Crash after the store commits but before the stream checkpoints the batch as complete, then resume."""

        def crash_after_commit(*args):
            job.step(*args)
            raise OSError("power cut")

        with pytest.raises(StreamingQueryException):
            self.deliver(replace(job, step=crash_after_commit), rows)
        return self.resume(job)


@pytest.fixture
def feeder(spark, awkward_folder, tmp_path):
    return StreamTestHarness(spark, awkward_folder, tmp_path)


def test_redelivered_or_interrupted_requests_apply_exactly_once(
    feeder, awkward_folder, monkeypatch
):
    monkeypatch.setattr(publish, "NEWER_PARTS", 2)
    tables = read_exports(awkward_folder)
    log = sorted(tables["room_requests"], key=lambda request: request["request_seq"])
    feeder.deliver(jobs.ROOM_BOOKING_CALLS, log[:50])
    feeder.deliver_and_crash(jobs.ROOM_BOOKING_CALLS, log[20:120])
    store = feeder.deliver(jobs.ROOM_BOOKING_CALLS, log)

    model = RoomReferenceModel(tables)
    outcomes = model.run(log, "BOOK")
    assert_rows(
        store[CREATE_BOOKINGS.system.outcomes].select(
            "request_seq", "reason", "booking_id"
        ),
        outcomes,
    )
    for name, rows in model.tables().items():
        assert_rows(store[name], rows)
    assert len(store.stored[CREATE_BOOKINGS.system.outcomes].parts) < 4


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.DAILY_PAYMENTS, DAILY_PAYMENT_TOTALS, "stream_daily_payments"),
        (jobs.MEMBER_VALUE, MEMBER_SPEND, "stream_member_value"),
        (jobs.room_outlook(REPORT_DATE), ROOM_OUTLOOK, "stream_room_outlook"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_totals_are_correct_after_out_of_order_delivery_and_crash(
    feeder, awkward_folder, job, table, sql
):
    rows = read_exports(awkward_folder)[job.source.name]
    feeder.deliver(job, rows[1::3])
    feeder.deliver_and_crash(job, rows[2::3])
    store = feeder.deliver(job, rows[0::3])
    assert_rows(
        store[table].drop("seconds"),
        run_duckdb_query(awkward_folder, (SQL_DIR / f"{sql}.sql").read_text()),
    )


def test_room_feed_reads_request_and_change_log_files(feeder, awkward_folder):
    for name in ("room_requests", "room_changes"):
        write_table(
            feeder.inbox / f"{name}.parquet", name, read_exports(awkward_folder)[name]
        )
    outcomes = feeder.resume(jobs.ROOM_LOG_FEED)["room_outcomes"]
    assert_rows(
        outcomes.drop("member_id", "booking_item_id", "effect"),
        replay_room_requests(awkward_folder)[1],
    )


def test_room_outlook_updates_when_window_advances(spark, feeder, awkward_folder):
    audit = read_exports(awkward_folder)["room_audit"]
    later_date = REPORT_DATE + timedelta(days=3)
    feeder.deliver(jobs.room_outlook(REPORT_DATE), audit[::2])
    store = feeder.deliver(jobs.room_outlook(later_date), audit[1::2])
    assert_rows(
        store[ROOM_OUTLOOK].drop("seconds"),
        collect_rows(queries.stream_room_outlook(spark, awkward_folder, later_date)),
    )
