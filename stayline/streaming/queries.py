"""Queries that backfill a streaming job from an export folder into a scratch store and return its output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import aliased_columns
from stayline.operators.joins import union_by_name
from stayline.plans.requests import ROOM_SYSTEM, SERVICE_SYSTEM
from stayline.rooms.views import with_payments
from stayline.schema import ROOM_BOOKINGS, ROOM_TABLES, SERVICE_TABLES, Table
from stayline.services.billing import read_billed_bookings
from stayline.services.cancellations import CANCELLATIONS
from stayline.session import new_scratch_path
from stayline.sources.exports import REPORT_DATE, Exports
from stayline.sources.store import Snapshot, create_scratch_store
from stayline.streaming import jobs
from stayline.streaming.feed import StreamJob, backfill
from stayline.streaming.no_shows import NoShows
from stayline.streaming.sessions import MemberSessions
from stayline.streaming.totals import DAILY_PAYMENT_TOTALS, MEMBER_SPEND, ROOM_OUTLOOK
from stayline.streaming.unpaid import UnpaidCheckInMonitor


def _run_stream_job(
    spark: SparkSession,
    folder: str,
    tables: Sequence[Table],
    job: StreamJob,
    *log_names: str
) -> Snapshot:
    backlog_df = union_by_name(
        Exports(spark, folder)[name] for name in log_names or [job.source.name]
    )
    store = backfill(
        create_scratch_store(spark, folder, tables),
        job,
        backlog_df,
        new_scratch_path(spark, "inbox"),
    )
    return job.finish(store) if job.finish else store


def stream_room_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bookings created by accepted requests."""
    store = _run_stream_job(spark, folder, ROOM_TABLES, jobs.ROOM_BOOKING_CALLS)
    accepted_df = (
        store[ROOM_SYSTEM.outcomes]
        .filter("accepted")
        .select("request_seq", "booking_id")
    )
    bookings_df = store["room_bookings"].drop("cancel_reason")
    return accepted_df.join(bookings_df, "booking_id").select(
        "request_seq", *bookings_df.columns
    )


def stream_daily_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment totals by day and payment method."""
    return _run_stream_job(spark, folder, [ROOM_BOOKINGS], jobs.DAILY_PAYMENTS)[
        DAILY_PAYMENT_TOTALS
    ]


def stream_booking_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows generated by the applied writes."""
    last_exported_id = (
        Exports(spark, folder)["room_audit"].selectExpr("max(audit_id)").scalar()
    )
    audit_df = _run_stream_job(spark, folder, ROOM_TABLES, jobs.BOOKING_AUDIT)[
        "room_audit"
    ]
    return audit_df.filter(
        last_exported_id.isNull() | (audit_df.audit_id > last_exported_id)
    )


def stream_room_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream requests, payments and direct writes together, and return every booking with payment and audit totals."""
    store = _run_stream_job(
        spark, folder, ROOM_TABLES, jobs.ROOM_LOG_FEED, "room_requests", "room_changes"
    )
    audit_stats_df = (
        store["room_audit"]
        .groupBy("booking_id")
        .agg(*aliased_columns(audit_rows="count(*)", last_audit_id="max(audit_id)"))
    )
    metric_columns = aliased_columns(
        total_paid="paid", num_audit_rows="coalesce(audit_rows, 0)"
    )
    bookings_df = with_payments(store["room_bookings"], store["room_payments"]).join(
        audit_stats_df, "booking_id", "left"
    )
    return bookings_df.select(
        *ROOM_BOOKINGS.columns, "num_payments", *metric_columns, "last_audit_id"
    )


def stream_room_outlook(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Return bookings, booked nights and arrivals for each of the next 30 days."""
    store = _run_stream_job(spark, folder, [], jobs.room_outlook(as_of))
    return store[ROOM_OUTLOOK].select(
        "stay_date", "num_bookings", "booked_nights", "arrivals"
    )


def stream_booking_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full service bookings table after processing the booking requests."""
    return _run_stream_job(spark, folder, SERVICE_TABLES, jobs.BOOKING_ADMISSION)[
        "service_bookings"
    ]


def stream_member_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each upsert: inserted, updated, or the rejection reason."""
    store = _run_stream_job(spark, folder, SERVICE_TABLES, jobs.MEMBER_UPSERTS)
    return store[SERVICE_SYSTEM.outcomes].selectExpr(
        "request_seq", "coalesce(reason, effect) AS outcome", "member_id"
    )


def stream_member_deactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bookings cancelled by member status changes."""
    return _run_stream_job(spark, folder, SERVICE_TABLES, jobs.MEMBER_DEACTIVATION)[
        CANCELLATIONS
    ]


def stream_service_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of every service request, with all four kinds validated together as they arrive."""
    store = _run_stream_job(spark, folder, SERVICE_TABLES, jobs.SERVICE_LOG)
    outcomes_df = store[SERVICE_SYSTEM.outcomes]
    return outcomes_df.select(
        "kind",
        "request_seq",
        "accepted",
        "error_code",
        "reason",
        "booking_id",
        "member_id",
    )


def stream_member_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spend and value segment of every member with at least one item."""
    return _run_stream_job(spark, folder, SERVICE_TABLES, jobs.MEMBER_VALUE)[
        MEMBER_SPEND
    ]


def stream_service_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream requests and item changes together, and return every booking with its bill and its member's segment."""
    log_names = ("service_requests", "service_item_changes")
    return read_billed_bookings(
        _run_stream_job(spark, folder, SERVICE_TABLES, jobs.SERVICE_BILLING, *log_names)
    )


def stream_unpaid_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the check-ins that still had no payment after 24 hours."""
    return _run_stream_job(
        spark,
        folder,
        ROOM_TABLES,
        jobs.unpaid_alerts(),
        "room_requests",
        "room_changes",
    )[UnpaidCheckInMonitor.name]


def stream_no_show_alerts(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Return the bookings that end after ``as_of`` and were still not checked in 24 hours after their start."""
    return _run_stream_job(
        spark, folder, ROOM_TABLES, jobs.no_show_alerts(NoShows(as_of))
    )[NoShows.name]


def stream_member_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions of every service member, with request counts per session."""
    return _run_stream_job(spark, folder, SERVICE_TABLES, jobs.member_sessions())[
        MemberSessions.name
    ]
