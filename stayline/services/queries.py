"""Services jobs that run on an export folder. Jobs that write use a new folder in the shared scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import aliased_columns
from stayline.functions.times import Period
from stayline.plans.requests import (
    CommandResult,
    Command,
    apply_requests,
    deduplicate_requests,
)
from stayline.schema import SERVICE_TABLES
from stayline.services import bookings, load, loyalty, sales, views
from stayline.services.cancellations import (
    CANCEL_BOOKINGS,
    CANCELLATIONS,
    REQUESTED_REASON,
)
from stayline.services.items import APPLY_ITEM_CHANGES
from stayline.services.members import CHANGE_MEMBER_STATUS, UPSERT_MEMBERS
from stayline.services.replay import REPLAY_SERVICE_LOG
from stayline.services.restatement import RESTATEMENT, close_books, restate_revenue
from stayline.session import new_scratch_path
from stayline.sources.exports import REPORT_DATE, Exports
from stayline.sources.store import create_scratch_store

ACTIVITY_PERIOD = Period(datetime(2025, 8, 11), datetime(2025, 9, 11))

_OUTCOME_COLUMNS = ("request_seq", "accepted", "error_code", "reason", "booking_id")


def _run_command(
    spark: SparkSession,
    folder: str,
    command: Command,
    log_table: str = "service_requests",
) -> CommandResult:
    return apply_requests(
        create_scratch_store(spark, folder, SERVICE_TABLES),
        command,
        Exports(spark, folder)[log_table],
    )


def admit_service_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and apply the booking requests and return the outcome of each."""
    return _run_command(spark, folder, bookings.ADMIT_SERVICE_BOOKINGS).verdicts.select(
        *_OUTCOME_COLUMNS
    )


def cancel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the cancellation requests and return the outcome of each, with the stored reason and update time."""
    stored_columns = aliased_columns(
        cancellation_reason=f"IF(accepted, {REQUESTED_REASON}, NULL)",
        updated_at="IF(accepted, request_ts, NULL)",
    )
    return _run_command(spark, folder, CANCEL_BOOKINGS).verdicts.select(
        *_OUTCOME_COLUMNS, *stored_columns
    )


def upsert_members(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the upserts and return the full members table."""
    return _run_command(spark, folder, UPSERT_MEMBERS).tables["service_members"]


def upsert_deactivation_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the upserts and return the bookings cancelled by the resulting deactivations."""
    return _run_command(spark, folder, UPSERT_MEMBERS).tables[CANCELLATIONS]


def cancel_on_deactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the status changes and return the full bookings table."""
    return _run_command(spark, folder, CHANGE_MEMBER_STATUS).tables["service_bookings"]


def replay_service_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all request types together and return the outcome of each, with its booking and member IDs."""
    return _run_command(spark, folder, REPLAY_SERVICE_LOG).verdicts.select(
        "kind", *_OUTCOME_COLUMNS, "member_id"
    )


def apply_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the line item changes and return the outcome of each, with the resulting item."""
    results = _run_command(
        spark, folder, APPLY_ITEM_CHANGES, "service_item_changes"
    ).verdicts
    return results.select(
        "request_seq", "accepted", "error_code", "reason", "booking_item_id", "item.*"
    )


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Close the books, apply the line item changes, and return a breakdown of the resulting revenue changes."""
    store = close_books(create_scratch_store(spark, folder, SERVICE_TABLES))
    result = apply_requests(
        store, APPLY_ITEM_CHANGES, Exports(spark, folder)["service_item_changes"]
    )
    return restate_revenue(result.tables)[RESTATEMENT]


def member_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the member's stored open bookings that overlap each booking request."""
    tables = Exports(spark, folder)
    return bookings.member_conflicts(
        tables, deduplicate_requests(tables["service_requests"], "BOOK")
    )


def booking_overview(spark: SparkSession, folder: str) -> DataFrame:
    """List every booking with its member and total."""
    return views.booking_overview(Exports(spark, folder))


def member_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every member's lifetime spend and segment."""
    return views.member_value(Exports(spark, folder))


def segment_monthly_revenue(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Aggregate revenue by month and member segment."""
    return views.segment_monthly_revenue(Exports(spark, folder), as_of)


def upcoming_daily_load(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Aggregate open bookings by day for the next 14 days."""
    return views.upcoming_daily_load(Exports(spark, folder), as_of)


def service_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate and rank the monthly sales of each service."""
    return sales.service_revenue(Exports(spark, folder))


def service_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the services that are frequently booked together."""
    return sales.service_bundles(Exports(spark, folder))


def approx_booking_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of booking value for each month."""
    return sales.approx_booking_value_quantiles(Exports(spark, folder))


def segment_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Find the booking with which each member reached each segment."""
    return loyalty.segment_milestones(Exports(spark, folder))


def member_cohort_retention(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Compute cohort retention by month of first visit."""
    return loyalty.member_cohort_retention(Exports(spark, folder), as_of)


def member_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the accounts that belong to the same person or household."""
    return loyalty.member_identity_groups(Exports(spark, folder))


def peak_service_load(spark: SparkSession, folder: str) -> DataFrame:
    """Find the time of peak load for each day."""
    return load.peak_service_load(Exports(spark, folder))


def approx_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active members in the trailing 30-day window for each day."""
    return load.approx_active_members(Exports(spark, folder))
