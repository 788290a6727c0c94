"""Entry points for the rooms jobs. Each reads an export folder; any writes go to a new folder in shared scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import aliased_columns
from stayline.functions.times import Period, timestamp_literal
from stayline.plans.requests import (
    CommandResult,
    Command,
    apply_requests,
    deduplicate_requests,
)
from stayline.rooms import (
    availability,
    best_revenue,
    finance,
    history,
    lead_times,
    reassign,
    refresh,
    views,
)
from stayline.rooms.bookings import CREATE_BOOKINGS
from stayline.rooms.payments import ADD_PAYMENTS, PAYMENT_VALUES
from stayline.rooms.replay import REPLAY_ROOM_LOGS
from stayline.schema import ROOM_TABLES
from stayline.session import new_scratch_path
from stayline.sources.exports import REPORT_DATE, Exports
from stayline.sources.store import create_scratch_store

OCCUPANCY_PERIOD = Period(datetime(2025, 9, 1), datetime(2025, 9, 30))
PACE_START_DATE = datetime(2024, 1, 1)
LAST_QUARTER_END = datetime(2025, 7, 1)
LAST_LTV_LOAD = datetime(2025, 8, 1)

_OUTCOME_COLUMNS = ("request_seq", "accepted", "error_code", "reason", "booking_id")


def _run_command(
    spark: SparkSession, folder: str, command: Command, *log_names: str
) -> CommandResult:
    exports = Exports(spark, folder)
    return apply_requests(
        create_scratch_store(spark, folder, ROOM_TABLES),
        command,
        *(exports[log_name] for log_name in log_names),
    )


def create_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Process the booking requests and return the outcome of each."""
    return _run_command(
        spark, folder, CREATE_BOOKINGS, "room_requests"
    ).verdicts.select(*_OUTCOME_COLUMNS)


def add_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Process the payment requests and return the outcome and stored values of each."""
    stored_columns = aliased_columns(
        **{
            name: f"IF(accepted, {value}, NULL)"
            for name, value in PAYMENT_VALUES.items()
        }
    )
    return _run_command(spark, folder, ADD_PAYMENTS, "room_requests").verdicts.select(
        *_OUTCOME_COLUMNS, "payment_id", *stored_columns
    )


def replay_room_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the request and change logs together and return the outcome and allocated IDs of each request."""
    outcomes = _run_command(
        spark, folder, REPLAY_ROOM_LOGS, "room_requests", "room_changes"
    ).verdicts
    return outcomes.select("kind", "op", *_OUTCOME_COLUMNS, "payment_id", "audit_id")


def room_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the existing bookings that conflict with each booking request."""
    tables = Exports(spark, folder)
    return availability.room_conflicts(
        tables, deduplicate_requests(tables["room_requests"], "BOOK")
    )


def room_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest an alternative room for each booking request whose room is unavailable."""
    tables = Exports(spark, folder)
    return availability.room_alternatives(
        tables, deduplicate_requests(tables["room_requests"], "BOOK")
    )


def turned_away_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the booking requests whose room is unavailable."""
    tables = Exports(spark, folder)
    return availability.turned_away_demand(
        tables, deduplicate_requests(tables["room_requests"], "BOOK")
    )


def best_revenue_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Select the booking requests that maximize revenue and compare with first-come, first-served admission."""
    tables = Exports(spark, folder)
    return best_revenue.best_revenue_admission(
        tables, deduplicate_requests(tables["room_requests"], "BOOK")
    )


def room_free_gaps(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """List the free intervals of every room in the next 30 days."""
    return availability.room_free_gaps(Exports(spark, folder), as_of)


def double_booked_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping bookings for the same room."""
    return availability.double_booked_rooms(Exports(spark, folder))


def reassign_double_bookings(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Propose a new room for each booking displaced by an earlier one."""
    return reassign.reassign_double_bookings(Exports(spark, folder), as_of)


def member_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every member's lifetime value."""
    return views.member_ltv(Exports(spark, folder))


def top_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the top ten members by lifetime revenue."""
    return views.top_members(Exports(spark, folder))


def refresh_member_ltv(
    spark: SparkSession, folder: str, last_load: datetime = LAST_LTV_LOAD
) -> DataFrame:
    """Store lifetime values as of the last load, merge newer rows incrementally and list the members that changed."""
    tables = Exports(spark, folder)
    bookings = tables["room_bookings"]
    payments = tables["room_payments"]
    is_old_booking, is_old_payment = (
        f"({ts_column} < {timestamp_literal(last_load)})"
        for ts_column in ("created_at", "paid_date")
    )
    old_snapshot = refresh.merge_into_ltv(
        create_scratch_store(spark),
        1,
        bookings.filter(is_old_booking),
        payments.filter(is_old_payment),
    )
    new_snapshot = refresh.merge_into_ltv(
        old_snapshot,
        2,
        bookings.filter(f"{is_old_booking} IS NOT TRUE"),
        payments.filter(f"{is_old_payment} IS NOT TRUE"),
    )
    return refresh.find_ltv_changes(old_snapshot, new_snapshot, tables["room_members"])


def room_type_outlook(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Sum the next 30 days' nights and revenue per room type."""
    return views.room_type_outlook(Exports(spark, folder), as_of)


def room_type_occupancy(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Compute the next 30 days' occupancy per room type."""
    return views.room_type_occupancy(Exports(spark, folder), as_of)


def room_booked_nights(
    spark: SparkSession, folder: str, period: Period = OCCUPANCY_PERIOD
) -> DataFrame:
    """Sum every room's booked nights in a period."""
    return views.room_booked_nights(Exports(spark, folder), period)


def period_occupancy(
    spark: SparkSession, folder: str, period: Period = OCCUPANCY_PERIOD
) -> DataFrame:
    """Compute a period's occupancy per room type."""
    return views.period_occupancy(Exports(spark, folder), period)


def daily_room_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occupancy, revenue and average rate per room type and day."""
    return finance.daily_room_performance(Exports(spark, folder))


def booking_balances(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """List the underpaid and overpaid bookings."""
    return finance.booking_balances(Exports(spark, folder), as_of)


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """List likely duplicate payments."""
    return finance.duplicate_payments(Exports(spark, folder))


def payment_method_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments by month and method."""
    return finance.payment_method_totals(Exports(spark, folder))


def booking_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the version history of every booking."""
    return history.publish_booking_history(
        create_scratch_store(spark, folder, ROOM_TABLES)
    )[history.BOOKING_HISTORY]


def bookings_as_of(
    spark: SparkSession, folder: str, moment: datetime = LAST_QUARTER_END
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of the bookings."""
    return history.bookings_as_of(Exports(spark, folder), moment)


def booking_pace(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Reconstruct the 30-day outlook as of the start of each month."""
    return history.booking_pace(Exports(spark, folder), PACE_START_DATE, as_of)


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check the audit trail for internal consistency and reconcile it with the bookings table."""
    return history.audit_reconciliation(Exports(spark, folder))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of booking lead time."""
    return lead_times.approx_lead_time_quantiles(Exports(spark, folder))
