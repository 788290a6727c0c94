"""Booking history from the audit trail. Rows are ordered by ``audit_id``; timestamps may be null or out of order."""

from datetime import datetime

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, aliased_columns, is_in
from stayline.functions.times import (
    seconds_to_days,
    start_of_day,
    seconds_between,
    timestamp_literal,
)
from stayline.operators.ordered import (
    Ordering,
    over_following,
    over_preceding,
    cumulative,
)
from stayline.schema import HOLDING_STATUSES, Tables
from stayline.sources.store import Snapshot, Update

BOOKING_HISTORY = "room_booking_history"

# Matches audit rows that leave the booking holding a room for a non-empty interval.
HOLDS_ROOM_AFTER_CHANGE = f"action <> 'DELETE' AND {is_in('new_status', HOLDING_STATUSES)} AND new_end_date > new_start_date"


def _row_image_struct(prefix: str) -> str:
    return f"struct({prefix}status AS status, {prefix}start_date AS start_date, {prefix}end_date AS end_date)"


def booking_history(tables: Tables) -> DataFrame:
    """Build the SCD Type 2 history of each booking, skipping no-op changes. ``valid_from`` never decreases."""
    changes = (
        tables["room_audit"]
        .filter("action IN ('INSERT', 'UPDATE', 'DELETE')")
        .selectExpr(
            "booking_id",
            "audit_id",
            "action_ts",
            f"IF(action = 'DELETE', NULL, {_row_image_struct('new_')}) AS state",
        )
    )
    ordering = Ordering(changes, ["booking_id"], ["audit_id"])
    with_valid_from = ordering.scan(
        changes,
        valid_from=cumulative("max", "action_ts"),
        previous=over_preceding("last", "struct(state)"),
    )
    versions = ordering.scan(
        with_valid_from.filter("previous IS NULL OR NOT previous.state <=> state"),
        version_no=cumulative("sum", "nvl2(state, 1, 0)"),
        following=over_following("last", "struct(valid_from)"),
    )
    return versions.filter("state IS NOT NULL").selectExpr(
        "booking_id",
        "int(version_no) AS version_no",
        "audit_id",
        "state.*",
        "valid_from",
        "following.valid_from AS valid_to",
        "following IS NULL AS is_current",
    )


def publish_booking_history(store: Snapshot) -> Snapshot:
    """Rebuild the store's history table from its audit trail and overwrite it."""
    return store.commit(Update(replace={BOOKING_HISTORY: booking_history(store)}))


def bookings_as_of(tables: Tables, as_of: datetime) -> DataFrame:
    """Return the version of each booking that was valid at ``as_of``. A null ``valid_from`` is treated as unbounded."""
    as_of_literal = timestamp_literal(as_of)
    is_valid = f"(valid_from <= {as_of_literal}) IS NOT FALSE AND (is_current OR valid_to > {as_of_literal})"
    return (
        booking_history(tables)
        .filter(is_valid)
        .select("booking_id", "status", "start_date", "end_date")
    )


def booking_pace(
    tables: Tables, since: datetime, as_of: datetime, days: int = 30
) -> DataFrame:
    """Count bookings for the next ``days`` days as of each month start, and how many were later cancelled or deleted."""
    num_months = (as_of.year - since.year) * 12 + as_of.month - since.month + 1
    first_of_month = f"add_months(DATE '{since.date().replace(day=1)}', month_no)"
    # A change first appears in the next month's snapshot, so only the latest row per booking and month is needed.
    first_snapshot_month = (
        f"(year(action_ts) - {since.year}) * 12 + month(action_ts) - {since.month} + 1"
    )
    state_struct = "struct(audit_id, action, new_status, new_start_date, new_end_date)"
    monthly_states = (
        tables["room_audit"]
        .filter("action_ts IS NOT NULL")
        .groupBy(
            "booking_id",
            *aliased_columns(
                first_seen=f"least(greatest({first_snapshot_month}, 0), {num_months})"
            ),
        )
        .agg(*aliased_columns(state=f"max({state_struct})"))
    )
    booking_window = "OVER (PARTITION BY booking_id ORDER BY first_seen)"
    overlap_seconds = seconds_between(
        f"greatest(new_start_date, {start_of_day(first_of_month)})",
        f"least(new_end_date, {start_of_day(f'{first_of_month} + {days:d}')})",
    )
    monthly_totals = (
        monthly_states.selectExpr(
            "first_seen",
            f"lead(first_seen, 1, {num_months}) {booking_window} AS replaced",
            f"max(state) {booking_window} AS state",
            "max(state) OVER (PARTITION BY booking_id) AS final",
        )
        .select("first_seen", "replaced", "final", "state.*")
        .filter(f"first_seen < replaced AND {HOLDS_ROOM_AFTER_CHANGE}")
        .withColumns(columns(month_no="explode(sequence(first_seen, replaced - 1))"))
        .filter(f"{overlap_seconds} > 0")
        .groupBy("month_no")
        .agg(
            *aliased_columns(
                bookings="count(*)",
                seconds=f"sum({overlap_seconds})",
                lost="count_if(final.action = 'DELETE' OR final.new_status = 'CANCELLED')",
            )
        )
    )
    calendar = monthly_states.sparkSession.range(
        num_months, numPartitions=1
    ).selectExpr("int(id) AS month_no")
    return calendar.join(monthly_totals, "month_no", "left").selectExpr(
        f"{first_of_month} AS as_of_date",
        "coalesce(bookings, 0) AS num_bookings",
        f"{seconds_to_days('coalesce(seconds, 0)')} AS booked_nights",
        "coalesce(lost, 0) AS later_cancelled",
    )


def audit_reconciliation(tables: Tables) -> DataFrame:
    """Report bookings whose audit trail is missing, broken or inconsistent with the stored row."""
    audit = tables["room_audit"]
    audit_summaries = (
        Ordering(audit, ["booking_id"], ["audit_id"])
        .scan(audit, previous=over_preceding("last", _row_image_struct("new_")))
        .groupBy("booking_id")
        .agg(
            *aliased_columns(
                head="min(struct(audit_id, action))",
                tail=f"max(struct(audit_id, action = 'DELETE' AS deleted, {_row_image_struct('new_')} AS image))",
                first_break=f"min(audit_id) FILTER (WHERE previous <> {_row_image_struct('old_')})",
            )
        )
    )
    checks = {
        "no_trail": ("head IS NULL", "bigint(NULL)"),
        "no_insert": ("head.action <> 'INSERT'", "head.audit_id"),
        "broken_chain": ("first_break IS NOT NULL", "first_break"),
        "missing_booking": ("stored IS NULL AND NOT tail.deleted", "tail.audit_id"),
        "deleted_but_stored": ("stored IS NOT NULL AND tail.deleted", "tail.audit_id"),
        "stale_trail": ("NOT tail.deleted AND stored <> tail.image", "tail.audit_id"),
    }
    stack_args = ", ".join(
        f"'{name}', {condition}, {audit_id_expr}"
        for name, (condition, audit_id_expr) in checks.items()
    )
    return (
        audit_summaries.join(
            tables["room_bookings"].selectExpr(
                "booking_id", f"{_row_image_struct('')} AS stored"
            ),
            "booking_id",
            "full",
        )
        .selectExpr(
            "booking_id",
            f"stack({len(checks)}, {stack_args}) AS (finding, applies, audit_id)",
        )
        .filter("applies")
        .drop("applies")
    )
