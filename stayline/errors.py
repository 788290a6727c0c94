"""Error codes and messages for rejected requests. Callers of both systems rely on them.

Codes are reused within and across the systems, so a failure is identified by its request kind and reason.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, quote

ErrorCatalog = Mapping[str, Mapping[str, tuple[int | None, str]]]

COLUMN_RULES = {
    "missing_value": (-1400, "A required value is missing."),
    "too_large": (-1438, "A number is too large for its column."),
    "too_long": (-12899, "A text is too long for its column."),
    "not_listed": (-2290, "A value is not among those allowed."),
    "out_of_range": (-2290, "A number is outside its range."),
    "no_parent": (-2291, "The row refers to a parent that does not exist."),
    "repeated_key": (-1, "The key is already in use."),
}

ROOM_ERRORS: ErrorCatalog = {
    "BOOK": {
        "member_not_active": (-20001, "Member is not ACTIVE."),
        "over_capacity": (-20002, "Guest count exceeds room capacity."),
        "bad_interval": (-20003, "End date must be after start date."),
        "room_unavailable": (-20004, "Room is not available for the requested period."),
        "member_not_found": (-20005, "Member or Room not found."),
        "room_not_found": (-20005, "Member or Room not found."),
    },
    "PAY": {
        "negative_amount": (-20006, "Amount cannot be negative."),
        "booking_cancelled": (-20007, "Cannot add payment to a CANCELLED booking."),
        "booking_not_found": (-20008, "Booking does not exist."),
    },
    "WRITE": {
        "bad_interval": (-20010, "End date must be after start date."),
        "over_capacity": (-20011, "Guest count exceeds room capacity."),
        "room_not_found": (-1403, "The room does not exist."),
        "booking_not_found": (-1403, "The booking does not exist."),
        "has_payments": (-2292, "A booking with payments cannot be deleted."),
        "unknown_operation": (-900, "The operation must be INSERT, UPDATE or DELETE."),
    },
}

SERVICE_ERRORS: ErrorCatalog = {
    "BOOK": {
        "bad_interval": (-20001, "Booking start_time must be before end_time."),
        "member_not_active": (
            -20001,
            "Inactive/Suspended member cannot hold active bookings.",
        ),
        "member_overlap": (
            -20001,
            "Overlapping booking for the same member is not allowed.",
        ),
        "member_not_found": (-20006, "Member does not exist for the booking."),
    },
    "UPSERT": {
        "duplicate_email": (-20002, "A member with the same email already exists."),
    },
    "CANCEL": {
        "already_cancelled": (-20003, "Booking is already cancelled."),
        "already_completed": (-20003, "Completed bookings cannot be cancelled."),
        "already_started": (-20003, "Past/ongoing bookings cannot be cancelled."),
        "booking_not_found": (-20004, "Booking not found."),
    },
    "STATUS": {
        "member_not_found": (-1403, "The member does not exist."),
    },
    "ITEM": {
        "unknown_op": (None, "The operation must be INSERT, UPDATE or DELETE."),
        "item_not_found": (None, "The item does not exist."),
    },
}

INVALID_PERIOD_ERROR = (-20020, "Report period end_date must be after start_date.")


class RuleError(ValueError):
    """A business rule violation that fails the job."""

    def __init__(self, code: int | None, message: str):
        super().__init__(f"{code}: {message}" if code else message)
        self.code = code
        self.message = message


def with_error_columns(results_df: DataFrame, catalog: ErrorCatalog) -> DataFrame:
    """Add ``accepted``, ``error_code`` and ``message`` to requests that have a ``kind`` and a ``reason``."""

    def build_lookup_expr(rules: Mapping[str, tuple[int | None, str]]) -> str:
        entries = (
            f"'{name}', struct(int({code or 'NULL'}), {quote(text)})"
            for name, (code, text) in rules.items()
        )
        return f"map({', '.join(entries)})[reason]"

    kind_branches = " ".join(
        f"WHEN '{kind}' THEN {build_lookup_expr(rules)}"
        for kind, rules in catalog.items()
    )
    error_expr = (
        f"coalesce(CASE kind {kind_branches} END, {build_lookup_expr(COLUMN_RULES)})"
    )
    return results_df.withColumns(
        columns(
            accepted="reason IS NULL",
            error_code=f"{error_expr}.col1",
            message=f"{error_expr}.col2",
        )
    )


def raise_first_rejection(rejected_df: DataFrame) -> None:
    """Raise ``RuleError`` with the code and message of the earliest rejected request, if there is one."""
    first_rejection = rejected_df.orderBy("request_seq", "kind").first()
    if first_rejection:
        raise RuleError(first_rejection.error_code, first_rejection.message)
