"""Dry-run payment and cancellation requests to list those that violate a business rule."""

from pyspark.sql import DataFrame

from stayline.errors import (
    COLUMN_RULES,
    ROOM_ERRORS,
    SERVICE_ERRORS,
    raise_first_rejection,
    with_error_columns,
)
from stayline.functions.sql import is_in
from stayline.operators.joins import union_by_name
from stayline.plans.requests import deduplicate_requests
from stayline.rooms.payments import validate_payments
from stayline.schema import Tables
from stayline.services.cancellations import validate_cancellations
from stayline.sources.store import Snapshot, Update

REJECTED_REQUESTS = "rejected_requests"


def rejected_requests(
    tables: Tables, room_requests: DataFrame, service_requests: DataFrame
) -> DataFrame:
    """Return rejected requests with error code and message, excluding those that only violate a column constraint."""
    validated_dfs = [
        with_error_columns(
            validate_payments(tables, deduplicate_requests(room_requests, "PAY")),
            ROOM_ERRORS,
        ),
        with_error_columns(
            validate_cancellations(
                tables, deduplicate_requests(service_requests, "CANCEL")
            ),
            SERVICE_ERRORS,
        ),
    ]
    rejected_df = union_by_name(validated_dfs).filter(
        f"NOT {is_in('reason', COLUMN_RULES)}"
    )
    return rejected_df.select(
        "kind", "request_seq", "booking_id", "error_code", "reason", "message"
    )


def publish_rejects(
    store: Snapshot, rejected_df: DataFrame, strict: bool = False
) -> Snapshot:
    """Overwrite the rejected requests table. With ``strict``, raise the earliest rejection, if any, before writing."""
    if strict:
        raise_first_rejection(rejected_df)
    return store.commit(Update(replace={REJECTED_REQUESTS: rejected_df}))
