"""Member upserts and status changes. Setting a member to INACTIVE cancels their future open bookings."""

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, first_true_name, aliased_columns
from stayline.operators.claims import find_blocked_claims, build_claims, holds
from stayline.operators.ids import fill_missing_ids
from stayline.operators.joins import attach, upsert_rows
from stayline.operators.lineage import checkpoint, checkpoint_with_count
from stayline.operators.ordered import Ordering, over_preceding
from stayline.plans.requests import SERVICE_SYSTEM, Command, Decision
from stayline.schema import IS_OPEN, SERVICE_MEMBER_IDS, SERVICE_MEMBERS, Tables
from stayline.services.cancellations import cascade_deactivations, record_cancellations
from stayline.sources.store import Update

# Predicate on validated requests. Suspending a member or inserting one as INACTIVE does not cancel bookings.
IS_DEACTIVATION = "reason IS NULL AND status = 'INACTIVE' AND old_status <> 'INACTIVE'"

_DETAIL_COLUMNS = ("email", "full_name", "phone")


def validate_upserts(
    members: DataFrame, requests: DataFrame, last_id: int
) -> tuple[DataFrame, int]:
    """Add a rejection ``reason`` to invalid upserts and assign new member IDs. Also return the ID high-water mark.

    Requests cannot be deduplicated to the latest per member: one request can release an email that the next claims.
    """
    normalized_details = {name: f"nullif({name}, '')" for name in _DETAIL_COLUMNS}
    rejection_reason = first_true_name(
        missing_value=SERVICE_MEMBERS.missing(*_DETAIL_COLUMNS),
        too_long=SERVICE_MEMBERS.too_long(*_DETAIL_COLUMNS),
        not_listed=SERVICE_MEMBERS.not_listed(),
    )
    cleaned = requests.withColumns(
        columns(**normalized_details, status="coalesce(nullif(status, ''), 'ACTIVE')")
    )
    prechecked = checkpoint(cleaned.withColumns(columns(reason=rejection_reason)))

    email_claims = build_claims(
        prechecked.filter("reason IS NULL"), "request_seq", "email", owner="member_id"
    )
    email_conflicts = find_blocked_claims(
        email_claims, holds(members, "email", owner="member_id"), tied_by="owner"
    )
    results = (
        prechecked.join(
            email_conflicts.selectExpr(
                "seq AS request_seq", "'duplicate_email' AS taken"
            ),
            "request_seq",
            "left",
        )
        .withColumns(columns(reason="coalesce(reason, taken)"))
        .drop("taken")
    )
    return fill_missing_ids(
        results, "member_id", "request_seq", "reason IS NULL", last_id
    )


def track_member_status(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Track each member's status across validated upserts and unvalidated status changes, in request order.

    Sets the rejection ``reason`` on invalid status changes. Adds the member's ``old_status`` and the
    ``effect`` (inserted or updated; null if rejected) to every request.
    """
    stored_statuses = members.selectExpr("member_id", "status AS stored_status")
    rows, row_count = checkpoint_with_count(
        attach(requests, stored_statuses, "member_id")
    )
    ordering = Ordering(rows, ["member_id"], ["request_seq"], row_count)

    rows = ordering.scan(
        rows, saved=over_preceding("max", "kind = 'UPSERT' AND reason IS NULL")
    )
    rejection_reason = first_true_name(
        member_not_found="stored_status IS NULL AND saved IS NOT TRUE",
        missing_value="nullif(status, '') IS NULL",
        not_listed=SERVICE_MEMBERS.not_listed(),
    )
    rows = rows.withColumns(
        columns(reason=f"IF(kind = 'STATUS', {rejection_reason}, reason)")
    )
    rows = ordering.scan(
        rows, last_status=over_preceding("last", "IF(reason IS NULL, status, NULL)")
    )
    old_status = "coalesce(last_status, stored_status)"
    effect = f"IF(reason IS NULL, nvl2({old_status}, 'updated', 'inserted'), NULL)"
    return checkpoint(
        rows.select(
            *requests.columns, *aliased_columns(old_status=old_status, effect=effect)
        )
    )


def apply_member_writes(members: DataFrame, results: DataFrame) -> DataFrame:
    """Return the members after applying the accepted requests. An upsert without a phone clears the stored one."""
    details = f"struct({', '.join(_DETAIL_COLUMNS)})"
    stored = members.selectExpr(
        "member_id", f"{details} AS details", "status", "created_at", "updated_at"
    )
    write_columns = aliased_columns(
        details=f"IF(kind = 'UPSERT', {details}, NULL)", updated_at="request_ts"
    )
    writes = results.filter("reason IS NULL").select(
        "request_seq", "member_id", "status", *write_columns
    )
    return upsert_rows(stored, writes, "request_seq", created_at="updated_at").select(
        "member_id", "details.*", "status", "created_at", "updated_at"
    )


def upsert_members(
    tables: Tables, requests: DataFrame, service_member_ids: int
) -> Decision:
    """Upsert members in request order, enforcing unique emails. A missing status reactivates the member."""
    results, last_id = validate_upserts(
        tables["service_members"], requests, service_member_ids
    )
    return _with_cascaded_cancellations(
        tables, results, Update(marks={SERVICE_MEMBER_IDS.name: last_id})
    )


def change_member_status(tables: Tables, requests: DataFrame) -> Decision:
    """Update the status of existing members. Reactivation does not restore cancelled bookings."""
    return _with_cascaded_cancellations(
        tables, requests.withColumns(columns(reason="string(NULL)")), Update()
    )


def _with_cascaded_cancellations(
    tables: Tables, requests: DataFrame, update: Update
) -> Decision:
    members = tables["service_members"]
    open_bookings = tables["service_bookings"].filter(IS_OPEN)
    results = track_member_status(members, requests)
    cancellations = checkpoint(
        cascade_deactivations(open_bookings, results.filter(IS_DEACTIVATION))
    )
    update |= Update(merge={"service_members": apply_member_writes(members, results)})
    return Decision(
        results, update | record_cancellations(open_bookings, cancellations)
    )


UPSERT_MEMBERS = Command(
    SERVICE_SYSTEM,
    ("UPSERT",),
    upsert_members,
    reads={
        "service_members": ["member_id", "email"],
        "service_bookings": ["member_id"],
    },
    counters={SERVICE_MEMBER_IDS: "member_id"},
)
CHANGE_MEMBER_STATUS = Command(
    SERVICE_SYSTEM,
    ("STATUS",),
    change_member_status,
    reads={"service_members": ["member_id"], "service_bookings": ["member_id"]},
)
