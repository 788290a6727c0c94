"""Find stored rows that violate the current business rules."""

from datetime import datetime

from pyspark.sql import DataFrame

from stayline.functions.times import timestamp_literal
from stayline.operators.intervals import count_overlaps
from stayline.operators.joins import attach, union_by_name
from stayline.rooms.changes import with_capacity
from stayline.schema import (
    IS_OPEN,
    ROOM_BOOKINGS,
    ROOM_PAYMENTS,
    SERVICE_BOOKINGS,
    SERVICE_ITEMS,
    SLOT_COLUMNS,
    Table,
    Tables,
)


def stored_rule_breaches(tables: Tables, as_of: datetime) -> DataFrame:
    """Return one row per record and violated rule: foreign keys, date ranges, capacity, member status and overlaps."""
    room_members = tables["room_members"].selectExpr(
        "member_id", "true AS member_known"
    )
    room_bookings = attach(
        with_capacity(tables["room_bookings"], tables["rooms"]),
        room_members,
        "member_id",
    )
    service_members = tables["service_members"].selectExpr(
        "member_id", "status AS member_status"
    )
    service_bookings = attach(tables["service_bookings"], service_members, "member_id")
    slots = (
        tables["service_bookings"]
        .filter(IS_OPEN)
        .select("booking_id", "member_id", *SLOT_COLUMNS)
    )
    return union_by_name(
        [
            _find_violations(
                ROOM_BOOKINGS,
                room_bookings,
                member_not_found="member_known IS NULL",
                room_not_found="capacity IS NULL",
                bad_interval="end_date <= start_date",
                over_capacity="num_guests > capacity",
            ),
            _find_violations(
                SERVICE_BOOKINGS,
                service_bookings,
                member_not_found="member_status IS NULL",
                bad_interval="start_time >= end_time",
                member_not_active=f"{IS_OPEN} AND start_time > {timestamp_literal(as_of)} AND member_status <> 'ACTIVE'",
            ),
            # Exclude the self-match: a booking overlaps itself unless its interval is empty or reversed.
            _find_violations(
                SERVICE_BOOKINGS,
                count_overlaps(slots, slots, "member_id", *SLOT_COLUMNS),
                member_overlap="overlap_count > int(start_time < end_time)",
            ),
            _find_orphans(ROOM_PAYMENTS, ROOM_BOOKINGS, tables),
            _find_orphans(SERVICE_ITEMS, SERVICE_BOOKINGS, tables),
        ]
    )


def _find_orphans(child: Table, parent: Table, tables: Tables) -> DataFrame:
    orphans_df = attach(
        tables[child.name],
        tables[parent.name].select(parent.key),
        parent.key,
        "left_anti",
    )
    return _find_violations(child, orphans_df, booking_not_found="true")


def _find_violations(table: Table, df: DataFrame, **rules: str) -> DataFrame:
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)" for reason, condition in rules.items()
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS row_key",
        f"explode(array({reason_exprs})) AS reason",
    ).filter("reason IS NOT NULL")
