"""Table schemas for the room and service systems: columns, types, defaults and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayline.functions.sql import any_of, is_in

Tables = Mapping[str, DataFrame]

# Placeholder defaults, resolved to the timestamp and user of the job that loads the row.
NOW = "<now>"
USER = "<user>"

MEMBERSHIP_LEVELS = ("STANDARD", "SILVER", "GOLD", "PLATINUM")
ROOM_TYPES = ("STANDARD", "DELUXE", "SUITE")

# Interval columns for room bookings and service bookings, respectively. The end is exclusive.
STAY_COLUMNS = ("start_date", "end_date")
SLOT_COLUMNS = ("start_time", "end_time")

# Room booking statuses that reserve the room and block overlapping bookings.
HOLDING_STATUSES = ("CONFIRMED", "CHECKED_IN")
IS_HOLDING = is_in("status", HOLDING_STATUSES)
# Open service bookings reserve the member's time slot; billable ones count as revenue.
IS_OPEN = is_in("status", ("PENDING", "CONFIRMED"))
IS_BILLABLE = is_in("status", ("CONFIRMED", "COMPLETED"))


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is in UTF-8 bytes for text and digits before the decimal point for numbers."""

    name: str
    kind: str
    type: str
    width: int | None = None
    scale: int = 0
    required: bool = False
    default: str | None = None
    allowed: tuple[str, ...] = ()
    bounds: str | None = None
    unique: bool = False
    parent: str | None = None


def id_field(name: str, **rules) -> Field:
    return Field(name, "id", "BIGINT", **rules)


def text(name: str, width: int | None = None, **rules) -> Field:
    return Field(name, "text", "STRING", width, **rules)


def number(name: str, precision: int, scale: int = 0, **rules) -> Field:
    sql_type = f"DECIMAL({precision}, {scale})" if scale else "INT"
    return Field(name, "number", sql_type, precision - scale, scale, **rules)


def moment(name: str, **rules) -> Field:
    return Field(name, "time", "TIMESTAMP_NTZ", **rules)


@dataclass(frozen=True)
class Table:
    """A table schema. The first field is the primary key, and ``lookup`` lists the clustering columns.

    Each constraint method returns a SQL predicate that is true when a typed row violates the constraint in
    any of the given columns (all columns by default). Nulls violate only ``missing``.
    """

    name: str
    fields: tuple[Field, ...]
    lookup: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def scattered_keys(self) -> list[str]:
        """Unique key columns that are not the leading clustering column."""
        return [
            field.name
            for field in self.fields
            if field.unique or (self.lookup and field.name == self.key)
        ]

    def missing(self, *column_names: str) -> str:
        return any_of(
            f"{f.name} IS NULL" for f in self._pick(column_names) if f.required
        )

    def too_long(self, *column_names: str) -> str:
        return any_of(
            f"octet_length({f.name}) > {f.width}"
            for f in self._pick(column_names)
            if f.kind == "text"
        )

    def not_listed(self, *column_names: str) -> str:
        return any_of(
            f"NOT {is_in(f.name, f.allowed)}"
            for f in self._pick(column_names)
            if f.allowed
        )

    def out_of_range(self, *column_names: str) -> str:
        return any_of(
            f"NOT {f.name} {f.bounds}" for f in self._pick(column_names) if f.bounds
        )

    def _pick(self, column_names: tuple[str, ...]) -> list[Field]:
        return [
            self.fields[self.columns.index(name)]
            for name in column_names or self.columns
        ]


@dataclass(frozen=True)
class IdSequence:
    """A surrogate key sequence for a set of tables. It continues from their maximum key, or ``floor`` if higher."""

    name: str
    tables: tuple[Table, ...]
    floor: int | None = None


ROOM_MEMBERS = Table(
    "room_members",
    (
        id_field("member_id", required=True),
        text("full_name", 100, required=True),
        text("email", 255, required=True, unique=True),
        text("membership_level", 20, default="STANDARD", allowed=MEMBERSHIP_LEVELS),
        text("status", 20, default="ACTIVE", allowed=("ACTIVE", "INACTIVE")),
        moment("created_at", default=NOW),
    ),
)
ROOMS = Table(
    "rooms",
    (
        id_field("room_id", required=True),
        text("room_number", 10, required=True, unique=True),
        text("room_type", 20, required=True, allowed=ROOM_TYPES),
        number("capacity", 2, required=True, bounds="BETWEEN 1 AND 10"),
        number("base_rate", 10, 2, required=True, default="0"),
        text(
            "status",
            20,
            default="AVAILABLE",
            allowed=("AVAILABLE", "MAINTENANCE", "UNAVAILABLE"),
        ),
    ),
)
ROOM_BOOKINGS = Table(
    "room_bookings",
    (
        id_field("booking_id", required=True),
        id_field("member_id", required=True, parent="room_members"),
        id_field("room_id", required=True, parent="rooms"),
        moment("start_date", required=True),
        moment("end_date", required=True),
        number("num_guests", 2, required=True, default="1", bounds="BETWEEN 1 AND 10"),
        text(
            "status",
            20,
            default="CONFIRMED",
            allowed=(*HOLDING_STATUSES, "CHECKED_OUT", "CANCELLED"),
        ),
        text("cancel_reason", 200),
        moment("created_at", default=NOW),
    ),
    lookup=("room_id", "start_date", "end_date"),
)
ROOM_PAYMENTS = Table(
    "room_payments",
    (
        id_field("payment_id", required=True),
        id_field("booking_id", required=True, parent="room_bookings"),
        number("amount", 10, 2, required=True, bounds=">= 0"),
        moment("paid_date", default=NOW),
        text(
            "method",
            20,
            default="CARD",
            allowed=("CARD", "CASH", "TRANSFER", "VOUCHER"),
        ),
        text("note", 200),
    ),
    lookup=("booking_id",),
)
ROOM_AUDIT = Table(
    "room_audit",
    (
        id_field("audit_id", required=True),
        id_field("booking_id", required=True),
        text("action", 10, required=True),
        moment("action_ts", default=NOW),
        text("action_user", 128, default=USER),
        text("old_status", 20),
        text("new_status", 20),
        moment("old_start_date"),
        moment("old_end_date"),
        moment("new_start_date"),
        moment("new_end_date"),
    ),
)
SERVICE_MEMBERS = Table(
    "service_members",
    (
        id_field("member_id", required=True),
        text("email", 255, required=True, unique=True),
        text("full_name", 200, required=True),
        text("phone", 50),
        text(
            "status",
            20,
            required=True,
            default="ACTIVE",
            allowed=("ACTIVE", "INACTIVE", "SUSPENDED"),
        ),
        moment("created_at", required=True, default=NOW),
        moment("updated_at"),
    ),
)
SERVICE_BOOKINGS = Table(
    "service_bookings",
    (
        id_field("booking_id", required=True),
        id_field("member_id", required=True, parent="service_members"),
        moment("start_time", required=True),
        moment("end_time", required=True),
        text(
            "status",
            20,
            required=True,
            default="PENDING",
            allowed=("PENDING", "CONFIRMED", "CANCELLED", "COMPLETED"),
        ),
        text("cancellation_reason", 4000),
        moment("created_at", required=True, default=NOW),
        moment("updated_at"),
    ),
    lookup=("member_id", "start_time"),
)
SERVICE_ITEMS = Table(
    "service_items",
    (
        id_field("booking_item_id", required=True),
        id_field("booking_id", required=True, parent="service_bookings"),
        text("service_name", 200, required=True),
        number("quantity", 10, 2, required=True, default="1", bounds="> 0"),
        number("unit_price", 12, 2, required=True, bounds=">= 0"),
        number(
            "discount_pct", 5, 2, required=True, default="0", bounds="BETWEEN 0 AND 100"
        ),
    ),
    lookup=("booking_id",),
)

# Listed in foreign key dependency order, parent tables first.
ROOM_TABLES = (ROOM_MEMBERS, ROOMS, ROOM_BOOKINGS, ROOM_PAYMENTS, ROOM_AUDIT)
SERVICE_TABLES = (SERVICE_MEMBERS, SERVICE_BOOKINGS, SERVICE_ITEMS)
ENTITY_TABLES = ROOM_TABLES + SERVICE_TABLES

# Member, total and item count per booking. Items whose booking does not exist yet get a bill with a null member.
BILLS = "service_bills"
# Lifetime spend and segment per member, including member IDs that so far appear only in bookings.
MEMBER_STATS = "service_member_standings"
# Requests update these derived tables incrementally. A direct load does not, so it drops them to force a rebuild.
INVALIDATED_BY_LOAD = {table.name: (BILLS, MEMBER_STATS) for table in SERVICE_TABLES}

ROOM_IDS = IdSequence("room_ids", (ROOM_BOOKINGS, ROOM_PAYMENTS, ROOM_AUDIT))
SERVICE_MEMBER_IDS = IdSequence("service_member_ids", (SERVICE_MEMBERS,), floor=999)
SERVICE_BOOKING_IDS = IdSequence("service_booking_ids", (SERVICE_BOOKINGS,))
SERVICE_ITEM_IDS = IdSequence("service_item_ids", (SERVICE_ITEMS,))
ID_SEQUENCES = (ROOM_IDS, SERVICE_MEMBER_IDS, SERVICE_BOOKING_IDS, SERVICE_ITEM_IDS)
SEQUENCE_BY_TABLE = {
    table.name: sequence for sequence in ID_SEQUENCES for table in sequence.tables
}

# Request logs. ``request_seq`` is the arrival order and determines processing order; ``request_ts`` is the
# client timestamp, used as the current time for that request. All other log columns are unvalidated.
_REQUEST_FIELDS = (id_field("request_seq"), moment("request_ts"))
_STAY_FIELDS = (
    id_field("member_id"),
    id_field("room_id"),
    moment("start_date"),
    moment("end_date"),
    number("num_guests", 9),
)

ROOM_REQUESTS = Table(
    "room_requests",
    (
        *_REQUEST_FIELDS,
        text("kind"),
        text("actor"),
        *_STAY_FIELDS,
        id_field("booking_id"),
        number("amount", 14, 3),
        text("method"),
    ),
)
ROOM_CHANGES = Table(
    "room_changes",
    (
        *_REQUEST_FIELDS,
        text("op"),
        text("actor"),
        id_field("booking_id"),
        *_STAY_FIELDS,
        text("status"),
        text("cancel_reason"),
    ),
)
# Union of both room logs. Rows with a non-null ``op`` are direct writes.
ROOM_LOGS = Table(
    "room_logs", tuple(dict.fromkeys(ROOM_REQUESTS.fields + ROOM_CHANGES.fields))
)
SERVICE_REQUESTS = Table(
    "service_requests",
    (
        *_REQUEST_FIELDS,
        text("kind"),
        id_field("member_id"),
        id_field("booking_id"),
        moment("start_time"),
        moment("end_time"),
        *map(text, ("status", "reason", "email", "full_name", "phone")),
    ),
)
SERVICE_ITEM_CHANGES = Table(
    "service_item_changes",
    (
        *_REQUEST_FIELDS,
        text("op"),
        id_field("booking_item_id"),
        id_field("booking_id"),
        text("service_name"),
        number("quantity", 14, 3),
        number("unit_price", 16, 3),
        number("discount_pct", 9, 3),
    ),
)
# Union of both service logs. Rows with a non-null ``op`` are item changes.
SERVICE_LOGS = Table(
    "service_logs",
    tuple(dict.fromkeys(SERVICE_REQUESTS.fields + SERVICE_ITEM_CHANGES.fields)),
)
LOGS = (ROOM_REQUESTS, ROOM_CHANGES, SERVICE_REQUESTS, SERVICE_ITEM_CHANGES)
IMPORT_LINES = Table(
    "import_lines", (id_field("line_id"), text("table_name"), text("payload"))
)

TABLES_BY_NAME = {table.name: table for table in (*ENTITY_TABLES, *LOGS, IMPORT_LINES)}
