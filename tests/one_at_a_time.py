"""In-memory reference models of both systems that process requests sequentially, used to verify the batch jobs."""

from decimal import ROUND_HALF_UP, Decimal

ROOM_HOLDING_STATUSES = ("CONFIRMED", "CHECKED_IN")
OPEN_STATUSES = ("PENDING", "CONFIRMED")
MEMBER_STATUSES = ("ACTIVE", "INACTIVE", "SUSPENDED")
STAY_COLUMNS = ("room_id", "start_date", "end_date", "num_guests")
ITEM_VALUE_COLUMNS = (
    "booking_id",
    "service_name",
    "quantity",
    "unit_price",
    "discount_pct",
)


class RequestRejectedError(Exception):
    pass


def reject_if(condition, reason: str, error_code: int) -> None:
    if condition:
        raise RequestRejectedError(reason, error_code)


def is_less_than(a, b) -> bool:
    return a is not None and b is not None and a < b


def overlap(a: dict, b: dict, suffix: str) -> bool:
    return is_less_than(a[f"start_{suffix}"], b[f"end_{suffix}"]) and is_less_than(
        b[f"start_{suffix}"], a[f"end_{suffix}"]
    )


def is_invalid_interval(end, start) -> bool:
    return end is not None and start is not None and end <= start


def longer(text: str | None, width: int) -> bool:
    return len((text or "").encode()) > width


def index_by_key(rows: list[dict], key: str) -> dict[int, dict]:
    return {row[key]: dict(row) for row in rows}


def get_max_key(*rows_and_keys: tuple[list[dict], str]) -> int:
    return max(
        (
            row[key]
            for rows, key in rows_and_keys
            for row in rows
            if row[key] is not None
        ),
        default=0,
    )


class _ReferenceModel:
    def run(self, requests: list[dict], *kinds: str) -> list[dict]:
        """Deduplicate the requests, apply those of the given kinds in sequence order, and return their outcomes."""
        deduplicated = {
            (row["request_seq"], "op" in row): {
                "kind": "ITEM" if "booking_item_id" in row else "WRITE",
                **row,
            }
            for row in requests
        }
        outcomes = []
        for _, request in sorted(deduplicated.items()):
            if request["kind"] in kinds:
                outcome = {"reason": None, "error_code": None}
                try:
                    outcome |= getattr(self, request["kind"].lower())(request) or {}
                except RequestRejectedError as error:
                    outcome["reason"], outcome["error_code"] = error.args
                null_defaults = dict.fromkeys(["op", "payment_id", "audit_id"])
                outcomes.append(
                    null_defaults
                    | request
                    | outcome
                    | {"accepted": outcome["reason"] is None}
                )
        return outcomes


class RoomReferenceModel(_ReferenceModel):
    def __init__(
        self,
        tables: dict[str, list[dict]],
        ids_above: list[dict] = (),
        validate: bool = True,
    ):
        self.members = index_by_key(tables["room_members"], "member_id")
        self.rooms = index_by_key(tables["rooms"], "room_id")
        self.bookings = index_by_key(tables["room_bookings"], "booking_id")
        self.payments = list(tables["room_payments"])
        self.audit = list(tables["room_audit"])
        self.validate = validate
        bookings = [*tables["room_bookings"], *ids_above]
        self.last_id = get_max_key(
            (bookings, "booking_id"),
            (self.payments, "payment_id"),
            (self.audit, "audit_id"),
        )

    def tables(self) -> dict[str, list[dict]]:
        return {
            "room_bookings": list(self.bookings.values()),
            "room_payments": self.payments,
            "room_audit": self.audit,
        }

    def next_id(self) -> int:
        self.last_id += 1
        return self.last_id

    def record(
        self, request: dict, action: str, booking_id: int, new_row: dict
    ) -> dict:
        old_row = self.bookings.pop(booking_id, {})
        if new_row:
            self.bookings[booking_id] = new_row | {"booking_id": booking_id}
        ids = {"audit_id": self.next_id(), "booking_id": booking_id}
        row_images = {
            f"{prefix}_{name}": row.get(name)
            for prefix, row in (("old", old_row), ("new", new_row))
            for name in ("status", *STAY_COLUMNS)
        }
        self.audit.append(
            ids
            | row_images
            | {
                "action": action,
                "action_ts": request["request_ts"],
                "action_user": request["actor"],
            }
        )
        return ids

    def book(self, request: dict) -> dict:
        reject_if(request["member_id"] not in self.members, "member_not_found", -20005)
        reject_if(
            self.members[request["member_id"]]["status"] not in ("ACTIVE", None),
            "member_not_active",
            -20001,
        )
        reject_if(request["room_id"] not in self.rooms, "room_not_found", -20005)
        reject_if(
            is_less_than(
                self.rooms[request["room_id"]]["capacity"], request["num_guests"]
            ),
            "over_capacity",
            -20002,
        )
        reject_if(
            is_invalid_interval(request["end_date"], request["start_date"]),
            "bad_interval",
            -20003,
        )
        for booking in self.bookings.values():
            if (
                booking["room_id"] == request["room_id"]
                and booking["status"] in ROOM_HOLDING_STATUSES
            ):
                reject_if(overlap(request, booking, "date"), "room_unavailable", -20004)
        reject_if(
            any(request[name] is None for name in STAY_COLUMNS), "missing_value", -1400
        )
        reject_if(not 1 <= request["num_guests"] <= 10, "out_of_range", -2290)
        new_row = request | {
            "status": "CONFIRMED",
            "cancel_reason": None,
            "created_at": request["request_ts"],
        }
        return self.record(request, "INSERT", self.next_id(), new_row)

    def pay(self, request: dict) -> dict:
        method = request["method"] or "CARD"
        reject_if(is_less_than(request["amount"], 0), "negative_amount", -20006)
        reject_if(
            request["booking_id"] not in self.bookings, "booking_not_found", -20008
        )
        reject_if(
            self.bookings[request["booking_id"]]["status"] == "CANCELLED",
            "booking_cancelled",
            -20007,
        )
        reject_if(request["amount"] is None, "missing_value", -1400)
        amount = request["amount"].quantize(Decimal("0.01"), ROUND_HALF_UP)
        reject_if(amount >= 10**8, "too_large", -1438)
        reject_if(longer(method, 20), "too_long", -12899)
        reject_if(
            method not in ("CARD", "CASH", "TRANSFER", "VOUCHER"), "not_listed", -2290
        )
        payment = {
            "payment_id": self.next_id(),
            "amount": amount,
            "method": method,
            "paid_date": request["request_ts"],
            "note": None,
        }
        self.payments.append(request | payment)
        return payment

    def write(self, request: dict) -> dict:
        op = request["op"]
        booking_id = request["booking_id"]
        old_row = self.bookings.get(booking_id)
        reject_if(op not in ("INSERT", "UPDATE", "DELETE"), "unknown_operation", -900)
        reject_if(op != "INSERT" and not old_row, "booking_not_found", -1403)
        if op == "DELETE":
            reject_if(
                self.validate
                and any(
                    payment["booking_id"] == booking_id for payment in self.payments
                ),
                "has_payments",
                -2292,
            )
            return self.record(request, op, booking_id, {})

        new_row = request | {
            "status": request["status"] or None,
            "cancel_reason": request["cancel_reason"] or None,
        }
        if self.validate:
            self.check_row(
                new_row,
                keeps_stay=op == "UPDATE"
                and all(old_row[name] == new_row[name] for name in STAY_COLUMNS),
            )
        reject_if(op == "INSERT" and old_row, "repeated_key", -1)
        new_row["created_at"] = (
            old_row["created_at"] if old_row else request["request_ts"]
        )
        return self.record(
            request, op, self.next_id() if booking_id is None else booking_id, new_row
        )

    def check_row(self, row: dict, keeps_stay: bool) -> None:
        if not keeps_stay:
            reject_if(
                is_invalid_interval(row["end_date"], row["start_date"]),
                "bad_interval",
                -20010,
            )
            reject_if(row["room_id"] not in self.rooms, "room_not_found", -1403)
            reject_if(
                is_less_than(self.rooms[row["room_id"]]["capacity"], row["num_guests"]),
                "over_capacity",
                -20011,
            )
        reject_if(
            any(row[name] is None for name in ("member_id", *STAY_COLUMNS)),
            "missing_value",
            -1400,
        )
        reject_if(
            longer(row["cancel_reason"], 200) or longer(row["status"], 20),
            "too_long",
            -12899,
        )
        reject_if(
            row["status"]
            not in (*ROOM_HOLDING_STATUSES, "CHECKED_OUT", "CANCELLED", None),
            "not_listed",
            -2290,
        )
        reject_if(not 1 <= row["num_guests"] <= 10, "out_of_range", -2290)
        reject_if(row["member_id"] not in self.members, "no_parent", -2291)


class ServiceReferenceModel(_ReferenceModel):
    def __init__(self, tables: dict[str, list[dict]]):
        self.members = index_by_key(tables["service_members"], "member_id")
        self.bookings = index_by_key(tables["service_bookings"], "booking_id")
        self.items = index_by_key(tables["service_items"], "booking_item_id")
        self.cancellations = []
        requests = tables["service_requests"]
        self.last_item = get_max_key(
            (
                tables["service_items"] + tables["service_item_changes"],
                "booking_item_id",
            )
        )
        self.last_member = max(
            999, get_max_key((tables["service_members"] + requests, "member_id"))
        )
        self.last_booking = get_max_key(
            (tables["service_bookings"] + requests, "booking_id")
        )

    def tables(self) -> dict[str, list[dict]]:
        indexed_tables = {
            "service_members": self.members,
            "service_bookings": self.bookings,
            "service_items": self.items,
        }
        return {name: list(rows.values()) for name, rows in indexed_tables.items()}

    def item(self, request: dict) -> dict | None:
        op = request["op"]
        item_id = request["booking_item_id"]
        reject_if(op not in ("INSERT", "UPDATE", "DELETE"), "unknown_op", None)
        reject_if(op != "INSERT" and item_id not in self.items, "item_not_found", None)
        if op == "DELETE":
            del self.items[item_id]
            return None

        provided = {
            name: request[name]
            for name in ITEM_VALUE_COLUMNS
            if request[name] is not None
        }
        provided |= {
            name: v.quantize(Decimal("0.01"), ROUND_HALF_UP)
            for name, v in provided.items()
            if type(v) is Decimal
        }
        missing_required = op == "INSERT" and not {
            "booking_id",
            "service_name",
            "unit_price",
        } <= set(provided)
        quantity, price, discount = (
            provided.get(name, 1) for name in ITEM_VALUE_COLUMNS[2:]
        )
        reject_if(
            request["service_name"] == "" or missing_required, "missing_value", -1400
        )
        reject_if(
            abs(quantity) >= 10**8 or abs(price) >= 10**10 or abs(discount) >= 1000,
            "too_large",
            -1438,
        )
        reject_if(longer(request["service_name"], 200), "too_long", -12899)
        reject_if(
            quantity <= 0 or price < 0 or not 0 <= discount <= 100,
            "out_of_range",
            -2290,
        )
        reject_if(op == "INSERT" and item_id in self.items, "repeated_key", -1)
        reject_if(
            "booking_id" in provided and request["booking_id"] not in self.bookings,
            "no_parent",
            -2291,
        )
        if item_id is None:
            item_id = self.last_item = self.last_item + 1
        self.items.setdefault(
            item_id, {"booking_item_id": item_id, "quantity": 1, "discount_pct": 0}
        ).update(provided)
        return {"booking_item_id": item_id, "item": dict(self.items[item_id])}

    def book(self, request: dict) -> dict:
        status = request["status"] or "PENDING"
        booking_id = request["booking_id"]
        reject_if(
            is_invalid_interval(request["end_time"], request["start_time"]),
            "bad_interval",
            -20001,
        )
        reject_if(request["member_id"] not in self.members, "member_not_found", -20006)
        reject_if(
            status in OPEN_STATUSES
            and self.members[request["member_id"]]["status"] != "ACTIVE",
            "member_not_active",
            -20001,
        )
        for booking in self.bookings.values() if status in OPEN_STATUSES else ():
            if (
                booking["member_id"] == request["member_id"]
                and booking["status"] in OPEN_STATUSES
                and booking["booking_id"] != booking_id
            ):
                reject_if(overlap(request, booking, "time"), "member_overlap", -20001)
        reject_if(
            request["start_time"] is None or request["end_time"] is None,
            "missing_value",
            -1400,
        )
        reject_if(
            status not in (*OPEN_STATUSES, "CANCELLED", "COMPLETED"),
            "not_listed",
            -2290,
        )
        if booking_id is None:
            booking_id = self.last_booking = self.last_booking + 1
        new_row = {
            "booking_id": booking_id,
            "cancellation_reason": None,
            "created_at": request["request_ts"],
        }
        values = {
            name: request[name] for name in ("member_id", "start_time", "end_time")
        }
        self.bookings.setdefault(booking_id, new_row).update(
            values, status=status, updated_at=request["request_ts"]
        )
        return {"booking_id": booking_id}

    def cancel(self, request: dict) -> dict:
        booking = self.bookings.get(request["booking_id"])
        request["member_id"] = booking and booking["member_id"]
        reject_if(not booking, "booking_not_found", -20004)
        reject_if(booking["status"] == "CANCELLED", "already_cancelled", -20003)
        reject_if(booking["status"] == "COMPLETED", "already_completed", -20003)
        reject_if(
            booking["start_time"] <= request["request_ts"], "already_started", -20003
        )
        reject_if(longer(request["reason"], 4000), "too_long", -12899)
        self.close(booking, request, request["reason"] or "Cancelled by user")

    def close(self, booking: dict, request: dict, reason: str) -> None:
        booking.update(
            status="CANCELLED",
            cancellation_reason=reason,
            updated_at=request["request_ts"],
        )
        self.cancellations.append(booking | {"request_seq": request["request_seq"]})

    def status(self, request: dict) -> None:
        reject_if(request["member_id"] not in self.members, "member_not_found", -1403)
        reject_if(not request["status"], "missing_value", -1400)
        reject_if(request["status"] not in MEMBER_STATUSES, "not_listed", -2290)
        member = self.members[request["member_id"]]
        if request["status"] == "INACTIVE" != member["status"]:
            for booking in self.bookings.values():
                if (
                    booking["member_id"] == request["member_id"]
                    and booking["status"] in OPEN_STATUSES
                    and booking["start_time"] > request["request_ts"]
                ):
                    self.close(
                        booking,
                        request,
                        f"Auto-cancel due to member deactivation on {request['request_ts'].date()}",
                    )
        member.update(status=request["status"], updated_at=request["request_ts"])

    def upsert(self, request: dict) -> dict:
        details = {
            name: request[name] or None for name in ("email", "full_name", "phone")
        }
        status, member_id = request["status"] or "ACTIVE", request["member_id"]
        reject_if(
            not request["email"] or not request["full_name"], "missing_value", -1400
        )
        reject_if(
            any(map(longer, details.values(), (255, 200, 50))), "too_long", -12899
        )
        reject_if(status not in MEMBER_STATUSES, "not_listed", -2290)
        reject_if(
            any(
                member["email"] == request["email"] and key != member_id
                for key, member in self.members.items()
            ),
            "duplicate_email",
            -20002,
        )
        effect = "updated" if member_id in self.members else "inserted"
        if member_id is None:
            member_id = self.last_member = self.last_member + 1
        new_row = {
            "member_id": member_id,
            "status": status,
            "created_at": request["request_ts"],
        }
        self.members.setdefault(member_id, new_row).update(details)
        self.status(request | {"member_id": member_id, "status": status})
        return {"member_id": member_id, "effect": effect}
