"""Generate small random tables that satisfy key and required-column constraints but often violate all others.

All names, addresses and corrupted lines are synthetic test data. Low-cardinality ids and coarse timestamps
make hot keys, ties, adjacent intervals and interdependent requests common.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import count

from stayline.schema import ENTITY_TABLES

NOW = datetime(2025, 9, 10, 12)
# This wall-clock time does not exist in the tests' session time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)

NAMES = ["Ada", "ada", " Ben", "Bo", "Émile", "😀 Zed", "ｚ", "O'Neil", ""]
EMAILS = [f"user{n}@example.test" for n in range(14)] + [
    "USER1@example.test",
    " user2@example.test ",
    "",
    " ",
]
PHONES = [
    None,
    "",
    "12345",
    "+1 555 0100",
    "1-555-0100",
    "555 010 22",
    "(555) 01022",
    "call me",
]
SERVICES = ["Sauna", "sauna ", "SAUNA", "Yoga", "Crèche", "Swim", "Massage", ""]
ROOM_STATUSES = ["CONFIRMED"] * 4 + [
    "CHECKED_IN",
    "CHECKED_OUT",
    "CANCELLED",
    "CANCELLED",
    None,
    "",
    "cancelled",
]
SERVICE_STATUSES = ["PENDING", "CONFIRMED"] * 3 + [
    "COMPLETED",
    "COMPLETED",
    "CANCELLED",
    "WAITLIST",
]
MEMBER_STATUSES = ["ACTIVE"] * 5 + ["INACTIVE", "INACTIVE", "SUSPENDED"]

# Synthetic payloads and field values, deliberately corrupted for the tests.
NON_OBJECT_JSON = [None, "", "null", "[]", '[{"member_id":"1"}]', "7", '"text"', "{"]
TRAILING_CONTENT_JSON = [
    '{"a":"1"} trailing',
    '{"a":"1"}{"b":"2"}',
    '{"a":"1"},{"seal":"0"}',
    '{"a":"1"},{}]',
]
INVALID_SYNTAX_JSON = [
    "{'a':'1'}",
    '{"a":"1",}',
    '{"a":"x\ty"}',
    '{1:"a"}',
    '{"a":"1"/*c*/}',
]
INVALID_NUMBER_JSON = [
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":-}',
    '{"a":+1}',
    '{"a":1 2}',
]
MALFORMED_PAYLOADS = [
    *NON_OBJECT_JSON,
    *TRAILING_CONTENT_JSON,
    *INVALID_SYNTAX_JSON,
    *INVALID_NUMBER_JSON,
    "{}",
    ' {"unknown":[1,{"x":2.50}]}\n',
]

BOUNDARY_NUMBERS = [
    "0",
    "-0.004",
    "-0.005",
    "0.004",
    "10.49",
    "10.5",
    "99.5",
    "100.004",
    "100.005",
]
LONG_NUMBERS = [
    "99999999.994",
    "99999999.995",
    "9" * 45 + ".999",
    "-" + "8" * 40,
    "0.4" + "9" * 50,
]
OUT_OF_RANGE_TIMESTAMPS = [
    "2025-02-30 00:00:00",
    "2025-09-10 24:00:00",
    "2025-09-10 12:00:60",
    "0000-01-01 00:00:00",
]
MALFORMED_TIMESTAMPS = [
    "2025-09-10",
    "2025-09-10T12:00:00",
    "2025-9-10 12:00:00",
    "2025-09-10 12:00:00\n",
]
EDGE_CASE_VALUES = {
    "id": ["007", "-3", "+4", " 5", "5\n", "1.0", "٣", "9223372036854775808", 6, True],
    "number": [
        *BOUNDARY_NUMBERS,
        "1e2",
        ".5",
        "5.",
        "00002",
        *LONG_NUMBERS,
        3,
        12345678.5,
    ],
    "time": [
        *OUT_OF_RANGE_TIMESTAMPS,
        *MALFORMED_TIMESTAMPS,
        f"{DST_GAP_TIME}",
        "1500-02-28 01:00:00",
    ],
    "text": [
        " ",
        "active",
        "é" * 6,
        "é" * 11,
        "x" * 256,
        'say "5", 6}',
        "back\\",
        12,
        False,
    ],
}


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_id(max_id: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)

    def maybe_replace(value, *replacements, prob=0.05):
        return choice(replacements or [None]) if rng.random() < prob else value

    def random_timestamp() -> datetime:
        base_ts = NOW + timedelta(hours=12 * rng.randint(-25, 65))
        return maybe_replace(
            base_ts,
            base_ts - timedelta(days=rng.randint(0, 650), seconds=choice([0, 1])),
            DST_GAP_TIME,
            prob=0.25,
        )

    def random_interval(start_col: str, end_col: str, nullable: bool = False) -> dict:
        start = random_timestamp()
        bounds = {
            start_col: start,
            end_col: start
            + timedelta(hours=choice([1, 12, 12, 24, 24, 36, 48, 100, 0, -24])),
        }
        return {
            name: maybe_replace(value, prob=0.03 * nullable)
            for name, value in bounds.items()
        }

    def make_request_log(requests: list[dict], first_seq: int) -> list[dict]:
        sequenced = [
            {
                **request,
                "request_seq": first_seq + 10**9 * n,
                "request_ts": NOW + timedelta(hours=12 * rng.randint(-10, 40)),
            }
            for n, request in enumerate(requests)
        ]
        return rng.sample(sequenced, len(sequenced)) + rng.sample(
            sequenced, len(sequenced) // 10
        )

    def make_stay(nullable: bool = False) -> dict:
        values = {
            "member_id": skewed_id(11),
            "room_id": skewed_id(9),
            "num_guests": choice([1, 1, 1, 2, 2, 2, 3, 5, 0, 11]),
        }
        values = {
            name: maybe_replace(value, prob=0.03 * nullable)
            for name, value in values.items()
        }
        return values | random_interval("start_date", "end_date", nullable)

    room_bookings = [
        {
            "booking_id": n,
            **make_stay(),
            "status": choice(ROOM_STATUSES),
            "created_at": maybe_replace(random_timestamp()),
        }
        for n in range(1, 71)
    ]

    def make_room_request() -> dict:
        if rng.random() < 0.6:
            return {
                "kind": maybe_replace("BOOK", "book"),
                "actor": choice(["WEB", None]),
                **make_stay(nullable=True),
            }
        amount = choice(
            ["10", "19.995", "0", "250", "-0.004", "99999999.994", "99999999.995", None]
        )
        method = choice(["CARD", "CASH", "VOUCHER", None, "", "cash", "é" * 11])
        return {
            "kind": "PAY",
            "booking_id": maybe_replace(choice([skewed_id(80), rng.randint(60, 80)])),
            "amount": amount,
            "method": method,
        }

    def make_room_change() -> dict:
        booking_id = choice([rng.randint(1, 80), rng.randint(60, 80), 75])
        base_row = (
            room_bookings[booking_id - 1]
            if booking_id <= 70 and rng.random() < 0.5
            else make_stay(nullable=True)
        )
        return base_row | {
            "op": choice(["INSERT"] * 3 + ["UPDATE"] * 5 + ["DELETE"] * 2 + ["MERGE"]),
            "actor": choice(["DESK", None, ""]),
            "booking_id": maybe_replace(booking_id, prob=0.15),
            "status": choice(ROOM_STATUSES),
            "cancel_reason": choice([None, None, "", "ill", "é" * 100, "é" * 101]),
        }

    def make_service_request() -> dict:
        kind = choice(["BOOK"] * 5 + ["CANCEL", "STATUS", "UPSERT"] * 2)
        request = {"kind": kind, "member_id": maybe_replace(skewed_id(15))}
        if kind == "BOOK":
            status = maybe_replace(choice(SERVICE_STATUSES), None, "", prob=0.2)
            return (
                request
                | {"booking_id": choice([None, skewed_id(110)]), "status": status}
                | random_interval("start_time", "end_time", True)
            )
        if kind == "CANCEL":
            return {
                "kind": kind,
                "booking_id": maybe_replace(skewed_id(115)),
                "reason": choice([None, "", "ill", "é" * 2000, "é" * 2001]),
            }
        request["status"] = maybe_replace(
            choice(MEMBER_STATUSES), None, "", "inactive", prob=0.15
        )
        if kind == "STATUS":
            return request
        return request | {
            "member_id": maybe_replace(request["member_id"], prob=0.15),
            "email": maybe_replace(
                choice([*EMAILS, *(f"new{n}@example.test" for n in range(12))]),
                None,
                "x" * 256,
            ),
            "full_name": maybe_replace(choice(NAMES), None, "é" * 101),
            "phone": maybe_replace(choice(PHONES), "5" * 51),
        }

    def make_item_change() -> dict:
        values = {
            "booking_id": skewed_id(104),
            "service_name": maybe_replace(choice(SERVICES), " ", "é" * 100, "é" * 101),
            "quantity": maybe_replace(
                choice(["2", "0.005"]),
                "0.004",
                "99999999.994",
                "99999999.995",
                prob=0.15,
            ),
            "unit_price": maybe_replace(
                choice(["19.995", "900"]),
                "-0.004",
                "-0.005",
                "-9999999999.995",
                prob=0.15,
            ),
            "discount_pct": maybe_replace(
                choice(["0", "12.5"]), "100.004", "100.005", "999.995", prob=0.15
            ),
        }
        return {
            name: maybe_replace(value, prob=0.2) for name, value in values.items()
        } | {
            "op": choice(["INSERT"] * 5 + ["UPDATE"] * 5 + ["DELETE"] * 3 + ["insert"]),
            "booking_item_id": maybe_replace(skewed_id(640), prob=0.15),
        }

    def make_audit_trail() -> list[dict]:
        rows, latest_by_id = [], {}
        for n in range(150):
            booking_id = skewed_id(75)
            stored = room_bookings[booking_id % 70 - 1]
            generated = {
                "status": choice(ROOM_STATUSES),
                **random_interval("start_date", "end_date", nullable=True),
            }
            old = maybe_replace(latest_by_id.get(booking_id, {}), generated)
            new = choice([generated, stored, latest_by_id.get(booking_id, generated)])
            latest_by_id[booking_id] = new
            images = {
                f"{side}_{name}": row.get(name)
                for side, row in (("old", old), ("new", new))
                for name in generated
            }
            action = choice(
                ["INSERT", "INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "update"]
            )
            action_ts = maybe_replace(
                random_timestamp() - timedelta(days=40),
                None,
                datetime(2025, 9, 1),
                prob=0.2,
            )
            rows.append(
                {
                    "audit_id": 300 + 2 * n,
                    "booking_id": booking_id,
                    "action": action,
                    "action_ts": action_ts,
                    **images,
                }
            )
        return rows

    def make_import_line(line_id: int) -> dict:
        table = choice(
            ENTITY_TABLES
            + tuple(table for table in ENTITY_TABLES if table.key == "booking_id")
        )
        timestamps = iter(map(str, [*random_interval("a", "b").values(), *[NOW] * 3]))
        fields = {}
        for field in table.fields:
            typical_value = {
                "id": lambda: str(
                    rng.randint(1, 25) if field.name == table.key else skewed_id(12)
                ),
                "number": lambda: choice(["1", "2", "2.5", "4"]),
                "time": lambda: next(timestamps),
                "text": lambda: choice(
                    field.allowed[:2] * 2 + field.allowed or [f"v{skewed_id(25)}"]
                ),
            }[field.kind]()
            if rng.random() > (
                0.15 if field.default or field.name == table.key else 0.02
            ):
                fields[field.name] = maybe_replace(
                    typical_value,
                    None,
                    "",
                    *EDGE_CASE_VALUES[field.kind],
                    prob=0.3 if field.kind == "number" else 0.06,
                )
        payload = json.dumps(
            fields, ensure_ascii=choice([True, False]), indent=choice([None, 1])
        )
        return {
            "line_id": line_id,
            "table_name": maybe_replace(table.name, table.name.upper(), prob=0.02),
            "payload": dict(zip(count(step=20), MALFORMED_PAYLOADS)).get(
                line_id, payload
            ),
        }

    def make_member(member_id: int) -> dict:
        return {
            "member_id": member_id,
            "full_name": choice(NAMES),
            "email": choice(EMAILS),
            "created_at": random_timestamp() - timedelta(days=400),
        }

    return {
        "room_members": [
            make_member(n)
            | {
                "membership_level": choice(["GOLD", "STANDARD", None]),
                "status": {2: None, 3: "INACTIVE", 4: ""}.get(n, "ACTIVE"),
            }
            for n in [*range(1, 11), 20]
        ],
        "rooms": [
            {
                "room_id": n,
                "room_number": str(7 + n),
                "room_type": choice(
                    ["STANDARD", "STANDARD", "STANDARD", "SUITE", "suite"]
                ),
                "capacity": choice([2, 2, 4, 12]),
                "base_rate": choice(["0", "99.99", "99.99", "0.01", "-10.01"]),
            }
            for n in [*range(1, 9), 100]
        ],
        "room_bookings": room_bookings,
        "room_payments": [
            {
                "payment_id": 100 + n,
                "booking_id": maybe_replace(skewed_id(55), 79, 999),
                "amount": choice(["50", "50", "50", "0", "1234.50", "-5"]),
                "paid_date": maybe_replace(
                    choice([NOW, NOW, random_timestamp()])
                    + timedelta(seconds=choice([0, 300, 600, 601, 1300]))
                ),
                "method": choice(["CARD", "CARD", "CASH", None]),
            }
            for n in range(120)
        ],
        "room_audit": make_audit_trail(),
        "service_members": [
            make_member(n)
            | {
                "phone": choice(PHONES),
                "status": "ACTIVE" if n == 1 else choice(MEMBER_STATUSES),
            }
            for n in [*range(1, 13), 30]
        ],
        "service_bookings": [
            {
                "booking_id": n,
                "member_id": skewed_id(14),
                **random_interval("start_time", "end_time"),
                "status": choice(SERVICE_STATUSES),
            }
            | {
                "cancellation_reason": choice([None, "", "old"]),
                "created_at": random_timestamp(),
                "updated_at": maybe_replace(random_timestamp(), prob=0.5),
            }
            for n in range(1, 101)
        ],
        "service_items": [
            {
                "booking_item_id": n,
                "booking_id": skewed_id(104),
                "service_name": choice(SERVICES),
                "quantity": choice(["1", "1", "10", "0.5", "1.25", "0", "-1"]),
                "unit_price": choice(["0", "0.01", "19.99", "250", "1000"]),
                "discount_pct": choice(["0", "0", "12.35", "50", "100", "110"]),
            }
            for n in range(1, 601)
        ],
        "room_requests": make_request_log(
            [make_room_request() for _ in range(200)], first_seq=-5
        ),
        "room_changes": make_request_log(
            [make_room_change() for _ in range(200)], first_seq=-5
        ),
        "service_requests": make_request_log(
            [make_service_request() for _ in range(400)], first_seq=1
        ),
        "import_lines": [make_import_line(n) for n in rng.sample(range(700), 700)],
        "service_item_changes": make_request_log(
            [make_item_change() for _ in range(400)], first_seq=3
        ),
    }


def negate_ids(rows: list[dict]) -> list[dict]:
    """Return the rows with every non-null id shifted into the negative range."""
    return [
        {
            k: v - 10**6 if k.endswith("_id") and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
