"""Check the dump jobs against a plain Python reference that parses and inserts the lines sequentially."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given

from stayline.dumps import queries
from stayline.schema import SEQUENCE_BY_TABLE, ENTITY_TABLES, NOW, USER
from stayline.sources.exports import REPORT_DATE, read_table
from tests.one_at_a_time import (
    OPEN_STATUSES,
    is_less_than,
    is_invalid_interval,
    overlap,
)
from tests.support import assert_rows, read_rows, write_table

RANGE_CHECKS = {
    "capacity": lambda n: 1 <= n <= 10,
    "num_guests": lambda n: 1 <= n <= 10,
    "amount": lambda n: n >= 0,
    "unit_price": lambda n: n >= 0,
    "quantity": lambda n: n > 0,
    "discount_pct": lambda n: 0 <= n <= 100,
}


def parse(payload):
    try:
        fields = json.loads(
            payload or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        return None
    if isinstance(fields, dict):
        return {
            name: json.dumps(value) if isinstance(value, bool) else value or None
            for name, value in fields.items()
        }


def read(field, text):
    if text is None or field.kind == "text":
        return text
    if (
        field.kind == "id"
        and re.fullmatch(r"-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if field.kind == "number" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return Decimal(text).quantize(
            Decimal(10) ** -field.scale, ROUND_HALF_UP, Context(prec=200)
        )
    if field.kind == "time" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        try:
            return datetime(*map(int, re.findall(r"\d+", text)))
        except ValueError:
            return None


def width(field, value):
    if value is None or field.width is None:
        return 0
    return len(value.encode()) if field.kind == "text" else len(str(abs(int(value))))


def default(field):
    return {NOW: str(REPORT_DATE), USER: "IMPORT"}.get(field.default, field.default)


def parse_dump_lines(folder, table):
    lines = sorted(read_rows(folder, "import_lines"), key=lambda line: line["line_id"])
    return [
        (line, parse(line["payload"]))
        for line in lines
        if line["table_name"] == table.name
    ]


def parse_dump_cells(folder):
    return [
        line
        | {
            "table": table,
            "field": f,
            "column_name": f.name,
            "is_key": f.name == table.key,
            "omitted": f.name not in fields,
        }
        | {"field_value": fields.get(f.name), "value": read(f, fields.get(f.name))}
        for table in ENTITY_TABLES
        for line, fields in parse_dump_lines(folder, table)
        if fields is not None
        for f in table.fields
    ]


def holders(cells):
    line_ids_by_value = defaultdict(list)
    for cell in cells:
        line_ids_by_value[cell["table_name"], cell["value"]].append(cell["line_id"])
    return line_ids_by_value


def test_not_null_enum_range_and_width_checks(spark, folder):
    null_violations = []
    enum_violations = []
    range_violations = []
    width_violations = []
    for cell in parse_dump_cells(folder):
        field, value = cell["field"], cell["value"]
        uses_default = cell["omitted"] and field.default
        if field.required and not (
            cell["is_key"] or cell["field_value"] or uses_default
        ):
            null_violations.append(cell | {"error_code": -1400})
        if field.allowed and value not in (*field.allowed, None):
            enum_violations.append(cell | {"error_code": -2290})
        if (
            field.name in RANGE_CHECKS
            and value is not None
            and not RANGE_CHECKS[field.name](value)
        ):
            range_violations.append(cell | {"error_code": -2290})
        if width(field, value) > (field.width or 0):
            error_code = -12899 if field.kind == "text" else -1438
            width_violations.append(
                cell
                | {
                    "actual_width": width(field, value),
                    "max_width": field.width,
                    "error_code": error_code,
                }
            )
    assert null_violations and enum_violations and range_violations and width_violations
    assert_rows(queries.check_not_null(spark, folder), null_violations)
    assert_rows(queries.check_enum(spark, folder), enum_violations)
    assert_rows(queries.check_range(spark, folder), range_violations)
    assert_rows(queries.check_width(spark, folder), width_violations)


def test_check_primary_key(spark, folder):
    key_cells = [cell for cell in parse_dump_cells(folder) if cell["is_key"]]
    line_ids_by_key = holders(key_cells)
    missing_key_error = {
        "reason": "missing_key",
        "error_code": -1400,
        "key_value": None,
        "copies": None,
    }
    expected = [
        cell | missing_key_error for cell in key_cells if cell["field_value"] is None
    ] + [
        cell
        | {
            "reason": "repeated_key",
            "error_code": -1,
            "key_value": cell["value"],
            "copies": key_count,
        }
        for cell in key_cells
        if cell["value"] is not None
        and (key_count := len(line_ids_by_key[cell["table_name"], cell["value"]])) > 1
    ]
    assert_rows(queries.check_primary_key(spark, folder), expected)


def test_check_unique(spark, folder):
    unique_field_cells = [
        cell
        for cell in parse_dump_cells(folder)
        if cell["field"].unique and cell["value"]
    ]
    line_ids_by_value = holders(unique_field_cells)
    expected = [
        cell
        | {"copies": len(line_ids), "first_line_id": min(line_ids), "error_code": -1}
        for cell in unique_field_cells
        if len(line_ids := line_ids_by_value[cell["table_name"], cell["value"]]) > 1
    ]
    assert_rows(queries.check_unique(spark, folder), expected)


def test_check_foreign_key(spark, folder):
    cells = parse_dump_cells(folder)
    primary_keys = holders(cell for cell in cells if cell["is_key"])
    expected = [
        cell | {"missing_id": cell["value"], "error_code": -2291}
        for cell in cells
        if cell["field"].parent
        and cell["value"] is not None
        and (cell["field"].parent, cell["value"]) not in primary_keys
    ]
    assert_rows(queries.check_foreign_key(spark, folder), expected)


def insert(table, fields, loaded_rows):
    """Validate one parsed line against the constraints and the rows already loaded, and return ``(outcome, row)``."""
    if fields is None:
        return "malformed", None
    raw_values = {f: fields.get(f.name, default(f)) for f in table.fields}
    parsed_values = {f: read(f, text) for f, text in raw_values.items()}
    row = defaultdict(
        lambda: None, {f.name: value for f, value in parsed_values.items()}
    )
    non_null = {f: value for f, value in parsed_values.items() if value is not None}
    parents = {
        f.parent: next((p for p in loaded_rows[f.parent] if p[f.name] == v), {})
        for f, v in non_null.items()
        if f.parent
    }
    member = parents.get("service_members") if row["status"] in OPEN_STATUSES else None
    open_bookings = [
        b
        for b in loaded_rows[table.name]
        if member
        and b["member_id"] == row["member_id"]
        and b["status"] in OPEN_STATUSES
    ]
    duplicate_fields = {
        f
        for f, value in non_null.items()
        for other in loaded_rows[table.name]
        if other[f.name] == value
    }
    failures = {
        "unreadable": any(
            text is not None and f not in non_null for f, text in raw_values.items()
        ),
        "too_wide": any(
            width(f, value) > (f.width or 0) for f, value in non_null.items()
        ),
        "bad_interval": is_invalid_interval(row["end_date"], row["start_date"])
        or is_invalid_interval(row["end_time"], row["start_time"]),
        "no_parent": not all(parents.values()),
        "over_capacity": is_less_than(
            parents.get("rooms", {}).get("capacity"), row["num_guests"]
        ),
        "member_not_active": member and member["status"] != "ACTIVE",
        "member_overlap": any(
            overlap(row, booking, "time") for booking in open_bookings
        ),
        "missing_value": any(
            f.required and f not in non_null
            for f in table.fields[table.name in SEQUENCE_BY_TABLE :]
        ),
        "not_listed": any(
            f.allowed and value not in f.allowed for f, value in non_null.items()
        ),
        "out_of_range": any(
            f.name in RANGE_CHECKS and not RANGE_CHECKS[f.name](value)
            for f, value in non_null.items()
        ),
        "repeated_key": table.fields[0] in duplicate_fields,
        "repeated_value": any(field.unique for field in duplicate_fields),
    }
    return (
        next((outcome for outcome, failed in failures.items() if failed), "loaded"),
        row,
    )
