"""Test helpers for building small export folders and comparing results."""

import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stayline.schema import TABLES_BY_NAME, Field

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _arrow_type(field: Field) -> pa.DataType:
    if field.kind == "number":
        return (
            pa.decimal128(field.width + field.scale, field.scale)
            if field.scale
            else pa.int32()
        )
    return {"id": pa.int64(), "text": pa.string(), "time": pa.timestamp("us")}[
        field.kind
    ]


def _coerce_value(field: Field, value):
    if field.kind == "time" and isinstance(value, str):
        return datetime.fromisoformat(value)
    return Decimal(str(value)) if field.scale and value is not None else value


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    """Write rows to Parquet in the table's schema. Missing columns are null; timestamps and decimals may be strings."""
    fields = TABLES_BY_NAME[name].fields
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                f.name: pa.array(
                    [_coerce_value(f, row.get(f.name)) for row in rows], _arrow_type(f)
                )
                for f in fields
            }
        ),
        path,
    )
    return str(path)


def write_exports(folder: Path, **tables: list[dict]) -> str:
    """Write an export folder and return its path. Tables that are not provided are written empty."""
    for name in TABLES_BY_NAME:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_exports(folder: str) -> dict[str, list[dict]]:
    return {name: read_rows(folder, name) for name in TABLES_BY_NAME}


def run_duckdb_query(folder: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB over an export folder."""
    with duckdb.connect() as connection:
        for name in TABLES_BY_NAME:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def read_documented_columns() -> dict[tuple[str, str], list[tuple[str, ...]]]:
    """Return the column names and types documented in ``docs/columns.md``, keyed by module and job."""
    sections = (
        (Path(__file__).parents[1] / "docs" / "columns.md")
        .read_text()
        .split("\n## `")[1:]
    )
    return {
        (section.split("`")[0], job): [
            tuple(column.split()) for column in columns.split(", ")
        ]
        for section in sections
        for job, columns in re.findall(r"^- `(\w+)`: (.*)", section, re.MULTILINE)
    }


def round_half_up(number, places: int = 2) -> Decimal:
    """Round half away from zero, normalizing negative zero to zero."""
    return Decimal(number).quantize(Decimal(10) ** -places, ROUND_HALF_UP) + 0


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all columns by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row.values())
        for row in collect_rows(df.select(*columns) if columns else df)
    )


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ],
    )


def assert_rows(df, expected: list[dict]) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing only its columns, with a 1e-9 float tolerance."""
    actual_rows = collect_sorted_tuples(df)
    expected_rows = _sort_rows(
        tuple(row[name] for name in df.columns) for row in expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert all(matches), f"{df.columns}\n got {actual_row}\nwant {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"


def count_reads(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it.

    Like a streaming micro-batch, the returned DataFrame can only be scanned in full.
    """
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_batch_rows, df.schema), rows_read
