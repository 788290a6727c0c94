"""Check that each query with a reference .sql file matches DuckDB's result for that file and the documented schema."""

from importlib import import_module
from pathlib import Path

import pytest

import stayline
from tests.support import assert_rows, read_documented_columns, run_duckdb_query

SQL_FILES = {
    path.stem: path
    for path in sorted(Path(stayline.__file__).parent.glob("*/sql/*.sql"))
}

# Queries with a separate code path for hot keys.
SKEW_AWARE_JOBS = [
    "audit_reconciliation",
    "booking_history",
    "cancel_on_deactivation",
    "double_booked_rooms",
    "duplicate_payments",
    "member_conflicts",
    "member_identity_groups",
    "peak_service_load",
    "room_alternatives",
    "room_conflicts",
    "room_free_gaps",
    "segment_milestones",
    "service_revenue",
    "stored_rule_breaches",
]


def check(spark, name, folder):
    path = SQL_FILES[name]
    module = f"stayline.{path.parent.parent.name}.queries"
    result_df = getattr(import_module(module), name)(spark, folder)
    expected = run_duckdb_query(folder, path.read_text())
    assert_rows(result_df, expected)
    assert not expected or result_df.columns == list(expected[0])
    assert result_df.dtypes == read_documented_columns()[module, name]
    return expected


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_splitting_hot_keys_preserves_results(spark, name, awkward_folder, group_limit):
    group_limit(5)
    check(spark, name, awkward_folder)
