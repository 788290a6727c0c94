"""Change detection between a copy and its source: new rows, change sets and drift.

Payments and audit rows are append-only, so incremental appends keep them current. Members, bookings and items are
also updated and deleted. A copy's files are immutable, so those changes (``get_change_sets``) go into a new version.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayline.errors import RuleError
from stayline.functions.sql import first_true_name, aliased_columns, quote
from stayline.operators.joins import attach, broadcast_if_small, union_by_name
from stayline.operators.lineage import write_scratch
from stayline.operators.reach import prune_to_batch
from stayline.schema import ENTITY_TABLES, Table, Tables
from stayline.session import run_concurrently


class ChangeSet(NamedTuple):
    """A table's distinct changed ``keys``, their count (``size``), and the current source ``rows`` for those keys."""

    keys: DataFrame
    size: int
    rows: DataFrame

    def touched(self, target_df: DataFrame) -> DataFrame:
        return attach(
            target_df,
            broadcast_if_small(self.keys, self.size),
            self.keys.columns,
            "semi",
        )

    def spared(self, target_df: DataFrame) -> DataFrame:
        return attach(
            target_df,
            broadcast_if_small(self.keys, self.size),
            self.keys.columns,
            "anti",
        )

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        return self.spared(target_df).unionByName(self.rows)


def get_change_sets(
    copy: Tables, source: Tables, changed_keys_df: DataFrame
) -> dict[str, ChangeSet]:
    """Build each table's change set from the ``table_name`` and ``row_key`` pairs in ``changed_keys_df``.

    A key missing from the source is a delete. Keys may be duplicated or refer to unchanged rows; null keys are ignored.
    The source needs only the referenced tables, and its scans are pruned using the changed keys.
    """
    changed_keys_df, _ = write_scratch(
        changed_keys_df.select("table_name", "row_key")
        .filter("row_key IS NOT NULL")
        .distinct()
    )
    key_counts = dict(
        changed_keys_df.groupBy("table_name").count().take(len(ENTITY_TABLES) + 1)
    )
    if unknown_tables := key_counts.keys() - {
        table.name for table in ENTITY_TABLES if table.name in source
    }:
        raise RuleError(
            None,
            f"The source has no table {min(map(str, unknown_tables))} to take changes from.",
        )

    def build_change_set(table: Table) -> ChangeSet:
        if table.name not in key_counts:
            empty_df = copy[table.name].limit(0)
            return ChangeSet(empty_df.select(table.key), 0, empty_df)
        keys_df = changed_keys_df.filter(f"table_name = {quote(table.name)}").select(
            *aliased_columns(**{table.key: "row_key"})
        )
        change_set = ChangeSet(
            keys_df,
            key_counts[table.name],
            prune_to_batch(source[table.name], keys_df, table.key),
        )
        return change_set._replace(
            rows=write_scratch(
                change_set.touched(change_set.rows).select(table.columns)
            )[0]
        )

    change_sets = run_concurrently(
        changed_keys_df.sparkSession,
        *(partial(build_change_set, table) for table in ENTITY_TABLES),
    )
    return {
        table.name: change_set for table, change_set in zip(ENTITY_TABLES, change_sets)
    }


def find_new_rows(
    spark: SparkSession, copy: Tables, incoming: Tables
) -> tuple[Tables, dict[str, int]]:
    """Return the incoming rows whose key is not in the copy, and their counts, for each table that has any.

    ``incoming`` may hold any subset of the tables, in full or only their latest rows. Only the copy's keys are read,
    pruned using the incoming keys. Identical rows are deduplicated. New rows must have unique, non-null keys.
    """

    def find_new_table_rows(table: Table) -> tuple[DataFrame, int]:
        df = incoming[table.name].select(table.columns)
        existing_keys_df = prune_to_batch(
            copy[table.name].select(table.key), df, table.key
        )
        df, num_rows = write_scratch(
            df.distinct().join(existing_keys_df, table.key, "anti")
        )
        if num_rows and df.select(table.key).dropna().distinct().count() < num_rows:
            raise RuleError(
                None, f"Each new row of {table.name} needs a {table.key} of its own."
            )
        return df, num_rows

    tables = [table for table in ENTITY_TABLES if table.name in incoming]
    results = run_concurrently(
        spark, *(partial(find_new_table_rows, table) for table in tables)
    )
    non_empty = [
        (table.name, df, num_rows)
        for table, (df, num_rows) in zip(tables, results)
        if num_rows
    ]
    return {name: df for name, df, _ in non_empty}, {
        name: num_rows for name, _, num_rows in non_empty
    }


def drift(copy: Tables, source: Tables) -> DataFrame:
    """Return each ``row_key`` that differs between copy and source, with its ``changed_columns`` if it is in both.

    ``state`` is ``missing`` from the copy (fixed by an incremental append), or ``deleted`` or ``changed`` in the source.
    """

    def diff_table(table: Table) -> DataFrame:
        value_columns = [name for name in table.columns if name != table.key]
        row_struct = f"struct({', '.join(value_columns)})"
        copy_df = copy[table.name].select(
            *aliased_columns(row_key=table.key, copied=row_struct)
        )
        source_df = source[table.name].select(
            *aliased_columns(row_key=table.key, present=row_struct)
        )
        changed_name_exprs = ", ".join(
            f"IF(copied.{name} <=> present.{name}, NULL, {quote(name)})"
            for name in value_columns
        )
        diff_columns = aliased_columns(
            state=first_true_name(
                missing="copied IS NULL", deleted="present IS NULL", changed="true"
            ),
            changed_columns=f"IF(copied IS NULL OR present IS NULL, NULL, concat_ws(',', {changed_name_exprs}))",
        )
        mismatched_df = copy_df.join(source_df, "row_key", "full").filter(
            "copied IS DISTINCT FROM present"
        )
        return mismatched_df.select(
            *aliased_columns(table_name=quote(table.name)), "row_key", *diff_columns
        )

    return union_by_name(
        diff_table(table) for table in ENTITY_TABLES if table.name in source
    )
