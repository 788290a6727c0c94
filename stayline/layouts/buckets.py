"""Catalog tables bucketed by booking, so bookings join to their payments, items and audit rows without a shuffle.

One task reads a whole bucket, so a heavily skewed booking would cause a straggler in every such job. Bookings
with more rows than the group limit are therefore stored, with all their related rows, in unbucketed tables that
can be read in parallel. The database has ``<table>_bucketed``, ``<table>_crowded`` (skewed) and a view of both.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayline.errors import RuleError
from stayline.functions.sql import columns, quote
from stayline.layouts.changes import find_new_rows, get_change_sets
from stayline.layouts.folders import (
    read_layout_details,
    has_marker,
    mark,
    require_empty_folder,
    write_layout_metadata,
)
from stayline.operators.joins import attach, broadcast_if_small, union_by_name
from stayline.operators.lineage import checkpoint_with_count
from stayline.operators.reach import prune_to_batch
from stayline.schema import ENTITY_TABLES, ROOM_TABLES, SERVICE_TABLES, Tables
from stayline.session import get_group_limit, run_concurrently
from stayline.sources import files

LAYOUT = "bucketed"
ROWS_PER_BUCKET = 5_000_000
MIN_BUCKETS = 8
MAX_BUCKETS = 65_536

_BUCKET_KEY = "booking_id"
_TABLE_NAMES = [table.name for table in ENTITY_TABLES]
_TABLE_GROUPS = [
    [table.name for table in system if _BUCKET_KEY in table.columns]
    for system in (ROOM_TABLES, SERVICE_TABLES)
]
_BUCKETED_TABLES = [name for table_group in _TABLE_GROUPS for name in table_group]

Filter = Callable[[DataFrame], DataFrame]
# Takes a table name and filters for non-skewed and skewed bookings; returns (rows partitioned by bucket, skewed rows).
SplitFn = Callable[[str, Filter, Filter], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True, eq=False)
class Bucketed(Mapping[str, DataFrame]):
    """The full tables of a bucketed copy, by name. ``crowded`` lists those with skewed bookings stored separately."""

    spark: SparkSession
    database: str
    buckets: int
    crowded: Sequence[str]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in _TABLE_NAMES:
            raise KeyError(name)
        return self._table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(_TABLE_NAMES)

    def __len__(self) -> int:
        return len(_TABLE_NAMES)

    def per_booking(self, job: Callable[[Tables], DataFrame]) -> DataFrame:
        """Run a job in which each output row depends on at most one booking. Only skewed bookings are shuffled."""
        parts = ["bucketed", "crowded"] if self.crowded else ["bucketed"]
        return union_by_name(job(dict(self) | self.part(part)) for part in parts)

    def part(self, part: str) -> dict[str, DataFrame]:
        """Return the ``bucketed`` or ``crowded`` (skewed) part of each table that has a booking key."""
        return {name: self._table(f"{name}_{part}") for name in _BUCKETED_TABLES}

    def _table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


def write_bucketed(
    tables: Tables, folder: str, database: str | None = None, buckets: int | None = None
) -> Bucketed:
    """Copy both systems to a new folder and a new database, with one sorted file per bucket.

    The bucket count defaults to a power of two that gives the largest table a few million rows per bucket.
    """
    spark = tables[_TABLE_NAMES[0]].sparkSession
    require_empty_folder(spark, folder)
    if buckets is None:
        max_row_count = max(
            run_concurrently(spark, *(tables[name].count for name in _BUCKETED_TABLES))
        )
        buckets = min(
            max(1 << (max_row_count // ROWS_PER_BUCKET).bit_length(), MIN_BUCKETS),
            MAX_BUCKETS,
        )

    def split_by_skew(
        name: str, drop_skewed: Filter, keep_skewed: Filter
    ) -> tuple[DataFrame, DataFrame]:
        return drop_skewed(tables[name]).repartition(buckets, _BUCKET_KEY), keep_skewed(
            tables[name]
        )

    return _write_bucketed_copy(tables, folder, database, buckets, split_by_skew)


def refresh_bucketed(
    copy: Bucketed,
    source: Tables,
    changed_keys_df: DataFrame,
    folder: str,
    database: str | None = None,
) -> Bucketed:
    """Write a new version of a copy, upserting or deleting the rows in ``changed_keys_df`` to match the source.

    Each bucket is merged with its own changes, so the rows that remain in it are not shuffled. Appended files are
    compacted, and bookings move between parts if they become or stop being skewed. The old copy is left intact.
    """
    require_empty_folder(copy.spark, folder)
    change_sets = get_change_sets(copy, source, changed_keys_df)
    bucketed_dfs = copy.part("bucketed")
    skewed_dfs = copy.part("crowded")

    def split_by_skew(
        name: str, drop_skewed: Filter, keep_skewed: Filter
    ) -> tuple[DataFrame, DataFrame]:
        change_set = change_sets[name]
        # A row may have moved to another booking, so look up its old bucket in the copy rather than the source.
        delete_keys_df = change_set.touched(
            bucketed_dfs[name].select(
                *dict.fromkeys([_BUCKET_KEY, *change_set.keys.columns])
            )
        )
        unbucketed_df = change_set.applied_to(skewed_dfs[name])
        merged_df = merge_buckets(
            drop_skewed(bucketed_dfs[name]),
            delete_keys_df,
            drop_skewed(unbucketed_df),
            copy.buckets,
        )
        return merged_df, keep_skewed(unbucketed_df).unionByName(
            change_set.spared(keep_skewed(bucketed_dfs[name]))
        )

    tables = {
        name: change_set.applied_to(copy[name])
        for name, change_set in change_sets.items()
    }
    return _write_bucketed_copy(tables, folder, database, copy.buckets, split_by_skew)


def merge_buckets(
    target_df: DataFrame, delete_keys_df: DataFrame, inserts_df: DataFrame, buckets: int
) -> DataFrame:
    """Delete a bucketed table's rows that match ``delete_keys_df`` on booking and key, and add ``inserts_df``.

    A join on both columns would shuffle the table. A union of co-partitioned rows does not, nor does a window
    over it, so the result has one partition per bucket regardless of the number of changes.
    """
    changes_df = union_by_name(
        [
            inserts_df.selectExpr("*", "true AS _arrives"),
            delete_keys_df.selectExpr("*", "false AS _arrives"),
        ]
    )
    is_replaced = f"bool_or(_arrives IS FALSE) OVER (PARTITION BY {', '.join(delete_keys_df.columns)})"
    # Spark recognizes the two sides as co-partitioned only if neither key is qualified by a table name.
    return (
        union_by_name(
            df.withColumnRenamed(_BUCKET_KEY, "_booking")
            for df in (target_df, changes_df.repartition(buckets, _BUCKET_KEY))
        )
        .withColumnRenamed("_booking", _BUCKET_KEY)
        .withColumns(columns(_stays=f"coalesce(_arrives, NOT {is_replaced})"))
        .filter("_stays")
        .select(target_df.columns)
    )


def _write_bucketed_copy(
    tables: Tables, folder: str, database: str | None, buckets: int, split_fn: SplitFn
) -> Bucketed:
    spark = tables[_TABLE_NAMES[0]].sparkSession
    folder, database = (
        files.qualify_path(spark, folder),
        database or f"stayline_{uuid.uuid4().hex}",
    )
    spark.sql(f"CREATE DATABASE {database} LOCATION {quote(folder)}")

    def write_unbucketed_table(name: str, df: DataFrame) -> None:
        df.write.saveAsTable(f"{database}.{name}", "parquet", path=f"{folder}/{name}")

    def write_bucketed_table(name: str, df: DataFrame) -> None:
        writer = df.write.bucketBy(buckets, _BUCKET_KEY).sortBy(_BUCKET_KEY)
        writer.saveAsTable(f"{database}.{name}", "parquet", path=f"{folder}/{name}")

    writes = [
        partial(write_unbucketed_table, name, tables[name])
        for name in _TABLE_NAMES
        if name not in _BUCKETED_TABLES
    ]
    skewed_tables = []
    for table_group in _TABLE_GROUPS:
        skewed_keys_df, num_skewed = _find_skewed_bookings(
            [tables[name] for name in table_group]
        )
        skewed_keys_df = (
            broadcast_if_small(skewed_keys_df, num_skewed)
            if num_skewed
            else skewed_keys_df.limit(0)
        )
        skewed_tables += table_group if num_skewed else []
        for name in table_group:
            bucketed_df, skewed_df = split_fn(
                name,
                *(
                    partial(attach, facts=skewed_keys_df, on=_BUCKET_KEY, how=how)
                    for how in ("anti", "semi")
                ),
            )
            writes.append(
                partial(write_bucketed_table, f"{name}_bucketed", bucketed_df)
            )
            writes.append(partial(write_unbucketed_table, f"{name}_crowded", skewed_df))
    run_concurrently(spark, *writes)
    write_layout_metadata(
        spark, folder, LAYOUT, database=database, buckets=buckets, crowded=skewed_tables
    )
    return open_bucketed(spark, folder)


def _find_skewed_bookings(dfs: Sequence[DataFrame]) -> tuple[DataFrame, int]:
    counts_df = (
        union_by_name(df.select(_BUCKET_KEY) for df in dfs).groupBy(_BUCKET_KEY).count()
    )
    return checkpoint_with_count(
        counts_df.filter(f"count > {get_group_limit(counts_df.sparkSession)}").select(
            _BUCKET_KEY
        )
    )


def top_up_bucketed(
    spark: SparkSession, folder: str, offered: Tables
) -> dict[str, int]:
    """Append rows whose key is not in the copy and return the counts by table. Rerun to complete an interrupted run.

    Existing rows are not moved, and joins by booking still need no shuffle. A row goes to the part that already holds
    its booking, so a booking that becomes skewed stays in its bucket until the copy is refreshed. A new booking that
    is already skewed goes to the unbucketed part.
    """
    copy = open_bucketed(spark, folder)
    new_rows, row_counts = find_new_rows(spark, copy, offered)
    inserts = {
        name: df for name, df in new_rows.items() if name not in _BUCKETED_TABLES
    }
    bucket_column = columns(_bucket=f"pmod(hash({_BUCKET_KEY}), {copy.buckets})")
    for table_group in _TABLE_GROUPS:
        new_group_rows = {
            name: new_rows[name] for name in table_group if name in new_rows
        }
        if not new_group_rows:
            continue
        skewed_keys_df, num_skewed = _find_unbucketed_bookings(
            copy, table_group, list(new_group_rows.values())
        )
        if num_skewed:
            mark(spark, folder, _skew_marker_name(table_group))
        for name, df in new_group_rows.items():
            if num_skewed:
                inserts[f"{name}_crowded"] = attach(
                    df,
                    broadcast_if_small(skewed_keys_df, num_skewed),
                    _BUCKET_KEY,
                    "semi",
                )
                df = attach(
                    df,
                    broadcast_if_small(skewed_keys_df, num_skewed),
                    _BUCKET_KEY,
                    "anti",
                )
            inserts[f"{name}_bucketed"] = (
                df.withColumns(bucket_column)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
    writes = (
        partial(df.write.insertInto, f"{copy.database}.{name}")
        for name, df in inserts.items()
    )
    run_concurrently(spark, *writes)
    open_bucketed(spark, folder)
    return row_counts


def _find_unbucketed_bookings(
    copy: Bucketed, table_group: Sequence[str], new_dfs: Sequence[DataFrame]
) -> tuple[DataFrame, int]:
    """Find bookings already stored unbucketed, plus those skewed in the new rows that have no bucketed rows yet."""

    def read_booking_keys(part: str) -> DataFrame:
        return union_by_name(
            copy.part(part)[name].select(_BUCKET_KEY) for name in table_group
        )

    skewed_keys_df, _ = _find_skewed_bookings(new_dfs)
    bucketed_keys_df = prune_to_batch(
        read_booking_keys("bucketed"), skewed_keys_df, _BUCKET_KEY
    ).distinct()
    return checkpoint_with_count(
        skewed_keys_df.join(bucketed_keys_df, _BUCKET_KEY, "anti")
        .union(read_booking_keys("crowded"))
        .distinct()
    )


def _skew_marker_name(table_group: Sequence[str]) -> str:
    return f"crowded_{table_group[0]}"


def open_bucketed(spark: SparkSession, folder: str) -> Bucketed:
    """Open a completed copy. Spark reads bucketing metadata only from the catalog, so missing tables are registered."""
    details = read_layout_details(spark, folder, LAYOUT)
    marked_tables = [
        name
        for table_group in _TABLE_GROUPS
        if has_marker(spark, folder, _skew_marker_name(table_group))
        for name in table_group
    ]
    details["crowded"] = sorted({*details["crowded"], *marked_tables})
    copy, folder = Bucketed(spark, **details), files.qualify_path(spark, folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {copy.database} LOCATION {quote(folder)}")
    if (
        dict(spark.sql(f"DESCRIBE DATABASE {copy.database}").collect())["Location"]
        != folder
    ):
        raise RuleError(
            None,
            f"The database {copy.database} belongs to another folder than {folder}.",
        )

    def register_table(name: str, ddl: str, layout_clause: str = "") -> None:
        location = f"LOCATION {quote(f'{folder}/{name}')}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {copy.database}.{name} ({ddl}) USING parquet {layout_clause} {location}"
        )
        spark.catalog.refreshTable(f"{copy.database}.{name}")

    bucket_clause = f"CLUSTERED BY ({_BUCKET_KEY}) SORTED BY ({_BUCKET_KEY}) INTO {copy.buckets} BUCKETS"
    for table in ENTITY_TABLES:
        if table.name not in _BUCKETED_TABLES:
            register_table(table.name, table.ddl)
            continue
        register_table(f"{table.name}_bucketed", table.ddl, bucket_clause)
        register_table(f"{table.name}_crowded", table.ddl)
        view = f"{copy.database}.{table.name}"
        union_clause = (
            f"UNION ALL TABLE {view}_crowded" if table.name in copy.crowded else ""
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS TABLE {view}_bucketed {union_clause}"
        )
    return copy
