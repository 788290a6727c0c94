"""Tables partitioned by month, so that date-filtered reports scan only the partitions they need.

Items have no date, so in other layouts even a one-week report has to scan them all. Here they are partitioned by
their booking's start month. Rows without a date and items without a booking go to the null partition. An item stays
there even if its booking is appended later, so reports on such a copy also read the null partition's items.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import Period, month_start, timestamp_literal
from stayline.layouts.changes import ChangeSet, find_new_rows, get_change_sets
from stayline.layouts.folders import (
    read_layout_details,
    has_marker,
    mark,
    require_empty_folder,
    write_layout_metadata,
)
from stayline.operators.joins import (
    BROADCAST_KEYS,
    salted_join,
    broadcast_if_small,
    union_by_name,
)
from stayline.operators.lineage import write_scratch
from stayline.operators.reach import prune_to_batch
from stayline.schema import ENTITY_TABLES, Tables
from stayline.session import run_concurrently
from stayline.sources import files

LAYOUT = "monthly"
# The date column from which each table's month partition is derived.
PARTITION_DATE_COLUMNS = {
    "room_bookings": "start_date",
    "room_payments": "paid_date",
    "room_audit": "action_ts",
    "service_bookings": "start_time",
}

_TABLES_BY_NAME = {table.name: table for table in ENTITY_TABLES}
_PARTITIONED_TABLES = (*PARTITION_DATE_COLUMNS, "service_items")
_LATE_BOOKINGS = "late_bookings"


@dataclass(frozen=True, eq=False)
class MonthlyTables(Mapping[str, DataFrame]):
    """The full tables of a monthly copy, by name, without the partition column."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_month(name).drop("month")

    def __iter__(self) -> Iterator[str]:
        return iter(_TABLES_BY_NAME)

    def __len__(self) -> int:
        return len(_TABLES_BY_NAME)

    def with_month(self, name: str) -> DataFrame:
        """Read a table with its ``month`` partition column (the first day of the month), if it has one."""
        ddl = _TABLES_BY_NAME[name].ddl + (
            ", month DATE" if name in _PARTITIONED_TABLES else ""
        )
        return self.spark.read.schema(ddl).parquet(f"{self.folder}/{name}")

    def years(self) -> list[int]:
        """Return the years that have data, based on the partition directory names."""
        dir_names = [
            entry
            for name in PARTITION_DATE_COLUMNS
            for entry in files.list_names(self.spark, f"{self.folder}/{name}")
        ]
        return sorted(set(map(int, re.findall(r"month=(\d+)-", " ".join(dir_names)))))

    def during(self, period: Period) -> Tables:
        """Return the tables pruned to the month partitions that overlap the period."""
        month_filter = f"month >= date({timestamp_literal(month_start(period.start))}) AND month < {timestamp_literal(period.end)}"
        return self._narrowed(
            {
                name: self.with_month(name).filter(month_filter)
                for name in _PARTITIONED_TABLES
            }
        )

    def on_days(self, calendar: DataFrame) -> Tables:
        """Filter dated rows to the calendar's ``day`` values, and items to the months of those days.

        The calendar may be any query. Its months are applied to the scans at runtime by dynamic partition pruning.
        """
        days_df, num_days = write_scratch(
            calendar.select(
                "day", *aliased_columns(month="trunc(day, 'MM')")
            ).distinct()
        )
        # Spark applies dynamic partition pruning only if the other side of the join has a selective predicate.
        days_df = broadcast_if_small(
            days_df.filter(f"day >= DATE '{date.min}'"), num_days
        )
        filtered_tables = {
            "service_items": self.with_month("service_items").join(
                days_df, "month", "left_semi"
            )
        }
        for name, date_column in PARTITION_DATE_COLUMNS.items():
            dated_df = self.with_month(name).withColumns(
                columns(day=f"date({date_column})")
            )
            filtered_tables[name] = dated_df.join(
                days_df, ["month", "day"], "left_semi"
            )
        return self._narrowed(filtered_tables)

    def _narrowed(self, filtered_tables: dict[str, DataFrame]) -> Tables:
        if has_marker(self.spark, self.folder, _LATE_BOOKINGS):
            undated_items_df = self.with_month("service_items").filter("month IS NULL")
            filtered_tables = filtered_tables | {
                "service_items": filtered_tables["service_items"].unionByName(
                    undated_items_df
                )
            }
        return dict(self) | {
            name: df.select(_TABLES_BY_NAME[name].columns)
            for name, df in filtered_tables.items()
        }


def write_monthly(tables: Tables, folder: str) -> MonthlyTables:
    """Copy both systems to a new folder. Large partitions are written by several tasks, and small ones as one file."""
    items_df = tables["service_items"]
    spark = items_df.sparkSession
    require_empty_folder(spark, folder)
    _add(
        spark,
        folder,
        {name: tables[name] for name in _TABLES_BY_NAME},
        tables["service_bookings"],
        items_df.count(),
    )
    write_layout_metadata(spark, folder, LAYOUT)
    return open_monthly(spark, folder)


def top_up_monthly(spark: SparkSession, folder: str, offered: Tables) -> dict[str, int]:
    """Append rows whose key is not in the copy and return the counts by table. Rerun to complete an interrupted run.

    Only partitions with new rows get new files, and no file is rewritten. An item's month comes from its booking as
    stored in the copy.
    """
    copy = open_monthly(spark, folder)
    new_rows, row_counts = find_new_rows(spark, copy, offered)
    bookings = copy["service_bookings"]
    if "service_bookings" in new_rows:
        orphan_keys_df = (
            copy.with_month("service_items")
            .filter("month IS NULL")
            .select("booking_id")
            .distinct()
        )
        if not orphan_keys_df.join(
            new_rows["service_bookings"], "booking_id", "semi"
        ).isEmpty():
            mark(spark, folder, _LATE_BOOKINGS)
        bookings = bookings.unionByName(new_rows["service_bookings"])
    if "service_items" in new_rows:
        bookings = prune_to_batch(bookings, new_rows["service_items"], "booking_id")
    _add(spark, folder, new_rows, bookings, row_counts.get("service_items", 0))
    return row_counts


def refresh_monthly(
    copy: MonthlyTables, source: Tables, changed: DataFrame, folder: str
) -> MonthlyTables:
    """Write a new version of a copy, upserting or deleting the ``changed`` rows to match the source.

    Items move to their booking's partition if its month changed or it arrived late. All other rows are copied
    without a shuffle. If a table has too many updated and deleted rows to broadcast their keys, only the affected
    partitions are shuffled. The old copy is left intact.
    """
    require_empty_folder(copy.spark, folder)
    change_sets = get_change_sets(copy, source, changed)
    existing = {name: copy.with_month(name) for name in change_sets}
    unchanged = {
        name: _split_by_changes(existing[name], change_set, existing[name])[0]
        for name, change_set in change_sets.items()
    }
    upserts = {
        name: change_set.rows
        for name, change_set in change_sets.items()
        if change_set.size
    }
    dated_items_df, undated_items_df = (
        unchanged["service_items"].filter(f"month IS {null_check}")
        for null_check in ("NOT NULL", "NULL")
    )
    unchanged["service_items"], affected_items_df = _split_by_changes(
        dated_items_df, change_sets["service_bookings"], existing["service_bookings"]
    )
    items_to_partition_df = union_by_name(
        [change_sets["service_items"].rows, affected_items_df, undated_items_df]
    )
    upserts["service_items"], num_items = write_scratch(
        items_to_partition_df.drop("month")
    )

    run_concurrently(
        copy.spark,
        *(partial(_append, folder, name, df) for name, df in unchanged.items()),
    )
    bookings = change_sets["service_bookings"].applied_to(copy["service_bookings"])
    bookings = prune_to_batch(bookings, upserts["service_items"], "booking_id")
    _add(copy.spark, folder, upserts, bookings, num_items)
    write_layout_metadata(copy.spark, folder, LAYOUT)
    return open_monthly(copy.spark, folder)


def _split_by_changes(
    rows: DataFrame, change_set: ChangeSet, table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` (the stored ``table`` itself, or its items) into those unaffected and affected by its changes."""
    if change_set.size > BROADCAST_KEYS and "month" in table.columns:
        # New keys match no stored row, and filtering them out shuffles only the key and month columns.
        existing_keys_df, num_keys = write_scratch(
            change_set.touched(table.select(*change_set.keys.columns, "month"))
        )
        change_set = change_set._replace(
            keys=existing_keys_df.drop("month"), size=num_keys
        )
        if num_keys > BROADCAST_KEYS:
            changed_months_df = F.broadcast(
                existing_keys_df.select(*aliased_columns(_month="month")).distinct()
            )
            unaffected_df, candidates_df = (
                rows.join(changed_months_df, F.expr("month <=> _month"), how)
                for how in ("anti", "semi")
            )
            return unaffected_df.unionByName(
                change_set.spared(candidates_df).hint("rebalance", "month")
            ), change_set.touched(candidates_df)
    return change_set.spared(rows), change_set.touched(rows)


def _add(
    spark: SparkSession,
    folder: str,
    tables: Tables,
    bookings: DataFrame,
    num_items: int,
) -> None:
    """Append rows to their month partitions. Items take their month from the service ``bookings``."""

    def with_month(name: str, rows: DataFrame) -> DataFrame:
        if name in PARTITION_DATE_COLUMNS:
            return rows.withColumns(
                columns(month=f"trunc({PARTITION_DATE_COLUMNS[name]}, 'MM')")
            )
        booking_months_df = with_month("service_bookings", bookings).select(
            "booking_id", "month"
        )
        return salted_join(
            rows, num_items, booking_months_df, "booking_id", "booking_item_id", "left"
        )

    def write_table(name: str) -> None:
        df = tables[name]
        if name in _PARTITIONED_TABLES:
            df = (
                with_month(name, df)
                .select(*_TABLES_BY_NAME[name].columns, "month")
                .hint("rebalance", "month")
            )
        _append(folder, name, df)

    run_concurrently(spark, *(partial(write_table, name) for name in tables))


def _append(folder: str, name: str, rows: DataFrame) -> None:
    writer = rows.write
    if name in _PARTITIONED_TABLES:
        writer = rows.sortWithinPartitions(
            "month", PARTITION_DATE_COLUMNS.get(name, "booking_id")
        ).write.partitionBy("month")
    writer.parquet(f"{folder}/{name}", mode="append")


def open_monthly(spark: SparkSession, folder: str) -> MonthlyTables:
    return MonthlyTables(spark, folder, **read_layout_details(spark, folder, LAYOUT))
