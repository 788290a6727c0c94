"""Publishing tables and views, and maintaining their file layout."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import aliased_columns, quote
from stayline.operators.joins import union_by_name
from stayline.plans.requests import ROOM_SYSTEM, SERVICE_SYSTEM, System
from stayline.rooms import views as room_views
from stayline.schema import (
    SEQUENCE_BY_TABLE,
    TABLES_BY_NAME,
    ENTITY_TABLES,
    INVALIDATED_BY_LOAD,
    Tables,
)
from stayline.services import views as service_views
from stayline.sources.exports import Exports
from stayline.sources.store import Snapshot, Update

# Minimum number of newer parts that must follow a part before it can trigger compaction.
NEWER_PARTS = 7


def build_views(
    tables: Tables, system: System, as_of: datetime
) -> dict[str, DataFrame]:
    if system is ROOM_SYSTEM:
        return {
            "member_ltv": room_views.member_ltv(tables),
            "room_type_outlook": room_views.room_type_outlook(tables, as_of),
        }
    return {
        "booking_overview": service_views.booking_overview(tables),
        "member_value": service_views.member_value(tables),
    }


def build_management_reports(
    tables: Tables, system: System, as_of: datetime
) -> dict[str, DataFrame]:
    if system is ROOM_SYSTEM:
        return {
            "top_members": room_views.top_members(tables),
            "room_type_occupancy": room_views.room_type_occupancy(tables, as_of),
        }
    return {
        "segment_monthly_revenue": service_views.segment_monthly_revenue(tables, as_of),
        "upcoming_daily_load": service_views.upcoming_daily_load(tables, as_of),
    }


def create_views(tables: Tables, system: System, as_of: datetime) -> list[str]:
    """Register the system's tables and views as temporary views for ``spark.sql``, and return their names."""
    dfs_by_name = {
        table.name: tables[table.name] for table in system.tables
    } | build_views(tables, system, as_of)
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)
    return list(dfs_by_name)


def publish_tables(store: Snapshot, source: Tables) -> Snapshot:
    """Atomically replace the tables of both systems with copies of the source tables."""
    copies = {table.name: source[table.name] for table in ENTITY_TABLES}
    return store.commit(
        Update(
            replace=copies,
            drop=ROOM_SYSTEM.belongings(store) + SERVICE_SYSTEM.belongings(store),
        )
    )


def link_tables(store: Snapshot, exports: Exports) -> Snapshot:
    """Replace the tables of both systems with references to exported tables, without copying the data."""
    return store.link(
        exports,
        ENTITY_TABLES,
        drop=ROOM_SYSTEM.belongings(store) + SERVICE_SYSTEM.belongings(store),
    )


def append_rows(store: Snapshot, name: str, rows: DataFrame) -> Snapshot:
    """Append an incremental load to a table. The rows supply their own keys, so its id sequence is invalidated."""
    table = TABLES_BY_NAME[name]
    stale = INVALIDATED_BY_LOAD.get(name, ()) + (
        (SEQUENCE_BY_TABLE[name].name,) if name in SEQUENCE_BY_TABLE else ()
    )
    return store.commit(Update(append={name: rows.select(table.columns)}, drop=stale))


def compute_table_checksums(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return the row count and key checksum of each named table or view, for reconciling a copy with its source."""

    def compute_checksum(name: str) -> DataFrame:
        df = spark.table(name)
        key, key_type = df.dtypes[0]
        return df.agg(
            *aliased_columns(
                object_name=quote(name),
                object_kind=quote("table" if name in TABLES_BY_NAME else "view"),
                row_count="count(*)",
                id_sum=f"sum(CAST({key if key_type == 'bigint' else 'NULL'} AS DECIMAL(38, 0)))",
            )
        )

    return union_by_name(map(compute_checksum, names))


def _sort_by_lookup_columns(name: str, rows: DataFrame) -> DataFrame:
    """Range-partition and sort by the lookup columns, then the key, so that a skewed lookup value can span files."""
    sort_columns = [
        *(TABLES_BY_NAME[name].lookup if name in TABLES_BY_NAME else ()),
        rows.columns[0],
    ]
    return rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def cluster_tables(store: Snapshot, source: Tables, names: Iterable[str]) -> Snapshot:
    """Rewrite tables in lookup order, so that Parquet statistics let a lookup skip nearly every file."""
    return store.commit(
        Update(
            replace={
                name: _sort_by_lookup_columns(name, source[name]) for name in names
            }
        )
    )


def compact(store: Snapshot) -> Snapshot:
    """Compact every multi-part table into a single part, sorted in lookup order."""
    return store.fold(
        {name: 0 for name, table in store.stored.items() if len(table.parts) > 1},
        _sort_by_lookup_columns,
    )


def compact_by_size(store: Snapshot) -> Snapshot:
    """Merge a part with all newer parts once there are enough of them and their total size is at least its own.

    This limits write amplification: a row is rewritten only as often as its part doubles in size, and a large
    table only after an equal volume of changes.
    """
    start_indexes = {}
    for name, table in store.stored.items():
        sizes = [part.size for part in table.parts]
        if eligible := [
            i
            for i in range(len(sizes) - NEWER_PARTS)
            if sum(sizes[i + 1 :]) >= sizes[i]
        ]:
            start_indexes[name] = eligible[0]
    return store.fold(start_indexes, _sort_by_lookup_columns)


def summarise_lookup_keys(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return the row count and key range for each value of each table's first lookup column."""
    return union_by_name(
        tables[table.name]
        .groupBy(
            *aliased_columns(table_name=quote(table.name), lookup_id=table.lookup[0])
        )
        .agg(
            *aliased_columns(
                row_count="count(*)",
                min_id=f"min({table.key})",
                max_id=f"max({table.key})",
            )
        )
        for table in map(TABLES_BY_NAME.get, names)
    )
