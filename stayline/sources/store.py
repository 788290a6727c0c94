"""A versioned store of Parquet tables with atomic multi-table commits.

A commit writes its rows to new folders under ``data/`` and then adds one manifest to ``versions/``
that lists the folders of every table. Readers use the latest manifest, so a job that fails midway
has no visible effect. Files are never overwritten or deleted. A store supports one writer at a time.

A commit writes only the changed rows. Upserts and deletes form a patch, which supersedes rows with the same
keys in earlier parts (merge-on-read). Compaction rewrites several parts as one and drops the superseded rows.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.schema import TABLES_BY_NAME, Table
from stayline.session import new_scratch_path, run_concurrently
from stayline.sources import files
from stayline.sources.exports import Exports

# Tombstone column that flags a merged row as deleted.
DELETED = "_deleted"

_BLOOM_FILTER_SIZES = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2**22),
}


@dataclass(frozen=True)
class Update:
    """The changes in one commit. ``merge`` upserts rows by the table's first column; ``marks`` are named counters."""

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    merge: Mapping[str, DataFrame] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)
    drop: tuple[str, ...] = ()

    def __or__(self, other: "Update") -> "Update":
        """Combine two updates. They must modify different tables."""
        return Update(
            {**self.replace, **other.replace},
            {**self.append, **other.append},
            {**self.merge, **other.merge},
            {**self.marks, **other.marks},
            self.drop + other.drop,
        )


class Part(NamedTuple):
    folder: str
    size: int
    is_patch: bool = False


@dataclass(frozen=True)
class StoredTable:
    """A manifest entry: the table's schema and its parts, oldest first."""

    ddl: str
    parts: list[Part] = field(default_factory=list)


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """One version of a store's tables. A declared table that was never written reads as empty."""

    spark: SparkSession
    folder: str
    version: int = 0
    stored: Mapping[str, StoredTable] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self._rows(
            self.stored.get(name) or StoredTable(TABLES_BY_NAME[name].ddl)
        )

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def has_passed(self, marker: str, value: int) -> bool:
        """Return whether the committed marker, such as a load or batch number, is at least ``value``."""
        return marker in self.marks and value <= self.marks[marker]

    def commit(self, update: Update) -> "Snapshot":
        """Commit the update as the next version. Raises ``FileExistsError`` if another writer committed first."""
        write_tasks = {
            name: partial(self._replace, name, df)
            for name, df in update.replace.items()
        }
        write_tasks |= {
            name: partial(self._add, name, df, False)
            for name, df in update.append.items()
        }
        write_tasks |= {
            name: partial(self._add, name, df, True)
            for name, df in update.merge.items()
        }
        written_tables = dict(
            zip(write_tasks, run_concurrently(self.spark, *write_tasks.values()))
        )
        return self._publish(written_tables, update.marks, update.drop)

    def link(
        self, exports: Exports, tables: Iterable[Table], drop: tuple[str, ...] = ()
    ) -> "Snapshot":
        """Register exported tables in place, without copying them. Their files are never modified."""
        paths = {
            table: files.qualify_path(self.spark, exports.path(table.name))
            for table in tables
        }
        parts = {
            table: Part(path, files.get_size_bytes(self.spark, path))
            for table, path in paths.items()
        }
        return self._publish(
            {
                table.name: StoredTable(table.ddl, [part])
                for table, part in parts.items()
            },
            {},
            drop,
        )

    def fold(
        self,
        start_indexes: Mapping[str, int],
        apply_layout: Callable[[str, DataFrame], DataFrame],
    ) -> "Snapshot":
        """Compact each named table's parts, from its start index onward, into one part and commit the result."""

        def compact_table(name: str) -> StoredTable:
            table = self.stored[name]
            older_parts = table.parts[: start_indexes[name]]
            newer_parts = table.parts[start_indexes[name] :]
            is_patch = bool(older_parts) and any(part.is_patch for part in newer_parts)
            df = self._rows(replace(table, parts=newer_parts), with_deleted=is_patch)
            return replace(
                table,
                parts=[
                    *older_parts,
                    self._write(
                        name, apply_layout(name, df), is_patch, searchable=True
                    ),
                ],
            )

        compacted_tables = run_concurrently(
            self.spark, *(partial(compact_table, name) for name in start_indexes)
        )
        return (
            self._publish(dict(zip(start_indexes, compacted_tables)), {}, ())
            if start_indexes
            else self
        )

    def _publish(
        self,
        tables: Mapping[str, StoredTable],
        markers: Mapping[str, int],
        drop: tuple[str, ...],
    ) -> "Snapshot":
        stored_tables = {
            name: table for name, table in self.stored.items() if name not in drop
        } | dict(tables)
        markers = {
            name: value for name, value in self.marks.items() if name not in drop
        } | dict(markers)
        manifest = {
            "tables": {name: asdict(table) for name, table in stored_tables.items()},
            "marks": markers,
        }
        files.create_text_file(
            self.spark,
            _manifest_path(self.folder, self.version + 1),
            json.dumps(manifest, indent=1),
        )
        return replace(
            self, version=self.version + 1, stored=stored_tables, marks=markers
        )

    def _replace(self, name: str, rows: DataFrame) -> StoredTable:
        return StoredTable(
            _schema_ddl(rows), [self._write(name, rows, searchable=True)]
        )

    def _add(self, name: str, rows: DataFrame, is_patch: bool) -> StoredTable:
        table = self.stored.get(name) or StoredTable(_schema_ddl(rows.drop(DELETED)))
        return replace(table, parts=[*table.parts, self._write(name, rows, is_patch)])

    def _write(
        self,
        name: str,
        rows: DataFrame,
        is_patch: bool = False,
        searchable: bool = False,
    ) -> Part:
        """Write a new part. If ``searchable``, add Bloom filters on the key columns that it is not sorted by."""
        folder = f"data/{name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        bloom_columns = (
            TABLES_BY_NAME[name].scattered_keys
            if searchable and name in TABLES_BY_NAME
            else ()
        )
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in bloom_columns
        }
        rows.write.options(**options, **_BLOOM_FILTER_SIZES).parquet(
            f"{self.folder}/{folder}"
        )
        return Part(
            folder,
            files.get_size_bytes(self.spark, f"{self.folder}/{folder}"),
            is_patch,
        )

    def _read(self, ddl: str, parts: Iterable[Part]) -> DataFrame:
        paths = (
            f"{self.folder}/{folder}" if folder.startswith("data/") else folder
            for folder, _, _ in parts
        )
        return self.spark.read.schema(ddl).parquet(*paths)

    def _rows(self, table: StoredTable, with_deleted: bool = False) -> DataFrame:
        patches = [part for part in table.parts if part.is_patch]
        if not patches:
            return self._read(table.ddl, table.parts)
        ddl = f"{table.ddl}, {DELETED} BOOLEAN"
        first_patch = table.parts.index(patches[0])
        last_patch = table.parts.index(patches[-1])
        # A part's folder name starts with the version that wrote it, so the names sort in commit order.
        part_path = "substring_index(_metadata.file_path, '/', -2)"
        older_df = self._read(ddl, table.parts[:first_patch]).selectExpr(
            "*", "'' AS _written"
        )
        older_df = older_df.union(
            self._read(ddl, table.parts[first_patch:last_patch]).selectExpr(
                "*", f"left({part_path}, 8)"
            )
        )
        key = older_df.columns[0]
        patch_keys_df = self._read(ddl, patches).selectExpr(
            f"{key} AS _key", f"left({part_path}, 8) AS _patched"
        )
        merged_df = older_df.join(
            patch_keys_df, F.expr(f"{key} = _key AND _written < _patched"), "left_anti"
        ).drop("_written")
        merged_df = merged_df.union(self._read(ddl, table.parts[last_patch:]))
        return (
            merged_df
            if with_deleted
            else merged_df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)
        )


def open_store(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest snapshot of the store in ``folder``, or an empty one if nothing has been committed."""
    file_names = files.list_names(spark, f"{folder}/versions")
    version = max(
        (int(name[:-5]) for name in file_names if re.fullmatch(r"\d+\.json", name)),
        default=0,
    )
    if not version:
        return Snapshot(spark, folder)
    manifest = json.loads(files.read_text(spark, _manifest_path(folder, version)))
    entries = manifest["tables"].items()
    stored_tables = {
        name: StoredTable(entry["ddl"], list(map(Part._make, entry["parts"])))
        for name, entry in entries
    }
    return Snapshot(spark, folder, version, stored_tables, manifest["marks"])


def create_scratch_store(
    spark: SparkSession, export_folder: str | None = None, tables: Iterable[Table] = ()
) -> Snapshot:
    """Create a store for trial runs in the shared scratch folder, optionally seeded with exported tables."""
    store = Snapshot(spark, new_scratch_path(spark, "store"))
    return store.link(Exports(spark, export_folder), tables) if export_folder else store


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/versions/{version:08d}.json"


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes)
