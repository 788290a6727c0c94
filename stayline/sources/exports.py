"""Readers for export folders, which hold one ``<table>.parquet`` file or directory per table, log and dump."""

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.schema import TABLES_BY_NAME, Table

# Default report date for the predefined queries.
REPORT_DATE = datetime(2025, 9, 10, 12)


def read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read Parquet files with the table's declared schema, skipping schema inference."""
    return spark.read.schema(table.ddl).parquet(path)


class Exports(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames in an export folder, each read on access with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, TABLES_BY_NAME[name], self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES_BY_NAME)

    def __len__(self) -> int:
        return len(TABLES_BY_NAME)
