"""Dump jobs that run on an export folder. Jobs that write use a new store in the shared scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.dumps import checks
from stayline.plans.requests import ROOM_SYSTEM, SERVICE_SYSTEM
from stayline.schema import TABLES_BY_NAME
from stayline.sources.exports import REPORT_DATE, Exports
from stayline.sources.store import create_scratch_store


def _read_import_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Exports(spark, folder)["import_lines"]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls in required columns."""
    return checks.check_not_null(_read_import_lines(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing and duplicate primary keys."""
    return checks.check_primary_key(_read_import_lines(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate emails and room numbers."""
    return checks.check_unique(_read_import_lines(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys with no matching parent row."""
    return checks.check_foreign_key(_read_import_lines(spark, folder))


def check_enum(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that are not in their column's allowed set."""
    return checks.check_enum(_read_import_lines(spark, folder))


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find numbers outside their column's allowed range."""
    return checks.check_range(_read_import_lines(spark, folder))


def check_width(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that exceed their column's width."""
    return checks.check_width(_read_import_lines(spark, folder))
