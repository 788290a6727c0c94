"""Entry points that run the cross-system jobs on an export folder. Jobs that write use a new scratch store."""

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.combined import breaches, closing, misspellings, rejects, value
from stayline.functions.times import month_start, timestamp_literal
from stayline.plans import publish
from stayline.plans.requests import ROOM_SYSTEM, SERVICE_SYSTEM
from stayline.schema import ENTITY_TABLES
from stayline.sources.exports import REPORT_DATE, Exports
from stayline.sources.store import create_scratch_store


def publish_tables(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Publish all tables, append the current month's payments, create the views and return their checksums."""
    exports = Exports(spark, folder)
    payments = exports["room_payments"]
    before_current_month = f"(paid_date < {timestamp_literal(month_start(as_of))})"
    initial_load = ChainMap(
        {"room_payments": payments.filter(before_current_month)}, exports
    )
    store = publish.publish_tables(create_scratch_store(spark), initial_load)
    store = publish.append_rows(
        store, "room_payments", payments.filter(f"{before_current_month} IS NOT TRUE")
    )
    view_names = publish.create_views(store, ROOM_SYSTEM, as_of) + publish.create_views(
        store, SERVICE_SYSTEM, as_of
    )
    return publish.compute_table_checksums(spark, view_names)


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write each table that has lookup columns clustered by those columns, and summarise the output files."""
    table_names = [table.name for table in ENTITY_TABLES if table.lookup]
    return publish.summarise_lookup_keys(
        publish.cluster_tables(
            create_scratch_store(spark), Exports(spark, folder), table_names
        ),
        table_names,
    )


def rejected_requests(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Write and return the payment and cancellation requests that violate a business rule."""
    tables = Exports(spark, folder)
    rejected_df = rejects.rejected_requests(
        tables, tables["room_requests"], tables["service_requests"]
    )
    return rejects.publish_rejects(create_scratch_store(spark), rejected_df, strict)[
        rejects.REJECTED_REQUESTS
    ]


def stored_rule_breaches(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Find stored rows that violate a business rule."""
    return breaches.stored_rule_breaches(Exports(spark, folder), as_of)


def unclosed_bookings(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Find bookings that have ended but are still open."""
    return closing.unclosed_bookings(Exports(spark, folder), as_of)


def combined_member_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's lifetime value across both systems."""
    return value.combined_member_value(Exports(spark, folder))


def misspelt_member_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts whose email is at an edit distance of 1 or 2 from another account's."""
    return misspellings.misspelt_member_emails(Exports(spark, folder))
