"""Jobs that write each layout from an export folder to scratch space and run a report that benefits from it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.combined import ledger
from stayline.functions.sql import aliased_columns, quote
from stayline.functions.times import Period
from stayline.layouts.buckets import (
    open_bucketed,
    refresh_bucketed,
    top_up_bucketed,
    write_bucketed,
)
from stayline.layouts.months import refresh_monthly, write_monthly
from stayline.plans.requests import apply_requests
from stayline.rooms.payments import ADD_PAYMENTS
from stayline.schema import (
    ROOM_TABLES,
    SERVICE_BOOKINGS,
    SERVICE_ITEMS,
    SERVICE_TABLES,
    Table,
)
from stayline.services.bookings import ADMIT_SERVICE_BOOKINGS
from stayline.services.items import APPLY_ITEM_CHANGES
from stayline.session import new_scratch_path
from stayline.sources.exports import REPORT_DATE, Exports
from stayline.sources.store import create_scratch_store


def bucketed_booking_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the tables by booking, and total each booking's payments or items from the bucketed copy."""
    return write_bucketed(
        Exports(spark, folder), new_scratch_path(spark, "buckets")
    ).per_booking(ledger.booking_ledger)


def topped_up_booking_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the tables, apply the payment requests, append only the new payments, and total each booking."""
    exports = Exports(spark, folder)
    copy_path = new_scratch_path(spark, "buckets")
    write_bucketed(exports, copy_path)
    result = apply_requests(
        create_scratch_store(spark, folder, ROOM_TABLES),
        ADD_PAYMENTS,
        exports["room_requests"],
    )
    top_up_bucketed(spark, copy_path, {"room_payments": result.tables["room_payments"]})
    return open_bucketed(spark, copy_path).per_booking(ledger.booking_ledger)


def corrected_booking_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the tables, apply the item changes, merge the changed items into the buckets, and total each booking."""
    exports = Exports(spark, folder)
    store = create_scratch_store(spark, folder, SERVICE_TABLES)
    copy = write_bucketed(exports, new_scratch_path(spark, "buckets"))
    result = apply_requests(store, APPLY_ITEM_CHANGES, exports["service_item_changes"])
    changed_keys_df = _written(result.verdicts, SERVICE_ITEMS)
    refreshed_copy = refresh_bucketed(
        copy, result.tables, changed_keys_df, new_scratch_path(spark, "buckets")
    )
    return refreshed_copy.per_booking(ledger.booking_ledger)


def holiday_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the tables by month, and compare holidays across all years, reading only their partitions."""
    monthly_tables = write_monthly(
        Exports(spark, folder), new_scratch_path(spark, "months")
    )
    holidays_df = ledger.build_yearly_calendar(spark, monthly_tables.years())
    return ledger.calendar_figures(monthly_tables.on_days(holidays_df), holidays_df)


def _written(results_df: DataFrame, table: Table) -> DataFrame:
    return results_df.filter("accepted").select(
        *aliased_columns(table_name=quote(table.name), row_key=table.key)
    )
