"""Night audit: find bookings that have ended but were never closed."""

from datetime import datetime

from pyspark.sql import DataFrame

from stayline.functions.sql import first_true_name, is_in
from stayline.functions.times import timestamp_literal
from stayline.schema import Tables


def unclosed_bookings(tables: Tables, as_of: datetime) -> DataFrame:
    """Return ended room and service bookings that still have an open status, with the missing workflow step."""

    def find_overdue(table_name: str, end_col: str, **status_by_step: str) -> DataFrame:
        missing_step = first_true_name(
            **{step: f"status = '{status}'" for step, status in status_by_step.items()}
        )
        overdue_df = tables[table_name].filter(
            f"{is_in('status', status_by_step.values())} AND {end_col} <= {timestamp_literal(as_of)}"
        )
        return overdue_df.selectExpr(
            f"'{table_name}' AS table_name",
            "booking_id",
            "member_id",
            f"{missing_step} AS missing_step",
            f"datediff({timestamp_literal(as_of)}, {end_col}) AS days_since_end",
        )

    overdue_stays = find_overdue(
        "room_bookings", "end_date", check_in="CONFIRMED", check_out="CHECKED_IN"
    )
    return overdue_stays.unionByName(
        find_overdue(
            "service_bookings", "end_time", confirm="PENDING", complete="CONFIRMED"
        )
    )
