"""Compare revenue-maximizing admission of booking requests with first-come, first-served admission."""

from pyspark.sql import DataFrame

from stayline.functions.numbers import as_money, divide_and_round
from stayline.functions.sql import aliased_columns
from stayline.functions.times import SECONDS_PER_DAY, seconds_between
from stayline.operators.intervals import count_overlaps
from stayline.operators.joins import attach, salted_join
from stayline.operators.lineage import checkpoint, checkpoint_with_count
from stayline.operators.reach import prune_to_batch
from stayline.operators.scheduling import select_max_weight_intervals
from stayline.rooms.bookings import precheck_booking_requests, find_conflicting_requests
from stayline.schema import IS_HOLDING, STAY_COLUMNS, Tables


def best_revenue_admission(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the charge and a ``chosen`` flag for each request that would be accepted in isolation.

    The chosen requests for a room do not overlap and sum to its ``best_revenue``. ``first_come_revenue`` is the room's
    revenue when requests are admitted in order. Existing bookings keep their rooms in both cases, and nothing is booked.
    """
    valid_requests = precheck_booking_requests(tables, requests).filter(
        "reason IS NULL AND late_reason IS NULL"
    )
    charge_columns = aliased_columns(
        charge=as_money(
            divide_and_round(
                f"base_rate * {seconds_between(*STAY_COLUMNS)}", str(SECONDS_PER_DAY), 2
            )
        )
    )
    valid_requests = attach(
        valid_requests, tables["rooms"].select("room_id", "base_rate"), "room_id"
    )
    valid_requests = checkpoint(
        valid_requests.select("request_seq", "room_id", *STAY_COLUMNS, *charge_columns)
    )
    existing_bookings = prune_to_batch(
        tables["room_bookings"], valid_requests, "room_id"
    ).filter(IS_HOLDING)
    candidates = checkpoint(
        count_overlaps(
            valid_requests, existing_bookings, "room_id", *STAY_COLUMNS
        ).filter("overlap_count = 0")
    )

    optimal_requests = select_max_weight_intervals(
        candidates,
        "room_id",
        *STAY_COLUMNS,
        weight="bigint(100 * charge)",
        by="request_seq",
    )
    flagged_requests, row_count = checkpoint_with_count(
        candidates.join(
            optimal_requests.selectExpr("request_seq", "true AS is_best"),
            "request_seq",
            "left",
        )
        .join(find_conflicting_requests(candidates), "request_seq", "left")
        .selectExpr(
            "request_seq", "room_id", "charge", "is_best IS TRUE AS chosen", "overlap"
        )
    )
    revenue_aggs = aliased_columns(
        best_revenue=as_money("sum(charge) FILTER (WHERE chosen)"),
        first_come_revenue=as_money("sum(charge) FILTER (WHERE overlap IS NULL)"),
    )
    return salted_join(
        flagged_requests,
        row_count,
        flagged_requests.groupBy("room_id").agg(*revenue_aggs),
        "room_id",
        "request_seq",
    ).select(
        "request_seq",
        "room_id",
        "charge",
        "chosen",
        "best_revenue",
        "first_come_revenue",
    )
