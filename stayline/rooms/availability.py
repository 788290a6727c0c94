"""Room availability: booking conflicts, free gaps and double bookings."""

from datetime import datetime

from pyspark.sql import DataFrame

from stayline.functions.numbers import as_money, divide_and_round
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import (
    SECONDS_PER_DAY,
    Period,
    seconds_to_days,
    seconds_between,
)
from stayline.operators.intervals import count_overlaps, find_gaps, with_islands
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint
from stayline.operators.spans import aggregate_matching_spans
from stayline.rooms.bookings import validate_booking_requests, get_stored_holds
from stayline.schema import IS_HOLDING, STAY_COLUMNS, Tables

IS_VALID_HOLD = f"{IS_HOLDING} AND end_date > start_date"


def room_conflicts(tables: Tables, requests: DataFrame) -> DataFrame:
    """For each request, count the stored bookings that hold its room and overlap its stay."""
    stays = requests.select("request_seq", "room_id", *STAY_COLUMNS)
    return count_overlaps(
        stays, tables["room_bookings"].filter(IS_HOLDING), "room_id", *STAY_COLUMNS
    ).drop(*STAY_COLUMNS)


def double_booked_rooms(tables: Tables) -> DataFrame:
    """Return bookings that overlap another booking of the same room, grouped into islands of overlapping stays."""
    stays = (
        tables["room_bookings"]
        .filter(IS_VALID_HOLD)
        .select("booking_id", "room_id", *STAY_COLUMNS)
    )
    stays = checkpoint(with_islands(stays, "room_id", *STAY_COLUMNS))
    groups = (
        stays.groupBy("room_id", "island")
        .agg(
            *aliased_columns(
                group_id="min(booking_id)",
                group_size="count(*)",
                group_end="max(end_date)",
            )
        )
        .filter("group_size > 1")
    )
    overlapping_stays = checkpoint(
        attach(stays, groups, ["room_id", "island"], "inner")
    )
    return count_overlaps(
        overlapping_stays, overlapping_stays, "group_id", *STAY_COLUMNS
    ).selectExpr(
        "booking_id",
        "room_id",
        "overlap_count - 1 AS overlap_count",
        "group_id",
        "group_size",
        "island AS group_start",
        "group_end",
    )


def room_free_gaps(tables: Tables, as_of: datetime, days: int = 30) -> DataFrame:
    """Return each room's contiguous free intervals within the next ``days`` days."""
    period = Period.next_days(as_of, days)
    holds = tables["room_bookings"].filter(
        f"{IS_VALID_HOLD} AND {period.touches(*STAY_COLUMNS)}"
    )
    start, end = period.clip("gap_start", "gap_end")
    return (
        find_gaps(tables["rooms"], holds, "room_id", *STAY_COLUMNS)
        .select("room_id", "room_type", *aliased_columns(gap_start=start, gap_end=end))
        .filter("gap_start < gap_end")
        .withColumns(
            columns(free_days=seconds_to_days(seconds_between("gap_start", "gap_end")))
        )
    )


def aggregate_matching_gaps(
    stays: DataFrame, gaps: DataFrame, keys: list[str], **measures: str
) -> DataFrame:
    """For each stay, aggregate the free ``gaps`` with the same keys that contain it and have enough guest capacity.

    Stays are never joined to individual rooms. Each stay is probed once per sufficient capacity, and the
    two-digit capacity column has low cardinality. Stays that exceed every capacity are dropped.
    """
    group_keys = [*keys, "capacity"]
    probes = attach(
        stays,
        gaps.select(group_keys).distinct(),
        keys,
        "inner",
        "capacity >= num_guests",
    )
    spans = gaps.selectExpr(
        *group_keys,
        "last_start AS since",
        "gap_end AS until",
        "gap_start AS level",
        *measures,
    )
    # Span matching uses strict inequalities, so shrink the stay at both ends to let it fill a gap exactly.
    epsilon = "INTERVAL 1 MICROSECOND"
    matches = aggregate_matching_spans(
        probes,
        spans,
        group_keys,
        at=f"end_date - {epsilon}",
        below=f"start_date + {epsilon}",
        **measures,
    )
    return matches.groupBy(stays.columns).agg(
        *aliased_columns(
            **{name: f"{function}({name})" for name, function in measures.items()}
        )
    )


def room_alternatives(tables: Tables, requests: DataFrame) -> DataFrame:
    """For each valid request whose room is unavailable, count suitable free rooms of its type and find the cheapest."""
    rooms = tables["rooms"]
    holds = tables["room_bookings"].filter(IS_HOLDING)
    valid_requests = requests.filter("end_date > start_date AND num_guests >= 1")
    room_types = rooms.select("room_id", "room_type")
    valid_requests = attach(
        valid_requests.select("request_seq", "room_id", *STAY_COLUMNS, "num_guests"),
        room_types,
        "room_id",
        "inner",
    )
    conflicts = checkpoint(
        count_overlaps(valid_requests, holds, "room_id", *STAY_COLUMNS).filter(
            "overlap_count > 0"
        )
    )

    gaps = find_gaps(rooms, holds, "room_id", *STAY_COLUMNS)
    gaps = checkpoint(
        gaps.withColumns(columns(free_rooms="1", best="struct(base_rate, room_id)"))
    )
    search_keys = ["room_type", *STAY_COLUMNS, "num_guests"]
    alternatives = aggregate_matching_gaps(
        conflicts.select(search_keys).distinct(),
        gaps,
        ["room_type"],
        free_rooms="sum",
        best="min",
    )
    return attach(conflicts, alternatives, search_keys).selectExpr(
        "request_seq",
        "room_id",
        "coalesce(free_rooms, 0) AS free_rooms",
        "best.room_id AS best_room_id",
        "best.base_rate AS best_rate",
    )


def turned_away_demand(tables: Tables, requests: DataFrame) -> DataFrame:
    """Report valid booking requests per room type and arrival week, with nights and revenue lost to unavailability.

    This is a dry run: requests are validated in order, as in ``create_bookings``, but nothing is booked.
    """
    verdicts = validate_booking_requests(tables, requests, get_stored_holds(tables))
    valid_requests = verdicts.filter(
        "(reason IS NULL OR reason = 'room_unavailable') AND num_guests BETWEEN 1 AND 10"
    )
    lost_seconds = f"nvl2(reason, {seconds_between(*STAY_COLUMNS)}, 0)"
    metrics = aliased_columns(
        num_calls="count(*)",
        turned_away="count(reason)",
        lost_nights=seconds_to_days(f"sum({lost_seconds})"),
        lost_revenue=as_money(
            divide_and_round(
                f"sum(base_rate * {lost_seconds})", str(SECONDS_PER_DAY), 2
            )
        ),
    )
    return (
        attach(
            valid_requests,
            tables["rooms"].select("room_id", "room_type", "base_rate"),
            "room_id",
        )
        .groupBy(
            "room_type", *aliased_columns(arrival_week="trunc(start_date, 'WEEK')")
        )
        .agg(*metrics)
    )
