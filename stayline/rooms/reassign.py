"""Resolve double bookings by moving the later bookings to free rooms of the same type.

Free gaps are hashed into buckets (lanes) of a fixed target size. In each iteration a displaced booking is proposed
to one lane: first the lane it hashes to, then the nearest lane with a matching gap, which spreads similar bookings
across lanes. Each lane is filled greedily from its proposals. This repeats until no remaining booking fits any gap.
"""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, GroupedData

from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import micros, timestamp_literal
from stayline.operators import in_task
from stayline.operators.claims import find_blocked_claims, build_claims
from stayline.operators.intervals import find_gaps
from stayline.operators.joins import attach, union_by_name
from stayline.operators.lineage import checkpoint, checkpoint_with_count, write_scratch
from stayline.operators.ordered import ROW_NUMBER, with_running_aggregates
from stayline.rooms.availability import IS_VALID_HOLD, aggregate_matching_gaps
from stayline.schema import STAY_COLUMNS, Tables

LANE_GAPS = 256
# Maximum proposals per lane per iteration; the rest are deferred to the next iteration.
LANE_PROPOSALS = 4096
# The search expands from a booking's own lane to blocks of lanes that grow by this factor at each level.
BLOCK_GROWTH_FACTOR = 8


def reassign_double_bookings(tables: Tables, as_of: datetime) -> DataFrame:
    """Return each displaced booking with its new room, which is null only if no room of its type can fit it.

    Only bookings that have not ended are considered, and the lower ID keeps the room. The result is deterministic.
    """
    rooms = tables["rooms"].select("room_id", "room_type", "capacity")
    stays = tables["room_bookings"].filter(
        f"{IS_VALID_HOLD} AND end_date > {timestamp_literal(as_of)}"
    )
    stays = stays.select("booking_id", "room_id", *STAY_COLUMNS, "num_guests")
    stays = attach(stays, rooms.drop("capacity"), "room_id", "inner")
    displaced_ids = checkpoint(
        find_blocked_claims(
            build_claims(stays, "booking_id", "room_id", STAY_COLUMNS)
        ).selectExpr("seq AS booking_id")
    )
    displaced = stays.join(displaced_ids, "booking_id", "left_semi")
    assignments = _assign_rooms(
        rooms,
        stays.join(displaced_ids, "booking_id", "left_anti"),
        displaced.drop("room_id"),
    )
    return displaced.selectExpr("booking_id", "room_id AS old_room_id").join(
        assignments.selectExpr("booking_id", "room_id AS new_room_id"),
        "booking_id",
        "left",
    )


def _assign_rooms(
    rooms: DataFrame, kept: DataFrame, unassigned: DataFrame
) -> DataFrame:
    """Assign a ``room_id`` to each unassigned booking that fits in a gap between the ``kept`` bookings."""
    free_gaps, num_gaps = checkpoint_with_count(
        find_gaps(rooms, kept, "room_id", *STAY_COLUMNS)
    )
    num_lanes = num_gaps // LANE_GAPS + 1
    gap_lane_column = columns(lane=f"pmod(xxhash64(room_id, gap_start), {num_lanes})")
    free_gaps = free_gaps.withColumns(gap_lane_column)
    proposals = checkpoint(
        unassigned.withColumns(columns(lane=f"pmod(xxhash64(booking_id), {num_lanes})"))
    )

    assignments = []
    for iteration in count():
        capped_proposals = with_running_aggregates(
            proposals, ["lane"], ["booking_id"], turn=ROW_NUMBER
        ).filter(f"turn <= {LANE_PROPOSALS}")
        assignments.append(
            write_scratch(
                proposals.drop("lane").join(
                    _fill_lanes(capped_proposals, free_gaps), "booking_id"
                )
            )[0]
        )
        free_gaps = checkpoint(
            find_gaps(
                rooms, union_by_name([kept, *assignments]), "room_id", *STAY_COLUMNS
            ).withColumns(gap_lane_column)
        )
        unassigned = proposals.drop("lane").join(
            assignments[-1], "booking_id", "left_anti"
        )
        # Gaps only shrink, so a booking with no matching gap does not need to be retried.
        proposals, num_proposals = write_scratch(
            _with_nearest_lane(unassigned, free_gaps, num_lanes, iteration)
        )
        if not num_proposals:
            return union_by_name(assignments)


def _with_nearest_lane(
    unassigned: DataFrame, free: DataFrame, num_lanes: int, iteration: int
) -> DataFrame:
    """Add the lane of a matching gap from the smallest block around each booking's hashed lane that contains one.

    Bookings with no matching gap are dropped.
    """
    block_widths = [1]
    while block_widths[-1] < num_lanes:
        block_widths.append(block_widths[-1] * BLOCK_GROWTH_FACTOR)

    def explode_enclosing_blocks(lane_expr: str) -> dict:
        block_structs = ", ".join(
            f"struct({width}L AS width, {lane_expr} DIV {width} AS number)"
            for width in block_widths
        )
        return columns(block=f"explode(array({block_structs}))")

    stays = unassigned.withColumns(
        explode_enclosing_blocks(
            f"pmod(xxhash64(booking_id, {iteration}), {num_lanes})"
        )
    )
    priority_column = columns(
        pick=f"struct(block.width, xxhash64(room_id, gap_start, {iteration}), lane)"
    )
    candidate_gaps = free.withColumns(explode_enclosing_blocks("lane")).withColumns(
        priority_column
    )
    matches = aggregate_matching_gaps(
        stays, candidate_gaps, ["room_type", "block"], pick="min"
    ).filter("pick IS NOT NULL")
    return matches.groupBy(*unassigned.columns).agg(
        *aliased_columns(lane="min(pick).lane")
    )


def _fill_lanes(bookings: DataFrame, free: DataFrame) -> DataFrame:
    def group_by_lane(
        df: DataFrame, id_col: str, size_col: str, start_col: str, end_col: str
    ) -> GroupedData:
        max_long = 2**63 - 1
        bounds = aliased_columns(
            start=f"coalesce({micros(start_col)}, -{max_long})",
            end=f"coalesce({micros(end_col)}, {max_long})",
        )
        return df.select(
            *aliased_columns(kind="room_type", pool="lane", id=id_col, size=size_col),
            *bounds,
        ).groupBy("kind", "pool")

    return (
        group_by_lane(bookings, "booking_id", "num_guests", *STAY_COLUMNS)
        .cogroup(group_by_lane(free, "room_id", "capacity", "gap_start", "gap_end"))
        .applyInArrow(in_task.fill_gaps, "item BIGINT, host BIGINT")
        .toDF("booking_id", "room_id")
    )
