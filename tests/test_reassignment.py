"""Tests that reassignments never overlap and a booking stays unassigned only if no eligible room is free."""

from collections import defaultdict

from stayline.rooms import reassign
from stayline.rooms.queries import reassign_double_bookings
from stayline.sources.exports import REPORT_DATE
from tests.one_at_a_time import ROOM_HOLDING_STATUSES, index_by_key, overlap
from tests.support import read_exports, collect_sorted_tuples, write_exports


def check(spark, folder):
    tables = read_exports(folder)
    rooms = index_by_key(tables["rooms"], "room_id")
    stays_by_room = defaultdict(list)
    displaced = {}

    def is_free(room_id, stay):
        return not any(overlap(stay, other, "date") for other in stays_by_room[room_id])

    def can_accommodate(room, stay):
        is_compatible = (
            room["room_type"] == rooms[stay["room_id"]]["room_type"]
            and room["capacity"] >= stay["num_guests"]
        )
        return is_compatible and is_free(room["room_id"], stay)

    for booking_id, stay in sorted(
        index_by_key(tables["room_bookings"], "booking_id").items()
    ):
        has_remaining_time = stay["end_date"] > max(stay["start_date"], REPORT_DATE)
        if (
            stay["status"] in ROOM_HOLDING_STATUSES
            and stay["room_id"] in rooms
            and has_remaining_time
        ):
            if is_free(stay["room_id"], stay):
                stays_by_room[stay["room_id"]].append(stay)
            else:
                displaced[booking_id] = stay

    reassignments = collect_sorted_tuples(reassign_double_bookings(spark, folder))
    assert [row[:2] for row in reassignments] == [
        (booking_id, stay["room_id"]) for booking_id, stay in displaced.items()
    ]
    for booking_id, _, room_id in reassignments:
        if room_id is not None:
            assert can_accommodate(rooms[room_id], displaced[booking_id])
            stays_by_room[room_id].append(displaced.pop(booking_id))
    assert not any(
        can_accommodate(room, stay)
        for stay in displaced.values()
        for room in rooms.values()
    )
    return reassignments


def test_reassignments_satisfy_invariants(spark, folder):
    assert any(room_id is not None for _, _, room_id in check(spark, folder))


def test_reassignments_are_independent_of_group_limit(
    spark, sample_folder, group_limit
):
    reassignments = check(spark, sample_folder)
    group_limit(20)
    assert check(spark, sample_folder) == reassignments


def test_reassignments_satisfy_invariants_across_many_lanes(
    spark, sample_folder, monkeypatch
):
    monkeypatch.setattr(reassign, "LANE_GAPS", 4)
    check(spark, sample_folder)


def test_identical_stays_fill_every_free_room_in_few_passes(
    spark, tmp_path, monkeypatch
):
    passes, fill_lanes = [], reassign._fill_lanes
    monkeypatch.setattr(reassign, "LANE_GAPS", 8)
    monkeypatch.setattr(reassign, "LANE_PROPOSALS", 16)
    monkeypatch.setattr(
        reassign, "_fill_lanes", lambda *args: passes.append(1) or fill_lanes(*args)
    )
    rooms = [
        {"room_id": n, "room_type": "SUITE", "capacity": 1 if n % 3 else 2}
        for n in range(900)
    ]
    stay = {
        "room_id": 0,
        "start_date": "2025-10-01",
        "end_date": "2025-10-03",
        "num_guests": 2,
        "status": "CONFIRMED",
    }
    reassignments = check(
        spark,
        write_exports(
            tmp_path,
            rooms=rooms,
            room_bookings=[{"booking_id": n, **stay} for n in range(400)],
        ),
    )
    assert sum(room_id is not None for _, _, room_id in reassignments) == 299
    assert len(passes) <= 4


def test_reassignments_are_independent_of_partitioning(spark, awkward_folder, settings):
    reassignments = check(spark, awkward_folder)
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert check(spark, awkward_folder) == reassignments


def test_no_bookings(spark, empty_folder):
    assert check(spark, empty_folder) == []
