"""Check that the selected booking requests never overlap and maximize each room's revenue."""

import random
from collections import defaultdict
from decimal import Decimal
from functools import cache
from itertools import combinations

import pytest

from stayline.operators import scheduling
from stayline.rooms import queries
from tests.one_at_a_time import RoomReferenceModel, overlap
from tests.support import (
    assert_rows,
    read_exports,
    round_half_up,
    collect_rows,
    collect_sorted_tuples,
)


def brute_force_max_weight(intervals) -> int | Decimal:
    """Return the maximum total weight of non-overlapping ``(start, end, weight)`` intervals by exhaustive search."""

    @cache
    def max_weight(remaining):
        if not remaining:
            return 0
        (start, end, weight), others = remaining[0], remaining[1:]
        return max(
            max_weight(others),
            weight
            + max_weight(
                tuple(other for other in others if other[0] >= end or other[1] <= start)
            ),
        )

    return max_weight(tuple(sorted(intervals)))


def run_interval_scheduling(spark, rows):
    df = spark.createDataFrame(
        rows, "n BIGINT, room STRING, since INT, until INT, worth BIGINT"
    )
    return [
        n
        for (n,) in collect_sorted_tuples(
            scheduling.select_max_weight_intervals(
                df, "room", "since", "until", "worth", "n"
            )
        )
    ]


def test_maximizes_total_weight_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, "a", 0, 4, 4),
        (2, "a", -1, 2, 3),
        (4, "a", 2, 5, 3),
        (3, "a", 2, 5, 3),
        (5, "a", 7, 8, 0),
    ]
    assert run_interval_scheduling(
        spark, [*rows, (6, "b", 0, 4, 1), (7, "c", 0, 1, -5)]
    ) == [2, 3, 6]


def test_splitting_hot_room_preserves_results_and_bounds_group_size(
    spark, group_limit, monkeypatch
):
    rng, rows = random.Random(0), []
    for n in range(300):
        start = rng.randrange(80)
        length = rng.choice([1, 2, 2, 3, 5, 9, 50])
        rows.append(
            (n, rng.choice("aabcde"), start, start + length, length * rng.randint(1, 3))
        )
    baseline_ids = run_interval_scheduling(spark, rows)
    for room in "abcde":
        selected = [rows[n][2:] for n in baseline_ids if rows[n][1] == room]
        assert not any(
            a[0] < b[1] and b[0] < a[1] for a, b in combinations(selected, 2)
        )
        assert sum(weight for _, _, weight in selected) == brute_force_max_weight(
            row[2:] for row in rows if row[1] == room
        )

    original_best_totals = scheduling._best_totals
    max_group_sizes = []

    def spy_best_totals(steps_df, prior_totals):
        max_group_sizes.append(
            max(size for _, size in steps_df.groupBy("island").count().collect())
        )
        return original_best_totals(steps_df, prior_totals)

    monkeypatch.setattr(scheduling, "_best_totals", spy_best_totals)
    group_limit(20)
    assert (
        run_interval_scheduling(spark, rows[::-1]) == baseline_ids
        and len(max_group_sizes) > 3
        and max(max_group_sizes) == 20
    )


@pytest.mark.parametrize(
    ("source", "limit"), [("sample", 100_000), ("awkward", 100_000), ("negative", 24)]
)
def test_admission_matches_exhaustive_search(
    spark, request, group_limit, source, limit
):
    group_limit(limit)
    folder = request.getfixturevalue(f"{source}_folder")
    tables = read_exports(folder)
    candidates_by_room = defaultdict(list)
    isolated_model = RoomReferenceModel(tables)
    for candidate in RoomReferenceModel(tables).run(tables["room_requests"], "BOOK"):
        (outcome,) = isolated_model.run(
            [{name: candidate[name] for name in tables["room_requests"][0]}], "BOOK"
        )
        if outcome["accepted"]:
            del isolated_model.bookings[outcome["booking_id"]]
            seconds = int(
                (candidate["end_date"] - candidate["start_date"]).total_seconds()
            )
            charge = round_half_up(
                isolated_model.rooms[candidate["room_id"]]["base_rate"]
                * seconds
                / 86400
            )
            candidates_by_room[candidate["room_id"]].append(
                candidate | {"charge": charge}
            )

    result_df, expected = queries.best_revenue_admission(spark, folder), []
    selected_seqs = {
        row["request_seq"] for row in collect_rows(result_df.filter("chosen"))
    }
    for candidates in candidates_by_room.values():
        best_revenue = brute_force_max_weight(
            (c["start_date"], c["end_date"], c["charge"]) for c in candidates
        )
        selected = [c for c in candidates if c["request_seq"] in selected_seqs]
        assert sum(c["charge"] for c in selected) == best_revenue
        assert not any(overlap(a, b, "date") for a, b in combinations(selected, 2))
        revenues = {
            "best_revenue": best_revenue,
            "first_come_revenue": sum(c["charge"] for c in candidates if c["accepted"]),
        }
        expected += [c | revenues for c in candidates]
    assert_rows(result_df.drop("chosen"), expected)
    assert any(row["best_revenue"] > row["first_come_revenue"] for row in expected)
