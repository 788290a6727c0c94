"""Sequential algorithms that run on Arrow batches inside executor tasks, only on groups of bounded size.

This module is pickled by value for the executors, so it must not import anything else from the package.
"""

import sys
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict, namedtuple
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import count, groupby, islice
from operator import attrgetter

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_BATCH_ROWS = 10_000
# Microseconds per timer unit. Timestamps in both systems have whole-second precision.
TIMER_STEP_MICROS = 1_000_000

Claim = namedtuple("Claim", "component seq is_hold owner resource start end until")
Step = namedtuple("Step", "island place previous weight carried base")
Reset = namedtuple("Reset", "subject reset_at deadline is_overdue message")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterator[tuple], **column_types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=pa.schema(column_types))


def join_up(edges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node in its connected component, using union-find."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in _rows(edges):
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    yield from _to_record_batches(
        ((node, find_root(node)) for node in parent),
        node=pa.int64(),
        component=pa.int64(),
    )


class _IntervalIndex:
    """Index of the active claims on one resource that counts overlaps with two binary searches."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        self.reversed: list[Claim] = []

    def add(self, claim: Claim) -> None:
        if claim.end < claim.start:
            self.reversed.append(claim)
        else:
            insort(self.starts, claim.start)
            insort(self.ends, claim.end)

    def remove(self, claim: Claim) -> None:
        if claim.end < claim.start:
            self.reversed.remove(claim)
        else:
            del self.starts[bisect_left(self.starts, claim.start)]
            del self.ends[bisect_left(self.ends, claim.end)]

    def overlaps(self, claim: Claim) -> int:
        regular_overlaps = bisect_left(self.starts, claim.end) - bisect_right(
            self.ends, claim.start
        )
        return regular_overlaps + sum(
            _claims_overlap(claim, other) for other in self.reversed
        )


def _claims_overlap(claim: Claim, other: Claim | None) -> bool:
    return (
        bool(other)
        and other.resource == claim.resource
        and other.start < claim.end
        and claim.start < other.end
    )


def find_blocked_in_component(component: Iterable[Claim]) -> Iterator[tuple[int, str]]:
    index_by_resource: dict[str, _IntervalIndex] = defaultdict(_IntervalIndex)
    active_claims: dict[int, Claim] = {}
    claim_id_by_owner: dict[int, int] = {}
    expiry_heap: list[tuple[int, int]] = []
    claim_ids = count()

    def release(claim_id: int | None) -> None:
        if claim := active_claims.pop(claim_id, None):
            index_by_resource[claim.resource].remove(claim)

    def is_blocked(claim: Claim) -> bool:
        owner_claim = active_claims.get(claim_id_by_owner.get(claim.owner))
        return index_by_resource[claim.resource].overlaps(claim) > _claims_overlap(
            claim, owner_claim
        )

    for (seq, is_hold), request in groupby(component, attrgetter("seq", "is_hold")):
        while expiry_heap and expiry_heap[0][0] <= seq:
            release(heappop(expiry_heap)[1])
        claims = list(request)
        if not is_hold and (
            blocked := [(seq, claim.resource) for claim in claims if is_blocked(claim)]
        ):
            yield from blocked
            continue
        for claim, claim_id in zip(claims, claim_ids):
            if claim.owner is not None:
                release(claim_id_by_owner.get(claim.owner))
                claim_id_by_owner[claim.owner] = claim_id
            if claim.resource is not None:
                active_claims[claim_id] = claim
                index_by_resource[claim.resource].add(claim)
                if claim.until is not None:
                    heappush(expiry_heap, (claim.until, claim_id))


def replay_claims(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay claims and yield the blocked ones. The input must be sorted by component, then by processing order."""
    components = groupby(map(Claim._make, _rows(batches)), attrgetter("component"))
    blocked = (
        claim
        for _, component in components
        for claim in find_blocked_in_component(component)
    )
    yield from _to_record_batches(blocked, seq=pa.int64(), resource=pa.string())


def fill_gaps(items: pa.Table, gaps: pa.Table) -> pa.Table:
    """Assign items, in start order, to the best-fit gap that contains them and has at least their ``size``."""

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        return sorted(_rows(table.select(["start", "end", "size", "id"]).to_batches()))

    upcoming_gaps = to_sorted_rows(gaps)
    open_gaps_by_size: dict[int, list[tuple[int, int]]] = {
        size: [] for size in sorted({gap[2] for gap in upcoming_gaps})
    }
    assignments = {"item": [], "host": []}
    for start, end, required_size, item_id in to_sorted_rows(items):
        while upcoming_gaps and upcoming_gaps[0][0] <= start:
            _, gap_end, size, host_id = heappop(upcoming_gaps)
            insort(open_gaps_by_size[size], (gap_end, host_id))
        for size, open_gaps in open_gaps_by_size.items():
            if size >= required_size and open_gaps and open_gaps[-1][0] >= end:
                gap_end, host_id = open_gaps.pop(bisect_left(open_gaps, (end,)))
                heappush(upcoming_gaps, (end, gap_end, size, host_id))
                assignments["item"].append(item_id)
                assignments["host"].append(host_id)
                break
    return pa.table(assignments, pa.schema({"item": pa.int64(), "host": pa.int64()}))


def best_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the maximum total weight up to each step by dynamic programming over sorted steps.

    ``carried`` and ``base`` supply the totals from earlier slices, for the preceding step and for ``previous``.
    """

    def solve(island: Iterable[Step]) -> Iterator[tuple]:
        totals: dict[int, int] = {}
        for step in island:
            total_if_skipped = totals.get(step.place - 1, step.carried)
            totals[step.place] = max(
                total_if_skipped, totals.get(step.previous, step.base) + step.weight
            )
            yield step.island, step.place, step.previous, totals[step.place], totals[
                step.place
            ] > total_if_skipped

    islands = groupby(map(Step._make, _rows(batches)), attrgetter("island"))
    int_fields = dict.fromkeys(("island", "place", "previous", "total"), pa.int64())
    yield from _to_record_batches(
        (row for _, island in islands for row in solve(island)),
        **int_fields,
        improves=pa.bool_(),
    )


def trace_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Backtrack through ``(island, place, previous)`` rows sorted in descending order.

    Selects each island's first row, then each row whose ``place`` is at most the last selected row's ``previous``.
    """

    def select_steps() -> Iterator[tuple]:
        current_island = max_position = None
        for island, position, previous in _rows(batches):
            if island != current_island or position <= max_position:
                current_island, max_position = island, previous
                yield island, position, previous

    yield from _to_record_batches(
        select_steps(), **dict.fromkeys(("island", "place", "previous"), pa.int64())
    )


def keep_deadlines(
    _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store one pending ``message`` per ``subject`` in the group state, and emit it when its ``deadline`` passes.

    An event replaces the pending message as of ``reset_at``. An event with no message clears it, and one flagged
    ``is_overdue`` is emitted immediately. If several messages for a subject are due in the same call, only the first
    is emitted. The state is three arrays (subjects, deadlines and messages), and times out at the earliest deadline.
    """
    timers = {
        subject: (deadline, message)
        for subject, deadline, message in zip(*(state.getOption or ()))
    }
    due_messages: dict[int, str] = {}
    if not state.hasTimedOut:
        rows = (
            row
            for frame in frames
            for row in zip(*(frame[name].tolist() for name in Reset._fields))
        )
        events = (event for event in map(Reset._make, rows) if pd.notna(event.subject))
        for event in sorted(events, key=attrgetter("reset_at")):
            if (previous_timer := timers.pop(event.subject, None)) and previous_timer[
                0
            ] < event.reset_at:
                due_messages.setdefault(event.subject, previous_timer[1])
            if event.is_overdue:
                due_messages.setdefault(event.subject, event.message)
            elif pd.notna(event.message):
                timers[event.subject] = event.deadline, event.message

    pending = []
    watermark_micros = state.getCurrentWatermarkMs() * TIMER_STEP_MICROS
    for subject, (deadline, message) in timers.items():
        if deadline < watermark_micros:
            due_messages.setdefault(subject, message)
        else:
            pending.append((subject, deadline, message))
    if pending:
        subjects, deadlines, messages = map(list, zip(*pending))
        state.update((subjects, deadlines, messages))
        state.setTimeoutTimestamp(min(deadlines) // TIMER_STEP_MICROS)
    else:
        state.remove()
    if due_messages:
        yield pd.DataFrame({"message": list(due_messages.values())})
