"""First-come, first-served conflict resolution for a batch of requests, equivalent to serial execution.

Only accepted requests block later ones, and an accepted request can release its owner's previous claim, so a
self-join cannot compute the result. However, requests interact only through a shared resource or owner.
These links split a batch into connected components, nearly all tiny, which are replayed independently.

A component above the group limit is never replayed in full. Its earliest rows are replayed, joins resolve
every later request whose outcome is already determined, and the remainder splits into smaller components
for the next iteration. A component that does not split is a dependency chain and is resolved in ordered slices.
"""

from math import inf

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import micros
from stayline.operators import in_task
from stayline.operators.components import connected_components
from stayline.operators.intervals import with_islands
from stayline.operators.joins import attach, broadcast_if_small, union_by_name
from stayline.operators.lineage import checkpoint, checkpoint_with_count, write_scratch
from stayline.operators.ordered import (
    over_following,
    over_preceding,
    with_running_aggregates,
)
from stayline.operators.spans import aggregate_matching_spans
from stayline.session import get_group_limit, new_scratch_path

# Rows with the same ``node`` or ``tie`` belong to one component. Both may be hashes: a collision only
# merges two components, which does not affect the result.
_COLUMNS = [
    "seq",
    "is_hold",
    "owner",
    "resource",
    "start",
    "end",
    "until",
    "node",
    "tie",
]
# Holds with a null seq predate the batch. Within a seq, holds are processed before requests.
_PROCESSING_ORDER = ["seq", "NOT is_hold", "owner", "resource", "start", "end"]
_BLOCKED_SCHEMA = "seq BIGINT, resource STRING"


def build_claims(
    requests: DataFrame,
    seq: str,
    resource: str,
    during: tuple[str, str] | None = None,
    owner: str = "NULL",
    until: str = "NULL",
) -> DataFrame:
    """Build claim rows from SQL expressions over the columns of ``requests``.

    ``seq`` is the request's sequence number. The request claims ``resource``, either entirely or ``during``
    a non-empty interval. Once accepted, it replaces the previous claim of its ``owner``, which never blocks
    it; a null resource only releases that claim. A claim expires when the sequence reaches ``until``, so a
    request with ``until = seq`` checks for conflicts without acquiring the resource.
    """
    start, end = map(micros, during) if during else ("0L", "1L")
    return requests.select(
        *aliased_columns(
            seq=f"bigint({seq})",
            is_hold="false",
            owner=f"bigint({owner})",
            resource=f"string({resource})",
            start=start,
            end=end,
            until=f"bigint({until})",
            node=f"IF(({resource}) IS NULL, NULL, xxhash64(string({resource})))",
        )
    )


def holds(
    stored: DataFrame, resource: str, since: str = "NULL", **claim_kwargs
) -> DataFrame:
    """Build claims that are granted without a conflict check, such as stored rows. They may overlap or be reversed."""
    return build_claims(stored, since, resource, **claim_kwargs).withColumns(
        columns(is_hold="true")
    )


def find_blocked_claims(
    requested: DataFrame, held: DataFrame | None = None, tied_by: str | None = None
) -> DataFrame:
    """Return the ``(seq, resource)`` of each claim whose resource is already taken. All other requests are accepted.

    ``tied_by`` names the column that links different resources: ``"owner"`` if claims have owners, or ``"seq"``
    if ownerless requests make several claims that are accepted or rejected atomically.
    """
    claims = (requested if held is None else requested.unionByName(held)).withColumns(
        columns(tie=tied_by or "node")
    )
    return _resolve_conflicts(claims, tied_by, slice_chains=True)


def _resolve_conflicts(
    claims: DataFrame, tied_by: str | None, slice_chains: bool
) -> DataFrame:
    limit = get_group_limit(claims.sparkSession)
    blocked_dfs = []
    previous_row_count = inf
    while True:
        claims, row_count = _assign_components(claims, tied_by, limit)
        oversized = _crowded(claims, limit) if row_count > limit else None
        if oversized is None:
            return union_by_name([*blocked_dfs, _replay_components(claims)])
        if slice_chains and row_count > max(previous_row_count / 2, 2 * limit):
            chains, small_components = (
                attach(claims, oversized, "component", how)
                for how in ("left_semi", "left_anti")
            )
            return union_by_name(
                [
                    *blocked_dfs,
                    _replay_components(small_components),
                    _resolve_in_slices(chains, tied_by, limit),
                ]
            )

        blocked_in_replay, claims = _replay_to_cutoffs(
            claims, _compute_cutoffs(claims, oversized, limit)
        )
        previous_row_count = row_count
        blocked_by_grants, claims, row_count = _apply_grants(claims, tied_by)
        blocked_dfs += [blocked_in_replay, blocked_by_grants]
        if row_count > limit:
            blocked_by_grants, claims, _ = _apply_grants(
                _grant_uncontested(claims, tied_by), tied_by
            )
            blocked_dfs.append(blocked_by_grants)


def _replay_components(claims: DataFrame) -> DataFrame:
    return (
        claims.select(*in_task.Claim._fields)
        .repartition("component")
        .sortWithinPartitions(
            "component", "seq", "is_hold", ascending=[True, True, False]
        )
        .mapInArrow(in_task.replay_claims, _BLOCKED_SCHEMA)
    )


def _assign_components(
    claims: DataFrame, tied_by: str | None, limit: int
) -> tuple[DataFrame, int]:
    """Add ``component`` and drop rows that can neither be blocked nor affect a claim that can.

    Also returns an upper bound on the row count. Above the limit the count is exact and the rows are checkpointed.
    """
    contested = (
        claims.groupBy("node")
        .agg(*aliased_columns(contested="count(*) > 1 AND NOT every(is_hold)"))
        .filter("contested")
    )
    if tied_by is None:
        return checkpoint_with_count(
            attach(claims, contested, "node", "left_semi").withColumns(
                columns(component="node")
            )
        )

    nullify_uncontested = columns(
        node="IF(contested, node, NULL)", resource="IF(contested, resource, NULL)"
    )
    claims = attach(claims, contested, "node").withColumns(nullify_uncontested)
    claims = claims.filter("contested OR (owner IS NOT NULL AND seq IS NOT NULL)")
    claims, row_count = checkpoint_with_count(claims.select(*_COLUMNS))
    claims = attach(
        claims, claims.groupBy("tie").agg(*aliased_columns(anchor="min(node)")), "tie"
    )
    labels = connected_components(
        claims.select(*aliased_columns(a="node", b="anchor")), at_most=row_count
    )
    claims = (
        attach(
            claims.withColumns(columns(anchor="coalesce(node, anchor)")),
            labels.toDF("anchor", "label"),
            "anchor",
        )
        .filter("anchor IS NOT NULL")
        .select(*_COLUMNS, *aliased_columns(component="coalesce(label, anchor)"))
    )
    return checkpoint_with_count(claims) if row_count > limit else (claims, row_count)


def _crowded(claims: DataFrame, limit: int) -> DataFrame | None:
    """Return the components with more than ``limit`` rows, or None if there are none."""
    oversized, num_oversized = checkpoint_with_count(
        claims.groupBy("component").count().filter(f"count > {limit}").drop("count")
    )
    return broadcast_if_small(oversized, num_oversized) if num_oversized else None


def _count_rows_by_seq(claims: DataFrame) -> DataFrame:
    """Return the row ``count`` per component and seq, and the running total of ``earlier`` rows."""
    return with_running_aggregates(
        claims.groupBy("component", "seq").count(),
        ["component"],
        ["seq"],
        earlier=over_preceding("sum", "count"),
    )


def _compute_cutoffs(claims: DataFrame, oversized: DataFrame, limit: int) -> DataFrame:
    """Return the seq at which the replay of each oversized component must stop."""
    cutoffs = (
        _count_rows_by_seq(attach(claims, oversized, "component", "left_semi"))
        .filter(f"earlier <= {limit} AND earlier + count > {limit}")
        .select("component", *aliased_columns(cutoff="seq", crowded="true"))
    )
    return broadcast_if_small(*checkpoint_with_count(cutoffs))


def _resolve_in_slices(claims: DataFrame, tied_by: str | None, limit: int) -> DataFrame:
    """Resolve dependency chains in seq order, one slice of every chain per iteration.

    The chains are written once, partitioned by slice, and each iteration writes only its blocked claims.
    Slice 0 contains the holds that predate the batch.
    """
    spark = claims.sparkSession
    scratch_dir = new_scratch_path(claims.sparkSession, "chains")
    seq_slices = checkpoint(_count_rows_by_seq(claims.filter("seq IS NOT NULL")))
    seq_slices = seq_slices.select(
        "component",
        "seq",
        *aliased_columns(slice=f"earlier DIV {max(limit // 2, 1)} + 1"),
    )
    claims = attach(claims, seq_slices, ["component", "seq"]).fillna({"slice": 0})
    claims.hint("rebalance", "slice").write.partitionBy("slice").parquet(
        f"{scratch_dir}/rows"
    )
    claims = spark.read.schema(claims.schema).parquet(f"{scratch_dir}/rows")

    blocked_paths = []
    for slice_id in range(1, seq_slices.agg({"slice": "max"}).first()[0] + 1):
        previously_blocked = spark.read.schema(_BLOCKED_SCHEMA).parquet(*blocked_paths)
        current_slice = claims.filter(f"slice = {slice_id}")
        active_holds = _get_active_holds(
            claims.filter(f"slice < {slice_id}"),
            previously_blocked,
            current_slice,
            tied_by,
        )
        current_slice, row_count = checkpoint_with_count(
            union_by_name([current_slice, active_holds])
        )
        within_limit = row_count <= limit or _crowded(current_slice, limit) is None
        blocked_paths.append(f"{scratch_dir}/refused-{slice_id}")
        blocked = (
            _replay_components(current_slice)
            if within_limit
            else _resolve_conflicts(
                current_slice.select(*_COLUMNS), tied_by, slice_chains=False
            )
        )
        blocked.write.parquet(blocked_paths[-1])
    return spark.read.schema(_BLOCKED_SCHEMA).parquet(*blocked_paths)


def _get_active_holds(
    earlier_slices: DataFrame,
    blocked: DataFrame,
    current_slice: DataFrame,
    tied_by: str | None,
) -> DataFrame:
    """Return earlier grants that are not superseded and may conflict with the current slice, as holds with a null seq."""
    grants = attach(
        earlier_slices, blocked.select("seq"), "seq", "left_anti", "NOT is_hold"
    )
    node_bounds = current_slice.groupBy("node").agg(
        *aliased_columns(low="min(start)", high="max(end)", opens="min(seq)")
    )
    candidates = attach(
        grants,
        node_bounds,
        "node",
        "left_semi",
        "start < high AND low < end AND (until <= opens) IS NOT TRUE",
    )
    if tied_by == "owner":
        owner_grants = attach(
            grants, candidates.select("owner").distinct(), "owner", "left_semi"
        )
        latest_by_owner = owner_grants.groupBy("component", "owner").agg(
            *aliased_columns(last_turn="max(struct(seq, NOT is_hold))")
        )
        candidates = attach(
            candidates,
            latest_by_owner,
            ["component", "owner"],
            "left_anti",
            "struct(seq, NOT is_hold) < last_turn",
        )
    return candidates.withColumns(columns(seq="bigint(NULL)", is_hold="true"))


def _replay_to_cutoffs(
    claims: DataFrame, cutoffs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replay small components in full and oversized ones up to their cutoff.

    Returns the blocked claims, and the oversized components with rejected requests removed. In the latter,
    ``past`` flags the rows before the cutoff, and ``granted`` flags those rows and all holds.
    """
    claims = attach(claims, cutoffs, "component").withColumns(
        columns(past="seq IS NULL OR (seq < cutoff) IS TRUE")
    )
    # A null cutoff means that the stored holds alone exceed the limit, so nothing can be replayed yet.
    blocked, _ = write_scratch(
        _replay_components(
            claims.filter("crowded IS NULL OR (past AND cutoff IS NOT NULL)")
        )
    )
    remaining = attach(
        claims.filter("crowded"),
        blocked.select("seq"),
        "seq",
        "left_anti",
        "NOT is_hold",
    )
    return blocked, remaining.withColumns(columns(granted="is_hold OR past"))


def _grant_uncontested(claims: DataFrame, tied_by: str | None) -> DataFrame:
    """Narrow each ``node`` to an island of overlapping claims, and grant requests with no earlier competing claim.

    This step splits a single owner's long history into smaller components.
    """
    # Any interval that overlaps a reversed hold contains that hold's end.
    claims = claims.withColumns(columns(low="least(start, end)"))
    claims = with_islands(
        claims, "node", "low", "IF(start < end, end, end + 1)"
    ).withColumns(
        columns(
            node="IF(node IS NULL, NULL, xxhash64(node, island))",
            party="struct(owner, IF(owner IS NULL, struct(seq, is_hold), NULL) AS turn)",
        )
    )
    claimant = "IF(until <= seq, NULL, party)"
    claims = with_running_aggregates(
        claims,
        ["node"],
        _PROCESSING_ORDER,
        lowest=over_preceding("min", claimant),
        highest=over_preceding("max", claimant),
    )
    is_contested = "node IS NOT NULL AND lowest IS NOT NULL AND (lowest <> party OR highest <> party)"
    claims = claims.select(*_COLUMNS, *aliased_columns(opposed=is_contested))
    if tied_by == "seq":
        claims = checkpoint(claims)
        claims = attach(
            claims.drop("opposed"),
            claims.groupBy("seq").agg(*aliased_columns(opposed="any(opposed)")),
            "seq",
        )
    return claims.withColumns(columns(granted="is_hold OR NOT opposed", past="false"))


def _with_lifetimes(claims: DataFrame, tied_by: str | None) -> DataFrame:
    """Expire each claim at its owner's next grant, and add ``safe_until``: its expiry if every request is accepted."""
    if tied_by != "owner":
        return checkpoint(claims.withColumns(columns(safe_until="until")))
    claims = with_running_aggregates(
        claims,
        ["owner"],
        _PROCESSING_ORDER,
        next_grant=over_following(
            "min", "IF(owner IS NOT NULL AND granted, seq, NULL)"
        ),
        next_turn=over_following("min", "IF(owner IS NOT NULL, seq, NULL)"),
    )
    lifetime_cols = columns(
        until="least(until, next_grant)",
        safe_until="least(until, next_turn)",
        tie="IF(owner IS NULL, NULL, xxhash64(owner, next_grant))",
    )
    return checkpoint(claims.withColumns(lifetime_cols))


def _apply_grants(
    claims: DataFrame, tied_by: str | None
) -> tuple[DataFrame, DataFrame, int]:
    """Reject requests that conflict with a ``granted`` claim before its ``safe_until``.

    Grants flagged ``past`` precede all pending requests. Returns the blocked claims, the unresolved rows and
    their count. A grant that may outlive ``safe_until`` stays in the unresolved rows as a hold from that seq.
    """
    claims = _with_lifetimes(claims, tied_by)
    grants = claims.filter("granted AND node IS NOT NULL")
    pending = claims.filter("NOT granted").select(*_COLUMNS)
    resource_keys = ["node", "resource"]
    # ``reach`` is the maximum end among the grants that start before a claim ends.
    is_blocked = "((reach > start) IS TRUE)"

    # Apply grants that outlive the batch first: they block the most requests and need only a sweep over time.
    is_permanent = "past AND safe_until IS NULL"
    permanent_grants = (
        grants.filter(is_permanent)
        .groupBy(*resource_keys, "start")
        .max("end")
        .toDF(*resource_keys, "end", "reach")
    )
    permanent_checked = with_running_aggregates(
        union_by_name([pending, permanent_grants]),
        resource_keys,
        ["end", "seq IS NULL", "seq"],
        reach=over_preceding("max", "reach"),
    )
    permanent_checked = checkpoint(permanent_checked.filter("seq IS NOT NULL"))

    span_cols = aliased_columns(
        since="IF(past, NULL, seq)", until="safe_until", level="start", reach="end"
    )
    temporary_grants = grants.filter(f"NOT ({is_permanent})").select(
        *resource_keys, *span_cols
    )
    unblocked = permanent_checked.filter(f"NOT {is_blocked}").drop("reach")
    temporary_checked = checkpoint(
        aggregate_matching_spans(
            unblocked,
            temporary_grants,
            resource_keys,
            at="seq",
            below="end",
            reach="max",
        )
    )
    blocked = (
        union_by_name([permanent_checked, temporary_checked])
        .filter(is_blocked)
        .select("seq", "resource")
    )

    pending = temporary_checked.filter(f"NOT {is_blocked}")
    if tied_by == "seq":
        # The other claims of a rejected request are still checked for conflicts, but can no longer acquire a resource.
        rejected_seqs = blocked.select(
            "seq", *aliased_columns(refused="true")
        ).distinct()
        pending = pending.join(rejected_seqs, "seq", "left").withColumns(
            columns(until="IF(refused, seq, until)")
        )
    residual_holds = grants.filter("NOT safe_until <=> until").withColumns(
        columns(seq="safe_until", is_hold="true")
    )
    return blocked, *write_scratch(
        union_by_name([pending, residual_holds]).select(*_COLUMNS)
    )
