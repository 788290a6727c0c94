"""Applying a request log to a store with exactly-once semantics.

A command evaluates a batch as if its requests ran serially in ``request_seq`` order. Their outcomes
are committed atomically with their effects, and requests that already have an outcome are skipped.
Processing is therefore idempotent: a log can safely be redelivered, or a job stopped and rerun.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from stayline.errors import (
    ROOM_ERRORS,
    SERVICE_ERRORS,
    ErrorCatalog,
    RuleError,
    raise_first_rejection,
    with_error_columns,
)
from stayline.functions.sql import columns, aliased_columns, is_in, quote
from stayline.operators.joins import union_by_name
from stayline.operators.lineage import checkpoint
from stayline.operators.reach import build_key_filter
from stayline.schema import ROOM_TABLES, SERVICE_TABLES, IdSequence, Table, Tables
from stayline.session import run_concurrently
from stayline.sources.store import Snapshot, Update


@dataclass(frozen=True)
class System:
    """One of the two applications: its tables, its error catalog and the tables in which it records requests."""

    name: str
    tables: tuple[Table, ...]
    errors: ErrorCatalog

    @property
    def outcomes(self) -> str:
        return f"{self.name}_outcomes"

    @property
    def rejects(self) -> str:
        return f"{self.name}_rejects"

    @property
    def quarantine(self) -> str:
        return f"{self.name}_quarantine"

    def belongings(self, store: Snapshot) -> tuple[str, ...]:
        """Return the tables and counters to drop when the system is reinitialised. All are prefixed with its name."""
        return tuple(
            name for name in (*store, *store.marks) if name.startswith(f"{self.name}_")
        )


ROOM_SYSTEM = System("room", ROOM_TABLES, ROOM_ERRORS)
SERVICE_SYSTEM = System("service", SERVICE_TABLES, SERVICE_ERRORS)


@dataclass(frozen=True)
class Decision:
    """The requests with their rejection ``reason`` (null if accepted), and the table update from the accepted ones."""

    verdicts: DataFrame
    update: Update


@dataclass(frozen=True)
class Command:
    """A handler for some kinds of request: ``decide(tables, requests, **last_ids)`` returns a ``Decision``.

    ``reads`` maps each input table to the key columns on which requests can match its rows.
    ``counters`` are the id sequences it generates keys from; ``decide`` receives their last values by name. If
    requests can supply their own keys, the sequence is mapped to that log column and stays above all of them.

    ``treatment`` says how an accepted request is processed. A request is handled only once, so a store must use one
    treatment per request kind; commands with the same treatment can be interleaved. ``prepare`` may first publish
    derived tables that ``decide`` keeps up to date. ``narrow(tables, batch)`` may prune some tables to the rows
    that ``decide`` needs; these are read from the store once, regardless of batch size.

    Each lookup reads the batch's keys, and a streaming micro-batch does not support column pruning. A command with
    many lookups lists the ``key_columns`` used by its lookups and counters, so that they are read from the log once.
    """

    system: System
    kinds: tuple[str, ...]
    decide: Callable[..., Decision]
    reads: Mapping[str, Sequence[str]]
    counters: Mapping[IdSequence, str | None] = field(default_factory=dict)
    treatment: str = "applied"
    prepare: Callable[[Snapshot], Snapshot] | None = None
    narrow: Callable[[Tables, DataFrame], dict[str, DataFrame]] | None = None
    key_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class CommandResult:
    """The verdicts of one run, with error codes and messages, and the snapshot that it published."""

    verdicts: DataFrame
    tables: Snapshot


def as_requests(log: DataFrame) -> DataFrame:
    """Normalise a log, or the union of a system's two logs, to the request schema that commands read.

    Direct writes to room bookings become WRITE requests, with empty strings converted to null. Direct writes to
    items become ITEM requests. ``reason`` is renamed to ``cancellation_reason``, freeing it for the rejection reason.
    """
    direct_write_kind = "'ITEM'" if "booking_item_id" in log.columns else "'WRITE'"
    call_kind = (
        "IF(kind IN ('WRITE', 'ITEM'), NULL, kind)"
        if "kind" in log.columns
        else direct_write_kind
    )
    kind = (
        f"nvl2(op, {direct_write_kind}, {call_kind})"
        if "op" in log.columns
        else call_kind
    )
    nullif_exprs = {
        name: f"nullif({name}, '')"
        for name in ("status", "cancel_reason")
        if "cancel_reason" in log.columns
    }
    return log.withColumns(columns(kind=kind, **nullif_exprs)).withColumnRenamed(
        "reason", "cancellation_reason"
    )


def deduplicate_requests(log: DataFrame, *kinds: str) -> DataFrame:
    """Return the log's requests of the given kinds, dropping redelivered duplicates."""
    return (
        as_requests(log)
        .filter(is_in("kind", kinds))
        .dropDuplicates(["request_seq", "kind"])
    )


def get_last_ids(
    tables: Snapshot,
    sequences: Mapping[IdSequence, str | None],
    log: DataFrame | None = None,
) -> dict[str, int]:
    """Return the high-water mark of each id sequence, including ids in the log column it is mapped to, if any.

    Stored keys are scanned only on a sequence's first use, and only for ids above the log's maximum, which lets
    Parquet statistics skip the rest. A sequence with no keys defaults to 0.
    """
    max_columns = aliased_columns(
        **{
            sequence.name: f"max({column})"
            for sequence, column in sequences.items()
            if column
        }
    )
    log_max_ids = log.agg(*max_columns).first().asDict() if max_columns else {}
    last_ids, higher_id_dfs = {}, []
    for sequence in sequences:
        known_ids = {
            tables.marks.get(sequence.name),
            log_max_ids.get(sequence.name),
            sequence.floor,
        } - {None}
        last_ids[sequence.name] = max(known_ids, default=0)
        if sequence.name not in tables.marks:
            label, is_higher = f"{quote(sequence.name)} AS counter", (
                f"id > {max(known_ids)}L" if known_ids else "id IS NOT NULL"
            )
            higher_id_dfs += [
                tables[table.name]
                .selectExpr(label, f"{table.key} AS id")
                .filter(is_higher)
                for table in sequence.tables
            ]
    return last_ids | (
        dict(union_by_name(higher_id_dfs).groupBy("counter").max("id").collect())
        if higher_id_dfs
        else {}
    )


def apply_requests(
    tables: Snapshot, command: Command, *logs: DataFrame, strict: bool = False
) -> CommandResult:
    """Evaluate the logs' new requests and commit their effects, outcomes and rejects as one version.

    Rejected requests go to the reject table. With ``strict``, a rejection fails the job instead, before
    anything is published.
    """
    tables = command.prepare(tables) if command.prepare else tables
    decision = decide_requests(tables, command, *logs)
    if strict:
        raise_first_rejection(decision.update.append[command.system.rejects])
    return CommandResult(decision.verdicts, tables.commit(decision.update))


def decide_requests(tables: Snapshot, command: Command, *logs: DataFrame) -> Decision:
    """Return the decision that ``apply_requests`` would commit, so that a caller can commit it with other changes."""
    system = command.system
    treatment_markers = _check_treatment_markers(tables, command)
    log = union_by_name(map(as_requests, logs))
    is_handled_kind = is_in("kind", command.kinds)
    keys_df = (
        checkpoint(log.select("request_seq", "kind", *command.key_columns))
        if command.key_columns
        else log
    )
    batch = keys_df.filter(is_handled_kind)
    key_filter = build_key_filter(
        batch, "request_seq", *sorted(set().union(*command.reads.values()))
    )
    requests = log.filter(is_handled_kind).dropDuplicates(["request_seq", "kind"])
    if system.outcomes in tables:
        processed_df = key_filter.within(tables[system.outcomes], "request_seq")
        requests = requests.join(processed_df, ["request_seq", "kind"], "left_anti")

    pruned = {
        name: key_filter.within(tables[name], *join_keys)
        for name, join_keys in command.reads.items()
    }
    materialised = (pruned if key_filter.is_broadcast else {}) | (
        command.narrow(pruned, batch) if command.narrow else {}
    )
    if materialised:
        requests, materialised = _materialise_inputs(requests, materialised)
    decision = command.decide(
        ChainMap(materialised, pruned, tables),
        requests,
        **get_last_ids(tables, command.counters, keys_df),
    )
    verdicts = with_error_columns(decision.verdicts, system.errors)
    request_json = f"to_json(struct({', '.join(log.columns)}))"
    rejects = verdicts.filter("NOT accepted").select(
        "request_seq",
        "request_ts",
        "kind",
        "error_code",
        "reason",
        "message",
        *aliased_columns(request=request_json),
    )
    outcome_update = Update(
        append={system.outcomes: _outcomes(verdicts), system.rejects: rejects},
        marks=treatment_markers,
    )
    return Decision(verdicts, decision.update | outcome_update)


def _materialise_inputs(
    requests: DataFrame, tables: Tables
) -> tuple[DataFrame, Tables]:
    """Checkpoint a command's inputs, so that its many jobs do not each rescan the store and rebroadcast the keys."""
    inputs = (requests, *tables.values())
    requests, *table_dfs = run_concurrently(
        requests.sparkSession, *(partial(checkpoint, df) for df in inputs)
    )
    return requests, dict(zip(tables, table_dfs))


def _check_treatment_markers(store: Snapshot, command: Command) -> dict[str, int]:
    """Return markers recording the command's treatment of each kind. Raise if the store has used a different one."""
    markers = {}
    for kind in command.kinds:
        prefix = f"{command.system.name}_{kind}_requests_"
        for stored_treatment in (
            marker.removeprefix(prefix)
            for marker in store.marks
            if marker.startswith(prefix)
        ):
            if stored_treatment != command.treatment:
                raise RuleError(
                    None,
                    f"{kind} requests to this store are {stored_treatment}, not {command.treatment}.",
                )
        markers[prefix + command.treatment] = store.version + 1
    return markers


def _outcomes(verdicts: DataFrame) -> DataFrame:
    """Conform the verdicts to the outcome schema shared by all commands."""
    optional_columns = dict.fromkeys(
        ("member_id", "booking_id", "booking_item_id", "payment_id", "audit_id"),
        "BIGINT",
    )
    optional_columns |= {"op": "STRING", "effect": "STRING"}
    missing_columns = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in optional_columns.items()
        if name not in verdicts.columns
    }
    return verdicts.withColumns(columns(**missing_columns)).select(
        "request_seq",
        "request_ts",
        "kind",
        "accepted",
        "error_code",
        "reason",
        *optional_columns,
    )
