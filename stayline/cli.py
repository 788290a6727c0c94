"""Command-line interface: ``python -m stayline --help``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayline.catalog import (
    CHECKS,
    COMMANDS,
    PER_BOOKING_REPORTS,
    REPORTS,
    REQUEST_REPORTS,
    SYSTEMS,
    PERIOD_REPORTS,
    get_stream_jobs,
)
from stayline.combined.ledger import calendar_figures, build_yearly_calendar
from stayline.combined.rejects import publish_rejects, rejected_requests
from stayline.dumps.install import INSERTABLE, insert_lines, install
from stayline.dumps.keys import assign_ids
from stayline.dumps.reading import Load
from stayline.errors import RuleError
from stayline.functions.times import Period
from stayline.layouts import buckets, changes, months
from stayline.layouts.folders import read_layouts
from stayline.plans import publish
from stayline.plans.requests import apply_requests, deduplicate_requests
from stayline.rooms.history import publish_booking_history
from stayline.rooms.refresh import merge_into_ltv
from stayline.schema import (
    TABLES_BY_NAME,
    ENTITY_TABLES,
    IMPORT_LINES,
    ROOM_BOOKINGS,
    ROOM_PAYMENTS,
    ROOM_REQUESTS,
    SERVICE_REQUESTS,
    Tables,
)
from stayline.services.restatement import RESTATEMENT, close_books, restate_revenue
from stayline.session import build_session
from stayline.sources.exports import Exports, read_table
from stayline.sources.store import Snapshot, open_store
from stayline.sources.text import write_report
from stayline.streaming import feed

_JOBS: dict[str, tuple[Callable, tuple[str, ...]]] = {}
_ARGUMENTS = {
    "system": dict(choices=SYSTEMS),
    "check": dict(choices=CHECKS),
    "command": dict(choices=COMMANDS),
    "stream": dict(choices=get_stream_jobs()),
    "report": dict(choices=REPORTS, metavar="report", help="one of: %(choices)s"),
    "table": dict(choices=[table.name for table in ENTITY_TABLES]),
    "into": dict(choices=[table.name for table in INSERTABLE]),
    "store": dict(help="the store's folder"),
    "exports": dict(help="a folder with one <table>.parquet per table"),
    "tables": dict(help="a store, an export folder, or a bucketed or monthly copy"),
    "copy": dict(help="a new folder for the copy"),
    "existing_copy": dict(help="a bucketed or monthly copy"),
    "dump": dict(help="Parquet files of dump lines"),
    "rows": dict(help="Parquet files of the table's rows"),
    "bookings": dict(help="Parquet files of new room bookings"),
    "payments": dict(help="Parquet files of new payments"),
    "logs": dict(
        nargs="+",
        help="the request log; where a command reads two, the calls and then the direct writes",
    ),
    "room_requests": dict(help="the log of booking and payment calls"),
    "service_requests": dict(help="the log of service requests"),
    "inbox": dict(help="the folder in which Parquet files arrive"),
    "statement": dict(help="a Spark SQL query"),
    "--output": dict(help="a new folder (default: show the first rows)"),
    "--as-of": dict(
        type=datetime.fromisoformat,
        help="the report date or a model's cut-off (default: now)",
    ),
    "--period": dict(
        type=datetime.fromisoformat,
        nargs=2,
        metavar=("START", "END"),
        help="the end is exclusive",
    ),
    "--since": dict(
        type=datetime.fromisoformat, help="the first month of booking_pace"
    ),
    "--year": dict(type=int, help="default: that of the report date"),
    "--member-id": dict(type=int, help="default: all members"),
    "--requests": dict(help="the request log, for reports on booking requests"),
    "--count-nights-once": dict(
        action="store_true", help="rather than once per payment"
    ),
    "--user": dict(default="IMPORT", help="the user of audit rows that name none"),
    "--load-no": dict(
        type=int,
        required=True,
        help="rises with each load; an old number changes nothing",
    ),
    "--link": dict(
        action="store_true", help="read the exports in place and copy nothing"
    ),
    "--strict": dict(
        action="store_true", help="fail on the first refusal and publish nothing"
    ),
    "--backlog": dict(help="older rows, in any order, to deliver to the inbox first"),
    "--every": dict(help='keep running with this trigger interval, such as "1 minute"'),
    "--end": dict(
        action="store_true",
        help="no more files will come: write out what was waiting for late rows",
    ),
    "--database": dict(help="the new catalog database (default: a unique name)"),
    "--buckets": dict(type=int, help="default: from the size of the largest table"),
    "--changed": dict(
        help="Parquet files of table_name and row_key (default: compare all rows, as drift does)"
    ),
    "--calendar": dict(
        help="Parquet files with a date column named day (default: the holidays of this year)"
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. On a business rule violation, print the error code and message and return exit status 1."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except RuleError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayline", description="Spark jobs for room and service reservations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_job(name: str, *arguments: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _JOBS[name] = (handler, arguments)
        return handler

    return register


@_register_job("install", "system", "dump", "store", "--as-of", "--user")
def _install(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialise a system from a dump, quarantining lines that fail validation."""
    lines = read_table(spark, IMPORT_LINES, args.dump)
    result = install(
        open_store(spark, args.store),
        SYSTEMS[args.system],
        lines,
        Load(_resolve_as_of(args), args.user),
    )
    _show_counts(result.outcomes, "table_name", "outcome")


@_register_job("insert", "into", "dump", "store", "--load-no", "--as-of")
def _insert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert a dump's rooms, room members or items into a store, quarantining lines that fail validation."""
    lines = read_table(spark, IMPORT_LINES, args.dump)
    insert_lines(
        _open_existing_store(spark, args.store),
        TABLES_BY_NAME[args.into],
        lines,
        Load(_resolve_as_of(args)),
        args.load_no,
    )


@_register_job("check", "check", "dump", "--output")
def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a dump's violations of one constraint type."""
    _deliver(
        CHECKS[args.check](read_table(spark, IMPORT_LINES, args.dump)), args.output
    )


@_register_job("assign-ids", "dump", "store", "--load-no")
def _assign_ids(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign primary keys to dump lines that lack one, continuing the store's ID sequences."""
    assign_ids(
        open_store(spark, args.store),
        read_table(spark, IMPORT_LINES, args.dump),
        args.load_no,
    )


@_register_job("publish", "exports", "store", "--link")
def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a store's tables with those from an export folder."""
    store = open_store(spark, args.store)
    exports = Exports(spark, args.exports)
    (publish.link_tables if args.link else publish.publish_tables)(store, exports)


@_register_job("append", "table", "rows", "store")
def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append an incremental load to a published table."""
    publish.append_rows(
        _open_existing_store(spark, args.store),
        args.table,
        read_table(spark, TABLES_BY_NAME[args.table], args.rows),
    )


@_register_job("cluster", "store")
def _cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite bookings, payments and items clustered by their lookup columns."""
    store = _open_existing_store(spark, args.store)
    publish.cluster_tables(
        store, store, [table.name for table in ENTITY_TABLES if table.lookup]
    )


@_register_job("bucket", "tables", "copy", "--database", "--buckets")
def _bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the tables into a catalog database, bucketed so that joins by booking need no shuffle."""
    buckets.write_bucketed(
        _load_tables(spark, args.tables), args.copy, args.database, args.buckets
    )


@_register_job("partition", "tables", "copy")
def _partition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the tables partitioned by month, so that date-filtered reports can prune partitions."""
    months.write_monthly(_load_tables(spark, args.tables), args.copy)


@_register_job("top-up", "tables", "existing_copy")
def _append_missing_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the rows missing from a bucketed or monthly copy. This job is idempotent."""
    is_monthly = months.LAYOUT in read_layouts(spark, args.existing_copy)
    append_missing = months.top_up_monthly if is_monthly else buckets.top_up_bucketed
    for name, row_count in append_missing(
        spark, args.existing_copy, _load_tables(spark, args.tables)
    ).items():
        print(f"{name}: {row_count} added")


@_register_job("drift", "tables", "existing_copy", "--output")
def _report_drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the rows that are missing from a copy or were updated or deleted in the source after being copied."""
    _deliver(
        changes.drift(
            _load_tables(spark, args.existing_copy), _load_tables(spark, args.tables)
        ),
        args.output,
    )


@_register_job("renew", "tables", "existing_copy", "copy", "--changed", "--database")
def _refresh_copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a new version of a bucketed or monthly copy with inserts, updates and deletes applied."""
    source = _load_tables(spark, args.tables)
    existing_copy = _load_tables(spark, args.existing_copy)
    if not isinstance(existing_copy, buckets.Bucketed | months.MonthlyTables):
        raise SystemExit(
            f"{args.existing_copy} holds no copy; create one with bucket or partition"
        )
    changed_keys = (
        spark.read.parquet(args.changed)
        if args.changed
        else changes.drift(existing_copy, source)
    )
    if isinstance(existing_copy, months.MonthlyTables):
        months.refresh_monthly(existing_copy, source, changed_keys, args.copy)
    else:
        buckets.refresh_bucketed(
            existing_copy, source, changed_keys, args.copy, args.database
        )


@_register_job("compact", "store")
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact tables fragmented by many small updates."""
    publish.compact(_open_existing_store(spark, args.store))


@_register_job("history", "store")
def _rebuild_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the booking history table from the audit trail."""
    publish_booking_history(_open_existing_store(spark, args.store))


@_register_job("refresh-ltv", "bookings", "payments", "store", "--load-no")
def _refresh_ltv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a numbered load of new bookings and payments into the stored lifetime values."""
    bookings = read_table(spark, ROOM_BOOKINGS, args.bookings)
    payments = read_table(spark, ROOM_PAYMENTS, args.payments)
    merge_into_ltv(open_store(spark, args.store), args.load_no, bookings, payments)


@_register_job("apply", "command", "store", "logs", "--strict")
def _apply_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a log's unprocessed requests to the store."""
    command, sources = COMMANDS[args.command]
    if len(args.logs) != len(sources):
        raise SystemExit(
            f"{args.command} reads {' and '.join(source.name for source in sources)}"
        )
    logs = (read_table(spark, source, path) for source, path in zip(sources, args.logs))
    result = apply_requests(
        _open_existing_store(spark, args.store), command, *logs, strict=args.strict
    )
    _show_counts(result.verdicts, "kind", "accepted", "reason")


@_register_job("close-books", "store")
def _close_books(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot the service booking totals and member segments as currently reported."""
    close_books(_open_existing_store(spark, args.store))


@_register_job("restate", "store", "--output")
def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report revenue restatements caused by item changes since the books were closed."""
    _deliver(
        restate_revenue(_open_existing_store(spark, args.store))[RESTATEMENT],
        args.output,
    )


@_register_job("rejects", "room_requests", "service_requests", "store", "--strict")
def _rejects(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the payment and cancellation requests that would be rejected, without applying any."""
    store = _open_existing_store(spark, args.store)
    payments = read_table(spark, ROOM_REQUESTS, args.room_requests)
    cancellations = read_table(spark, SERVICE_REQUESTS, args.service_requests)
    publish_rejects(
        store, rejected_requests(store, payments, cancellations), args.strict
    )


@_register_job(
    "stream", "stream", "inbox", "store", "--every", "--backlog", "--as-of", "--end"
)
def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in an inbox folder."""
    store = _open_existing_store(spark, args.store)
    job = get_stream_jobs(args.as_of)[args.stream]
    if args.backlog:
        feed.backfill(
            store, job, read_table(spark, job.source, args.backlog), args.inbox
        )
    feed.start(spark, job, args.inbox, store.folder, args.every).awaitTermination()
    if args.end and job.finish:
        job.finish(open_store(spark, store.folder))


@_register_job(
    "report",
    "report",
    "tables",
    "--output",
    "--as-of",
    "--period",
    "--year",
    "--since",
    "--member-id",
    "--requests",
    "--count-nights-once",
)
def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a view, report or model over the tables."""
    as_of = _resolve_as_of(args)
    request_log = REQUEST_REPORTS.get(REPORTS[args.report])
    requests = (
        deduplicate_requests(read_table(spark, request_log, args.requests), "BOOK")
        if request_log and args.requests
        else None
    )
    options = {
        "as_of": as_of,
        "learn_before": as_of,
        "first_day": as_of.date(),
        "year": args.year or as_of.year,
        "requests": requests,
        "period": args.period and Period(*args.period),
        "since": args.since,
        "member_id": args.member_id,
        "count_nights_once": args.count_nights_once,
    }
    report = REPORTS[args.report]
    _, *parameters = inspect.signature(report).parameters.values()
    report_kwargs = {
        p.name: options[p.name] for p in parameters if options.get(p.name) is not None
    }
    if missing := [
        f"--{p.name}"
        for p in parameters
        if p.default is p.empty and p.name not in report_kwargs
    ]:
        raise SystemExit(f"{args.report} needs {' and '.join(missing)}")
    tables = _load_tables(spark, args.tables)
    report_fn = partial(report, **report_kwargs)
    if isinstance(tables, months.MonthlyTables) and report in PERIOD_REPORTS:
        tables = tables.during(report_kwargs["period"])
    run_per_bucket = (
        isinstance(tables, buckets.Bucketed) and report in PER_BOOKING_REPORTS
    )
    _deliver(
        tables.per_booking(report_fn) if run_per_bucket else report_fn(tables),
        args.output,
    )


@_register_job("days", "tables", "--calendar", "--output", "--as-of")
def _days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report arrivals, payment totals, appointments and service revenue for each day in a calendar."""
    tables = _load_tables(spark, args.tables)
    calendar = (
        spark.read.parquet(args.calendar)
        if args.calendar
        else build_yearly_calendar(spark, [_resolve_as_of(args).year])
    )
    if isinstance(tables, months.MonthlyTables):
        tables = tables.on_days(calendar)
    _deliver(calendar_figures(tables, calendar), args.output)


@_register_job("sql", "tables", "statement", "--output", "--as-of")
def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the four views and all tables, including outcome, reject and quarantine tables."""
    tables = _load_tables(spark, args.tables)
    for name in set(tables) - set(TABLES_BY_NAME):
        tables[name].createOrReplaceTempView(name)
    for system in SYSTEMS.values():
        publish.create_views(tables, system, _resolve_as_of(args))
    _deliver(spark.sql(args.statement), args.output)


def _resolve_as_of(args: argparse.Namespace) -> datetime:
    return args.as_of or datetime.now().replace(microsecond=0)


def _open_existing_store(spark: SparkSession, folder: str) -> Snapshot:
    store = open_store(spark, folder)
    if not store.version:
        raise SystemExit(f"{folder} holds no store; create one with install or publish")
    return store


def _load_tables(spark: SparkSession, folder: str) -> Tables:
    layouts = read_layouts(spark, folder)
    if buckets.LAYOUT in layouts:
        return buckets.open_bucketed(spark, folder)
    if months.LAYOUT in layouts:
        return months.open_monthly(spark, folder)
    store = open_store(spark, folder)
    return store if store.version else Exports(spark, folder)


def _deliver(df: DataFrame, output_path: str | None) -> None:
    is_text_report = "line_no" in df.columns
    if output_path is None:
        (df.orderBy(df.columns) if is_text_report else df).show(100, truncate=False)
    elif is_text_report:
        write_report(df, output_path)
    else:
        df.write.parquet(output_path)


def _show_counts(df: DataFrame, *group_cols: str) -> None:
    df.groupBy(*group_cols).count().orderBy(*group_cols).show(100, truncate=False)
