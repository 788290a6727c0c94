"""File-source streams that update a store.

Streams that apply requests keep all their state in the store. A booking may be for any date and a request may be
redelivered at any time, so no watermark could safely expire state, and nothing is dropped as late. Each
micro-batch is one idempotent commit. For streams that use Spark's stateful operators, see ``watch``.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayline.plans.publish import compact_by_size
from stayline.plans.requests import Command, apply_requests, get_last_ids
from stayline.schema import IdSequence, Table
from stayline.sources import files
from stayline.sources.store import Snapshot, Update, open_store

# A micro-batch reads the oldest unprocessed files, up to this size.
BATCH_LIMIT = {"maxBytesPerTrigger": str(2**30)}
# Target rows per file and maximum files per micro-batch for a backfill.
BACKLOG_FILE_ROWS = 1_000_000
BACKLOG_BATCH_FILES = 32

INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose ``step(store, batch_df, batch_id)`` commits one micro-batch of the ``source`` table.

    ``counters`` are the ID sequences that the step allocates keys from, as in a ``Command``. ``finish(store)``
    flushes the results that the job buffers while more files may still arrive.
    """

    name: str
    source: Table
    step: Callable[[Snapshot, DataFrame, int], Snapshot]
    counters: Mapping[IdSequence, str | None] = field(default_factory=dict)
    finish: Callable[[Snapshot], Snapshot] | None = None


def build_request_job(name: str, source: Table, command: Command) -> StreamJob:
    """Wrap a command as a streaming job, ordered by ``request_seq`` within a micro-batch and by arrival across them."""
    return StreamJob(
        name,
        source,
        lambda store, log_df, _: apply_requests(store, command, log_df).tables,
        command.counters,
    )


def start(
    spark: SparkSession,
    job: StreamJob,
    inbox: str,
    store_folder: str,
    trigger_interval: str | None = None,
    batch_limit: Mapping[str, str] = BATCH_LIMIT,
) -> StreamingQuery:
    """Stream the Parquet files under ``inbox`` recursively, resuming from the job's checkpoint in this store.

    The query stops once it has caught up, unless ``trigger_interval`` is set, e.g. to ``"1 minute"``. ID sequences
    are first advanced past the keys in all existing files, so generated keys do not depend on batch boundaries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_by_size(
            job.step(
                open_store(batch_df.sparkSession, store_folder), batch_df, batch_id
            )
        )

    if any(job.counters.values()):
        store = open_store(spark, store_folder)
        inbox_df = (
            spark.read.schema(job.source.ddl).options(**INBOX_OPTIONS).parquet(inbox)
        )
        last_ids = get_last_ids(store, job.counters, inbox_df)
        if not last_ids.items() <= store.marks.items():
            store.commit(Update(marks=last_ids))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        spark.readStream.schema(job.source.ddl)
        .options(**INBOX_OPTIONS, **batch_limit)
        .parquet(inbox)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store_folder}/streams/{job.name}")
        .trigger(**trigger)
        .start()
    )


def backfill(
    store: Snapshot,
    job: StreamJob,
    backlog_df: DataFrame,
    inbox: str,
    min_batches: int = 2,
) -> Snapshot:
    """Range-partition a backlog by its first column into the inbox, and process it in ``min_batches`` or more.

    The backlog is published atomically, in a folder named after its content hash, so retrying after a failure is
    safe. Once it has been published, restarting the stream without the backlog also completes the backfill.
    """
    spark, key = store.spark, job.source.key
    row_count, digest = backlog_df.selectExpr(
        "count(*)", "abs(sum(CAST(xxhash64(*) AS DECIMAL(20, 0))))"
    ).first()
    folder_name = f"backlog-{row_count}-{digest or 0}"
    num_files = max(min_batches, ceil(row_count / BACKLOG_FILE_ROWS))
    if folder_name not in files.list_names(spark, inbox):
        staging_path = f"{inbox}/_draft-{uuid.uuid4().hex}"
        backlog_df.repartitionByRange(num_files, key).write.parquet(staging_path)
        files.backdate_part_files(spark, staging_path, before=inbox)
        files.rename(spark, staging_path, f"{inbox}/{folder_name}")
    batch_limit = {
        "maxFilesPerTrigger": str(min(num_files // min_batches, BACKLOG_BATCH_FILES))
    }
    start(spark, job, inbox, store.folder, batch_limit=batch_limit).awaitTermination()
    return open_store(spark, store.folder)
