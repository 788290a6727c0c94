"""Time-driven streaming monitors built on Spark's watermarks and state store.

A monitor has two stages. The first filters each micro-batch against the store and commits the few relevant
events. The second is a stateful query over those events, which catches up after each batch so that its watermark
never overtakes an event. Every batch also includes a heartbeat: a row that contains only the current clock time.

Each delivery between stages is numbered and recorded in the same commit as its effects. A restart at any point
therefore causes no data loss or duplicates, and pending state is restored from the second stage's checkpoint.
"""

import uuid
from abc import ABC, abstractmethod
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame

from stayline.errors import RuleError
from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import interval_literal, micros
from stayline.operators.joins import union_by_name
from stayline.operators.lineage import write_scratch
from stayline.sources import files
from stayline.sources.store import Snapshot, Update, open_store
from stayline.streaming.clock import read_clock
from stayline.streaming.feed import INBOX_OPTIONS

MICROSECOND = timedelta(microseconds=1)
# Watermarks start at the 1970 epoch and drop older rows, so event times are offset to put every date after it.
_EVENT_TIME_OFFSET_MICROS = (datetime(1970, 1, 2) - datetime.min) // MICROSECOND
# The final heartbeat is far enough ahead of the clock to flush all pending state.
_UNBOUNDED_DURATION = timedelta(days=36_500)


def event_micros_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a wall-clock time to positive microseconds, independent of time zone."""
    return f"({micros(timestamp_expr)} + {_EVENT_TIME_OFFSET_MICROS}L)"


def with_watermark(
    events: DataFrame, event_time_col: str, allowed_lateness: timedelta
) -> DataFrame:
    """Add a watermarked event-time column from ``moment``, allowing an extra second as Spark drops boundary rows."""
    timestamped_df = events.withColumns(
        columns(**{event_time_col: f"timestamp_micros({event_micros_sql('moment')})"})
    )
    return timestamped_df.withWatermark(
        event_time_col, f"{int(allowed_lateness.total_seconds()) + 1} seconds"
    )


class StreamMonitor(ABC):
    """Base monitor that appends results to the table ``name``, which also prefixes its other tables and marks."""

    name: ClassVar[str]

    @abstractmethod
    def screen(self, store: Snapshot, batch_df: DataFrame) -> tuple[DataFrame, Update]:
        """Return a micro-batch's events, each with a ``moment``, and the update to commit, including the clock."""

    @abstractmethod
    def follow(self, events: DataFrame) -> DataFrame:
        """Build the stateful append-mode query over the stream of events and heartbeats."""

    @abstractmethod
    def results(self, store: Snapshot, emitted_df: DataFrame) -> DataFrame:
        """Convert the stateful query's output into the rows to append."""

    def step(self, store: Snapshot, batch_df: DataFrame, batch_id: int) -> Snapshot:
        if not store.has_passed(f"{self.name}_screened", batch_id):
            if f"{self.name}_ended" in store.marks:
                raise RuleError(
                    None,
                    f"The feed of {self.name} has been ended and takes no more files.",
                )
            events, update = self.screen(store, batch_df)
            store = self._post(
                store,
                events,
                update | Update(marks={f"{self.name}_screened": batch_id}),
            )
        return self._catch_up(store)

    def finish(self, store: Snapshot) -> Snapshot:
        """Close the feed permanently and flush all results that were waiting for late data."""
        if self._outbox not in store:
            return store
        if f"{self.name}_ended" not in store.marks:
            self._hand_over(store)
            final_update = Update(marks={f"{self.name}_ended": store.version + 1})
            store = self._post(
                store,
                store[self._outbox].limit(0),
                final_update,
                ahead=_UNBOUNDED_DURATION,
            )
        return self._catch_up(store)

    def state_folder(self, store: Snapshot) -> str:
        """Return the state directory, keyed by start version so that a reinitialized system gets fresh state."""
        return f"{store.folder}/streams/{self.name}-{store.marks[f'{self.name}_began']}"

    @property
    def _outbox(self) -> str:
        return f"{self.name}_outbox"

    def _post(
        self,
        store: Snapshot,
        events: DataFrame,
        update: Update,
        ahead: timedelta = timedelta(),
    ) -> Snapshot:
        heartbeat_cols = aliased_columns(
            moment=f"{read_clock(store, self.name, update)} + {interval_literal(ahead)}"
        )
        events = union_by_name(
            [
                events,
                store.spark.range(1, numPartitions=1).select(*heartbeat_cols).dropna(),
            ]
        )
        start_key = f"{self.name}_began"
        version = store.version + 1
        marks = {self._outbox: version, start_key: store.marks.get(start_key, version)}
        return store.commit(
            update | Update(replace={self._outbox: events}, marks=marks)
        )

    def _hand_over(self, store: Snapshot) -> str:
        """Atomically publish the committed events to the second stage's input directory and return its path."""
        events_dir = f"{self.state_folder(store)}/events"
        delivery_id = f"{store.marks[self._outbox]:08d}"
        if not files.get_size_bytes(store.spark, f"{events_dir}/{delivery_id}"):
            staging_dir = f"{events_dir}/_draft-{uuid.uuid4().hex}"
            store[self._outbox].write.parquet(staging_dir)
            files.rename(store.spark, staging_dir, f"{events_dir}/{delivery_id}")
        return events_dir

    def _catch_up(self, store: Snapshot) -> Snapshot:
        def commit_batch(emitted_df: DataFrame, batch_id: int) -> None:
            # State is saved as the batch is evaluated, so even a replayed batch must be evaluated exactly once.
            emitted_df, row_count = write_scratch(emitted_df, store.spark)
            latest = open_store(store.spark, store.folder)
            if (row_count or self.name not in latest) and not latest.has_passed(
                self.name, batch_id
            ):
                latest.commit(
                    Update(
                        append={self.name: self.results(latest, emitted_df)},
                        marks={self.name: batch_id},
                    )
                )

        reader = store.spark.readStream.schema(store[self._outbox].schema).options(
            **INBOX_OPTIONS
        )
        writer = self.follow(
            reader.parquet(self._hand_over(store))
        ).writeStream.foreachBatch(commit_batch)
        checkpoint_dir = f"{self.state_folder(store)}/checkpoints"
        writer.option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
        return open_store(store.spark, store.folder)
