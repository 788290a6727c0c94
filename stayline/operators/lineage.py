"""Lineage truncation through shared storage, so that results survive executor loss."""

from pyspark.sql import DataFrame, Observation, SparkSession

from stayline.functions.sql import aliased_columns
from stayline.session import new_scratch_path, get_shared_folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that several downstream steps read."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregates in the same pass. Retried tasks are not double-counted."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(df, rows="count(*)")
    return checkpointed_df, metrics["rows"]


def write_scratch(
    df: DataFrame, reader_session: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Write a loop's intermediate state to Parquet and read it back, returning it with its row count.

    A checkpoint inherits the size estimate of its plan, and joins multiply those estimates on every iteration
    until planning stalls. Reading from files resets the estimate to the actual size. Pass ``reader_session``
    to read the result in another session.
    """
    path = new_scratch_path(df.sparkSession, "pass")
    df.write.parquet(path)
    scratch_df = (
        (reader_session or df.sparkSession).read.schema(df.schema).parquet(path)
    )
    return scratch_df, scratch_df.count()
