"""Incrementally maintained aggregate tables."""

from pyspark.sql import DataFrame

from stayline.functions.sql import aliased_columns
from stayline.operators.lineage import checkpoint
from stayline.operators.reach import prune_to_batch
from stayline.schema import Tables


def add_to_totals(
    store: Tables, name: str, changes: DataFrame, key: str, **aggregates: str
) -> DataFrame:
    """Return the updated rows of a stored aggregate table for the keys in ``changes``.

    Each aggregate must read only columns that the aggregates produce, as it is applied to both changes and totals.
    """
    batch_totals = changes.groupBy(key).agg(*aliased_columns(**aggregates))
    if name not in store:
        return batch_totals
    batch_totals = checkpoint(batch_totals)
    stored_totals = prune_to_batch(store[name], batch_totals, key, always_thin=True)
    return (
        batch_totals.unionByName(stored_totals)
        .groupBy(key)
        .agg(*aliased_columns(**aggregates))
    )
