"""Join, union, deduplication and upsert helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import columns, aliased_columns
from stayline.session import get_group_limit

# Maximum number of key rows (some tens of megabytes) worth broadcasting to avoid shuffling the other table.
BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys_df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a few key columns if their row count is small. Spark cannot estimate a checkpoint's size."""
    return F.broadcast(keys_df) if rows <= BROADCAST_KEYS else keys_df


def attach(
    rows: DataFrame,
    facts: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to ``facts``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. A plain join next to an aggregate on the same
    key meets neither condition. A null-safe join shuffles on its own derived keys and so meets both. Null
    keys still never match.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    facts = facts.filter(" AND ".join(f"{key} IS NOT NULL" for key in join_keys))
    key_aliases = {key: f"_fact_{key}" for key in join_keys}
    condition = " AND ".join(
        [*(f"{key} <=> {alias}" for key, alias in key_aliases.items()), f"({where})"]
    )
    return rows.join(
        facts.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    row_count: int,
    facts: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``row_count`` materialised rows to ``facts`` like ``attach``, but salt hot keys instead of relying on AQE.

    A hot key's rows are hashed by ``row_id`` into buckets of about the group limit, and its facts are replicated to each.
    """
    limit = get_group_limit(rows.sparkSession)
    if row_count <= limit:
        return rows.join(facts, key, how)
    bucket_counts = (
        rows.groupBy(key)
        .agg(*aliased_columns(_shares=f"ceil(count(*) / {limit})"))
        .filter("_shares > 1")
    )
    bucket_counts = broadcast_if_small(bucket_counts, row_count // limit)
    rows = rows.join(bucket_counts, key, "left").withColumns(
        columns(_salt=f"pmod(xxhash64({row_id}), nvl(_shares, 1))")
    )
    facts = facts.join(bucket_counts, key, "left").withColumns(
        columns(_salt="explode(sequence(0L, nvl(_shares, 1) - 1))")
    )
    return (
        rows.drop("_shares")
        .join(facts.drop("_shares"), [key, "_salt"], how)
        .drop("_salt")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Unlike a window, this pre-aggregates hot keys before the shuffle."""
    value_cols = ", ".join(name for name in df.columns if name != key)
    return (
        df.groupBy(key)
        .agg(*aliased_columns(_row=f"max_by(struct({value_cols}), {order_by})"))
        .select(key, "_row.*")
    )


def upsert_rows(
    target: DataFrame, updates: DataFrame, order_by: str, **on_insert: str
) -> DataFrame:
    """Upsert ``updates`` in ``order_by`` order into ``target``, keyed by its first column, and return the affected rows.

    A column that is missing or null in an update keeps its current value. ``on_insert`` gives expressions for
    the required columns of new rows, evaluated on their first update.
    """
    key, *value_cols = target.columns
    agg_exprs = {}
    merge_exprs = {name: name for name in value_cols}
    for name in value_cols:
        if name in on_insert:
            agg_exprs[f"_new_{name}"] = f"min_by({on_insert[name]}, {order_by})"
            merge_exprs[name] = f"coalesce({name}, _new_{name})"
        elif name in updates.columns:
            agg_exprs[f"_new_{name}"] = (
                f"max_by({name}, nvl2({name}, {order_by}, NULL))"
            )
            merge_exprs[name] = f"coalesce(_new_{name}, {name})"
    return (
        updates.groupBy(key)
        .agg(*aliased_columns(**agg_exprs))
        .join(target, key, "left")
        .select(key, *aliased_columns(**merge_exprs))
    )
