"""Sequential id generation that is independent of the input partitioning."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import columns, aliased_columns
from stayline.operators.lineage import checkpoint

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id in the bits above.
_ROW_OFFSET_BITS = 33


def allocate_ids(
    df: DataFrame, order_by: Sequence[str], count_expr: str, last_id: int
) -> tuple[DataFrame, int]:
    """Allocate ``count_expr`` consecutive ids to each row in ``order_by`` order, starting after ``last_id``.

    Adds ``drawn_id``, the row's last allocated id or null if it has none, and also returns the updated
    ``last_id``. Counts should be small. Rows are range-partitioned, numbered within each partition and
    checkpointed once. Only one total per partition is collected to the driver.
    """
    sort_cols = [F.expr(expr) for expr in order_by]
    indexed = checkpoint(
        df.withColumns(columns(_wanted=count_expr))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(F.expr("_wanted = 0"), *sort_cols)
        .withColumns(columns(_nth="explode(sequence(least(_wanted, 1), _wanted))"))
        .withColumn("_place", F.monotonically_increasing_id())
        .filter("_nth = _wanted")
    )
    partition_id = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    partition_totals = dict(
        indexed.groupBy(*aliased_columns(part=partition_id)).sum("_wanted").collect()
    )
    offsets = list(
        accumulate(
            (
                partition_totals.get(n, 0)
                for n in range(max(partition_totals, default=0) + 1)
            ),
            initial=last_id,
        )
    )
    id_expr = f"from_json('{json.dumps(offsets)}', 'ARRAY<BIGINT>')[{partition_id}] + _place % {2**_ROW_OFFSET_BITS}L + 1"
    with_ids = indexed.withColumns(
        columns(drawn_id=f"IF(_wanted > 0, {id_expr}, NULL)")
    )
    return with_ids.drop("_wanted", "_nth", "_place"), offsets[-1]


def fill_missing_ids(
    df: DataFrame, key: str, order_by: str, condition: str, last_id: int
) -> tuple[DataFrame, int]:
    """Assign the next ids, in ``order_by`` order, to rows that match ``condition`` and have a null ``key``."""
    with_ids, last_id = allocate_ids(
        df, [order_by], f"IF({key} IS NULL AND {condition}, 1, 0)", last_id
    )
    return (
        with_ids.withColumns(columns(**{key: f"coalesce({key}, drawn_id)"})).drop(
            "drawn_id"
        ),
        last_id,
    )
