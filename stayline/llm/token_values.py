"""Project per-token values, such as losses or labels, from one tokenizer to another using alignment links."""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.llm.arrays import lengths_to_offsets, offsets_to_row_ids


def project_token_values(
    values: Column | str,
    target_side: Literal["a", "b"],
    additive: bool = True,
    links: Column | str = "links",
) -> Column:
    """Project ``values``, one per source token, to an array with one double per token of ``target_side``.

    An ``additive`` value, such as a loss, is split across its token's bytes, preserving the total of each text and
    each group. Otherwise, each target token gets the mean over its bytes, which for 0/1 labels is the labelled fraction.
    A null or NaN value makes all overlapping target tokens null. The result is null if either input is null or there
    is not exactly one value per token. Runs row by row on texts of any length; a text with no tokens gives an empty array.
    """
    source_side = {"a": "b", "b": "a"}[target_side]

    def project_batch(links: pa.Array, values: pa.Array) -> pa.Array:
        is_valid = (
            _token_counts(links, source_side)
            == values.value_lengths().fill_null(-1).to_numpy()
        )
        is_valid &= links.is_valid().to_numpy(zero_copy_only=False)
        links = links.filter(is_valid)
        values = values.filter(is_valid)
        (source_indices, _), (target_indices, offsets) = _tokens(
            links, source_side
        ), _tokens(links, target_side)
        shared_bytes = links.flatten().field("shared_bytes").to_numpy()
        norm_indices = source_indices if additive else target_indices
        contributions = (
            values.flatten().to_numpy(zero_copy_only=False)[source_indices]
            * shared_bytes
            / np.bincount(norm_indices, shared_bytes)[norm_indices]
        )
        totals = pa.array(
            np.bincount(target_indices, contributions), pa.float64(), from_pandas=True
        )
        projected = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), totals)
        return projected.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    values_col = F.col(values) if isinstance(values, str) else values
    return F.arrow_udf(project_batch, "ARRAY<DOUBLE>")(
        links, values_col.cast("ARRAY<DOUBLE>")
    )


def _rows(links: pa.Array) -> np.ndarray:
    return offsets_to_row_ids(
        lengths_to_offsets(links.value_lengths().fill_null(0).to_numpy())
    )


def _token_counts(links: pa.Array, side: str) -> np.ndarray:
    counts = np.zeros(len(links), np.int32)
    np.maximum.at(counts, _rows(links), links.flatten().field(side).to_numpy() + 1)
    return counts


def _tokens(links: pa.Array, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's batch-wide token index on ``side``, and each text's offset into those indices."""
    offsets = lengths_to_offsets(_token_counts(links, side))
    return offsets[_rows(links)] + links.flatten().field(side).to_numpy(), offsets
