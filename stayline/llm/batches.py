"""Helpers for running vectorized code on Spark text columns in size-bounded chunks, with zero-copy Arrow access."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.llm.arrays import Runs, lengths_to_offsets, iter_row_slices, find_runs

# Intermediate arrays are tens of times larger than the input text. This chunk size keeps them CPU cache friendly.
CHUNK_BYTES = 1 << 19


def built_once[T](build: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``build``. Unlike with ``functools.cache``, calling code can still be pickled by value for executors."""
    cache = []

    @wraps(build)
    def wrapper() -> T:
        if not cache:
            cache.append(build())
        return cache[0]

    return wrapper


def whole_text(column: Column | str = "text") -> Column:
    """Sanitize a text column: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value per text. Each task gets its own copy of ``func``."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_slices(raw(texts)[1], chunk_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(apply_in_chunks, return_type)(whole_text(column))


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_row_slices(raw(batch["text"])[1], chunk_bytes):
            yield batch[row_slice]


def raw(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )[values.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    joined = str(raw(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def split_words(texts: pa.Array) -> tuple[np.ndarray, Runs]:
    """Split texts on ASCII whitespace, returning the concatenated bytes and the word spans."""
    data, offsets = raw(texts)
    return data, find_runs(~is_ascii_whitespace(data), offsets)
