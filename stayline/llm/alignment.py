"""Align two tokenizers, A and B, on the same texts to transfer labels, losses or embeddings between them.

Both encode the text with a leading space. Byte offsets where both end a token split the tokens into groups, and a
link is a pair of tokens with overlapping byte ranges. A text has no tokens if it is null or empty, or if either
tokenizer fails to round-trip it exactly. Text length is not limited: a task needs about 100 bytes of memory per byte
of its longest text. Duplicate rows are counted separately, empty input gives empty output, and output columns
overwrite existing columns of the same name.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import columns, aliased_columns
from stayline.llm.arrays import (
    IntLookup,
    lengths_to_offsets,
    offsets_to_row_ids,
    sum_rows,
)
from stayline.llm.batches import (
    to_binary_array,
    split_batches,
    to_list_array,
    map_texts,
    raw,
    to_struct_array,
    whole_text,
)
from stayline.llm.characters import WHITE_SPACE
from stayline.llm.diagonal_runs import overlaps
from stayline.llm.encoders import PIECE_SPACE, Encoder
from stayline.operators.joins import BROADCAST_KEYS
from stayline.operators.lineage import write_scratch

# Each distinct word is encoded once per chunk, so larger chunks are more efficient.
CHUNK_BYTES = 4 << 20
# Final UTF-8 bytes of the characters that either tokenizer may merge with a following space.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [character.encode()[-1] for character in (*map(chr, WHITE_SPACE), PIECE_SPACE)],
)
# Separator after an id in the notation: within a side, after the A side, after a group, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")
_ID_BITS = 32


class TokenBatch(NamedTuple):
    """One tokenizer's output for a batch of texts, delimited by ``offsets``. ``ends`` are batch-wide byte offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray
    links: np.ndarray
    closes: np.ndarray

    def places(self) -> np.ndarray:
        """Return the index of each token within its text."""
        return (
            np.arange(len(self.ids)) - self.offsets[offsets_to_row_ids(self.offsets)]
        ).astype(np.int32)


class Aligner:
    """Encodes texts with both tokenizers and aligns the results."""

    def __init__(self, a: Encoder, b: Encoder):
        self.encoders = a, b
        self.widths = [
            pc.binary_length(encoder.tokens).fill_null(0).to_numpy()
            for encoder in self.encoders
        ]

    def __call__(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        words, offsets = _split_space_prefixed_words(texts)
        encoded = [
            encoder.encode(words.dictionary.cast(pa.string()))
            for encoder in self.encoders
        ]
        mismatches = sum(
            _has_decode_mismatch(*pair, words.dictionary)
            for pair in zip(self.encoders, encoded)
        )
        indices = words.indices.to_numpy()
        word_counts = np.diff(offsets)
        is_lossless = sum_rows(mismatches[indices], offsets) == 0
        indices = indices[np.repeat(is_lossless, word_counts)]
        offsets = lengths_to_offsets(word_counts * is_lossless)

        tokens = []
        for ids_by_word, widths in zip(encoded, self.widths):
            id_lists = ids_by_word.take(indices)
            ids = id_lists.values.to_numpy()
            tokens.append(
                (
                    ids,
                    id_lists.offsets.to_numpy()[offsets],
                    np.cumsum(widths.take(ids), dtype=np.int32),
                )
            )
        a, b = (
            TokenBatch(*side, *overlap)
            for side, overlap in zip(tokens, overlaps(*(ends for _, _, ends in tokens)))
        )
        return a, b


def _split_space_prefixed_words(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each non-empty text, then split before every space that follows a word."""
    data, offsets = raw(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_END_BYTE.take(
        data[:-1]
    )
    # Keep a trailing space attached to its word, because B would treat it as an empty text on its own.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _has_decode_mismatch(
    encoder: Encoder, ids: pa.Array, words: pa.Array
) -> np.ndarray:
    data, byte_offsets = raw(encoder.tokens.take(ids.values))
    return pc.not_equal(
        to_binary_array(data, byte_offsets[ids.offsets.to_numpy()]), words
    ).to_numpy(zero_copy_only=False)


def _build_groups(a: TokenBatch, b: TokenBatch) -> pa.Array:
    text_starts = np.append(0, a.ends)[a.offsets][offsets_to_row_ids(a.offsets)]
    ends = {"a_end": a.places()[a.closes] + 1, "b_end": b.places()[b.closes] + 1}
    ends["byte_end"] = (a.ends - text_starts - 1)[a.closes].astype(np.int32)
    return to_list_array(
        to_struct_array(**ends), lengths_to_offsets(a.closes)[a.offsets]
    )


def _build_links(a: TokenBatch, b: TokenBatch) -> pa.Array:
    shared_bytes = np.diff(
        np.minimum(a.ends.repeat(a.links), b.ends.repeat(b.links)), prepend=np.int32(0)
    )
    links = to_struct_array(
        a=a.places().repeat(a.links),
        b=b.places().repeat(b.links),
        shared_bytes=shared_bytes,
    )
    return to_list_array(links, lengths_to_offsets(a.links)[a.offsets])


def _format_alignment(a: TokenBatch, b: TokenBatch) -> pa.Array:
    group_sizes = np.column_stack(
        [np.diff(np.flatnonzero(side.closes), prepend=-1) for side in (a, b)]
    )
    is_b = np.tile([False, True], len(group_sizes)).repeat(group_sizes.ravel())
    entries = np.empty(len(is_b), np.int32)
    offsets = a.offsets + b.offsets
    entries[~is_b] = a.ids * len(_SEPARATORS) + a.closes
    entries[is_b] = b.ids * len(_SEPARATORS) + b.closes * np.int32(2)
    entries[offsets[1:][np.diff(offsets) > 0] - 1] += 1
    ids, separators = np.divmod(np.arange(entries.max(initial=0) + 1), len(_SEPARATORS))
    formatted = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()), pa.array(_SEPARATORS).take(separators), ""
    )
    data, byte_offsets = raw(formatted.take(entries))
    return to_binary_array(data, byte_offsets[offsets]).view(pa.string())


def _pack_id_pairs(a: TokenBatch, b: TokenBatch) -> np.ndarray:
    """Pack the two token ids of each link into one 64-bit key."""
    return (a.ids.astype(np.int64) << _ID_BITS).repeat(a.links) | b.ids.repeat(b.links)


FieldSpec = tuple[str, Callable[[TokenBatch, TokenBatch], np.ndarray | pa.Array]]

FIELDS: dict[str, FieldSpec] = {
    "a_ids": ("ARRAY<INT>", lambda a, _: to_list_array(a.ids, a.offsets)),
    "b_ids": ("ARRAY<INT>", lambda _, b: to_list_array(b.ids, b.offsets)),
    "groups": ("ARRAY<STRUCT<a_end: INT, b_end: INT, byte_end: INT>>", _build_groups),
    "links": ("ARRAY<STRUCT<a: INT, b: INT, shared_bytes: INT>>", _build_links),
    "notation": ("STRING", _format_alignment),
    "n_a": ("BIGINT", lambda a, _: np.diff(a.offsets).astype(np.int64)),
    "n_b": ("BIGINT", lambda _, b: np.diff(b.offsets).astype(np.int64)),
    "n_groups": ("BIGINT", lambda a, _: sum_rows(a.closes, a.offsets)),
    "n_links": ("BIGINT", lambda a, _: sum_rows(a.links, a.offsets)),
}


def align(
    docs: DataFrame,
    aligner: Aligner,
    fields: Sequence[str] = ("a_ids", "b_ids", "groups", "links"),
) -> DataFrame:
    """Add the requested ``FIELDS`` as columns, without a shuffle.

    A group holds its exclusive end offsets in A tokens, B tokens and text bytes. A link holds the indices of its
    two tokens. ``notation`` lists the token ids by group, as in ``a1,a2|b1;a3|b2,b3``.
    """
    return _with_fields(docs, aligner, {name: FIELDS[name] for name in fields})


def _with_fields(
    docs: DataFrame, aligner: Aligner, fields: Mapping[str, FieldSpec]
) -> DataFrame:
    def compute_fields(texts: pa.Array) -> pa.Array:
        sides = aligner(texts)
        return to_struct_array(
            **{name: compute(*sides) for name, (_, compute) in fields.items()}
        )

    result = map_texts(
        compute_fields,
        ", ".join(f"{name} {ddl}" for name, (ddl, _) in fields.items()),
        "text",
        CHUNK_BYTES,
    )
    struct_col = next(iter(fields))
    return docs.withColumn(struct_col, result).withColumns(
        {name: F.col(struct_col)[name] for name in fields}
    )


def count_token_pairs(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Count ``links`` per (``a_id``, ``b_id``) pair and flag the most frequent pairs for each B id as ``is_best``.

    The best pairs, including ties, map B's vocabulary to A's. Counts are pre-aggregated before the shuffle, and
    the number of rows per B id is bounded by A's vocabulary size.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, CHUNK_BYTES):
            yield pa.record_batch(
                pc.value_counts(_pack_id_pairs(*aligner(batch["text"]))).flatten(),
                ["pair", "links"],
            )

    return (
        docs.select(whole_text().alias("text"))
        .mapInArrow(count_partition, "pair BIGINT, links BIGINT")
        .groupBy(
            *aliased_columns(
                a_id=f"int(shiftright(pair, {_ID_BITS}))",
                b_id=f"int(pair % {2**_ID_BITS})",
            )
        )
        .agg(*aliased_columns(links="sum(links)"))
        .withColumns(columns(is_best="links = max(links) OVER (PARTITION BY b_id)"))
    )


def compute_link_support(
    docs: DataFrame,
    aligner: Aligner,
    fields: Sequence[str] = ("n_links",),
    keep_cols: Sequence[Column | str] = ("doc_id", "n_links"),
    common_pairs: int = BROADCAST_KEYS,
) -> DataFrame:
    """Measure how common each row's links are in the corpus.

    Returns ``keep_cols``, which may reference ``fields``, followed by ``n_best`` (the number of links that are best
    pairs) and ``count_sum`` (the sum of the corpus counts of the row's links). Counts for at most ``common_pairs``
    of the most frequent pairs are sent to every task. The rest are looked up with a join, which has no hot keys.
    """
    counts = count_token_pairs(docs, aligner).withColumns(
        columns(pair=f"shiftleft(bigint(a_id), {_ID_BITS}) + b_id")
    )
    counts, num_pairs = write_scratch(counts.select("pair", "links", "is_best"))
    is_common = F.col("links") >= _min_link_count(counts, common_pairs)
    common_counts = (
        counts.filter(is_common)
        .selectExpr("pair", "2 * links + int(is_best)")
        .toArrow()
    )
    lookup = IntLookup(
        dict(zip(*(column.to_numpy().tolist() for column in common_counts.columns))),
        missing=0,
    )

    def compute_support(a: TokenBatch, b: TokenBatch) -> pa.Array:
        pair_keys = _pack_id_pairs(a, b)
        offsets = lengths_to_offsets(a.links)[a.offsets]
        packed = lookup[pair_keys]
        rare = np.flatnonzero(packed == 0)
        rare = to_list_array(pair_keys[rare], np.searchsorted(rare, offsets))
        return to_struct_array(
            n_best=sum_rows(packed & 1, offsets),
            count_sum=sum_rows(packed >> 1, offsets),
            rare=rare,
        )

    support_field = {
        "_support": (
            "STRUCT<n_best: BIGINT, count_sum: BIGINT, rare: ARRAY<BIGINT>>",
            compute_support,
        )
    }
    df = _with_fields(
        docs, aligner, support_field | {name: FIELDS[name] for name in fields}
    ).select(*keep_cols, "_support")
    if len(common_counts) == num_pairs:
        return df.withColumns(
            columns(n_best="_support.n_best", count_sum="_support.count_sum")
        ).drop("_support")
    return _with_rare_pairs(df, counts.filter(~is_common))


def _min_link_count(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two link count threshold that at most ``max_pairs`` pairs meet."""
    histogram = (
        counts.groupBy(*aliased_columns(bits="length(bin(links))")).count().collect()
    )
    for bits, bucket_size in sorted(histogram, reverse=True):
        if (max_pairs := max_pairs - bucket_size) < 0:
            return 2**bits
    return 1


def _with_rare_pairs(df: DataFrame, counts: DataFrame) -> DataFrame:
    df, _ = write_scratch(df.withColumn("_row", F.monotonically_increasing_id()))
    links = df.select("_row", *aliased_columns(pair="explode(_support.rare)")).join(
        counts, "pair"
    )
    rare_support = links.groupBy("_row").agg(
        *aliased_columns(
            _rare="struct(count_if(is_best) AS n_best, sum(links) AS count_sum)"
        )
    )
    totals = {
        name: f"_support.{name} + coalesce(_rare.{name}, 0)"
        for name in ("n_best", "count_sum")
    }
    return (
        df.join(rare_support, "_row", "left")
        .withColumns(columns(**totals))
        .drop("_row", "_support", "_rare")
    )
