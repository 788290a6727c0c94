"""SpotSigs fingerprints: chains of content words that follow stop words.

Stop words are frequent in prose and rare in menus, banners and lists, so the signatures capture a page's main
content and largely ignore small amounts of boilerplate. In long spans without stop words, such as lists or text in
another language, content words are used as anchors instead. A fingerprint is the sorted set of 64-bit signature hashes.
"""

from collections.abc import Iterator, Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import (
    GOLDEN_GAMMA,
    hash_rows,
    hash_slices,
    mix,
    lengths_to_offsets,
    offsets_to_row_ids,
    iter_row_slices,
    concat_ranges,
    find_runs,
)
from stayline.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    to_code_points,
    to_list_array,
    map_texts,
    raw,
    to_struct_array,
    whole_text,
)
from stayline.llm.characters import TextNormalizer, character_offsets
from stayline.llm.set_links import (
    SETS_PER_BLOCK,
    as_fraction,
    deduplicate_sets,
    find_tile_links,
    prune_candidates,
    with_components,
)
from stayline.llm.set_tiles import to_sorted_sets
from stayline.operators.lineage import write_scratch

# Stop words for English, German, French and Spanish: articles, auxiliary verbs and the most frequent linking words.
COMMON_WORDS = """
    a an the is are was were be been have has had do does did can will there said that of to and in for with
    der die das den dem des ein eine ist sind war hat wird und von zu mit auf für nicht
    le la les un une du est sont ont et de que qui pour dans sur pas
    el los las una es son ha fue y del en por con para se
""".split()
TEXT_START = np.uint64(1)
# In bytes. Prose in these languages rarely has a longer run of consecutive content words.
MAX_SPAN_LENGTH = 80


class SpotSigs:
    """Extract signatures made of an anchor and the next ``chain_length`` content words, with stride ``spot_distance``.

    Case and punctuation are ignored. The start of a text is also an anchor, as is every word in a long span or an
    entire text that has no anchors. Chains are truncated at the end of the text. A text containing only stop words
    gets a single signature, the hash of its word sequence. A text with no words gets no signatures.
    """

    def __init__(
        self,
        anchors: Sequence[str] = COMMON_WORDS,
        chain_length: int = 2,
        spot_distance: int = 1,
    ):
        self.fold = TextNormalizer()
        self.chain_length = chain_length
        self.spot_distance = spot_distance
        self.anchors = np.unique(
            np.append(self._words(pa.array(anchors, pa.string()))[0], TEXT_START)
        )

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normalized, offsets, _ = self.fold(*to_code_points(texts))
        data = np.frombuffer(str(normalized, "utf-32-le").encode(), np.uint8)
        words = find_runs(data != ord(" "), character_offsets(data)[offsets])
        return (
            hash_slices(data, words.starts, words.ends),
            words.offsets,
            words.ends - words.starts,
        )

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_hashes, offsets, word_lengths = self._words(texts)
        tokens = np.insert(word_hashes, offsets[:-1], TEXT_START)
        token_offsets = offsets + np.arange(len(offsets))
        is_content = (
            self.anchors.take(np.searchsorted(self.anchors, tokens), mode="clip")
            != tokens
        )
        content_hashes = np.append(tokens[is_content], np.uint64(0))
        content_cumsum = lengths_to_offsets(is_content)

        span_ids = np.arange(len(tokens)) - content_cumsum[1:]
        is_fallback_span = (
            np.bincount(span_ids, np.insert(word_lengths, offsets[:-1], 0) * is_content)
            > MAX_SPAN_LENGTH
        )
        is_fallback_span[span_ids[token_offsets[:-1]]] |= (
            span_ids[token_offsets[:-1]] == span_ids[token_offsets[1:] - 1]
        )
        anchor_indices = np.flatnonzero(~is_content | is_fallback_span[span_ids])
        anchor_offsets = np.searchsorted(anchor_indices, token_offsets)
        content_offsets = content_cumsum[token_offsets]
        chain_starts = content_cumsum[anchor_indices + 1]
        content_ends = content_offsets[1:][offsets_to_row_ids(anchor_offsets)]

        signatures = tokens[anchor_indices]
        for step in range(1, self.chain_length + 1):
            indices = chain_starts + step * self.spot_distance - 1
            signatures = mix(
                signatures * GOLDEN_GAMMA
                + content_hashes[np.where(indices < content_ends, indices, -1)]
            )
        has_signature = chain_starts < content_ends
        stop_only_rows = np.flatnonzero(
            (np.diff(content_offsets) == 0) & (np.diff(offsets) > 0)
        )
        lengths = np.diff(offsets)[stop_only_rows]
        signatures[anchor_offsets[stop_only_rows]] = hash_rows(
            word_hashes[concat_ranges(offsets[stop_only_rows], lengths)],
            lengths_to_offsets(lengths),
        )
        has_signature[anchor_offsets[stop_only_rows]] = True
        return to_sorted_sets(
            signatures[has_signature], lengths_to_offsets(has_signature)[anchor_offsets]
        )


def fingerprint(text: Column | str = "text", method: SpotSigs | None = None) -> Column:
    """Return a text's signatures as a binary column, eight bytes per signature.

    Identical texts have identical fingerprints, and null gives an empty one. Like ``similarity_columns``, this is
    a plain column expression. It reads no other column, and an empty table stays empty.
    """
    method = method or SpotSigs()
    return map_texts(
        lambda texts: to_binary_array(*method.signatures(texts)), "BINARY", text
    )


def _pruned_jaccard(left: np.ndarray, right: np.ndarray, at_least: float) -> float:
    smaller, larger = sorted((left, right), key=len)
    if not len(smaller):
        return float(not len(larger))
    if len(smaller) / len(larger) < at_least:
        return 0.0
    intersection_size = np.count_nonzero(
        larger.take(np.searchsorted(larger, smaller), mode="clip") == smaller
    )
    similarity = intersection_size / (len(smaller) + len(larger) - intersection_size)
    return similarity if similarity >= at_least else 0.0


def _jaccard_batch(
    left_batch: pa.Array, right_batch: pa.Array, at_least: float
) -> pa.Array:
    sets = (
        np.split(data.view(np.int64), offsets[1:] // 8)[:-1]
        for data, offsets in map(raw, (left_batch, right_batch))
    )
    return pa.array(
        [_pruned_jaccard(*pair, at_least) for pair in zip(*sets)], pa.float64()
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, at_least: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``at_least``.

    Pairs whose size ratio is below ``at_least`` are pruned without being compared. Two empty or null fingerprints
    have similarity 1.
    """

    def compute_jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return _jaccard_batch(left_batch, right_batch, at_least)

    return F.arrow_udf(compute_jaccard, "DOUBLE")(left, right)


def similarity_columns(
    text: str,
    others: Sequence[str],
    at_least: float = 0.0,
    method: SpotSigs | None = None,
) -> Column:
    """Compute each text column's ``<column>_fingerprint`` and its similarity to ``text`` (``near_<column>``) in one pass."""
    method = method or SpotSigs()
    fields = {f"{name}_fingerprint": "BINARY" for name in (text, *others)}
    fields |= {f"near_{name}": "DOUBLE" for name in others}

    def compute_similarities(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for text_columns in batches:
            for row_slice in iter_row_slices(
                sum(raw(texts)[1] for texts in text_columns),
                CHUNK_BYTES * len(text_columns),
            ):
                reference, *candidates = (
                    to_binary_array(*method.signatures(texts[row_slice]))
                    for texts in text_columns
                )
                similarities = (
                    _jaccard_batch(reference, candidate, at_least)
                    for candidate in candidates
                )
                yield to_struct_array(
                    **dict(zip(fields, (reference, *candidates, *similarities)))
                )

    return F.arrow_udf(compute_similarities, ", ".join(map(" ".join, fields.items())))(
        *map(whole_text, (text, *others))
    )


def similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    method: SpotSigs | None = None,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id``, ``n_signatures`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the document's connected component of similar pairs. Signature sets are
    partitioned by size and compared by exact Jaccard similarity with pruning. Texts without words match nothing,
    rows sharing an id are treated as one document, a null id gives a null component, and other columns are ignored.
    """
    method = method or SpotSigs()

    def build_signature_sets(texts: pa.Array) -> pa.Array:
        values, offsets = method.signatures(texts)
        digests = pa.array(
            [
                md5(data).digest()
                for data in to_binary_array(values, offsets).to_pylist()
            ],
            pa.binary(),
        )
        return to_struct_array(
            size=np.diff(offsets).astype(np.int32),
            digest=digests,
            members=to_list_array(values, offsets),
        )

    signature_col = map_texts(
        build_signature_sets, "size INT, digest BINARY, members ARRAY<BIGINT>"
    )
    sets, _ = write_scratch(
        docs.select("doc_id", signature_col.alias("found")).select("doc_id", "found.*")
    )
    distinct_sets, _ = deduplicate_sets(sets)
    initial_links, tiles = prune_candidates(
        distinct_sets, as_fraction(threshold), block_sets, screen=None
    )
    links = [
        initial_links,
        find_tile_links(tiles, distinct_sets, as_fraction(threshold), screen=None),
    ]
    return with_components(sets, distinct_sets, links).withColumnRenamed(
        "size", "n_signatures"
    )
