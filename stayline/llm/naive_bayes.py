"""Linear text classifiers over binary n-gram features scaled by naive Bayes log-count ratios.

The ratios are computed from document frequencies over all labelled texts. They also drive feature selection, which
makes the feature vectors small enough to fit the linear model on a bounded sample in a single process.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import aliased_columns
from stayline.llm.arrays import change_mask, lengths_to_offsets, offsets_to_row_ids
from stayline.llm.batches import (
    to_binary_array,
    split_batches,
    to_list_array,
    map_texts,
    whole_text,
)
from stayline.llm.corpus import hash_sample_filter
from stayline.llm.dual_descent import Loss, fit_linear
from stayline.operators.joins import broadcast_if_small
from stayline.operators.lineage import checkpoint_with_count, write_scratch

# Maps a batch of texts to several array pairs: 32-bit n-gram hashes, and the row index of each hash's text.
NgramExtractor = Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]

FEATURE_BITS = 21
NUM_FEATURES = 1 << FEATURE_BITS
COUNT_BLOCKS = 1024
# Critical value of the G-test for independence of n-gram and label, at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
# Vectors are scaled to at most unit length. The norm includes this constant so that weak evidence stays small.
LENGTH_FLOOR = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Limits the training sample to at most ``sample_rows`` texts and about ``sample_chars`` characters in total.

    Each class gets half of that budget.
    """

    sample_rows: int = 20_000
    sample_chars: int = 40_000_000
    smoothing: float = 5.0


@dataclass(frozen=True)
class Classifier:
    """A fitted model. ``columns`` maps each hashed n-gram to its index in ``ratios`` and ``weights``, or to -1."""

    grams: NgramExtractor
    columns: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> pa.Array:
        rows, columns = _extract_binary_features(self.grams, texts, self.columns)
        terms = _normalize_ratios(rows, self.ratios[columns]) * self.weights[columns]
        return pa.array(np.bincount(rows, terms, len(texts)) + self.bias, pa.float64())

    def probability(self, slope: float = 1.0) -> Column:
        """Return the sigmoid of the margin. Reads only the ``text`` column."""
        return (F.tanh(map_texts(self.margins, "DOUBLE") * (slope / 2)) + 1) / 2


def drop_cross_text_windows(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the hashed windows that start and end in the same text. ``rows`` holds the text index of each unit."""
    within_text = rows[: len(hashes)] == rows[len(rows) - len(hashes) :]
    return hashes[within_text], rows[: len(hashes)][within_text]


def _extract_binary_features(
    extract_ngrams: NgramExtractor,
    texts: pa.Array,
    feature_index: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row, feature) pairs. With ``feature_index``, only selected features, reindexed."""
    pairs = []
    for hashes, rows in extract_ngrams(texts):
        features = hashes >> 32 - FEATURE_BITS
        if feature_index is not None:
            features = feature_index.take(features)
            selected = np.flatnonzero(features >= 0)
            features = features[selected]
            rows = rows[selected]
        pairs.append(rows << FEATURE_BITS | features)
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[change_mask(pairs)]
    return pairs >> FEATURE_BITS, pairs & NUM_FEATURES - 1


def _normalize_ratios(rows: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    return ratios / np.sqrt(np.bincount(rows, ratios**2) + LENGTH_FLOOR**2)[rows]


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return ``text`` and ``label`` for the documents whose ``label_column`` in ``labels`` is 0 or 1."""
    valid_labels = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(*checkpoint_with_count(valid_labels)), "doc_id")
        .drop("doc_id")
    )


def fit_classifier(
    examples: DataFrame,
    extract_ngrams: NgramExtractor,
    loss: Loss,
    cost: float,
    config: TrainingConfig,
    one_sided: bool = False,
) -> Classifier:
    """Fit a classifier on deduplicated ``(text, label)`` rows. With no examples, every margin is 0.

    A text with both labels counts once per label, regardless of its duplicate counts, so it favours neither class.
    A ``one_sided`` model keeps only the n-grams that are more common under label 1.
    """
    deduplicated = (
        examples.filter("label IN (0, 1)")
        .select(whole_text().alias("text"), "label")
        .distinct()
    )
    examples, _ = write_scratch(deduplicated)
    features, ratios = _log_count_ratios(
        _count_document_frequencies(examples, extract_ngrams), config, one_sided
    )
    feature_index = np.full(NUM_FEATURES, -1, np.min_scalar_type(-1 - len(features)))
    feature_index[features] = np.arange(len(features))

    sample, fractions = _sample_examples(
        examples, extract_ngrams, feature_index, config
    )
    labels = sample["label"].to_numpy()
    indicators = sample["indicators"].combine_chunks()
    offsets = lengths_to_offsets(indicators.value_lengths().to_numpy())
    indices = indicators.flatten().to_numpy()
    values = _normalize_ratios(offsets_to_row_ids(offsets), ratios[indices])
    vectors = [
        (indices[start:end], values[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    # Reweight the examples to correct for the different sampling fractions of the classes.
    costs = cost * fractions.min() / fractions[labels]
    weights, bias = fit_linear(
        vectors, (2 * labels - 1).tolist(), costs.tolist(), len(features), loss
    )
    return Classifier(extract_ngrams, feature_index, ratios, weights, bias)


def _count_document_frequencies(
    examples: DataFrame, extract_ngrams: NgramExtractor
) -> np.ndarray:
    """Count texts by label and feature. Each task builds dense partial counts, which are shuffled and summed by block."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_FEATURES, np.int32)
        for batch in split_batches(batches):
            rows, features = _extract_binary_features(extract_ngrams, batch["text"])
            np.add.at(
                counts,
                batch["label"].to_numpy()[rows] * NUM_FEATURES + features,
                np.int32(1),
            )
        if counts.any():
            blocks = np.arange(COUNT_BLOCKS + 1)
            yield pa.record_batch(
                {
                    "block": blocks[:-1],
                    "counts": to_binary_array(counts, blocks * block_size),
                }
            )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(block_size, np.int64))
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                totals[block] += np.frombuffer(counts.as_buffer(), np.int32)
        for block, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": (block * block_size + nonzero).astype(np.int32),
                    "texts": total[nonzero],
                }
            )

    block_size = 2 * NUM_FEATURES // COUNT_BLOCKS
    partial_counts = examples.mapInArrow(count_partition, "block BIGINT, counts BINARY")
    cells = (
        partial_counts.repartition("block")
        .mapInArrow(merge_counts, "cell INT, texts BIGINT")
        .toArrow()
    )
    return np.bincount(
        cells["cell"].to_numpy(), cells["texts"].to_numpy(), 2 * NUM_FEATURES
    ).reshape(2, NUM_FEATURES)


def _log_count_ratios(
    counts: np.ndarray, config: TrainingConfig, one_sided: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that differ significantly between the classes, and their smoothed log-count ratios."""
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    features = np.flatnonzero(counts.sum(axis=0) > 1)
    counts = counts[:, features]
    g_statistic = 2 * (
        counts
        * np.log(np.maximum(counts, 1) / (class_proportions * counts.sum(axis=0)))
    ).sum(axis=0)
    negative, positive = counts / class_proportions + config.smoothing
    if one_sided:
        g_statistic[positive <= negative] = 0
    significant = g_statistic >= SIGNIFICANCE_THRESHOLD
    return features[significant], np.log(positive[significant] / negative[significant])


def _sample_examples(
    examples: DataFrame,
    extract_ngrams: NgramExtractor,
    feature_index: np.ndarray,
    config: TrainingConfig,
) -> tuple[pa.Table, np.ndarray]:
    """Return a stratified sample's ``label`` and ``indicators`` in deterministic order, and the fraction per class."""
    fractions = np.ones(2)
    for stats in (
        examples.groupBy("label")
        .agg(*aliased_columns(texts="count(*)", chars="sum(length(text)) + 1"))
        .collect()
    ):
        fractions[stats.label] = min(
            1,
            config.sample_rows / 2 / stats.texts,
            config.sample_chars / 2 / stats.chars,
        )

    def extract_indicators(texts: pa.Array) -> pa.Array:
        rows, indices = _extract_binary_features(extract_ngrams, texts, feature_index)
        return to_list_array(
            indices.astype(np.int32), np.searchsorted(rows, np.arange(len(texts) + 1))
        )

    sampled = examples.filter(
        hash_sample_filter(F.lit(fractions.tolist())[F.col("label")], "text")
    )
    sampled = sampled.select(
        "label",
        F.md5("text").alias("order"),
        map_texts(extract_indicators, "ARRAY<INT>").alias("indicators"),
    )
    return (
        sampled.toArrow().sort_by([("order", "ascending"), ("label", "ascending")])[
            : config.sample_rows
        ],
        fractions,
    )
