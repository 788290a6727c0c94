"""Text quality scoring with a naive Bayes SVM (NBSVM): scaled binary n-gram features trained with hinge loss."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import (
    change_mask,
    hash_slices,
    hash_windows,
    mix,
    offsets_to_row_ids,
)
from stayline.llm.batches import split_words
from stayline.llm.characters import build_byte_table
from stayline.llm.dual_descent import hinge
from stayline.llm.naive_bayes import (
    Classifier,
    TrainingConfig,
    fit_classifier,
    drop_cross_text_windows,
)

WORD_WIDTHS = (1, 2)
SHAPE_WIDTHS = (1, 2, 4, 8)
# A word's shape is the bitmask of its byte classes, or REPEATED_FLAG if it repeats the previous word.
CHAR_FLAGS = build_byte_table(
    {
        rb"[a-z\x80-\xff]": 1,
        rb"[A-Z]": 2,
        rb"[0-9]": 4,
        rb"[.,]": 8,
        rb"[^\sA-Za-z0-9.,\x80-\xff]": 16,
    }
)
REPEATED_FLAG = 32
# SVM margins are not probabilities. With this sigmoid slope, a text on its class margin scores 0.95 or 0.05.
SLOPE = 3.0


def word_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed n-grams of unnormalized words and of word shapes. Shapes detect junk text in any language."""
    data, words = split_words(texts)
    hashes = hash_slices(data, words.starts, words.ends)
    rows = offsets_to_row_ids(words.offsets)
    shapes = np.where(
        change_mask(hashes, rows),
        np.bitwise_or.reduceat(CHAR_FLAGS.take(data), words.starts),
        REPEATED_FLAG,
    )
    for token_hashes, widths in (
        (hashes, WORD_WIDTHS),
        (mix(shapes.astype(np.uint64)), SHAPE_WIDTHS),
    ):
        for width in widths:
            yield drop_cross_text_windows(
                hash_windows(token_hashes, width).astype(np.uint32), rows
            )


def fit_quality(
    examples: DataFrame, cost: float = 2.0, training: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train on ``(text, label)`` rows, where 1 is good quality and 0 is bad. Other and null labels are ignored."""
    return fit_classifier(examples, word_grams, hinge, cost, training)


def score_quality(
    docs: DataFrame, model: Classifier, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score``, from 0 to 1, and ``predicted``, which is 1 when the score is at least ``threshold``.

    Runs row by row, without a shuffle. Identical texts get the same score, null is treated as an empty text, and
    empty input gives empty output. A model trained on no examples scores every row 0.5.
    """
    scored = docs.withColumn("score", model.probability(SLOPE))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
