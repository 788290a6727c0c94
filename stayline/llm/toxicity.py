"""Toxicity scoring using logistic regression over character n-grams scaled by their log-count ratios.

Unlike word features, character n-grams generalize to inflected, misspelt and concatenated insults in any language.
Only n-grams that indicate toxicity are kept, since benign text around an insult should not offset it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import hash_char_ngrams, offsets_to_row_ids
from stayline.llm.batches import to_code_points
from stayline.llm.characters import TextNormalizer
from stayline.llm.dual_descent import logistic
from stayline.llm.naive_bayes import (
    Classifier,
    TrainingConfig,
    fit_classifier,
    drop_cross_text_windows,
)

NGRAM_SIZES = (4, 5, 6)
THRESHOLD = 0.7


class CharacterNgrams:
    """Extract hashed character n-grams, ignoring case and punctuation and padding each text with a space at both ends."""

    def __init__(self) -> None:
        self.fold = TextNormalizer()

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        code_points, offsets, _ = self.fold(
            *to_code_points(
                pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
            )
        )
        code_points = np.insert(code_points, offsets[:-1], ord(" "))
        row_ids = offsets_to_row_ids(offsets + np.arange(len(offsets)))
        for ngram_size in NGRAM_SIZES:
            yield drop_cross_text_windows(
                hash_char_ngrams(code_points, ngram_size), row_ids
            )


def fit_toxicity(
    examples: DataFrame, cost: float = 30.0, training: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier on ``(text, label)`` rows, where 1 is toxic. Null labels and labels other than 0 or 1 are ignored."""
    return fit_classifier(
        examples, CharacterNgrams(), logistic, cost, training, one_sided=True
    )


def score_toxicity(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (the toxicity probability) and ``predicted`` (1 if the score is at least ``threshold``).

    Runs row by row, without a shuffle. Identical texts get the same score, null is treated as an empty text, and an
    empty table stays empty. A model trained on no examples scores every row 0.5.
    """
    scored = docs.withColumn("score", model.probability())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.probability() < threshold)
