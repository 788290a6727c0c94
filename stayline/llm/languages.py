"""Language identification for texts that may contain several languages.

Each word is assumed to come from one language and is scored by its character n-gram likelihood. A text's language
proportions are estimated by expectation-maximisation, and its set of languages is selected by penalised likelihood.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import (
    mix,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    find_runs,
)
from stayline.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    split_batches,
    to_code_points,
    to_list_array,
    map_texts,
    raw,
    to_struct_array,
    whole_text,
)
from stayline.llm.characters import LETTER, TextNormalizer, character_classes
from stayline.llm.mixtures import Evidence, select_components
from stayline.llm.naive_bayes import drop_cross_text_windows

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Longer runs of letters are split, so that scripts written without spaces also yield words.
MAX_WORD_LENGTH = 16
# N-gram hash width in bits, reduced if the table would otherwise exceed MODEL_CELLS cells.
NGRAM_BITS = 18
MODEL_CELLS = 1 << 23
MAX_LANGUAGES = 2048
# Weight for interpolating each language with the average of all, so that an unseen n-gram favours no language.
SMOOTHING = 0.01
# Cap a word's likelihood ratio between languages at e^8, so that an isolated name cannot add a language.
MAX_WORD_EVIDENCE = 8.0


class WordTokenizer:
    """Splits texts into lowercase runs of letters."""

    def __init__(self) -> None:
        case_fold_table = TextNormalizer().table
        self.letters = np.where(
            character_classes()[: len(case_fold_table)] == LETTER, case_fold_table, 0
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words as UTF-32, and the row index of each word's text."""
        code_points, offsets = to_code_points(texts)
        letters = self.letters.take(code_points, mode="clip")
        runs = find_runs(letters != 0, offsets)
        run_offsets = lengths_to_offsets(runs.ends - runs.starts)
        words_per_run = -(-np.diff(run_offsets) // MAX_WORD_LENGTH)
        starts = run_offsets[:-1].repeat(
            words_per_run
        ) + MAX_WORD_LENGTH * concat_ranges(0, words_per_run)
        words = to_binary_array(
            letters[letters != 0], np.append(starts, run_offsets[-1])
        )
        return words.dictionary_encode(), offsets_to_row_ids(
            lengths_to_offsets(words_per_run)[runs.offsets]
        )


def _hash_ngrams(
    words: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hashes of the space-padded words and the index of each n-gram's word."""
    data, offsets = raw(words)
    offsets = offsets // 4
    padded = np.insert(data.view(np.uint32), offsets.repeat(2)[1:-1], ord(" "))
    word_ids = offsets_to_row_ids(offsets + 2 * np.arange(len(offsets)))
    hashes = np.zeros(len(padded) + 1, np.uint64)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = mix(hashes[:-1] + padded[shift:])
        yield drop_cross_text_windows(
            (hashes >> 64 - hash_bits).view(np.int64), word_ids
        )


def _count_group_words(
    groups: np.ndarray, words: pa.DictionaryArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, word) pairs and their counts."""
    pairs, counts = np.unique(
        groups.astype(np.int64) << 32 | words.indices.to_numpy(), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each hashed n-gram for each language in ``names``."""

    words: WordTokenizer
    names: pa.Array
    log_probabilities: np.ndarray

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, Evidence]:
        """Return the indices of texts with letters and their word likelihoods, scaled so each word's maximum is 1."""
        words, row_ids = self.words(texts)
        scores = np.zeros((len(self.names), len(words.dictionary)))
        for ngrams, ngram_words in _hash_ngrams(
            words.dictionary, self.log_probabilities.shape[1].bit_length() - 1
        ):
            for lang_scores, log_probs in zip(scores, self.log_probabilities):
                lang_scores += np.bincount(
                    ngram_words, log_probs.take(ngrams), len(lang_scores)
                )
        # Every n-gram length covers the same letters, so average their scores.
        scores = np.maximum(
            (scores - scores.max(axis=0)) / MAX_NGRAM_LENGTH, -MAX_WORD_EVIDENCE
        )
        row_ids, word_ids, counts = _count_group_words(row_ids, words)
        scored_rows, sizes = np.unique(row_ids, return_counts=True)
        likelihoods = np.exp(scores).astype(np.float32).take(word_ids, axis=1)
        return scored_rows, Evidence(
            likelihoods, counts.astype(np.float32), lengths_to_offsets(sizes)
        )


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit an n-gram model on the ``(text, lang)`` rows with a non-null language. Duplicate rows are all counted.

    Each task aggregates into a fixed-size count table, so only those tables are shuffled. If there are no examples,
    the model's only language is ``und``.
    """
    examples = examples.select(
        whole_text().alias("text"), F.col("lang").cast("string")
    ).dropna()
    names = (
        examples.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .toArrow()["lang"]
        .combine_chunks()
        .sort()
    )
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages.")
    names, tokenizer = (
        names if len(names) else pa.array([UNDETERMINED])
    ), WordTokenizer()
    hash_bits = min(NGRAM_BITS, (MODEL_CELLS // len(names)).bit_length() - 1)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(names) << hash_bits, np.int64)
        for batch in split_batches(batches):
            words, row_ids = tokenizer(batch["text"])
            lang_ids, word_ids, counts = _count_group_words(
                pc.index_in(batch["lang"], names).to_numpy()[row_ids], words
            )
            for ngrams, ngram_words in _hash_ngrams(
                words.dictionary.take(word_ids), hash_bits
            ):
                np.add.at(
                    totals,
                    lang_ids[ngram_words] << hash_bits | ngrams,
                    counts[ngram_words],
                )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "grams": totals[nonzero_cells]})

    cells = (
        examples.mapInArrow(count_ngrams, "cell BIGINT, grams BIGINT")
        .groupBy("cell")
        .sum("grams")
        .toArrow()
    )
    counts = np.bincount(
        *(column.to_numpy() for column in cells.columns), len(names) << hash_bits
    ).reshape(len(names), -1)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING * (
        frequencies.mean(axis=0) + 2.0**-hash_bits
    ) / 2
    return LanguageModel(tokenizer, names, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, most: int | None = None, penalty: float = 4.0
) -> DataFrame:
    """Add or replace ``languages`` (each with its share of the words), ``lang_pred`` (the top one) and ``score``.

    ``score`` is the top language's share, discounted if the text is too short to be conclusive. A higher ``penalty``
    requires more evidence for each additional language, and is the only limit on their number unless ``most`` is
    set. Ties are broken by language name.

    Rows are processed independently, without a shuffle, and texts may be any length. A text that is null or has no
    letters gets no languages, ``und`` and a score of 0. Identical texts get identical results, and empty input gives
    empty output.
    """
    labels = pa.concat_arrays([model.names.cast(pa.string()), pa.array([UNDETERMINED])])

    def identify_batch(texts: pa.Array) -> pa.Array:
        scored_rows, evidence = model.evidence(texts)
        shares, confidence = select_components(
            evidence, most or len(model.names), penalty
        )
        top_lang = np.full(len(texts), len(model.names))
        score = np.zeros(len(texts))
        top_lang[scored_rows], score[scored_rows] = (
            shares.argmax(axis=0),
            shares.max(axis=0) * confidence,
        )
        lang_ids, row_ids = np.nonzero(shares)
        order = np.lexsort((-shares[lang_ids, row_ids], row_ids))
        entries = to_struct_array(
            lang=labels.take(lang_ids[order]), share=shares[lang_ids, row_ids][order]
        )
        languages = to_list_array(
            entries,
            np.searchsorted(scored_rows[row_ids[order]], np.arange(len(texts) + 1)),
        )
        return to_struct_array(
            lang_pred=labels.take(top_lang), score=score, languages=languages
        )

    schema = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"
    # A chunk holds one likelihood per word and language, so use smaller chunks when there are many languages.
    result = map_texts(
        identify_batch,
        schema,
        chunk_bytes=min(CHUNK_BYTES, 2 * MODEL_CELLS // len(model.names)),
    )
    output_cols = {
        name: F.col("lang_pred")[name] for name in ("lang_pred", "score", "languages")
    }
    return docs.withColumn("lang_pred", result).withColumns(output_cols)
