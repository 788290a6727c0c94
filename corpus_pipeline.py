"""Convert raw documents to training tokens: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

The corpus folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage processes the full output
of the previous one, and all but the last preserve the input columns. Null and empty texts are never flagged as
duplicates, contamination or secrets, and produce no tokens. Duplicate rows are reduced to one, and empty input
gives empty output. Texts are never truncated, and extra columns are passed through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import columns
from stayline.llm import (
    bottom_k,
    byte_bpe,
    decontamination,
    queries,
    secret_scan,
    spans,
    toxicity,
)
from stayline.llm.corpus import read_table, spread
from stayline.operators.lineage import write_scratch
from stayline.session import build_session

# Operators process 0.5 MB at a time, so larger batches only take up memory in the worker and the JVM's buffers.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Distribute rows across cores and limit the Arrow batch size unless the session already sets it."""
    conf, (key, default_size) = docs.sparkSession.conf, ARROW_BATCH_BYTES
    conf.set(key, conf.get(key, default_size))
    return spread(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a toxicity classifier on the folder's labelled documents and drop the documents it flags."""
    return toxicity.drop_toxic(
        _prepare_documents(docs),
        toxicity.fit_toxicity(queries.read_training_texts(spark, folder, "toxic")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each group with at least 80% similarity on five-word shingles."""
    return bottom_k.drop_near_duplicates(
        _prepare_documents(docs), bottom_k.BottomK(threshold=0.8, shingle_words=5)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain text from the folder's benchmark."""
    return decontamination.drop_contaminated(
        _prepare_documents(docs), read_table(spark, folder, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact passwords, keys and tokens, and recompute ``n_chars`` if present."""
    redacted_df = spans.redact(
        _prepare_documents(docs), secret_scan.bootstrap_secret_scanner()
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumns(
        columns(n_chars="coalesce(BIGINT(length(text)), n_chars)")
    )


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``lossless`` and ``n_tokens``, overwriting any columns of those names."""
    encoded_df = byte_bpe.encode_checked(
        _prepare_documents(docs), queries.load_byte_vocabulary()
    )
    return encoded_df.withColumns(columns(n_tokens="BIGINT(size(token_ids))")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materialising intermediate results in the shared scratch folder."""
    docs, (*intermediate_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    for _, stage in intermediate_stages:
        docs, _ = write_scratch(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and tokenise a corpus."
    )
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the tokenised documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
