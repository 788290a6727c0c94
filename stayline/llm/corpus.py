"""Helpers for reading a corpus directory and for splitting and sampling its rows."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spread(read_table(spark, corpus_dir, "documents"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    return get_tokenizer_path(name, tokenizer_dir).read_text(encoding="utf-8")


def spread(docs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input is a few small files that would leave most cores idle."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(docs.inputFiles()) <= parallelism // 2
        and docs.rdd.getNumPartitions() < parallelism
    ):
        return docs.repartition(parallelism)
    return docs


def is_held_out(fold: int = 1, folds: int = 3) -> Column:
    """Flag a deterministic holdout fold, by default a third of documents, whose labels must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def hash_sample_filter(fraction: Column | float, *columns: Column | str) -> Column:
    """Return a predicate that samples about ``fraction`` of rows, stable across partitioning and task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) < F.lit(fraction) * 2**52
