"""Spark session setup and job configuration."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

GROUP_LIMIT_KEY = "spark.stayline.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs repeat the same few hundred plans, so keep planning and codegen overhead low.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to spark-submit."""
    return (
        SparkSession.builder.appName("stayline")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that may be processed by a single task."""
    return int(spark.conf.get(GROUP_LIMIT_KEY, str(DEFAULT_GROUP_LIMIT)))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local master falls back to a temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="stayline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
