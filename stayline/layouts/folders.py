"""Metadata and marker files in a copy's folder. Metadata is written last, so an incomplete copy cannot be opened."""

import json

from pyspark.sql import SparkSession

from stayline.errors import RuleError
from stayline.sources import files

_METADATA_FILE = "layout.json"


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    if files.list_names(spark, folder):
        raise RuleError(None, f"{folder} is not empty; a copy needs a new folder.")


def write_layout_metadata(
    spark: SparkSession, folder: str, layout: str, **details
) -> None:
    files.create_text_file(
        spark, f"{folder}/{_METADATA_FILE}", json.dumps({layout: details}, indent=1)
    )


def read_layouts(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Return the folder's metadata keyed by layout name, or an empty dict if it holds no completed copy."""
    if _METADATA_FILE not in files.list_names(spark, folder):
        return {}
    return json.loads(files.read_text(spark, f"{folder}/{_METADATA_FILE}"))


def read_layout_details(spark: SparkSession, folder: str, layout: str) -> dict:
    layouts = read_layouts(spark, folder)
    if layout not in layouts:
        raise RuleError(None, f"{folder} holds no finished {layout} copy.")
    return layouts[layout]


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Create a persistent marker file for readers. Call this before the write that the marker applies to."""
    if not has_marker(spark, folder, name):
        files.create_text_file(spark, f"{folder}/{name}.mark", "")


def has_marker(spark: SparkSession, folder: str, name: str) -> bool:
    return f"{name}.mark" in files.list_names(spark, folder)
