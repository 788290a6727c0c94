"""Helpers for small files on any Hadoop file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)


def rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rename a file or folder. Raises ``FileExistsError`` if the target already exists or the rename fails."""
    fs, hadoop_path = _get_filesystem_and_path(spark, target_path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, source_path)[1], hadoop_path
    ):
        raise FileExistsError(target_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if the path does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def backdate_part_files(spark: SparkSession, folder: str, before: str) -> None:
    """Backdate a folder's part files so that a file stream reads them in order, ahead of all files in ``before``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, before)
    oldest_mtime = min(
        status.getModificationTime() for status in fs.listStatus(hadoop_path)
    )
    part_files = [
        name for name in list_names(spark, folder) if name.startswith("part-")
    ]
    for offset_seconds, name in enumerate(
        sorted(part_files, key=lambda name: -int(name.split("-")[1])), 1
    ):
        fs.setTimes(
            _get_filesystem_and_path(spark, f"{folder}/{name}")[1],
            oldest_mtime - 1000 * offset_seconds,
            -1,
        )
