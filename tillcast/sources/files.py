"""Helpers for listing folders and handling small control files through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Entries Spark writes to a table folder: part files, markers, checksums, and staging and partition folders.
_TABLE_FILES_GLOB = "{part-*,_*,.*.crc,.spark-staging-*,*=*}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def path_fingerprint(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Return the file count, total size and modification time of ``path``, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ()
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as a local file system path, or None if it is on remote storage."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains only table files."""
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    _, table_glob = _resolve_hadoop_path(
        df.sparkSession, f"{escape_glob(path)}/{_TABLE_FILES_GLOB}"
    )
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > len(
        fs.globStatus(table_glob) or ()
    ):
        raise FileExistsError(
            f"Refusing to replace {path}: it holds files that are no part of a table."
        )
    return df.write.mode("overwrite")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
