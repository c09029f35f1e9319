"""Replay files on a file system: one row per JSON file with its path, time and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_replay_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Read JSON-array files as (file_path, modified_at, content), one row per file.

    Uses the binary file source, so each file is read whole by one task and files are
    spread over the cluster; content is decoded as UTF-8 with invalid bytes replaced.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return files.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
