"""The raw reading feed: headed CSV files, or a table that holds the same cells as text."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import FEED_COLUMNS


def _files_by_header(spark: SparkSession, path: str | list[str]) -> list[list[str]]:
    """The files below ``path``, those with the same header line together.

    Headers are found by the row id column that every feed file has, in a scan of plain lines.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    headers = lines.where((F.col("file_block_start") == 0) & F.lower("value").contains("row_id"))
    headers = headers.withColumn("place", F.monotonically_increasing_id())
    first = headers.groupBy("file_path").agg(F.min(F.struct("place", "value")).alias("line"))
    return [[unquote(f) for f in row[0]] for row in first.groupBy("line.value").agg(F.collect_list("file_path").alias("files")).select("files").collect()]


def read_feed_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read headed CSV files with every cell as text, each file by its own header.

    Spark names the columns of all files after one of them. Files are therefore read in one
    group for each header line and matched by column name; columns that a file lacks are null.
    Quoted cells may hold commas, doubled quotes and line breaks; each file is read by one
    task, so a large feed should come as many files.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).option("escape", '"')
    groups = _files_by_header(spark, path)
    if len(groups) < 2:
        return reader.csv(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [reader.csv(files) for files in groups])


def select_feed_columns(raw: DataFrame) -> DataFrame:
    """Bind the feed's columns by name (case-insensitively) and drop the rest.

    A column the feed lacks comes back as null text, so downstream rules see a missing
    value instead of failing.
    """
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for name in FEED_COLUMNS:
        found = by_lower.get(name.lower())
        if found is None:
            cols.append(F.lit(None).cast("string").alias(name))
        elif name == "Row_Id":
            cols.append(F.col(f"`{found}`").alias(name))
        else:
            cols.append(F.col(f"`{found}`").cast("string").alias(name))
    return raw.select(*cols)
