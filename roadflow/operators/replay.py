"""Replay files: JSON arrays of readings that a producer publishes one element at a time.

A file is readable when its content, without a leading byte-order mark and surrounding
white space, is one strict JSON array (truncated text and trailing commas are not).
Elements that are JSON objects are readings; other elements are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import session
from roadflow.functions import json_text as J
from roadflow.functions.parsing import reading_time, trimmed
from roadflow.operators.messages import message_json
from roadflow.schemas import FEED_MEASURES, MESSAGE_MEASURE_KEYS


def parsed_files(files: DataFrame) -> DataFrame:
    """file_path, readable, and the array's elements (null when unreadable)."""
    session.configure(files.sparkSession)
    text = trimmed(F.regexp_replace(F.col("content"), "^\ufeff", ""))
    docs = J.with_single_value(files.select("file_path", "content", text.alias("_text")), "_text", "_doc", non_finite=False)
    docs = docs.withColumn("readable", J.is_array(F.col("_doc")))
    elements = F.when(F.col("readable"), F.try_variant_get(F.col("_doc"), "$", "array<variant>"))
    return J.plan_barrier(docs.select("file_path", "content", "readable", elements.alias("elements")))


def file_elements(files: DataFrame) -> DataFrame:
    """One row per object element of each readable file: file_path, element_index, element."""
    return (
        parsed_files(files)
        .where("readable")
        .select("file_path", F.posexplode("elements").alias("element_index", "element"))
        .where(J.is_object(F.col("element")))
        .select("file_path", F.col("element_index").cast("int").alias("element_index"), "element")
    )


def _element_values(files: DataFrame) -> DataFrame:
    """file_path, element_index and the element's typed fields: the Timestamp string and
    the seven finite numbers, each null when absent, null or of another JSON type."""
    keys = {"Timestamp": "_ts", **{k: f"_{v}" for k, v in MESSAGE_MEASURE_KEYS.items()}}
    e = F.col("element")
    fields = file_elements(files).select(
        "file_path", "element_index", *[J.field(e, k).alias(a) for k, a in keys.items()]
    )
    typed = fields.select("*", *[J.json_type(F.col(a)).alias(f"{a}_t") for a in keys.values()])
    values = typed.select(
        "file_path",
        "element_index",
        F.when(F.col("_ts_t") == "STRING", F.try_variant_get(F.col("_ts"), "$", "string")).alias("timestamp_text"),
        *[
            F.when(J.is_number_type(F.col(f"_{m}_t")), F.try_variant_get(F.col(f"_{m}"), "$", "double")).alias(m)
            for m in FEED_MEASURES
        ],
    )
    return J.plan_barrier(
        values.select(
            "file_path", "element_index", "timestamp_text", *[J.finite(F.col(m)).alias(m) for m in FEED_MEASURES]
        )
    )


def replay_file_readings(files: DataFrame) -> DataFrame:
    """One typed reading per object element of every readable file."""
    values = _element_values(files)
    return values.select(
        "file_path",
        "element_index",
        "timestamp_text",
        reading_time("timestamp_text").alias("reading_time"),
        *FEED_MEASURES,
    )


def replay_messages(files: DataFrame) -> DataFrame:
    """The message text published for each object element: exactly the eight schema keys,
    each the element's value when it has the schema's type, else null."""
    values = _element_values(files)
    text = message_json(F.col("timestamp_text"), {m: F.col(m) for m in FEED_MEASURES})
    return values.select("file_path", "element_index", text.alias("value"))


def replay_file_check(files: DataFrame) -> DataFrame:
    """Per file: readable or not, how many object elements, and an identical file it copies.

    ``copy_of`` is the smallest other path with identical content. Files are grouped by
    a SHA-256 digest and length of their content, so the shuffle carries digests instead
    of file bodies; both aggregations combine map-side, so a large group of copies stays
    cheap.
    """
    parsed = parsed_files(files)
    digest = F.concat_ws(":", F.sha2(F.col("content"), 256), F.length("content").cast("string"))
    keyed = parsed.select(
        "file_path",
        "readable",
        F.when(F.col("readable"), F.size(F.filter("elements", lambda e: J.is_object(e)))).cast("int").alias("elements"),
        digest.alias("_digest"),
    )
    first = keyed.groupBy("_digest").agg(F.min("file_path").alias("_first"))
    with_first = keyed.join(first, "_digest")
    second = (
        with_first.where(F.col("file_path") != F.col("_first"))
        .groupBy("_digest")
        .agg(F.min("file_path").alias("_second"))
    )
    out = with_first.join(second, "_digest", "left")
    copy_of = F.when(F.col("file_path") != F.col("_first"), F.col("_first")).otherwise(F.col("_second"))
    return out.select("file_path", "readable", "elements", copy_of.alias("copy_of"))
