"""Congestion episodes: per sensor, alerts closer than a gap form one session.

A gaps-and-islands computation that never puts one sensor's whole history in one task:
rows are ordered inside (sensor, day) buckets, and the only cross-bucket information (the
last reading before a bucket, the last session start before it) comes from per-bucket
summaries, which are as small as sensors times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.metrics import time_key

_DAY_US = 86_400_000_000


def congestion_sessions(alerts: DataFrame, gap_seconds: int = 1800, time_col: str = "reading_time") -> DataFrame:
    """One row per session: sensor_id, session_start, session_end, alerts.

    A session ends where the next reading of the sensor is more than ``gap_seconds``
    later; repeated readings count each time.
    """
    gap = gap_seconds * 1_000_000
    rows = alerts.where(F.col("sensor_id").isNotNull() & F.col(time_col).isNotNull()).select(
        "sensor_id", F.col(time_col).alias("t"), time_key(time_col).alias("us")
    )
    rows = rows.withColumn("bucket", F.floor(F.col("us") / F.lit(_DAY_US)))
    in_bucket = Window.partitionBy("sensor_id", "bucket").orderBy("us")
    rows = rows.withColumn("prev_us", F.lag("us").over(in_bucket))

    buckets = Window.partitionBy("sensor_id").orderBy("bucket")
    last_before = (
        rows.groupBy("sensor_id", "bucket")
        .agg(F.max("us").alias("last_us"))
        .withColumn("before_us", F.lag("last_us").over(buckets))
        .drop("last_us")
    )
    rows = rows.join(last_before, ["sensor_id", "bucket"])
    prev = F.coalesce(F.col("prev_us"), F.col("before_us"))
    rows = rows.withColumn("is_start", prev.isNull() | ((F.col("us") - prev) > F.lit(gap)))

    # A range frame, so readings with equal times all see a session start among them.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("start_here", F.max(F.when(F.col("is_start"), F.col("us"))).over(running))
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy("sensor_id", "bucket")
        .agg(F.max(F.when(F.col("is_start"), F.col("us"))).alias("bucket_start"))
        .withColumn("carried_start", F.last("bucket_start", ignorenulls=True).over(earlier))
        .drop("bucket_start")
    )
    rows = rows.join(carried, ["sensor_id", "bucket"])
    session = F.coalesce(F.col("start_here"), F.col("carried_start"))
    return (
        rows.groupBy("sensor_id", session.alias("_session"))
        .agg(
            F.min("t").alias("session_start"),
            F.max("t").alias("session_end"),
            F.count(F.lit(1)).alias("alerts"),
        )
        .drop("_session")
    )
