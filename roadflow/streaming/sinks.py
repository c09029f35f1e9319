"""Streaming sinks and the runner that stops and resumes a query."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.sources.warehouse import path_exists


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial earlier attempt."""
    rows.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that lands every micro-batch idempotently under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All landed micro-batches; ``batch_id`` comes from the folder names."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    return spark.read.schema(f"{schema}, batch_id bigint").option("basePath", path).parquet(path)


def latest_versions(landed: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """The newest version of each key among upserted micro-batch outputs."""
    values = [c for c in landed.columns if c not in keys and c != version]
    latest = F.max_by(F.struct(*values), F.col(version)).alias("_v")
    return landed.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def file_sink(stream: DataFrame, path: str, checkpoint: str) -> Callable[[], StreamingQuery]:
    """Start function for an append-only Parquet output (exactly-once file sink)."""

    def start() -> StreamingQuery:
        return (
            stream.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    return start


def console_sink(stream: DataFrame, checkpoint: str, output_mode: str = "append") -> Callable[[], StreamingQuery]:
    """Start function that prints every micro-batch in full, for watching a stream."""

    def start() -> StreamingQuery:
        return (
            stream.writeStream.format("console")
            .outputMode(output_mode)
            .option("truncate", "false")
            .option("checkpointLocation", checkpoint)
            .start()
        )

    return start


def foreach_batch_sink(
    stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"
) -> Callable[[], StreamingQuery]:
    def start() -> StreamingQuery:
        return (
            stream.writeStream.foreachBatch(fn)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    return start


def run_with_restart(start: Callable[[], StreamingQuery], stop_after_batches: int = 1) -> None:
    """Run a query, stop it after its first micro-batches, then resume it from its
    checkpoint until all available input is processed.

    The stop may land in the middle of a batch; the resumed query re-runs that batch,
    which the sinks above absorb without duplicates.
    """
    query = start()
    while query.isActive:
        progress = query.lastProgress
        if progress and progress.get("batchId", -1) + 1 >= stop_after_batches:
            break
        time.sleep(0.05)
    query.stop()
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
