"""Sensor topics: Kafka, and Parquet archives of topic records.

Production streams read Kafka directly (``kafka_stream``), which needs the
``spark-sql-kafka-0-10`` package matching the Spark version. An archive is a folder of
Parquet files holding records with the Kafka source schema (key, value, topic,
partition, offset, timestamp, timestampType, optional headers); it lets a stored topic
dump, or messages published by a replay, be streamed again. Each archive file holds at
most ``records_per_file`` consecutive offsets, and the archive stream admits one file
per micro-batch, which bounds micro-batch size the way ``maxOffsetsPerTrigger`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.schemas import TOPIC_RECORD

HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = 100,
    include_headers: bool = False,
) -> DataFrame:
    """Subscribe to a Kafka topic from its earliest offset, at most N offsets per micro-batch."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", str(include_headers).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send each row's ``value`` text as one keyless message (``headers`` kept if present)."""
    cols = [F.col("value").cast("binary").alias("value")]
    if "headers" in messages.columns:
        cols.append(F.col("headers"))
    (
        messages.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_archive(
    records: DataFrame, path: str, records_per_file: int = 100, files: int | None = None, shares: int | None = None
) -> list[str]:
    """Lay out topic records as an archive whose files hold at most ``records_per_file``
    records in order of arrival, across topic partitions. Where ``files`` is given, they hold
    as many more as it takes to need only about so many files.

    File streams take files by modification time, so the files are stamped in that order:
    a watermark then advances with the arrivals, and not with whichever file came first.

    With ``shares``, the records are dealt out to up to that many folders, by runs of consecutive
    offsets, so that several streams can work off the topic together. Returns the folders to stream."""
    cols = [f.name for f in TOPIC_RECORD.fields]
    if "headers" in records.columns:
        cols.append("headers")
    # One task per file's worth of records keeps files close to the bound; beyond four tasks
    # per core, each task writes up to a million records as several files.
    cores = records.sparkSession.sparkContext.defaultParallelism
    total = records.count()
    records_per_file = max(records_per_file, -(-total // files)) if files else records_per_file
    tasks = max(1, min(-(-total // records_per_file), max(4 * cores, total // 1_000_000)))
    order, rows = ["timestamp", "partition", "offset"], records.select(*cols)
    if shares:
        run = F.floor(F.col("offset") / F.lit(records_per_file))
        order, rows = ["share", *order], rows.withColumn("share", F.pmod(F.col("partition") + run, F.lit(shares)))
    writer = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).write.option("maxRecordsPerFile", records_per_file)
    (writer.partitionBy("share") if shares else writer).parquet(path)
    folders = _share_folders(records.sparkSession, path) if shares else [path]
    for folder in folders:
        _stamp_in_name_order(records.sparkSession, folder)
    return folders


def _share_folders(spark: SparkSession, path: str) -> list[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return [f"{path}/{name}" for name in sorted(names) if name.startswith("share=")]


def _stamp_in_name_order(spark: SparkSession, path: str) -> None:
    """Set the files' modification times a second apart, in the order of their names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")), key=lambda f: f.getPath().getName())
    for age, file in enumerate(reversed(files)):
        fs.setTimes(file.getPath(), file.getModificationTime() // 1000 * 1000 - 1000 * age, -1)


def archive_schema(with_headers: bool):
    fields = list(TOPIC_RECORD.fields)
    if with_headers:
        fields.append(T.StructField("headers", HEADERS_TYPE))
    return T.StructType(fields)


def archive_stream(
    spark: SparkSession, path: str, with_headers: bool = False, files_per_trigger: int = 1
) -> DataFrame:
    """Stream an archive, admitting ``files_per_trigger`` files per micro-batch.

    A micro-batch then holds at most ``files_per_trigger`` times the archive's records
    per file, and its files are read by that many tasks in parallel.
    """
    return (
        spark.readStream.schema(archive_schema(with_headers))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


# Upper bound on messages per topic partition when the partition count is derived.
MESSAGES_PER_PARTITION = 1_000_000


def publish_to_archive(
    messages: DataFrame,
    path: str,
    topic: str,
    partitions: int | None = None,
    partition_key: str = "file_path",
    order_by: tuple[str, ...] = ("file_path", "element_index"),
    records_per_file: int = 100,
    files: int | None = None,
) -> None:
    """Publish message texts to a new archive as a producer would to a topic.

    Messages are spread over ``partitions`` topic partitions by a hash of
    ``partition_key``; offsets count from 0 within each partition in ``order_by`` order.
    A topic partition is one ordered log, numbered by one task, so when ``partitions`` is
    not given it is derived from the message count to keep every partition bounded.
    """
    if partitions is None:
        partitions = max(4, -(-messages.count() // MESSAGES_PER_PARTITION))
    part = F.pmod(F.xxhash64(F.col(partition_key)), F.lit(partitions)).cast("int")
    w = Window.partitionBy("partition").orderBy(*order_by)
    records = messages.withColumn("partition", part).select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (F.row_number().over(w) - 1).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *([F.col("headers")] if "headers" in messages.columns else []),
    )
    write_archive(records, path, records_per_file, files)
