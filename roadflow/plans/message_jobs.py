"""Batch jobs over topic records and replay files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import messages as M
from roadflow.operators import replay as R
from roadflow.operators.reconcile import reading_slots, slots_per_day, unified_history
from roadflow.plans.catalog import typed_feed
from roadflow.session import work_dir
from roadflow.sources.tables import SourceTables
from roadflow.sources.topic import publish_to_archive

SENSOR_TOPIC = "road-sensor-readings"


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).reading_messages()


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).replay_files()


def parse_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.parse_messages(_records(spark, source_dir))


def malformed_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed records with raw text, written to a quarantine output and read back."""
    path = work_dir(spark, "malformed-quarantine")
    M.malformed_messages(_records(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


def non_negative_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.non_negative(M.parse_messages(_records(spark, source_dir)))


def valid_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.valid_readings(M.parse_messages(_records(spark, source_dir)))


def low_speed_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.low_speed_alerts(M.valid_readings(M.parse_messages(_records(spark, source_dir))))


def feed_topic_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, how many readings the feed and the topic both delivered, alike or not.

    The slots are stored in one folder per status, so those that don't agree can be looked up.
    """
    path = work_dir(spark, "reconciliation")
    slots = reading_slots(typed_feed(spark, source_dir), M.valid_readings(M.parse_messages(_records(spark, source_dir))))
    slots.write.partitionBy("status").parquet(path)
    return slots_per_day(spark.read.schema(slots.schema).parquet(path))


def unified_sensor_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge feed and topic into one stored history with one reading per sensor and time."""
    path = work_dir(spark, "sensor-history")
    history = unified_history(typed_feed(spark, source_dir), M.valid_readings(M.parse_messages(_records(spark, source_dir))))
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def quarantine_recovery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the records without a valid reading more leniently and store all of them.

    Recovered readings land in the folder ``recovered=true``; the others stay in quarantine
    with their raw text, in ``recovered=false``.
    """
    path = work_dir(spark, "quarantine-recovery")
    rows = M.recover_readings(_records(spark, source_dir))
    rows.write.partitionBy("recovered").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).where("recovered").drop("recovered", "raw_text")


def fill_message_defaults_job(spark: SparkSession, source_dir: str) -> DataFrame:
    filled = M.fill_message_defaults(M.parse_messages(_records(spark, source_dir)))
    return filled.select("partition", "offset", "reading_time", "traffic_speed", "speed_unit", "direction")


def speed_kmh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = M.with_speed_kmh(M.parse_messages(_records(spark, source_dir)))
    return rows.select("partition", "offset", "speed_unit", "traffic_speed", "speed_kmh")


def message_route_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.route_counts(_records(spark, source_dir))


def encode_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.encode_messages(typed_feed(spark, source_dir))


def replay_file_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.replay_file_readings(_files(spark, source_dir))


def replay_file_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every replay file and write the unreadable ones to a repair list."""
    checked = R.replay_file_check(_files(spark, source_dir))
    checked.where(~F.col("readable")).select("file_path").write.parquet(work_dir(spark, "replay-repair-list"))
    return checked


def publish_replay(spark: SparkSession, source_dir: str, topic_path: str, archive_files: int | None = None) -> DataFrame:
    """Publish every object element of the readable replay files as one message.

    Each message carries its file path and element index as headers, so consumers can
    trace a routed record back to the element it came from. Unreadable files are listed
    for repair next to the topic. ``archive_files`` is as ``files`` of ``write_archive``. Returns the published (file_path, element_index, value).
    """
    files = _files(spark, source_dir)
    messages = R.replay_messages(files)
    headers = F.array(
        F.struct(F.lit("file_path").alias("key"), F.col("file_path").cast("binary").alias("value")),
        F.struct(F.lit("element_index").alias("key"), F.col("element_index").cast("string").cast("binary").alias("value")),
    )
    publish_to_archive(messages.withColumn("headers", headers), topic_path, SENSOR_TOPIC, files=archive_files)
    R.replay_file_check(files).where(~F.col("readable")).select("file_path").write.parquet(f"{topic_path}-unreadable")
    return messages


def header_map(col: str) -> F.Column:
    """Message headers as a map from key to UTF-8 text."""
    return F.map_from_entries(F.transform(col, lambda h: F.struct(h["key"], h["value"].cast("string"))))


def replay_sample_producer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the JSON files into a topic archive, one message per array element."""
    topic = work_dir(spark, "replay-topic")
    publish_replay(spark, source_dir, topic)
    published = spark.read.parquet(topic)
    header = header_map("headers")
    return published.select(
        header["file_path"].alias("file_path"),
        header["element_index"].cast("int").alias("element_index"),
        F.col("value").cast("string").alias("value"),
    )
