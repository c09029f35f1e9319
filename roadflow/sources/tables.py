"""Access to the raw source tables of one delivery.

A delivery folder holds one Parquet table per source: ``road_readings`` (the CSV feed
with every cell as text), ``reading_messages`` (records of the sensor topic) and
``replay_files`` (JSON files that a producer replays into the topic).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadflow import session


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields fewer partitions than that.

    Parsing the feed is CPU-bound per row; a small delivery stored as one file would
    otherwise be parsed by a single task. Large deliveries already scan with at least
    one partition per core and are left as they are, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class SourceTables:
    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        session.configure(self.spark)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return spread(self.spark.read.parquet(self.path(name)))

    def road_readings(self) -> DataFrame:
        return self.table("road_readings")

    def reading_messages(self) -> DataFrame:
        return self.table("reading_messages")

    def replay_files(self) -> DataFrame:
        return self.table("replay_files")
