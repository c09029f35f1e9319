"""The star schema in a relational database over JDBC.

Connection settings (URL, user, password, driver class and any other JDBC properties)
always come from the caller. Tables are written with Spark's JDBC writer; the fact
table is read back in parallel, split into ranges of ``traffic_id``. Spark turns the
bounds into one ``WHERE`` range per partition (the first and last ranges are open, so no
row outside the bounds is lost and none is read twice).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import STAR_SCHEMAS
from roadflow.sources.warehouse import STAR_TABLES, Warehouse


def write_star(wh: Warehouse, url: str, properties: Mapping[str, str], mode: str = "append") -> None:
    """Write the six star tables of a warehouse to the database, one JDBC table each."""
    for table in STAR_TABLES:
        wh.read(table).write.jdbc(url, table, mode=mode, properties=dict(properties))


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    """Scan a whole table, cast to the star schema's types."""
    df = spark.read.jdbc(url, table, properties=dict(properties))
    schema = STAR_SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def fact_id_bounds(spark: SparkSession, url: str, properties: Mapping[str, str]) -> tuple[int, int] | None:
    """Smallest and largest fact id, computed by the database."""
    bounds = spark.read.jdbc(
        url, "(SELECT MIN(traffic_id) AS lo, MAX(traffic_id) AS hi FROM fact_traffic) bounds", properties=dict(properties)
    ).first()
    if bounds is None or bounds["lo"] is None:
        return None
    return int(bounds["lo"]), int(bounds["hi"])


def read_fact_partitioned(
    spark: SparkSession, url: str, properties: Mapping[str, str], num_partitions: int = 8
) -> DataFrame:
    """Read ``fact_traffic`` in ``num_partitions`` parallel ranges of ``traffic_id``."""
    bounds = fact_id_bounds(spark, url, properties)
    if bounds is None:
        return read_table(spark, url, "fact_traffic", properties)
    lo, hi = bounds
    df = spark.read.jdbc(
        url,
        "fact_traffic",
        column="traffic_id",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, min(num_partitions, hi - lo + 1)),
        properties=dict(properties),
    )
    schema = STAR_SCHEMAS["fact_traffic"]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def star_roundtrip(
    spark: SparkSession, wh: Warehouse, url: str, properties: Mapping[str, str], num_partitions: int = 8
) -> DataFrame:
    """Store a warehouse's star schema over JDBC and read the fact back by id ranges."""
    write_star(wh, url, properties)
    return read_fact_partitioned(spark, url, properties, num_partitions)
