"""Typed feed and loaded warehouse for a delivery folder.

Report jobs read the star tables that a full load writes. Within one Spark application
a delivery is loaded once and the warehouse is reused by later reports, as long as the
feed file is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.typed import typed_readings
from roadflow.plans.load import full_load
from roadflow.session import work_dir
from roadflow.sources.tables import SourceTables
from roadflow.sources.warehouse import Warehouse

_LOADED: dict[tuple, str] = {}


def typed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_readings(SourceTables(spark, source_dir).road_readings())


def _feed_signature(spark: SparkSession, path: str) -> tuple:
    """Path, length and modification time of every file of the feed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, work_dir(spark, "warehouse"))


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse holding one full load of the delivery's feed."""
    tables = SourceTables(spark, source_dir)
    feed_path = tables.path("road_readings")
    key = (spark.sparkContext.applicationId, feed_path, _feed_signature(spark, feed_path))
    if key in _LOADED:
        wh = Warehouse(spark, _LOADED[key])
        if wh.exists("fact_traffic"):
            return wh
    wh = fresh_warehouse(spark)
    full_load(typed_feed(spark, source_dir), wh)
    _LOADED[key] = wh.root
    return wh


def enriched(spark: SparkSession, source_dir: str, max_id: int | None = None) -> DataFrame:
    """Enriched readings from the delivery's loaded warehouse."""
    from roadflow.operators.enrich import star_join

    t = loaded_warehouse(spark, source_dir).tables()
    return star_join(
        t["fact_traffic"],
        t["dim_time"],
        t["dim_location"],
        t["dim_weather"],
        t["dim_incident"],
        t["dim_congestion"],
        max_id=max_id,
    )
