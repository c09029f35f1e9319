"""Warehouse jobs over a delivery folder: typed feed, dimensions, lookups, loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import dimensions as dims
from roadflow.operators.facts import key_lookups
from roadflow.operators.typed import distinct_rows, typed_readings
from roadflow.plans import load
from roadflow.plans.catalog import fresh_warehouse, loaded_warehouse, typed_feed
from roadflow.session import work_dir
from roadflow.sources.feed import read_feed_csv


def typed_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed read by column name into typed readings."""
    return typed_feed(spark, source_dir)


def dim_time_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time members of the whole feed, with hour and weekday."""
    return dims.time_members(typed_feed(spark, source_dir))


def dim_location_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location members of the whole feed, with collision-free ids."""
    return dims.location_members(typed_feed(spark, source_dir))


def key_lookups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every typed reading with its five dimension keys, using this run's dimensions."""
    typed = typed_feed(spark, source_dir)
    labels = {t: dims.seeded_label_dimension(spark, t) for t in dims.LABEL_DIMENSIONS}
    out = key_lookups(typed, dims.location_members(typed), labels)
    return out.select(
        "row_id",
        "timestamp",
        "number_of_lanes",
        "population_density",
        "time_id",
        "location_id",
        "weather_id",
        "incident_id",
        "congestion_id",
    )


def load_time_location_dimensions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load time and location members into a new warehouse; members per table after."""
    wh = fresh_warehouse(spark)
    counts = load.load_time_location_dimensions(typed_feed(spark, source_dir), wh)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, members bigint")


def load_fact_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load into a new warehouse and return its fact table."""
    wh = fresh_warehouse(spark)
    load.full_load(typed_feed(spark, source_dir), wh)
    return wh.read("fact_traffic")


def warehouse_full_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load into an empty warehouse; row count per star table after.

    Fails when a fact key has no member in its dimension.
    """
    wh = fresh_warehouse(spark)
    load.full_load(typed_feed(spark, source_dir), wh)
    missing = load.unresolved_fact_keys(wh)
    if not missing.isEmpty():
        raise RuntimeError(f"fact keys without dimension members: {missing.limit(10).collect()}")
    return load.table_counts(wh)


def load_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Load an empty warehouse from headed CSV files; every distinct row and whether it was loaded."""
    wh = fresh_warehouse(spark)
    typed = typed_readings(read_feed_csv(spark, path))
    load.full_load(typed, wh)
    facts = wh.read("fact_traffic").select(F.col("traffic_id").alias("row_id"), F.lit(True).alias("loaded"))
    return distinct_rows(typed).join(facts, "row_id", "left").fillna(False, ["loaded"])


def fact_preview_job(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` complete fact rows by fact id (a top-k, not a sort of the table)."""
    fact = loaded_warehouse(spark, source_dir).read("fact_traffic")
    return fact.na.drop(how="any").orderBy("traffic_id").limit(n)


def rejected_readings_by_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the feed rows the fact load drops, with the first reason that applies."""
    wh = loaded_warehouse(spark, source_dir)
    return load.quarantine_rejected(typed_feed(spark, source_dir), wh, work_dir(spark, "quarantine"))


def resume_load(spark: SparkSession, source_dir: str, wh_root: str, runs: int = 2) -> DataFrame:
    """Run the full load ``runs`` times on a warehouse that may hold a stopped load."""
    from roadflow.sources.warehouse import Warehouse

    wh = Warehouse(spark, wh_root)
    typed = typed_feed(spark, source_dir)
    for _ in range(runs):
        load.full_load(typed, wh)
    return load.table_counts(wh)
