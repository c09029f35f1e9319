"""Warehouse loads: seed labels, add time and location members, append facts.

Every step appends only rows the warehouse does not hold yet (a null-safe anti join on
the natural key, or on the fact id), so a load can be rerun or resumed after a stop
at any point and ends in the same state as one clean load. Member ids never change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.dimensions import (
    LABEL_DIMENSIONS,
    location_members,
    seeded_label_dimension,
    time_members,
)
from roadflow.operators.facts import fact_rows, one_per_id, rejected_rows
from roadflow.schemas import TYPED_READINGS
from roadflow.sources.warehouse import FACT_BLOCK, STAR_TABLES, Warehouse, fact_block, remove_own_folder


def seed_label_dimensions(wh: Warehouse) -> None:
    """Add the seeded weather, incident and congestion members that are missing."""
    for table, (id_col, _label_col, _labels) in LABEL_DIMENSIONS.items():
        seeded = seeded_label_dimension(wh.spark, table)
        missing = seeded.join(wh.read(table).select(id_col), id_col, "left_anti")
        wh.append(table, missing)


def label_dimensions(wh: Warehouse) -> dict[str, DataFrame]:
    return {table: wh.read(table) for table in LABEL_DIMENSIONS}


def load_time_location_dimensions(typed: DataFrame, wh: Warehouse) -> dict[str, int]:
    """Append unseen time and location members; return each table's member count after."""
    times = time_members(typed)
    new_times = times.join(wh.read("dim_time").select("time_id"), "time_id", "left_anti")
    wh.append("dim_time", new_times)

    new_locations = location_members(typed, wh.read("dim_location"))
    wh.append("dim_location", new_locations)
    new_locations.unpersist()
    return {"dim_time": wh.read("dim_time").count(), "dim_location": wh.read("dim_location").count()}


def loaded_ids_near(typed: DataFrame, wh: Warehouse) -> DataFrame:
    """Ids of loaded facts in the id blocks between the feed's smallest and largest row id.

    The stored fact table is scanned only in those block folders, so an incremental load
    does not shuffle every fact ever loaded.
    """
    low, high = typed.agg(F.min(fact_block(F.col("row_id"))), F.max(fact_block(F.col("row_id")))).first()
    near = F.lit(False) if low is None else F.col(FACT_BLOCK).between(low, high)
    return wh.read_stored("fact_traffic").where(near).select("traffic_id")


def load_fact_traffic(typed: DataFrame, wh: Warehouse) -> None:
    """Append the feed's facts that the fact table does not hold yet."""
    loaded = loaded_ids_near(typed, wh) if wh.exists("fact_traffic") else None
    wh.append("fact_traffic", fact_rows(typed, wh.read("dim_location"), label_dimensions(wh), loaded), by_id=True)


def stage_typed(typed: DataFrame, wh: Warehouse, path: str) -> DataFrame:
    """Write the parsed feed once to a staging table of this load and read it back.

    Parsing every text cell is the costliest step of a load; the dimension and fact
    passes then scan compact typed Parquet instead of parsing the feed again, and the
    lineage of the later passes starts at the staged table.
    """
    typed.write.parquet(path)
    return wh.spark.read.schema(TYPED_READINGS).parquet(path)


def full_load(typed: DataFrame, wh: Warehouse) -> None:
    """Seed labels, load time and location members, then facts.

    The staged copy of the parsed feed is made by this run and removed when it ends.
    """
    path = f"{wh.root.rstrip('/')}/_staging/typed-{uuid.uuid4().hex[:12]}"
    try:
        staged = stage_typed(typed, wh, path)
        seed_label_dimensions(wh)
        load_time_location_dimensions(staged, wh)
        load_fact_traffic(staged, wh)
    finally:
        remove_own_folder(wh.spark, path)


def quarantine_rejected(typed: DataFrame, wh: Warehouse, path: str) -> DataFrame:
    """Write the feed rows the fact load drops, with their reason, to a quarantine table."""
    rejected = rejected_rows(typed, label_dimensions(wh))
    rejected.write.mode("append").parquet(path)
    return wh.spark.read.schema("row_id bigint, reason string").parquet(path)


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of each star table, as (table_name, row_count)."""
    spark: SparkSession = wh.spark
    counts = [wh.read(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in STAR_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return spark.createDataFrame(out.collect(), "table_name string, row_count bigint")


def unresolved_fact_keys(wh: Warehouse) -> DataFrame:
    """Fact keys without a member in their dimension, as (dimension, key).

    Distinct keys are aggregated on each task before the anti joins, so the check costs
    a shuffle of distinct keys, not of facts.
    """
    fact = wh.read("fact_traffic")
    checks = []
    for table, key in (
        ("dim_time", "time_id"),
        ("dim_weather", "weather_id"),
        ("dim_incident", "incident_id"),
        ("dim_location", "location_id"),
        ("dim_congestion", "congestion_id"),
    ):
        keys = fact.select(key).distinct()
        missing = keys.join(wh.read(table).select(key), key, "left_anti")
        checks.append(missing.select(F.lit(table).alias("dimension"), F.col(key).alias("key")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Natural key of each dimension's members.
NATURAL_KEYS = {
    "dim_weather": ("weather_id", ["weather_condition"]),
    "dim_incident": ("incident_id", ["incident_type"]),
    "dim_congestion": ("congestion_id", ["congestion_level"]),
    "dim_time": ("time_id", ["timestamp"]),
    "dim_location": ("location_id", ["number_of_lanes", "population_density"]),
}


def repair_duplicates(wh: Warehouse) -> bool:
    """Merge members and facts that were loaded more than once; returns whether there were any.

    Of the members with one natural key (null equal to null) the one with the smallest id
    stays, facts are pointed at it, and each fact id keeps one fact. Readers see the repaired
    tables all at once; a warehouse without duplicates is not touched.
    """
    tables = wh.tables()
    facts, duplicates = tables["fact_traffic"], False
    staging = f"{wh.root.rstrip('/')}/_staging/replaced-{uuid.uuid4().hex[:12]}"
    for table, (key, natural) in NATURAL_KEYS.items():
        members = tables[table].withColumn("_natural", F.struct(*natural))
        kept = members.groupBy("_natural").agg(F.min(key).alias("_kept"))
        # Stored, so that Spark knows its size and need not shuffle all facts to join it.
        replaced = members.join(kept, "_natural").where(F.col(key) != F.col("_kept")).select(key, "_kept")
        replaced.write.parquet(f"{staging}/{table}")
        replaced = wh.spark.read.schema(replaced.schema).parquet(f"{staging}/{table}")
        if replaced.isEmpty():
            continue
        duplicates = True
        tables[table] = tables[table].join(replaced.select(key), key, "left_anti")
        facts = facts.join(replaced, key, "left").withColumn(key, F.coalesce("_kept", key)).drop("_kept")
    repaired = duplicates or not facts.groupBy("traffic_id").count().where("count > 1").isEmpty()
    if repaired:
        wh.replace_all(tables | {"fact_traffic": one_per_id(facts, "traffic_id")}, by_id=True)
    remove_own_folder(wh.spark, staging)
    return repaired
