"""Balanced shards through fixed virtual slots.

Every record hashes into one of a few thousand slots. Only the slots' total sizes decide
which shard owns which slot, and the slot-to-shard map is stored as numbered versions:
rebalancing edits a version into the next one and moves as few slots as it can. The
documents themselves are never shuffled, and no step sees more rows than there are slots
except the numbering inside a slot, which is a few-thousandth part of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
LAW = "bytes"


def slot_of(doc_id: Column, text_crc32: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record. The text's checksum spreads records that lack an id."""
    return F.pmod(F.xxhash64(doc_id, text_crc32), F.lit(slots)).cast("int")


def assign_slots(slot_sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """Map each slot to a shard so that shard sizes come out near equal.

    ``slot_sizes`` has (virtual_slot, slot_size). With a ``previous`` map (virtual_slot, shard),
    slots stay where they are as long as their shard does not exceed the mean size; only the
    rest moves. Slots are placed largest first, each on the shard with the least so far.
    """
    sized = slot_sizes.select("virtual_slot", "slot_size")
    if previous is None:
        placed = sized.withColumn("shard", F.lit(None).cast("int"))
    else:
        old = previous.select("virtual_slot", F.col("shard").alias("_owner"))
        largest_first = Window.partitionBy("_owner").orderBy(F.desc("slot_size"), "virtual_slot")
        mean = sized.agg((F.sum("slot_size") / shards).alias("_mean"))
        stays = (F.col("_owner") < shards) & (F.sum("slot_size").over(largest_first) <= F.col("_mean"))
        placed = (
            sized.join(old, "virtual_slot", "left")
            .join(F.broadcast(mean))
            .select("virtual_slot", "slot_size", F.when(stays, F.col("_owner")).alias("shard"))
        )
    item = F.struct((-F.col("slot_size")).alias("less"), "virtual_slot", "shard")
    every = placed.agg(F.array_sort(F.collect_list(item)).alias("items"))  # at most one item per slot
    held = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate("items", F.lit(0).cast("long"), lambda total, x: total - F.when(x["shard"] == s, x["less"]).otherwise(0)),
    )
    nothing = F.expr("cast(array() as array<struct<virtual_slot:int,shard:int>>)")

    def place(state: Column, x: Column) -> Column:
        lightest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        loads = F.transform(state["loads"], lambda load, i: F.when(i == lightest, load - x["less"]).otherwise(load))
        moved = F.array(F.struct(x["virtual_slot"].alias("virtual_slot"), lightest.alias("shard")))
        return F.struct(loads.alias("loads"), F.concat(state["moved"], moved).alias("moved"))

    start = F.struct(held.alias("loads"), nothing.alias("moved"))
    homeless = F.filter("items", lambda x: x["shard"].isNull())
    moved = every.select(F.explode(F.aggregate(homeless, start, place)["moved"]).alias("m")).select("m.*")
    return moved.unionByName(placed.where("shard is not null").select("virtual_slot", "shard"))


def write_slot_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store a map as its own version; an existing version is never overwritten."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")


def read_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def sized_documents(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, UTF-8 size plus one, checksum and virtual slot of every document."""
    crc = F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")))
    return documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        crc.alias("text_crc32"),
    ).withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("text_crc32"), slots))


def shard_documents(documents: DataFrame, folder: str, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    ``folder`` receives version 0 of the slot map. Columns: doc_id, size, text_crc32, law,
    shard, slot (the document's place in its shard, from 0 without gaps), grown_shard (null:
    the sizes decide, not the key) and virtual_slot. Null texts count as empty, rows without
    a doc_id and repeated rows are placed like any other; an empty table gives no rows.
    """
    spark = documents.sparkSession
    sized = sized_documents(documents, slots)
    totals = sized.groupBy("virtual_slot").agg(F.sum("size").alias("slot_size"), F.count("*").alias("n"))
    totals.coalesce(1).write.parquet(f"{folder}/slot_sizes")
    totals = spark.read.schema("virtual_slot int, slot_size long, n long").parquet(f"{folder}/slot_sizes")
    write_slot_map(assign_slots(totals, shards), folder, 0)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    owners = (
        read_slot_map(spark, folder, 0)
        .join(totals, "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        sized.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(owners), "virtual_slot")  # one row per slot, SLOTS at most
        .select(
            "doc_id", "size", "text_crc32", F.lit(LAW).alias("law"), "shard",
            (F.col("first") + F.col("place")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
        )
    )
