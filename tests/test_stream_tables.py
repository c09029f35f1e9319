"""Tables that a stream keeps up to date: the star schema from arriving files, and one row per key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadflow.operators.enrich import facts_with_members
from roadflow.plans import load
from roadflow.plans.catalog import fresh_warehouse, typed_feed
from roadflow.sources.tables import SourceTables
from roadflow.streaming import sinks
from roadflow.streaming.feed_load import feed_load
from roadflow.streaming.keyed_table import KeyedTable


def _rows(frame):
    return sorted(map(str, frame.collect()))


def test_arriving_files_end_as_one_full_load(spark, small, scratch, monkeypatch):
    feed, folder = SourceTables(spark, small).road_readings(), f"{scratch}/feed"
    options = {"header": True, "quoteAll": True, "escape": '"', "emptyValue": ""}
    options |= {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    wh = fresh_warehouse(spark)
    start = feed_load(wh, folder, f"{scratch}/checkpoint", files_per_batch=1)

    feed.where("Row_Id % 3 = 0").coalesce(1).write.options(**options).csv(f"{folder}/first")
    facts, failed = load.load_fact_traffic, []

    def stops_once(typed, warehouse):
        if not failed:
            failed.append(True)
            facts(typed.where("row_id % 2 = 0"), warehouse)
            raise RuntimeError("stopped within a file")
        facts(typed, warehouse)

    monkeypatch.setattr(load, "load_fact_traffic", stops_once)
    with pytest.raises(Exception, match="stopped within a file"):
        start().awaitTermination()
    start().awaitTermination()
    members = {r.location_id for r in wh.read("dim_location").collect()}

    turned = feed.select(*reversed(feed.columns))
    turned.where("Row_Id % 3 > 0").coalesce(1).write.options(**options).csv(f"{folder}/second")
    feed.where("Row_Id % 3 = 0").coalesce(1).write.options(**options).csv(f"{folder}/first again")
    start().awaitTermination()

    whole = fresh_warehouse(spark)
    load.full_load(typed_feed(spark, small), whole)
    assert _rows(facts_with_members(wh.tables())) == _rows(facts_with_members(whole.tables()))
    for table, (_, natural) in load.NATURAL_KEYS.items():
        assert _rows(wh.read(table).select(*natural)) == _rows(whole.read(table).select(*natural))
    assert members <= {r.location_id for r in wh.read("dim_location").collect()}


def test_keyed_table_keeps_the_greatest_row_of_each_key(spark, scratch):
    schema = "k string, at int, v double"
    table = KeyedTable(spark, f"{scratch}/table", schema, ["k"], ["at"], buckets=4)
    assert table.read().count() == 0
    batches = [[("a", 5, 1.0), ("a", 3, 2.0), ("b", 1, None)], [("a", 4, 9.0), ("c", 1, 3.0)], [], [("b", 2, 4.0), ("a", 6, None)], [("c", 0, 0.0)]]
    expected: dict = {}
    for number, batch in enumerate(batches):
        rows = spark.createDataFrame(batch, schema)
        if number == 3:  # an attempt that stopped before its marker was written
            rows.withColumn("v", F.lit(-1.0)).withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{scratch}/table/batch=3")
            assert {r.k: (r["at"], r.v) for r in table.read().collect()} == expected
        table.upsert(rows, number)
        table.upsert(rows, number)
        for k, at, v in batch:
            if k not in expected or at > expected[k][0]:
                expected[k] = (at, v)
        assert {r.k: (r["at"], r.v) for r in table.read().collect()} == expected
    stored = spark.read.parquet(*table._names("batch=*/bucket=*"))
    assert stored.count() <= 2 * len(expected) + 2
    resumed = KeyedTable(spark, f"{scratch}/table", schema, ["k"], ["at"], buckets=4)
    resumed.upsert(spark.createDataFrame([("d", 1, 1.0)], schema), len(batches))
    assert resumed.read().count() == len(expected) + 1


def test_runner_resumes_a_keyed_table(spark, scratch):
    source = f"{scratch}/source"
    spark.range(400).selectExpr("cast(id % 7 as string) k", "cast(id as int) at", "cast(id as double) v").repartition(5).write.parquet(source)
    table = KeyedTable(spark, f"{scratch}/table", "k string, at int, v double", ["k"], ["at"])
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(source)
    sinks.run_with_restart(sinks.foreach_batch_sink(stream, table.upsert, f"{scratch}/checkpoint"))
    assert sorted(r["at"] for r in table.read().collect()) == list(range(393, 400))
