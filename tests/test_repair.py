"""Merging what a warehouse holds twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadflow.operators.enrich import facts_with_members
from roadflow.plans import load
from roadflow.plans.catalog import fresh_warehouse, typed_feed


def _rows(frame):
    return sorted(map(str, frame.collect()))


def test_repair_merges_members_and_facts_once(spark, small):
    wh = fresh_warehouse(spark)
    load.full_load(typed_feed(spark, small), wh)
    before = {t: _rows(f) for t, f in wh.tables().items()}
    values = _rows(facts_with_members(wh.tables()))
    assert not load.repair_duplicates(wh)

    tables = wh.tables()
    facts = tables["fact_traffic"].where("traffic_id % 3 = 0")
    for table, (key, _) in load.NATURAL_KEYS.items():
        members = spark.createDataFrame(tables[table].collect(), tables[table].schema)
        old = [r[key] for r in members.collect()]
        ids = {k: max(old) + i for i, k in enumerate(old, 1)}
        numbers = spark.createDataFrame(list(ids.items()), f"{key} long, _new long")
        wh.append(table, members.join(numbers, key).withColumn(key, F.col("_new")))
        facts = facts.join(numbers, key).withColumn(key, F.col("_new")).drop("_new")
    wh.append("fact_traffic", spark.createDataFrame(facts.collect(), facts.schema))
    open_reader = wh.read("dim_time")
    assert len(_rows(open_reader)) > len(before["dim_time"])

    assert load.repair_duplicates(wh)
    assert {t: _rows(f) for t, f in wh.tables().items()} == before
    assert _rows(facts_with_members(wh.tables())) == values
    assert len(_rows(open_reader)) > len(before["dim_time"])  # a reader that began before keeps its version
    assert not load.repair_duplicates(wh)
    load.full_load(typed_feed(spark, small), wh)
    assert {t: _rows(f) for t, f in wh.tables().items()} == before


def test_an_interrupted_repair_is_not_seen(spark, small):
    wh = fresh_warehouse(spark)
    load.seed_label_dimensions(wh)
    try:
        wh.replace_all({"dim_weather": wh.read("dim_weather").limit(1)})  # the other tables are missing
    except KeyError:
        pass
    assert wh.read("dim_weather").count() == 5
