"""Warehouse loads: idempotent appends, null members, lookups and id stability."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from roadflow.operators import dimensions as D
from roadflow.operators.facts import key_lookups
from roadflow.plans import load
from roadflow.plans.catalog import fresh_warehouse, typed_feed
from roadflow.sources.warehouse import STAR_TABLES


def _counts(wh):
    return {r.table_name: r.row_count for r in load.table_counts(wh).collect()}


def test_second_load_changes_nothing_and_keys_resolve(spark, small):
    typed = typed_feed(spark, small)
    wh = fresh_warehouse(spark)
    load.full_load(typed, wh)
    first = _counts(wh)
    files = wh.read_stored("fact_traffic").select("id_block", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("id_block").count().agg(F.max("count")).first()[0] == 1
    ids = {t: wh.read(t).collect() for t in ("dim_location", "dim_time")}
    load.full_load(typed, wh)
    assert _counts(wh) == first
    assert {t: sorted(wh.read(t).collect()) for t in ids} == {t: sorted(v) for t, v in ids.items()}
    assert load.unresolved_fact_keys(wh).count() == 0
    assert first["dim_weather"] == 5 and first["dim_incident"] == 3 and first["dim_congestion"] == 3
    assert set(first) == set(STAR_TABLES)


def test_lookups_keep_rows_and_match_nulls(spark):
    typed = spark.createDataFrame(
        [
            (1, None, 2, 10.5, "Clear", "Minor", "Low"),
            (1, None, 2, 10.5, "Clear", "Minor", "Low"),
            (2, "2025-01-01 00:00:00", None, 10.5, "clear", "Minor", "High"),
            (3, "2025-01-01 00:00:00", 2, None, "Hail", None, "Medium"),
            (4, None, None, None, "Rain ", "Major", "Low"),
        ],
        "row_id bigint, ts string, number_of_lanes int, population_density double, "
        "weather_conditions string, traffic_incidents string, congestion_level string",
    ).withColumn("timestamp", F.col("ts").cast("timestamp_ntz")).drop("ts")
    labels = {t: D.seeded_label_dimension(spark, t) for t in D.LABEL_DIMENSIONS}
    members = D.location_members(typed)
    out = key_lookups(typed, members, labels).collect()
    assert len(out) == 5
    assert all(r.location_id is not None and r.time_id is not None for r in out)
    by_id = {r.row_id: r for r in out}
    assert by_id[1].time_id == by_id[4].time_id != by_id[2].time_id
    assert len({r.location_id for r in out}) == 4
    assert [by_id[i].weather_id for i in (1, 2, 3, 4)] == [1, None, None, None]
    assert by_id[2].congestion_id == 3 and by_id[3].incident_id is None
    assert D.time_members(typed).count() == 2


def test_location_ids_avoid_taken_ids(spark):
    pairs = spark.createDataFrame([(2, 10.0), (None, 10.0), (2, None)], "number_of_lanes int, population_density double")
    natural = D.assign_location_ids(pairs, spark.createDataFrame([], "location_id bigint"))
    taken = natural.where(F.col("number_of_lanes") == 2).where(F.col("population_density").isNotNull())
    existing = taken.select("location_id", F.lit(9).alias("number_of_lanes"), F.lit(1.0).alias("population_density"))
    assigned = D.assign_location_ids(pairs, existing).collect()
    ids = [r.location_id for r in assigned]
    assert len(set(ids)) == 3
    assert taken.first().location_id not in ids


def test_rejected_rows_complement_the_facts(spark, small):
    typed = typed_feed(spark, small)
    wh = fresh_warehouse(spark)
    load.full_load(typed, wh)
    facts = wh.read("fact_traffic").select(F.col("traffic_id").alias("row_id"))
    rejected = load.quarantine_rejected(typed, wh, f"{wh.root}-rejected").select("row_id")
    everything = typed.select("row_id").distinct()
    assert facts.join(rejected, "row_id").count() == 0
    assert facts.unionByName(rejected).exceptAll(everything).count() == 0
    assert everything.exceptAll(facts.unionByName(rejected)).count() == 0


def test_sensor_reading_gaps_against_brute_force(spark):
    import datetime as dt

    from roadflow.operators.quality import sensor_reading_gaps

    times = {
        "A": ["2025-01-01 00:05:00", "2025-01-01 00:55:00", "2025-01-01 03:10:00", "2025-01-01 04:00:00",
              "2025-01-02 00:00:00"],
        "a": ["2025-01-01 00:00:00", "2025-01-01 01:00:00"],
    }
    rows = [(s, t) for s, ts in times.items() for t in ts] + [(None, "2025-01-01 09:00:00"), ("B", None)]
    typed = spark.createDataFrame(rows, "sensor_id string, ts string").selectExpr(
        "sensor_id", "cast(ts as timestamp_ntz) as timestamp"
    )
    got = sorted(tuple(r) for r in sensor_reading_gaps(typed).collect())
    h = dt.datetime.fromisoformat
    assert got == [
        ("A", h("2025-01-01 01:00:00"), h("2025-01-01 02:00:00"), 2),
        ("A", h("2025-01-01 05:00:00"), h("2025-01-01 23:00:00"), 19),
    ]


def test_load_from_csv_files_with_quoted_cells(spark, scratch):
    """The sensor names are made up for the test."""
    from roadflow.plans.warehouse_jobs import load_csv_files
    from roadflow.schemas import FEED_COLUMNS

    sensors = ['north "A", ramp', "two\nlines", " blanks ", ""]
    labels = {"Weather_Conditions": "Clear", "Traffic_Incidents": "Minor", "Congestion_Level": "Low", "Timestamp": "2025-01-01 00:00:00"}
    with open(f"{scratch}/feed.csv", "w", newline="") as fh:
        writer = csv.DictWriter(fh, FEED_COLUMNS, restval="1.5")
        writer.writeheader()
        for i, sensor in enumerate(sensors):
            writer.writerow(labels | {"Row_Id": i, "Sensor_Id": sensor})
        writer.writerow(labels | {"Row_Id": 4, "Sensor_Id": "x", "Weather_Conditions": "Hail, heavy"})
        writer.writerow(labels | {"Row_Id": 4, "Sensor_Id": "x", "Weather_Conditions": "Hail, heavy"})
    rows = load_csv_files(spark, scratch).orderBy("row_id").collect()
    assert [(r.sensor_id, r.loaded) for r in rows] == [*((s or None, True) for s in sensors), ("x", False)]


def test_reconciled_slots(spark):
    """Readings are made up: the same, a different volume, and one side alone."""
    from roadflow.operators.reconcile import reading_slots, slots_per_day
    from roadflow.schemas import CHECKED_MEASURES

    def side(rows, time):
        made = spark.createDataFrame(rows, "row_id long, sensor_id string, v double").withColumn(time, F.lit("2025-01-01 10:00:00").cast("timestamp_ntz"))
        return made.withColumns({m: F.col("v") for m in CHECKED_MEASURES})

    feed = side([(1, "a", 5.0), (2, "a", 6.0), (3, "b", 5.0), (4, "c", 1.0), (5, None, 1.0), (6, "e", -1.0)], "timestamp")
    topic = side([(1, "a", 6.0), (2, "b", 7.0), (3, "d", 1.0), (4, "d", 2.0), (5, None, 1.0)], "reading_time")
    slots = reading_slots(feed, topic)
    assert dict(slots.select("sensor_id", "status").collect()) == {"a": "agreeing", "b": "differing", "c": "feed_only", "d": "topic_only"}
    assert [tuple(r)[1:] for r in slots_per_day(slots).collect()] == [(1, 1, 1, 1)]
