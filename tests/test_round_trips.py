"""Round trips through files: the CSV feed, JSON replay files and the console sink."""

from __future__ import annotations

import csv
import json
import os

from pyspark.sql import functions as F

from roadflow.operators import replay as R
from roadflow.operators.typed import typed_readings
from roadflow.sources.feed import read_feed_csv
from roadflow.sources.replay_files import read_replay_files
from roadflow.sources.tables import SourceTables
from roadflow.streaming import sinks


def test_csv_feed_reads_like_the_table(spark, small, scratch):
    raw = SourceTables(spark, small).road_readings()
    # Columns reordered and one extra column added, as another export of the feed might.
    shuffled = raw.select(*reversed(raw.columns), F.lit("x").alias("Extra_Note"))
    path = os.path.join(scratch, "feed")
    shuffled.write.option("header", True).option("emptyValue", "").csv(path)
    from_csv = typed_readings(read_feed_csv(spark, path))
    from_table = typed_readings(raw)
    cols = [c for c in from_table.columns if c not in ("weather_conditions", "traffic_incidents", "congestion_level", "sensor_id")]
    assert sorted(map(tuple, from_csv.select(cols).collect()), key=repr) == sorted(
        map(tuple, from_table.select(cols).collect()), key=repr
    )


def test_replay_files_from_disk(spark, scratch):
    folder = os.path.join(scratch, "replay", "day")
    os.makedirs(folder)
    reading = {"Timestamp": "2025-01-01 00:00:00", "Traffic_Volume": 1, "Traffic_Speed": 2.5}
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write(json.dumps([reading, reading]))
    with open(os.path.join(folder, "b.json"), "wb") as fh:
        fh.write(b"\xef\xbb\xbf[" + json.dumps(reading).encode() + b"]")
    with open(os.path.join(folder, "c.json"), "w") as fh:
        fh.write(json.dumps([reading]) + ",")
    files = read_replay_files(spark, os.path.join(scratch, "replay"))
    checked = {os.path.basename(r.file_path): (r.readable, r.elements) for r in R.replay_file_check(files).collect()}
    assert checked == {"a.json": (True, 2), "b.json": (True, 1), "c.json": (False, None)}


def test_console_sink_prints_batches(spark, scratch):
    source = os.path.join(scratch, "source")
    spark.range(3).write.parquet(source)
    stream = spark.readStream.schema("id long").parquet(source)
    query = sinks.console_sink(stream, os.path.join(scratch, "console-checkpoint"))()
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None


def test_quoted_csv_cells(spark, scratch):
    """The notes are made up for the test."""
    notes = ['said "heavy", then cleared', "two\nlines", "plain"]
    path = os.path.join(scratch, "quoted.csv")
    with open(path, "w", newline="") as fh:
        csv.writer(fh).writerows([["Row_Id", "Weather_Conditions", "Traffic_Volume"], *([i, n, 10 + i] for i, n in enumerate(notes))])
    rows = read_feed_csv(spark, path).orderBy("Row_Id").collect()
    assert [(r.Weather_Conditions, r.Traffic_Volume) for r in rows] == [(n, str(10 + i)) for i, n in enumerate(notes)]


def test_each_csv_file_is_read_by_its_own_header(spark, small, scratch):
    feed = spark.read.parquet(f"{small}/road_readings.parquet")
    path = f"{scratch}/two orders"
    options = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    feed.where("Row_Id % 2 = 0").coalesce(2).write.options(**options).csv(path)
    feed.where("Row_Id % 2 = 1").select(*reversed(feed.columns)).coalesce(1).write.mode("append").options(**options).csv(path)
    columns = ["row_id", "sensor_id", "timestamp", "traffic_volume", "traffic_speed", "travel_time", "number_of_lanes", "population_density"]
    from_csv = typed_readings(read_feed_csv(spark, path)).select(columns)
    assert sorted(map(str, from_csv.collect())) == sorted(map(str, typed_readings(feed).select(columns).na.replace("", None, "sensor_id").collect()))
