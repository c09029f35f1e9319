"""The merged history of feed and topic, against merging in Python."""

from __future__ import annotations

from roadflow.operators import messages as M
from roadflow.operators.reconcile import reading_slots, unified_history
from roadflow.operators.typed import typed_readings

MEASURES = ("traffic_volume", "traffic_speed", "traffic_density", "travel_time", "delay_reduction", "emission_levels", "queue_length_reduction")
CHECKED = ("traffic_volume", "traffic_speed", "traffic_density", "travel_time", "emission_levels")


def test_history_equals_merging_one_by_one(spark, small):
    typed = typed_readings(spark.read.parquet(f"{small}/road_readings.parquet"))
    valid = M.valid_readings(M.parse_messages(spark.read.parquet(f"{small}/reading_messages.parquet")))
    expected, sides = {}, {}
    for r in sorted(valid.collect(), key=lambda r: (r.partition, r.offset)):
        if r.sensor_id is not None:
            values = [r[m] for m in MEASURES]
            values[1] *= 3.6 if r.speed_unit == "mps" else 1
            expected[r.sensor_id, r.reading_time] = values
            sides.setdefault((r.sensor_id, r.reading_time), set()).add("topic")
    for r in sorted(typed.collect(), key=lambda r: r.row_id):
        if r.sensor_id is not None and r.timestamp is not None and all(r[m] is not None and r[m] >= 0 for m in CHECKED):
            expected[r.sensor_id, r.timestamp] = [r[m] for m in MEASURES]
            sides.setdefault((r.sensor_id, r.timestamp), set()).add("feed")
    history = unified_history(typed, valid)
    rows = history.collect()
    assert {(r[0], r[1]): list(r[3:]) for r in rows} == expected and len(rows) == len(expected)
    assert {(r[0], r[1]): r.source for r in rows} == {k: "both" if len(v) == 2 else min(v) for k, v in sides.items()}
    assert history.where("source = 'both'").count() == reading_slots(typed, valid).where("status in ('agreeing', 'differing')").count()


def test_conditions_on_the_feed_do_not_parse_it_again(spark, small):
    typed = typed_readings(spark.read.parquet(f"{small}/road_readings.parquet"))
    valid = M.valid_readings(M.parse_messages(spark.read.parquet(f"{small}/reading_messages.parquet")))
    plan = unified_history(typed, valid)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_extract" in line]
