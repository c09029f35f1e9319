"""Large tables are shuffled once, and without columns that the result does not need."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from roadflow.functions.metrics import MISSING_TIME_KEY
from roadflow.operators.facts import fact_rows
from roadflow.operators.messages import parse_messages, valid_readings
from roadflow.operators.quality import duplicate_source_rows
from roadflow.operators.quantiles import grouped_quantiles
from roadflow.operators.reconcile import reading_slots
from roadflow.operators.typed import distinct_rows
from roadflow.plans import load, report_jobs
from roadflow.plans.catalog import enriched, fresh_warehouse, typed_feed
from roadflow.sources.tables import SourceTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_are_shuffled_once(spark, small):
    typed, wh = typed_feed(spark, small), fresh_warehouse(spark)
    load.seed_label_dimensions(wh)
    load.load_time_location_dimensions(typed, wh)
    plan = _plan(fact_rows(typed, wh.read("dim_location"), load.label_dimensions(wh)))
    assert re.findall(r"Exchange (hash|range)partitioning", plan) == ["range"]


def test_facts_without_a_time_are_dropped_before_the_star_join(spark, small):
    joined = enriched(spark, small)
    plan = _plan(joined)
    assert "NOT (time_id" in plan and str(MISSING_TIME_KEY) in plan
    logical = joined._jdf.queryExecution().optimizedPlan().toString()
    # The innermost join stands last: times, then places, then labels.
    keys = re.findall(r"Join Inner, \((\w+)#", logical)
    assert keys == ["congestion_id", "incident_id", "weather_id", "location_id", "time_id"]


def test_jobs_with_several_passes_join_the_star_once(spark, small):
    for job in (report_jobs.traffic_report_export_job, report_jobs.traffic_volume_prediction_job):
        assert "Join" not in _plan(job(spark, small))


def test_each_cell_is_searched_once(spark, small):
    plan = typed_feed(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    for column in ("Timestamp", "Traffic_Speed", "Number_of_Lanes", "Population_Density"):
        assert len(re.findall(rf"regexp_extract\({column}#", plan)) == 1


def test_cells_without_white_space_around_them_are_recognised_first(spark, small):
    plan = typed_feed(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    for column in ("Timestamp", "Traffic_Speed", "Number_of_Lanes", "Population_Density"):
        assert re.search(rf"CASE WHEN RLIKE\({column}#\d+, [^ ]+ ?[^ ]*\) THEN {column}#", plan)


def test_reconciliation_shuffles_no_measure_but_the_volume(spark, small):
    topic = valid_readings(parse_messages(SourceTables(spark, small).reading_messages()))
    plan = _plan(reading_slots(typed_feed(spark, small), topic))
    shuffled = plan.split("Exchange hashpartitioning(row_id#")[1].split("+- ")[1]
    assert "AS valid#" in shuffled and "traffic_volume#" in shuffled
    assert "AS traffic_density#" not in shuffled and "AS travel_time#" not in shuffled


def test_repeated_rows_are_found_after_the_shuffle(spark, small):
    plan = _plan(distinct_rows(typed_feed(spark, small)))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange hashpartitioning") :]


def test_repeated_lines_are_told_apart_by_digest(spark):
    """Lines made up so that their cells, joined without care, would read alike."""
    rows = [(1, "ab", "c"), (1, "a", "bc"), (1, "ab", "c"), (2, None, "-"), (2, "-", None), (3, "x", "y")]
    found = duplicate_source_rows(spark.createDataFrame(rows, "Row_Id long, a string, b string"))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(found))
    assert len(shuffles) == 1 and shuffles[0].startswith("row_id")
    assert sorted(map(tuple, found.collect())) == [(1, 3, 2), (2, 2, 2)]


def test_quantiles_of_few_groups_do_not_shuffle_the_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").cast("double").alias("v"))
    found = grouped_quantiles(rows, ["k"], "v", {"half": 0.5}, few_groups=True)
    assert re.search(r"BroadcastHashJoin .*LeftSemi", _plan(found))
    assert sorted(r.half for r in found.collect()) == [498.0, 499.0, 500.0]
