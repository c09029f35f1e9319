"""Physical plans of the main jobs: no cartesian products, nested-loop joins or Python
evaluation, and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from roadflow.plans import message_jobs, quality_jobs, report_jobs, warehouse_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

JOBS = [
    warehouse_jobs.typed_readings_job,
    warehouse_jobs.key_lookups_job,
    warehouse_jobs.dim_time_members_job,
    report_jobs.star_join_enriched_job,
    report_jobs.traffic_report_export_job,
    report_jobs.daily_volume_by_location_job,
    quality_jobs.sensor_location_conflicts_job,
    quality_jobs.duplicate_source_rows_job,
    quality_jobs.sensor_daily_summary_job,
    quality_jobs.sensor_reading_gaps_job,
    quality_jobs.label_spelling_variants_job,
    message_jobs.parse_messages_job,
    message_jobs.message_route_counts_job,
    message_jobs.replay_file_check_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_forbidden_operators(spark, small, job):
    plan = _plan(job(spark, small))
    assert not [op for op in FORBIDDEN if op in plan]


def test_id_cap_and_columns_reach_the_fact_scan(spark, small):
    plan = _plan(report_jobs.report_scope_capped_job(spark, small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "traffic_id" in line)
    assert "LessThanOrEqual(traffic_id,61000)" in scan


def test_report_totals_read_only_needed_fact_columns(spark, small):
    plan = _plan(report_jobs.volume_by_weather_job(spark, small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "traffic_volume" in line)
    assert "traffic_speed" not in scan and "emission_levels" not in scan
