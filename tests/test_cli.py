"""The command-line runner lists the jobs and runs one on a delivery folder."""

from __future__ import annotations

from roadflow.__main__ import jobs, main


def test_runs_a_job_to_parquet(spark, small, scratch):
    out = f"{scratch}/weather"
    assert main(["volume_by_weather", small, "--output", out]) == 0
    assert {r.weather_condition for r in spark.read.parquet(out).collect()} <= {"Clear", "Rain", "Snow", "Fog", "Extreme"}
