"""Batch jobs against their DuckDB reference statements, plus the orders reports promise."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os

import duckdb
import pytest

from roadflow.plans import quality_jobs, reference_sql, report_jobs, warehouse_jobs


def _job(name):
    for module in (warehouse_jobs, report_jobs, quality_jobs):
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    return None


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("road_readings", "reading_messages", "replay_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small}/{table}.parquet')")
    return con


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


NAMES = [n for n in reference_sql.available() if _job(n) is not None]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, duck, small, name):
    rel = duck.sql(reference_sql.statement(name))
    expected = sorted(rel.fetchall(), key=_key)
    df = _job(name)(spark, small)
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    assert list(df.columns) == list(rel.columns)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_report_orders(spark, small):
    weather = [tuple(r) for r in report_jobs.volume_by_weather_job(spark, small).collect()]
    assert weather == sorted(weather, key=lambda r: (-r[1], r[0]))
    peaks = [r.peak_category for r in report_jobs.volume_by_peak_job(spark, small).collect()]
    assert peaks == [p for p in ("Morning Peak", "Evening Peak") if p in peaks]
    levels = [r.congestion_level for r in report_jobs.volume_by_congestion_job(spark, small).collect()]
    assert levels == sorted(levels)
    w_total = sum(r[1] for r in weather)
    c_total = sum(r.total_volume for r in report_jobs.volume_by_congestion_job(spark, small).collect())
    assert math.isclose(w_total, c_total)


def test_fact_preview_is_the_first_complete_facts(spark, small):
    preview = [r.traffic_id for r in warehouse_jobs.fact_preview_job(spark, small).collect()]
    fact = warehouse_jobs.load_fact_traffic_job(spark, small).na.drop()
    assert preview == sorted(r.traffic_id for r in fact.collect())[:5]


def test_export_files_are_in_time_order_with_headers(spark, small, scratch):
    rows = report_jobs.star_join_enriched_job(spark, small)
    path = os.path.join(scratch, "export")
    report_jobs.export_enriched_csv(rows, path)
    report_jobs.export_enriched_csv(rows, path)
    order = []
    for name in sorted(f for f in os.listdir(path) if f.endswith(".csv")):
        with open(os.path.join(path, name), newline="") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            assert header[:3] == ["traffic_id", "timestamp", "hour"]
            order += [(r[1], int(r[0])) for r in reader]
    assert order == sorted(order)
    assert len(order) == rows.count()
