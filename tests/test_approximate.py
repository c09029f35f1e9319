"""Approximate quantiles stay within their rank-error bounds (checked by brute force)."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from roadflow.operators.quality import approx_speed_percentiles_by_hour
from roadflow.operators.quantiles import approx_quartiles
from roadflow.plans.catalog import enriched, typed_feed
from roadflow.schemas import MEASURES


def _within(sorted_values, value, p, tolerance):
    """Whether ``value`` occurs at some 1-based position r with |r - p n| <= tolerance n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target = p * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= tolerance * n


def test_approx_quartiles_within_five_percent(spark, medium):
    rows = enriched(spark, medium)
    got = approx_quartiles(rows)
    data = rows.select(*MEASURES).collect()
    for i, m in enumerate(MEASURES):
        values = sorted(r[i] for r in data if r[i] is not None)
        q1, q3 = got[m]
        assert _within(values, q1, 0.25, 0.05) and _within(values, q3, 0.75, 0.05), m


def test_hourly_speed_percentiles_within_one_percent(spark, medium):
    typed = typed_feed(spark, medium)
    got = approx_speed_percentiles_by_hour(typed).collect()
    rows = (
        typed.dropDuplicates(["row_id"])
        .where(F.col("timestamp").isNotNull() & F.col("traffic_speed").isNotNull())
        .select(F.hour("timestamp").alias("h"), "traffic_speed")
        .collect()
    )
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r.h, []).append(r.traffic_speed)
    assert {r.hour for r in got} == set(by_hour)
    for r in got:
        values = sorted(by_hour[r.hour])
        assert r.readings == len(values)
        assert _within(values, r.p50, 0.5, 0.01) and _within(values, r.p90, 0.9, 0.01), r.hour
