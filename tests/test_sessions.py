"""Congestion episodes against a brute-force walk over each sensor's sorted readings."""

from __future__ import annotations

import datetime as dt
import random

from roadflow.operators.sessions import congestion_sessions


def _brute(rows, gap):
    out = []
    by_sensor = {}
    for sensor, t in rows:
        by_sensor.setdefault(sensor, []).append(t)
    for sensor, times in by_sensor.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if (t - last) > gap:
                out.append((sensor, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((sensor, start, last, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1, 23, 0)
    rows = []
    for sensor in ["A", "B", "a"]:
        t = base
        for _ in range(200):
            t += dt.timedelta(minutes=rng.choice([5, 10, 30, 30, 31, 120, 0]))
            rows.append((sensor, t))
    rows.append(("A", rows[3][1]))
    df = spark.createDataFrame(rows, "sensor_id string, reading_time timestamp_ntz")
    got = sorted(tuple(r) for r in congestion_sessions(df).collect())
    assert got == _brute(rows, dt.timedelta(minutes=30))
