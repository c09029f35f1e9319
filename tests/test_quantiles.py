"""Exact quantiles of groups and columns, against sorting in Python."""

from __future__ import annotations

import math
import random

from roadflow.operators.quantiles import exact_quartiles, grouped_quantiles, remove_outliers


def test_group_quantiles_equal_sorting(spark):
    rng = random.Random(1)
    groups = [(None, None), (1, None), (None, 1.5), (1, 1.5), (2, 1.5)]
    rows = [(*groups[min(4, int(rng.expovariate(1)))], rng.choice([7.0, 7.0, -0.0, 0.0, rng.uniform(-50, 50), 1e300 * rng.random(), None])) for _ in range(4000)]
    rows += [(9, 9.0, 3.5), (8, 8.0, None)]
    got = grouped_quantiles(spark.createDataFrame(rows, "a int, b double, v double"), ["a", "b"], "v", {"low": 0.01, "half": 0.5, "late": 0.95, "all": 1.0})
    expected = {}
    for group in {r[:2] for r in rows} - {(8, 8.0)}:
        values = sorted(v for *key, v in rows if tuple(key) == group and v is not None)
        expected[group] = (len(values), *(values[-(-percent * len(values) // 100) - 1] for percent in (1, 50, 95, 100)))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == expected


def test_quartile_positions_and_empty_columns(spark):
    df = spark.createDataFrame([(float(i), None) for i in range(1, 6)], "a double, b double")
    assert exact_quartiles(df, ["a", "b"]) == {"a": (2.0, 4.0), "b": (None, None)}
    assert exact_quartiles(df.where("a < 5"), ["a"]) == {"a": (1.0, 3.0)}


def test_fences_keep_bounds_and_drop_nulls(spark):
    rows = [(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]] + [(None,)]
    df = spark.createDataFrame(rows, "x double")
    kept = sorted(r.x for r in remove_outliers(df, ["x"]).collect())
    q1, q3 = 3.0, 7.0
    assert kept == [v for v in [1, 2, 3, 4, 5, 6, 7, 8] if q1 - 6 <= v <= q3 + 6]
    empty = spark.createDataFrame([], "x double")
    assert remove_outliers(empty, ["x"]).count() == 0
    assert math.isclose(q3 - q1, 4.0)
