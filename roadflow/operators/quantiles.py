"""Quantiles that are values of the data, and interquartile outlier removal.

With n non-null values sorted ascending, the p-quantile is the value at position
ceil(p n). It is found for any number of groups and columns at once, without sorting or
counting all distinct values: a first pass counts each group's rows in buckets of nearby
values, running sums over the buckets tell which one holds the wanted position, and only
the values of that bucket are counted one by one. A group that holds most rows is thereby
spread over many buckets, and every count aggregates on each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.schemas import MEASURES

QUARTILES = (0.25, 0.75)
BUCKETS_PER_FOLD = 1024  # buckets between a value and e times it


def value_bucket(value: F.Column) -> F.Column:
    """A whole number that never falls as the value rises."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_FOLD)


def grouped_quantiles(rows: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float], few_groups: bool = False) -> DataFrame:
    """One row per group: the keys, ``n`` (non-null values) and a column for each named quantile.

    Null keys form groups of their own; groups without a value are left out. With ``few_groups``
    the wanted buckets go to every task, and the rows are not shuffled to find them.
    """
    rows = rows.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("g"), F.col(value).alias("v"))
    rows = rows.withColumn("b", value_bucket(F.col("v")))
    group = Window.partitionBy("g")
    upto = group.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = rows.groupBy("g", "b").agg(F.count("*").alias("c"))
    buckets = buckets.select("*", F.sum("c").over(upto).alias("end"), F.sum("c").over(group).alias("n"))
    position = [F.struct(F.lit(name).alias("q"), F.ceil(F.col("n") * F.lit(Decimal(str(p)))).cast("long").alias("at")) for name, p in quantiles.items()]
    wanted = buckets.withColumn("w", F.explode(F.array(*position))).select("g", "b", "n", "w.q", (F.col("w.at") - F.col("end") + F.col("c")).alias("rest"), "c")
    wanted = wanted.where(F.col("rest").between(1, F.col("c"))).drop("c")

    places = wanted.select("g", "b").distinct()
    inside = rows.join(F.broadcast(places) if few_groups else places, ["g", "b"], "left_semi").groupBy("g", "b", "v").agg(F.count("*").alias("c"))
    running = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = inside.withColumn("end", F.sum("c").over(running)).join(wanted, ["g", "b"]).where(F.col("end") >= F.col("rest"))
    columns = [F.min(F.when(F.col("q") == name, F.col("v"))).alias(name) for name in quantiles]
    return found.groupBy("g").agg(F.max("n").alias("n"), *columns).select("g.*", "n", *quantiles)


def exact_quartiles(df: DataFrame, columns: Sequence[str] = MEASURES) -> dict[str, tuple[float | None, float | None]]:
    """Exact (q1, q3) of each column; (None, None) for a column without values."""
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns]))
    found = grouped_quantiles(df.select(measures.alias("m")).select("m.*"), ["measure"], "value", dict(zip(("q1", "q3"), QUARTILES)), few_groups=True)
    quartiles = {r["measure"]: (r["q1"], r["q3"]) for r in found.collect()}
    return {c: quartiles.get(c, (None, None)) for c in columns}


def approx_quartiles(
    df: DataFrame, columns: Sequence[str] = MEASURES, relative_error: float = 0.05
) -> dict[str, tuple[float | None, float | None]]:
    """Approximate (q1, q3) of each column with Spark's bounded quantile sketch."""
    qs = df.approxQuantile(list(columns), list(QUARTILES), relative_error)
    return {c: (q[0], q[1]) if q else (None, None) for c, q in zip(columns, qs)}


def quartile_frame(df: DataFrame, quartiles: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    rows = [(m, q[0], q[1]) for m, q in quartiles.items()]
    return df.sparkSession.createDataFrame(rows, "measure string, q1 double, q3 double")


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str] = MEASURES,
    k: float = 1.5,
    exact: bool = True,
    relative_error: float = 0.05,
) -> DataFrame:
    """Keep rows inside the interquartile fences of each column, one column after another.

    Each column's quartiles come from the rows that survived the earlier columns; values
    on a fence are kept and nulls are dropped. Fences are literals, so the result is the
    input with one combined range filter, which Parquet scans can push down.
    """
    survivors = df
    for c in columns:
        if exact:
            q1, q3 = exact_quartiles(survivors, [c])[c]
        else:
            q1, q3 = approx_quartiles(survivors, [c], relative_error)[c]
        if q1 is None or q3 is None:
            return survivors.where(F.lit(False))
        iqr = q3 - q1
        survivors = survivors.where(F.col(c).between(F.lit(q1 - k * iqr), F.lit(q3 + k * iqr)))
    return survivors
