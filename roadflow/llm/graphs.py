"""Connected components of a link table, without any vertex seeing all its links in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(vertex, component) of every vertex in ``links`` (a, b); the component is its smallest vertex.

    Links are rewired to ever smaller neighbours in rounds until every vertex points straight
    at its component's smallest one. The rounds grow with the logarithm of the longest path,
    each round is stored below ``folder``, and only a count and a checksum reach the driver.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, turn = None, 0
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        nearest = wide.groupBy("a").agg(F.min("b").alias("m"))
        moved = wide.join(nearest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved.union(nearest).distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
    roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return edges.toDF("vertex", "component").union(roots)
