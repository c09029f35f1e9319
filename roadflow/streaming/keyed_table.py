"""A table with one row per key that a stream keeps up to date.

Keys are dealt into buckets by hash. A batch merges its rows into the buckets they fall into
and writes only those anew, below a folder of its own; a marker file then makes them valid.
Readers take each bucket from its newest valid folder, so they never see half a batch, and
the table stays as large as its keys however many batches ran.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.sources.warehouse import file_system, remove_own_folder

BUCKETS = 64


class KeyedTable:
    """Of all rows with one key, the table keeps the greatest by the ``order`` columns."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], order: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.order, self.buckets = list(keys), list(order), buckets
        self._own: set[str] = set()  # bucket folders written by this object

    def _names(self, pattern: str) -> list[str]:
        fs, path = file_system(self.spark, f"{self.root}/{pattern}")
        return [f.getPath().toString() for f in fs.globStatus(path) or []]

    def _valid_batches(self) -> set[int]:
        return {int(name.rsplit("/", 1)[1]) for name in self._names("valid/*")}

    def _folders(self) -> dict[int, str]:
        """The newest valid folder of each bucket."""
        valid, newest = self._valid_batches(), {}
        for name in self._names("batch=*/bucket=*"):
            batch, bucket = (int(part.split("=")[1]) for part in name.rsplit("/", 2)[1:])
            if batch in valid:
                newest[bucket] = max(newest.get(bucket, (-1, "")), (batch, name))
        return {bucket: name for bucket, (_, name) in newest.items()}

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(list(self._folders().values()))

    def _greatest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c not in self.order]
        best = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.order, *values)).alias("_best"))
        return best.select(*self.keys, "_best.*").select(*rows.columns)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch's rows. A batch that was merged before changes nothing."""
        if batch_id in self._valid_batches():
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        new, folders, target = self._greatest(rows).persist(), self._folders(), f"{self.root}/batch={batch_id}"
        touched = [r[0] for r in new.select(bucket).distinct().collect()]
        held = {b: folders[b] for b in touched if b in folders}
        merged = self._greatest(new.unionByName(self._read(list(held.values())))).withColumn("bucket", bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        new.unpersist()
        fs, marker = file_system(self.spark, f"{self.root}/valid/{batch_id}")
        fs.create(marker, False).close()
        self._remove_replaced(set(folders.values()))
        self._own |= set(self._names(f"batch={batch_id}/bucket=*"))

    def _remove_replaced(self, valid_before: set[str]) -> None:
        """Delete own folders replaced by an earlier batch; those replaced just now may still be read."""
        for name in self._own - valid_before:
            remove_own_folder(self.spark, name)
        self._own &= valid_before
