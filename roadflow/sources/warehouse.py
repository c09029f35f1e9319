"""The star-schema warehouse: six Parquet tables below one root folder.

Tables only grow by appends of rows they do not hold yet, so a load that stops at any
point (between tables, or inside a write whose files were never committed) can simply
be run again. Spark's file commit protocol keeps uncommitted task files in
``_temporary`` folders, which readers ignore.

A repair that changes stored rows writes all six tables anew below a version folder and then
adds one marker file. Readers follow the newest marker, so they see the tables from before
the repair or those from after it, never a mixture.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.schemas import STAR_SCHEMAS

STAR_TABLES = ("dim_weather", "dim_incident", "dim_congestion", "dim_time", "dim_location", "fact_traffic")

# Facts are stored in folders by block of 2**24 consecutive fact ids, so that a load
# which only needs some ids (the anti join against already loaded facts) scans only the
# blocks its own ids fall into.
FACT_BLOCK_BITS = 24
FACT_BLOCK = "id_block"


def fact_block(traffic_id):
    return F.shiftright(traffic_id, FACT_BLOCK_BITS)


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself during this run."""
    fs, hadoop_path = file_system(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def _versions(self) -> list[str]:
        """Folder names of the committed versions, oldest first."""
        fs, folder = file_system(self.spark, f"{self.root.rstrip('/')}/_versions")
        return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []

    def path(self, table: str) -> str:
        return "/".join([self.root.rstrip("/"), *self._versions()[-1:], table])

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def _stored_schema(self, table: str) -> T.StructType:
        schema = STAR_SCHEMAS[table]
        if table == "fact_traffic":
            return T.StructType([*schema.fields, T.StructField(FACT_BLOCK, T.LongType())])
        return schema

    def read_stored(self, table: str) -> DataFrame:
        """The table's committed rows with its storage columns (the fact's id block)."""
        schema = self._stored_schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """The table's committed rows; an empty frame when nothing was written yet."""
        return self.read_stored(table).select(*[f.name for f in STAR_SCHEMAS[table].fields])

    def append(self, table: str, rows: DataFrame, by_id: bool = False) -> None:
        """Add rows to a table; ``by_id`` says that facts come in partitions by ranges of their ids."""
        self._write(table, rows, self.path(table), by_id)

    def _write(self, table: str, rows: DataFrame, path: str, by_id: bool) -> None:
        schema = STAR_SCHEMAS[table]
        out = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        if table == "fact_traffic":
            # Each block is gathered before the write, in several tasks if it is large, so it gets few files.
            # Ranges of ids are gathered already.
            blocks = out.withColumn(FACT_BLOCK, fact_block(F.col("traffic_id")))
            blocks = blocks if by_id else blocks.hint("rebalance", FACT_BLOCK)
            blocks.write.mode("append").partitionBy(FACT_BLOCK).parquet(path)
        else:
            out.write.mode("append").parquet(path)

    def replace_all(self, tables: dict[str, DataFrame], by_id: bool = False) -> None:
        """Store new contents of all six tables and switch readers to them at once."""
        root, version = self.root.rstrip("/"), f"v{len(self._versions()) + 1:06d}-{uuid.uuid4().hex[:12]}"
        for table in STAR_TABLES:
            self._write(table, tables[table], f"{root}/{version}/{table}", by_id)
        fs, marker = file_system(self.spark, f"{root}/_versions/{version}")
        fs.create(marker, False).close()

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in STAR_TABLES}

    def register_views(self) -> None:
        """Make the six tables queryable in SQL under their own names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
