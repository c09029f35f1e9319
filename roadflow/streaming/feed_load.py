"""Continuous load: CSV files of readings go into the star schema as they arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.typed import typed_readings
from roadflow.plans import load
from roadflow.sources.feed import read_feed_csv
from roadflow.sources.warehouse import Warehouse, file_system
from roadflow.streaming.sinks import foreach_batch_sink

FILES_PER_BATCH = 16
_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def feed_load(wh: Warehouse, folder: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> Callable[[], StreamingQuery]:
    """Start function of a stream that loads every file arriving in or below ``folder``.

    The stream only carries the names of new files; each micro-batch reads its files by their
    own headers and runs the ordinary load over them, so earlier files are not read again. As
    the load appends only rows the warehouse lacks, a batch that stopped half-way is simply
    run again, and a file that comes twice adds nothing. The folder is made if it is missing.
    """
    fs, path = file_system(wh.spark, folder)
    fs.mkdirs(path)
    files = (
        wh.spark.readStream.format("binaryFile").schema(_FILE)
        .option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch)
        .load(folder).select("path")
    )

    def load_files(batch: DataFrame, _batch_id: int) -> None:
        arrived = [r.path for r in batch.collect()]
        if arrived:
            load.full_load(typed_readings(read_feed_csv(wh.spark, arrived)), wh)

    return foreach_batch_sink(files, load_files, checkpoint)
