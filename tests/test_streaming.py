"""Streams equal their batch counterparts and survive stops, retries and restarts."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from roadflow.operators import messages as M
from roadflow.sources.tables import SourceTables
from roadflow.sources.topic import write_archive


def _batch_valid(spark, small):
    return M.valid_readings(M.parse_messages(SourceTables(spark, small).reading_messages()))


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_share_a_topic_within_the_bound(spark, small, scratch):
    records = SourceTables(spark, small).reading_messages()
    folders = write_archive(records, f"{scratch}/topic", 100, shares=3)
    assert len(folders) == 3
    shares = [spark.read.parquet(f).select("partition", "offset", F.input_file_name().alias("file")).collect() for f in folders]
    assert max(Counter(r.file for share in shares for r in share).values()) <= 100
    dealt = sorted((r.partition, r.offset) for share in shares for r in share)
    assert dealt == sorted(map(tuple, records.select("partition", "offset").collect()))
    assert min(map(len, shares)) > len(dealt) / 6
