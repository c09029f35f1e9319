"""Token sequences in training order, as binary shards of fixed stride.

Texts are tokenised, joined with an end mark and cut into sequences of equal length. A
keyed Feistel permutation, walked until it lands in range, moves each sequence's number to
its place in the training order: a shuffle of the whole corpus without sorting random
numbers. Numbers leave room for the sequences of every task, so nothing has to be counted
and texts are tokenised once. Each shard holds a range of places, without gaps, and a
sequence's slot is its rank among all. Records have one size, so with the sizes of the
files a reader finds any slot by multiplication and can resume anywhere.

A record is ``length`` little-endian 16-bit ids and one line feed.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.texts import mix

LENGTH = 2048
SHARD_BYTES = 32 << 20  # text for one shard
TASK_BITS = 32  # room for the sequences of one task
PADDING = 0xFFFF
ROUNDS = 4
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
INSIDE_SPACES = re.compile(r"\s (?:\s|$)")
CACHED_WORDS = 400_000
CACHED_LENGTH = 32  # longer words are not kept; both together bound a worker's memory


class Tokenizer:
    """Byte-level BPE from a rank file, looked up word by word. The id after the last rank ends a text."""

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([len(ranks)], "<u2").tobytes()
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """16-bit ids. A space before a visible character always starts a token, so words can be cached."""
        if INSIDE_SPACES.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        found = list(map(self.words.get, rest))
        if None in found:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            for i, word in enumerate(rest):
                if found[i] is None:
                    found[i] = self.words.get(word) or self._ids(" " + word)
                    if len(word) <= CACHED_LENGTH:
                        self.words[word] = found[i]
        return b"".join([self._ids(first), *found])


@lru_cache(maxsize=1)
def tokenizer(rank_file: str) -> Tokenizer:
    return Tokenizer(rank_file)


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of sequence numbers: a permutation of 0 to size - 1 chosen by the key."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    slots = numbers.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> shift, slots[outside] & mask
        for r in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
            left, right = right, left ^ (mix(right + salt) & mask)
        slots[outside] = left << shift | right
        outside[outside] = slots[outside] >= size
    return slots.astype(np.int64)


def _sequences(batches, rank_file: str, length: int):
    """Sequences of a task's texts as bytes, batch by batch; the last one is padded."""
    model, rest = tokenizer(rank_file), b""
    stride = 2 * length
    for batch in batches:
        joined = b"".join([rest, *(part for t in batch.column(0) for part in (model.encode(t.as_py()), model.end))])
        full = len(joined) // stride * stride
        yield [joined[i : i + stride] for i in range(0, full, stride)]
        rest = joined[full:]
    if rest:
        yield [rest + np.full((stride - len(rest)) // 2, PADDING, "<u2").tobytes()]


def write_token_shards(documents: DataFrame, folder: str, rank_file: str, key: int = 1, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> int:
    """Write all texts as shards below ``folder`` and return the number of sequences.

    Null and empty texts are left out; repeated rows are written as often as they occur; an
    empty table gives no shards. The documents should come from stored files, so that a task
    that is run again meets its texts in the same order.
    """
    texts = documents.select("text").where("text <> ''")
    sizes = texts.select(F.octet_length("text").alias("size"), F.spark_partition_id().alias("task"))
    size, last_task = sizes.agg(F.sum("size"), F.max("task")).first()
    places = ((last_task or 0) + 1) << TASK_BITS
    shards = max(1, -(-(size or 0) // shard_bytes))
    width = -(-places // shards)

    def place(batches):
        at = TaskContext.get().partitionId() << TASK_BITS
        for records in _sequences(batches, rank_file, length):
            order = permuted(np.arange(at, at + len(records)), places, key)
            at += len(records)
            yield pa.RecordBatch.from_arrays([pa.array(order), pa.array(records, pa.binary())], ["place", "ids"])

    placed = texts.mapInArrow(place, "place long, ids binary").withColumn("shard", F.expr(f"cast(place div {width} as int)"))
    ordered = placed.repartitionById(shards, "shard").sortWithinPartitions("shard", "place")
    ordered.select("shard", F.col("ids").cast("string").alias("ids")).write.partitionBy("shard").text(folder)
    return sum(_shard_sizes(documents.sparkSession, folder, length).values())


def _shard_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(folder)
    return files.withColumn("shard", F.regexp_extract("path", r"shard=(\d+)", 1).cast("int")).where("shard is not null")


def _shard_sizes(spark: SparkSession, folder: str, length: int) -> dict[int, int]:
    """Sequences of each shard, in order, from the sizes of the files: one number for each shard."""
    sizes = _shard_files(spark, folder).select("shard", "length").collect()
    return {r.shard: r.length // (2 * length + 1) for r in sorted(sizes)}


def read_token_shards(spark: SparkSession, folder: str, length: int = LENGTH) -> DataFrame:
    """slot, shard, byte_offset and ids of every stored sequence, in slot order within a shard."""
    stride, first, seen = 2 * length + 1, {}, 0
    for shard, sequences in _shard_sizes(spark, folder, length).items():
        first[shard], seen = seen, seen + sequences

    def cut(batches):
        for batch in batches:
            for shard, content in zip(batch.column(0), batch.column(1)):
                data, shard = content.as_buffer(), shard.as_py()
                for start in range(0, len(data), 1024 * stride):
                    part = np.frombuffer(data[start : start + 1024 * stride], np.uint8).reshape(-1, stride)[:, :-1]
                    ids = np.ascontiguousarray(part).view("<u2").astype(np.int32)
                    at = start // stride + np.arange(len(ids))
                    lists = pa.ListArray.from_arrays(np.arange(0, ids.size + 1, length, dtype=np.int32), ids.ravel())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first[shard] + at), pa.array(np.full(len(ids), shard, np.int32)), pa.array(at * stride), lists],
                        ["slot", "shard", "byte_offset", "ids"],
                    )

    return _shard_files(spark, folder).select("shard", "content").mapInArrow(cut, "slot long, shard int, byte_offset long, ids array<int>")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """What the shards hold: slot, shard, byte_offset, n_tokens (without padding) and a checksum per sequence."""
    rows = read_token_shards(spark, folder)
    return rows.select(
        "slot", "shard", "byte_offset",
        F.size(F.filter("ids", lambda i: i != PADDING)).alias("n_tokens"), F.xxhash64("ids").alias("checksum"),
    )
