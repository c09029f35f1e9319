"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn vectors into binary codes. Codes are split into substrings, each
with an index of its own: a code within Hamming radius r of a query must agree with it up
to r // substrings bits in at least one substring, so probing the nearby index entries
finds every code within the radius. What is found is ranked again by the exact inner
product. Vectors gain one component that makes all norms equal, which turns the largest
inner product into the smallest angle.

Equal vectors are searched once. Queries come in blocks of bounded size, and each task
returns at most ``k`` rows per query.
"""

from __future__ import annotations

from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000  # vectors that the rotations and the radius are learned from
ROTATIONS = 4
SUBSTRING_BITS = 16
COVERED = 0.98  # share of the sample's true neighbours that the radius must hold
QUERY_BLOCK = 8192


class Codes(NamedTuple):
    """Rotations, norm bound and search radius."""

    rotations: np.ndarray
    norm: float
    radius: int

    def of(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Code of each vector, as 16-bit substrings. Queries get no extra component."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        bits = np.column_stack([vectors, rest]) @ self.rotations > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS)))
        return np.packbits(bits, axis=1).view(np.uint16)


def hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def learn_codes(sample: np.ndarray, norm: float, k: int, seed: int = 7) -> Codes:
    """Alternate between codes and the rotation that fits them best, from several random starts."""
    random = np.random.default_rng(seed)
    rest = np.sqrt(np.maximum(norm**2 - (sample**2).sum(axis=1), 0))
    points = np.column_stack([sample, rest])
    rotations = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(random.normal(size=(points.shape[1],) * 2))[0]
        for _ in range(10):
            left, _, right = np.linalg.svd(points.T @ np.sign(points @ rotation), full_matrices=False)
            rotation = left @ right
        rotations.append(rotation)
    codes = Codes(np.hstack(rotations), norm, 0)
    stored, distances = codes.of(sample), []
    for i in range(0, len(sample), max(1, len(sample) // 200)):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        near = np.argsort(-scores)[: min(k, len(sample) - 1)]
        distances.append(hamming(stored[near], codes.of(sample[i : i + 1], query=True)[0]))
    found = np.concatenate(distances)
    return codes._replace(radius=int(np.quantile(found, COVERED)) if len(found) else 8 * stored.shape[1] * 2)


class SubstringIndex:
    """Codes of one batch, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.entries = []
        for column in codes.T:
            values, counts = np.unique(column, return_counts=True)
            self.entries.append((values, counts, np.argsort(column, kind="stable")))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes within the radius."""
        found, reach = np.zeros(len(self.codes), bool), radius // len(self.entries)
        for part, (values, counts, rows) in zip(code, self.entries):
            found[rows[np.repeat(np.bitwise_count(values ^ part) <= reach, counts)]] = True
        rows = np.flatnonzero(found)
        return rows[hamming(self.codes[rows], code) <= radius]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of vectors that can be compared.

    Null and zero vectors and those with null or non-finite components are left out, and so
    are vectors whose length differs from the table's most frequent one.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = vectors.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    length = vectors.agg(F.mode(F.size("embedding"), True)).first()[0]
    return vectors.where(F.size("embedding") == F.lit(length))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_vectors(embeddings: DataFrame, query_filter: str, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of every row that ``query_filter`` selects: query_id, rank, vec_id, score.

    The score is the inner product of the original vectors; ties go to the smaller vec_id and
    a query never finds its own row. Each query gets ``k`` rows, or all others if there are
    fewer. ``folder`` receives the distinct vectors.
    """
    spark = embeddings.sparkSession
    vectors = usable_vectors(embeddings)
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    kept = vectors.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1)  # no result needs more copies
    kept.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).write.parquet(folder)
    distinct = spark.read.schema("embedding array<double>, ids array<long>").parquet(folder)
    columns = "query_id long, vec_id long, score double"
    norm = distinct.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    if norm is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    codes = learn_codes(_matrix(sample), float(np.sqrt(norm)), k)
    queries = ((r.vec_id, r.embedding) for r in vectors.where(query_filter).toLocalIterator())
    found = None
    while block := list(islice(queries, QUERY_BLOCK)):
        query_ids, query_vectors = np.array([i for i, _ in block]), np.array([v for _, v in block])

        def search(batches, query_ids=query_ids, query_vectors=query_vectors):
            best = [(np.zeros(0), np.zeros(0, np.int64))] * len(query_ids)
            query_codes = codes.of(query_vectors, query=True)
            for batch in batches:
                stored, ids = _matrix(batch.column(0)), batch.column(1)
                starts, every = ids.offsets.to_numpy(), ids.values.to_numpy()
                index = SubstringIndex(codes.of(stored))
                for q, own in enumerate(query_ids):
                    radius, rows = codes.radius, index.within(query_codes[q], codes.radius)
                    while len(rows) < min(k + 1, len(stored)):
                        radius *= 2
                        rows = index.within(query_codes[q], radius + 1)
                    scores = stored[rows] @ query_vectors[q]
                    if len(rows) > k + 1:
                        near = scores >= np.partition(scores, -k - 1)[-k - 1]
                        rows, scores = rows[near], scores[near]
                    copies = starts[rows + 1] - starts[rows]
                    found_ids = every[np.repeat(starts[rows] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
                    scores = np.r_[best[q][0], np.repeat(scores, copies)[found_ids != own]]
                    found_ids = np.r_[best[q][1], found_ids[found_ids != own]]
                    first = np.lexsort((found_ids, -scores))[:k]
                    best[q] = scores[first], found_ids[first]
            sizes = [len(s) for s, _ in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, sizes)), pa.array(np.concatenate([i for _, i in best])), pa.array(np.concatenate([s for s, _ in best]))],
                ["query_id", "vec_id", "score"],
            )

        part = distinct.mapInArrow(search, columns)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], columns)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
