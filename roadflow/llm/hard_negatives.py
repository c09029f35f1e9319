"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are integer inner products. Most pairs need none: every row stores its angles to a
few reference directions, and by the triangle inequality on the sphere these confine the
cosine between two rows to an interval. Times both norms, and widened by more than rounding
can be off, that bounds the score. Only rows whose bounds overlap the wanted window are
scored.

Anchors are stored in blocks. The tasks hold one block at a time and return at most five
rows per anchor and positive; each block's result is stored before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REFERENCES = 16
SAMPLE = 10_000  # rows that the reference directions are fitted to
ANCHOR_BLOCK = 4096
SCALE = 256
KEPT = 5  # positives per anchor, and negatives per positive
MARGIN = 1e-6  # of both norms; angles stored in single precision are off by less
LARGEST = 2.0**60  # of a vector's score with itself, so that all scores fit 64 bits
PREPARED = "vec_id long, label long, vector array<long>, angles array<float>"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def integer_vectors(embeddings: DataFrame, label: str) -> DataFrame:
    """vec_id, label and vector of the rows that take part, with components floor(256 x)."""
    rows = embeddings.select("vec_id", F.expr(label).cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows = rows.where(square < LARGEST).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """The directions, at right angles to each other, along which the sample spreads most."""
    return np.linalg.svd(sample, full_matrices=False)[2][:REFERENCES].T


def with_angles(batches: Iterator[pa.RecordBatch], references: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add each row's angle to every reference direction; a zero vector is at right angles to all."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _matrix(batch.column("vector")).astype(float)
        cosines = vectors @ references / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
        angles = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
        starts = np.arange(len(vectors) + 1, dtype=np.int32) * references.shape[1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(starts), pa.array(angles.ravel()))], [*batch.schema.names, "angles"])


class Rows(NamedTuple):
    """Integer vectors with what bounds their scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    cosines: np.ndarray  # to the reference directions
    rest: np.ndarray  # sine of the angle to the space that the directions span

    @classmethod
    def of(cls, ids: pa.Array, labels: pa.Array, vectors: pa.Array, angles: pa.Array) -> Rows:
        whole, cosines = _matrix(vectors), np.cos(_matrix(angles).astype(float))
        norms = np.linalg.norm(whole.astype(float), axis=1)
        rest = np.sqrt(np.maximum(1 - (cosines**2).sum(axis=1), 0) + MARGIN)
        return cls(ids.to_numpy(), labels.to_numpy(), whole, norms, cosines, rest)

    def score_bounds(self, anchor: Rows, a: int) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest score that each row can have with one anchor."""
        norms = self.norms * anchor.norms[a]
        middle, reach = self.cosines @ anchor.cosines[a], self.rest * anchor.rest[a] + MARGIN
        return norms * (middle - reach) - 1, norms * (middle + reach) + 1

    def scores(self, rows: np.ndarray, anchor: Rows, a: int) -> np.ndarray:
        return self.vectors[rows] @ anchor.vectors[a]


def _first(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the first rows by score, ties by id."""
    if len(scores) > 8 * KEPT:
        near = np.flatnonzero(scores >= np.partition(scores, -KEPT)[-KEPT])
        return near[np.lexsort((ids[near], -scores[near]))[:KEPT]]
    return np.lexsort((ids, -scores))[:KEPT]


def find_positives(batches: Iterator[pa.RecordBatch], anchors: Rows) -> Iterator[pa.RecordBatch]:
    """The task's first rows of each anchor's label."""
    none = np.zeros(0, np.int64)
    best = [(none, none)] * len(anchors.ids)
    for batch in batches:
        rows = Rows.of(*batch.columns)
        for a, label in enumerate(anchors.labels):
            scores, ids = best[a]
            least = scores[-1] if len(scores) == KEPT else -np.inf
            open_rows = np.flatnonzero((rows.labels == label) & (rows.ids != anchors.ids[a]) & (rows.score_bounds(anchors, a)[1] >= least))
            scores, ids = np.r_[scores, rows.scores(open_rows, anchors, a)], np.r_[ids, rows.ids[open_rows]]
            first = _first(scores, ids)
            best[a] = scores[first], ids[first]
    sizes = [len(s) for s, _ in best]
    columns = [np.repeat(anchors.ids, sizes), np.concatenate([i for _, i in best]), np.concatenate([s for s, _ in best])]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score"])


def find_negatives(batches: Iterator[pa.RecordBatch], anchors: Rows, positives: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The task's first rows of other labels for every different score of an anchor's positives."""
    none = np.zeros(0, np.int64)
    best = {(a, p): (none, none) for a, scores in enumerate(positives) for p in np.unique(scores[scores >= 0]).tolist()}
    for batch in batches:
        rows = Rows.of(*batch.columns)
        for a, label in enumerate(anchors.labels):
            wanted = [p for p in np.unique(positives[a]).tolist() if p >= 0]  # below 0, no score lies between 0.8 and 1 times it
            if not wanted:
                continue
            low, high = rows.score_bounds(anchors, a)
            near = np.flatnonzero((rows.labels != label) & (high >= -(-4 * wanted[0] // 5)) & (low <= wanted[-1]))
            scores = rows.scores(near, anchors, a)
            for p in wanted:
                inside = (scores >= -(-4 * p // 5)) & (scores <= p)
                found, ids = np.r_[best[a, p][0], scores[inside]], np.r_[best[a, p][1], rows.ids[near[inside]]]
                first = _first(found, ids)
                best[a, p] = found[first], ids[first]
    sizes = [len(s) for s, _ in best.values()]
    keys = np.array(list(best), np.int64).reshape(-1, 2)
    columns = [np.repeat(anchors.ids[keys[:, 0]], sizes), np.repeat(keys[:, 1], sizes)]
    columns += [np.concatenate([none, *(v[k] for v in best.values())]) for k in (1, 0)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_score", "negative_id", "negative_score"])


def hard_negatives(embeddings: DataFrame, anchor_filter: str, folder: str, label: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows that ``anchor_filter`` selects; ``label`` is the expression that
    gives a row's label. Positives are an anchor's first five other rows of its label by
    score, ties by smaller vec_id; negatives of a positive are the first five rows of other
    labels that score 80 to 100 percent of it. Fewer are returned where there are fewer.

    Rows without an id, label or vector, with a null or non-finite component, with another
    length than most, or too large for 64-bit scores take no part. Of several rows with one
    id, the one with the smallest label and vector counts. An empty table gives no rows.
    ``folder`` receives the vectors and the result.
    """
    spark = embeddings.sparkSession
    whole = integer_vectors(embeddings, label)
    sample = whole.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], MINED)
    references = reference_directions(_matrix(sample).astype(float))
    whole.mapInArrow(lambda batches: with_angles(batches, references), PREPARED).write.parquet(f"{folder}/vectors")
    vectors = spark.read.schema(PREPARED).parquet(f"{folder}/vectors")

    chosen = vectors.where(anchor_filter)
    chosen_rows = chosen.count()
    blocks = chosen_rows // ANCHOR_BLOCK + 1
    chosen.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).write.partitionBy("block").parquet(f"{folder}/anchors")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    for block in range(blocks):
        stored = spark.read.schema(f"{PREPARED}, block long").parquet(f"{folder}/anchors").where(F.col("block") == block)
        table = stored.select("vec_id", "label", "vector", "angles").toArrow().combine_chunks()
        if not table.num_rows:
            continue
        anchors = Rows.of(*(c.combine_chunks() for c in table.columns))
        found = vectors.mapInArrow(lambda batches, anchors=anchors: find_positives(batches, anchors), "anchor_id long, positive_id long, positive_score long")
        found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= KEPT).write.parquet(f"{folder}/positives/block={block}")
        positives = spark.read.parquet(f"{folder}/positives/block={block}")
        scores = {r[0]: np.array(r[1], np.int64) for r in positives.groupBy("anchor_id").agg(F.collect_list("positive_score")).toLocalIterator()}
        wanted = [scores.get(a, np.zeros(0, np.int64)) for a in anchors.ids.tolist()]
        found = vectors.mapInArrow(
            lambda batches, anchors=anchors, wanted=wanted: find_negatives(batches, anchors, wanted),
            "anchor_id long, positive_score long, negative_id long, negative_score long",
        )
        ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= KEPT)
        pairs = positives.select("anchor_id", "positive_id", "positive_score").join(ranked, ["anchor_id", "positive_score"])
        pairs.write.parquet(f"{folder}/negatives/block={block}")
    return spark.read.schema(MINED).parquet(f"{folder}/negatives/*") if chosen_rows else spark.createDataFrame([], MINED)
