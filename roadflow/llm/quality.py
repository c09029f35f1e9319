"""Quality classifier: histogram gradient-boosted trees over document statistics.

The statistics describe a text's characters, words and repetition, never its language,
source or id. They are computed in one scan and stored as a narrow table, which both the
training sample and the scoring read. Trees are complete and flattened into arrays, so a
batch of documents walks all trees level by level in numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.texts import shingles, text_chunks, words

TRAINING_ROWS = 50_000  # bound of the labelled sample that the trees are fitted on
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"'\"()-", b"!?", b"|", b"#$%&*+=@^~<>[]{}\\/_`"]
STATISTICS = len(CLASSES) + 8


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of statistics per text; an empty text has zeros."""
    texts, sizes = len(bounds) - 1, np.diff(bounds)
    kind = np.full(256, len(CLASSES))
    for i, members in enumerate(CLASSES):
        kind[list(members)] = i
    width = len(CLASSES) + 1
    counts = np.bincount(np.repeat(np.arange(texts) * width, sizes) + kind[data], minlength=texts * width).reshape(texts, width)
    starts, ends, owner = words(data, bounds)
    per_text = np.bincount(owner, minlength=texts)
    lengths = ends - starts
    of_words = lambda values: np.bincount(owner, values, minlength=texts) / np.maximum(per_text, 1)
    mean = of_words(lengths)
    marked = np.isin(kind[data[ends - 1]], [7, 8, 9]) if len(ends) else lengths
    repeated = [np.bincount(shingles(data, bounds, n)[0], minlength=texts) / np.maximum(per_text, 1) for n in (1, 5)]
    return np.column_stack([
        counts / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p(per_text), mean,
        np.sqrt(np.maximum(of_words(lengths.astype(float) ** 2) - mean**2, 0)), of_words(marked), *repeated,
    ])


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and statistics (array of double) of every whole text; null counts as empty."""

    def measure(batches):
        for batch in batches:
            rows = [text_statistics(data, bounds) for _, data, bounds in text_chunks(batch.column(1))]
            values = np.concatenate(rows) if rows else np.zeros((0, STATISTICS))
            lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, STATISTICS, dtype=np.int32), values.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "statistics"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>")


class BoostedTrees(NamedTuple):
    """Complete trees as arrays: per tree its inner nodes' features and thresholds, then its leaves' values."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        trees, inner = self.features.shape
        node, tree, row = np.zeros((len(rows), trees), np.int64), np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range(int(inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[row, self.features[tree, node]] > self.thresholds[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaves[tree, node - inner].sum(axis=1)))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2) -> BoostedTrees:
    """Fit logistic loss by second-order boosting over binned features.

    Without rows every score is 0.5; with a single class the scores lean towards it.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner = 2**depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves, start = np.zeros((trees, inner + 1)), float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(start, features, thresholds, leaves)
    cuts = np.quantile(rows, np.arange(1, bins) / bins, axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, f], rows[:, f], "left") for f in range(rows.shape[1])])
    margin = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            gains = []
            for f in range(rows.shape[1]):
                at = (node - first) * bins + binned[:, f]
                g, h = (np.cumsum(np.bincount(at, w, size * bins).reshape(size, bins), axis=1) for w in (slope, curve))
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
                gains.append(np.where((h > 1) & (total_h - h > 1), gain, 0)[:, :-1])
            best = np.stack(gains, axis=1).reshape(size, -1)
            choice = best.argmax(axis=1)
            feature, cut = np.divmod(choice, bins - 1)
            useful = best[np.arange(size), choice] > 1e-6
            features[t, first : first + size] = feature
            thresholds[t, first : first + size] = np.where(useful, cuts[cut, feature], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        margin += leaves[t][leaf]
    return BoostedTrees(start, features, thresholds, leaves)


def held_out(doc_id) -> F.Column:
    """A third of the ids, by checksum, whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality_model(statistics: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on at most ``training_rows`` labelled documents, picked by hash among those not held out."""
    known = labels.where(~held_out("doc_id")).where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = statistics.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("statistics", "label").toPandas()
    rows = np.array(sample["statistics"].tolist(), float).reshape(-1, STATISTICS)
    return fit_boosted_trees(rows, sample["label"].to_numpy(float))


def score_quality(documents: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1, higher is better), predicted (1 from 0.5 on).

    ``folder`` receives the statistics. Empty and null texts are scored like any other;
    repeated rows give repeated rows; without labels every score is 0.5.
    """
    document_statistics(documents).write.parquet(folder)
    statistics = documents.sparkSession.read.schema("doc_id long, statistics array<double>").parquet(folder)
    model = train_quality_model(statistics, labels)

    def score(batches):
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], ["doc_id", "score"])

    scored = statistics.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
