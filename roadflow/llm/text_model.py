"""Language-model scores of texts by logistic context mixing.

A text is read as its lower-cased words, each followed by a space, and one end sign. Every
byte is predicted bit by bit. One predictor per context length looks up, by a hash of the
preceding bytes and the bits already known, how often the next bit was 1 in the texts to
learn from. The predictions are mixed in the logistic domain with weights that a gate
picks by how much each context is backed by counts; the weights are learned online, each
occurrence predicted from the counts of all others. A last table corrects the mixed
probability to the rate seen so far. The bits of all bytes add up to the text's score.

What is learned grows with the texts: six-byte windows and words are counted over all of
them. Texts are handled in blocks of bounded size. A block asks for the counts of its own
distinct windows and words only, so no task ever holds the whole model, and a frequent
word costs one row a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.texts import LOWER, WHITESPACE, KeyTable, mix, running_sums, segment_hashes, text_chunks

BLOCK_BYTES = 1 << 24  # text in one block
GROUP_WINDOWS = 1 << 17  # distinct windows that share mixing weights, on average
CONTEXTS = 5  # longest context in bytes
SPACE, END, START = 0x20, 0x0A, 0x0B  # white space is folded into spaces, which frees the other two
CLEAN = np.where(WHITESPACE, SPACE, LOWER).astype(np.uint8)
STEP = 4096  # most windows predicted at once; the weights change at least 64 times in a pass over enough windows
PRIOR = 0.05
WORD = np.uint64(1 << 62)  # marks the keys of words; windows take 48 bits


def clean_stream(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The texts as one byte array: words with a space after each, END after each text, START between texts."""
    tail = np.array([SPACE, END] + [START] * CONTEXTS, np.uint8)
    marked = np.insert(CLEAN[data], np.repeat(bounds[1:], len(tail)), np.tile(tail, len(bounds) - 1))
    before = np.r_[np.uint8(START), marked[:-1]]
    kept = marked[(marked != SPACE) | ((before != SPACE) & (before != START))]
    return np.r_[np.full(7, START, np.uint8), kept]


def stream_windows(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of every byte to predict, and it with the five bytes before it in one number.

    The predicted byte is the highest one, the others follow from the nearest to the farthest.
    """
    eight = np.ndarray((len(stream) - 7,), "<u8", stream, 0, (1,))
    at = np.flatnonzero(stream[7:] != START)
    return at + 7, eight[at] >> np.uint64(16)


def stream_words(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End position and key of every word; a text's end counts as an empty word."""
    limits = np.flatnonzero((stream == SPACE) | (stream == END) | (stream == START))
    ends, starts = limits[1:], limits[:-1] + 1
    real = stream[ends] != START
    return ends[real], segment_hashes(running_sums(stream), starts[real], ends[real]) >> np.uint64(1) | WORD


def _first_of_each(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])


def _counted(keys: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the number of their used places."""
    marked = np.sort((keys << np.uint64(1)) | used)
    first = _first_of_each(marked >> np.uint64(1))
    return marked[first] >> np.uint64(1), np.add.reduceat((marked & np.uint64(1)).astype(np.int64), first) if len(first) else np.zeros(0, np.int64)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts])
    order = np.argsort(keys, kind="stable")
    first = _first_of_each(keys[order])
    return keys[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


def block_keys(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows and words of a block, with their number in the texts to learn from."""
    found = []
    for batch in batches:
        learns = batch.column("_learns").to_numpy(zero_copy_only=False)
        for row, data, bounds in text_chunks(batch.column("_text")):
            stream = clean_stream(data, bounds)
            texts_end = np.flatnonzero(stream == END)
            for at, keys in (stream_words(stream), stream_windows(stream)):
                used = np.repeat(learns[row : row + len(texts_end)], np.diff(np.searchsorted(at, texts_end, "right"), prepend=0))
                found.append(_counted(keys, used))
            if len(found) > 16:
                found = [_merged(found)]
    keys, counts = _merged(found)
    columns = [np.full(len(keys), key[0].as_py(), np.int32), keys.view(np.int64), counts]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_block", "key", "n"])


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -25, 25)))


class BitCounts:
    """For each window and each bit of its last byte: how often every context was followed by 0 and by 1."""

    def __init__(self, windows: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> None:
        target = (windows >> np.uint64(40)).astype(np.int64)
        slots = 1 << (4 * len(windows)).bit_length()
        depth = np.arange(8)[:, None]
        self.bits = (target >> (7 - depth)) & 1
        nodes = (1 << depth) | (target >> (8 - depth))
        self.ones = np.empty((CONTEXTS, *nodes.shape))
        self.zeros = np.empty_like(self.ones)
        low, wide = (nodes << (8 - depth)) & 255, 256 >> depth  # bytes that begin with the known bits
        sums = np.concatenate([np.zeros((256, 1)), np.cumsum(pairs, axis=1)], axis=1)
        last = ((windows >> np.uint64(32)) & np.uint64(255)).astype(np.int64)
        self.zeros[0] = sums[last, low + wide // 2] - sums[last, low]
        self.ones[0] = sums[last, low + wide] - sums[last, low + wide // 2]
        for length in range(2, CONTEXTS + 1):
            context = (windows & np.uint64((1 << 40) - 1)) >> np.uint64(40 - 8 * length)
            for bit in range(8):
                slot = (mix((context << np.uint64(8)) | nodes[bit].astype(np.uint64)) & np.uint64(slots - 1)).astype(np.int64)
                ones = np.bincount(slot, counts * self.bits[bit], slots)
                self.ones[length - 1, bit] = ones[slot]
                self.zeros[length - 1, bit] = np.bincount(slot, counts, slots)[slot] - ones[slot]

    def inputs(self, rows: slice | np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Stretched predictions of all contexts, and the gate; ``own`` occurrences of each window are left out."""
        bits = self.bits[:, rows]
        ones = np.maximum(self.ones[:, :, rows] - own * bits, 0)
        zeros = np.maximum(self.zeros[:, :, rows] - own * (1 - bits), 0)
        backing = np.minimum(np.log2(1 + ones + zeros).astype(np.int64) + 1 >> 1, 3)
        return np.log((ones + PRIOR) / (zeros + PRIOR)), backing[4] * 16 + backing[3] * 4 + backing[2]


def window_scores(windows: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each window's last byte after the five before it.

    ``counts`` are the windows' occurrences to learn from, ``pairs`` those of any two bytes in
    a row. The windows must hold all that share their last two context bytes.
    """
    model = BitCounts(windows, counts, pairs)
    weights = np.full((64, CONTEXTS), 1.5 / CONTEXTS)
    slope, seen = np.zeros_like(weights), np.full(weights.shape, 1.0)
    levels = np.zeros((2, 8, 33))
    levels[1] = 2 * _squash((np.arange(33) - 16) / 1.5)
    levels[0] = 2 - levels[1]
    learned = np.flatnonzero(counts > 0)
    learned = learned[np.argsort(mix(windows[learned]))]  # an order that does not depend on the input's
    step = min(STEP, len(learned) // 64 + 16)
    for turn in range(2):
        for begin in range(0, len(learned), step):
            rows = learned[begin : begin + step]
            inputs, gate = model.inputs(rows, 1)
            mixed = np.einsum("kbn,bnk->bn", inputs, weights[gate])
            predicted, weight = _squash(mixed), np.broadcast_to(counts[rows], gate.shape)
            if turn:
                level = np.clip(np.rint(mixed * 1.5), -16, 16).astype(np.int64) + 16
                np.add.at(levels, (model.bits[:, rows], np.arange(8)[:, None], level), weight)
            error, spread = weight * (model.bits[:, rows] - predicted), weight * predicted * (1 - predicted)
            for k in range(CONTEXTS):
                slope[:, k] = np.bincount(gate.ravel(), (error * inputs[k]).ravel(), 64)
                seen[:, k] += np.bincount(gate.ravel(), (spread * inputs[k] ** 2).ravel(), 64)
            weights += slope / seen / CONTEXTS
    refined = levels[1] / levels.sum(axis=0)
    scores = np.zeros(len(windows))
    for begin in range(0, len(windows), STEP):
        rows = slice(begin, begin + STEP)
        inputs, gate = model.inputs(rows, 0)
        mixed = np.einsum("kbn,bnk->bn", inputs, weights[gate])
        place = np.clip(mixed * 1.5, -16, 15.999) + 16
        level, share = place.astype(np.int64), place % 1
        depth = np.arange(8)[:, None]
        one = (_squash(mixed) + refined[depth, level] * (1 - share) + refined[depth, level + 1] * share) / 2
        scores[rows] = np.log10(np.where(model.bits[:, rows] == 1, one, 1 - one)).sum(axis=0)
    return scores


def block_scores(texts: pa.Table, values: pa.Table) -> pa.Table:
    """Sums of the looked-up values over every text of a block."""
    known, values = KeyTable(values["key"].to_numpy().view(np.uint64)), values["value"].to_numpy()
    out = [[np.zeros(0, t)] for t in (np.int64, np.int64, float, float, np.int64)]
    for batch in texts.to_batches():
        for _, data, bounds in text_chunks(batch.column("_text")):
            stream = clean_stream(data, bounds)
            starts = np.r_[0, np.flatnonzero(stream == END)[:-1] + 1]
            word_at, words = stream_words(stream)
            at, windows = stream_windows(stream)
            counts = values[known.places(words)]
            scores = values[known.places(windows)]
            first_word, first = np.searchsorted(word_at, starts), np.searchsorted(at, starts)
            out[0].append(np.diff(first_word, append=len(words)))
            out[1].append(np.add.reduceat((counts > 0).astype(np.int64), first_word))
            out[2].append(np.add.reduceat(np.log10(counts + 1), first_word))
            out[3].append(np.add.reduceat(scores, first))
            out[4].append(np.diff(first, append=len(windows)))
    columns = dict(zip(("n_tokens", "n_known", "_logs", "score", "n_bytes"), map(np.concatenate, out)))
    return pa.table({"doc_id": texts["doc_id"], "_learns": texts["_learns"], **columns})


def score_texts(documents: DataFrame, learns: str, folder: str) -> DataFrame:
    """Every row's doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_bytes and bits_per_byte.

    ``learns`` is a condition that selects the texts to learn from. ``base_score`` is the
    log10 probability by word counts with one added to each, ``score`` that of the mixing
    model; both cover all words and the end. ``bits_per_byte`` spreads the model's bits over
    the text read, spaces and end included. Null and empty texts consist of their end alone.
    Repeated rows are scored each; an empty table gives no rows. With nothing to learn from,
    no word is known and every bit has an even chance. ``folder`` receives the counts.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").alias("_text"), F.coalesce(F.expr(learns), F.lit(True)).alias("_learns"))
    size = texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    texts = texts.withColumn("_block", F.pmod(F.xxhash64("doc_id", "_text"), F.lit(size // BLOCK_BYTES + 1)).cast("int"))

    texts.groupBy("_block").applyInArrow(block_keys, "_block int, key long, n long").write.option("compression", "zstd").parquet(f"{folder}/blocks")
    keys = spark.read.schema("_block int, key long, n long").parquet(f"{folder}/blocks")
    keys.groupBy("key").agg(F.sum("n").alias("n")).write.option("compression", "zstd").parquet(f"{folder}/totals")
    totals = spark.read.schema("key long, n long").parquet(f"{folder}/totals")
    is_word = F.col("key") >= int(WORD)
    words, windows = totals.where(is_word), totals.where(~is_word)
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    pairs = np.zeros((256, 256))  # at most 65,536 rows
    for pair, n in windows.groupBy(F.expr("shiftright(key, 32)")).agg(F.sum("n")).toLocalIterator():
        pairs[pair & 255, pair >> 8] = n

    def scored(table: pa.Table) -> pa.Table:
        found, counts = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
        scores = window_scores(found, counts, pairs).astype(np.float32)  # short numbers take less room on the way
        return pa.table({"key": table["key"], "value": scores.astype(float)})

    groups = windows.count() // GROUP_WINDOWS + 1
    near = F.expr("shiftright(key, 24) & 65535")
    model = windows.groupBy(F.pmod(F.xxhash64(near), F.lit(groups)).alias("_group")).applyInArrow(scored, "key long, value double")
    values = model.unionByName(words.select("key", F.col("n").cast("double").alias("value")))
    looked_up = keys.select("_block", "key").join(values, "key")

    schema = "doc_id long, _learns boolean, n_tokens long, n_known long, _logs double, score double, n_bytes long"
    result = texts.groupBy("_block").cogroup(looked_up.groupBy("_block")).applyInArrow(block_scores, schema)
    return result.select(
        "doc_id",
        (~F.col("_learns")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("_logs") - F.col("n_tokens") * F.log10(F.lit(train_tokens + distinct + 1.0))).alias("base_score"),
        "score",
        "n_bytes",
        (-F.col("score") * F.log2(F.lit(10.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
