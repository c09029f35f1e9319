"""Phrases whose words occur together far more often than their parts would by chance.

Phrases of two to five words are counted length by length. A phrase can only be frequent if
the phrases without its first and without its last word are, so the frequent phrases of one
length give the candidates of the next. They are broadcast as a double-array trie: numpy
moves the states of all text positions through it at once, one word at a time, and counts
the words that follow those in an accepting state. Spark sums the counts of all tasks.

Tries have a bounded size. More phrases than fit are dealt to several tries by their first
word, and each trie takes a pass over the texts of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.texts import LOWER, KeyTable, mix, running_sums, segment_hashes, text_chunks

LONGEST = 5
TRIE_PHRASES = 2_000_000  # phrases in one trie, about 100 MB
SPACE, BREAK = 0x20, 0x0A
CLEAN = LOWER.copy()
CLEAN[[0x20, 0x09]] = SPACE
CLEAN[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = BREAK
FILTER_BITS = 1 << 26  # hashed marks of frequent words, 8 MB whatever their number
COUNTED = "prefix long, last long, n long"


def extend(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Id of each phrase with one more word."""
    return mix(phrases * np.uint64(0x9E3779B97F4A7C15) + words)


def piece_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: their bytes, and each word's start, end, row, id and whether it follows another in its piece.

    A word's id depends on the language too. Batches hold text and lang.
    """
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in lang.dictionary.to_pylist()]
        salts = np.array(salts, np.uint64)[lang.indices.to_numpy()]
        for row, data, bounds in text_chunks(batch.column("text")):
            data = np.insert(CLEAN[data], bounds[1:], BREAK)
            limits = np.r_[-1, np.flatnonzero((data == SPACE) | (data == BREAK))]
            starts, ends = limits[:-1] + 1, limits[1:]
            broken = np.cumsum(data[ends] == BREAK)  # pieces that end up to and with this place
            text = np.searchsorted(bounds[1:] + np.arange(len(bounds) - 1), ends)
            word = starts < ends
            starts, ends, text, piece = starts[word], ends[word], text[word] + row, (broken - (data[ends] == BREAK))[word]
            ids = mix(segment_hashes(running_sums(data), starts, ends) ^ salts[text])
            yield data, starts, ends, text, ids, np.r_[False, piece[1:] == piece[:-1]][: len(ids)]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each run of texts: lang, word, id and n."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs.append(batch.column("lang"))
            yield batch

    langs: list[pa.Array] = []
    for data, starts, ends, text, ids, _ in piece_words(kept(batches)):
        ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
        raw = data.tobytes()
        words = pa.array([raw[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([langs[-1].take(pa.array(text[first])), words, pa.array(ids.view(np.int64)), pa.array(counts)], ["lang", "phrase", "id", "n"])


class PhraseTrie:
    """A double-array trie of phrases over word codes.

    The first words are the states 0, 1, 2 ... themselves. Every further word takes two steps,
    by the high and the low part of its code, which keeps the rows of the array short. A state
    has a child where the slot at its base plus the step names it as parent.
    """

    def __init__(self, words: np.ndarray) -> None:
        """``words`` are the ids of all words in the phrases."""
        self.words = KeyTable(words)
        self.radix = int(len(words) ** 0.5) + 1
        self.base = np.zeros(2 * len(words) + 4 * self.radix, np.int32)
        self.parent = np.full(len(self.base), -1, np.int32)
        self.parent[: len(words)] = -2  # first words have none

    def _room(self, slots: int) -> np.ndarray:
        """Free slots, at least as many as asked for, with rows of empty ones behind them."""
        while (free := np.flatnonzero(self.parent[self.radix : -2 * self.radix] == -1) + self.radix).size < slots:
            self.base = np.r_[self.base, np.zeros_like(self.base)]
            self.parent = np.r_[self.parent, np.full_like(self.parent, -1)]
        return free

    def _place(self, states: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Give each state its children, one per step, and return their slots. Pairs are distinct and sorted."""
        first = np.flatnonzero(np.r_[True, states[1:] != states[:-1]][: len(states)])
        sizes = np.diff(first, append=len(states))
        children = np.empty(len(states), np.int64)
        free, used = self._room(2 * len(states)), 0
        for group in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)].tolist():
            rows = slice(first[group], first[group] + sizes[group])
            wanted = steps[rows] - steps[rows][0]
            while True:
                if used + 64 > len(free):
                    free, used = self._room(len(free) + 64), 0
                tried = free[used : used + 64]
                fits = (self.parent[np.minimum(tried[:, None] + wanted, len(self.parent) - 1)] == -1).all(axis=1)
                if fits.any() and tried[fits.argmax()] + wanted[-1] < len(self.parent) - self.radix:
                    break
                used += 64
            children[rows] = tried[fits.argmax()] + wanted
            self.parent[children[rows]] = states[first[group]]
            self.base[states[first[group]]] = children[rows][0] - steps[rows][0]
        single = first[sizes == 1]
        slots = self._room(len(single))[: len(single)]
        children[single], self.parent[slots], self.base[states[single]] = slots, states[single], slots - steps[single]
        return children

    def add(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Lengthen the phrases that end in ``states`` by one word each; return the new states. Pairs are distinct."""
        order = np.lexsort((codes, states))
        high, low = codes[order] // self.radix, codes[order] % self.radix
        pair = states[order].astype(np.int64) * self.radix + high
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][: len(pair)])
        between = self._place(states[order][first], high[first])
        out = np.empty(len(states), np.int64)
        out[order] = self._place_low(np.repeat(between, np.diff(first, append=len(pair))), low)
        return out

    def _place_low(self, states: np.ndarray, steps: np.ndarray) -> np.ndarray:
        order = np.lexsort((steps, states))
        out = np.empty(len(states), np.int64)
        out[order] = self._place(states[order], steps[order])
        return out

    def advance(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The state after one more word each, -1 where the trie has none."""
        between = self.base[states] + codes // self.radix
        after = self.base[between] + codes % self.radix
        return np.where((codes >= 0) & (self.parent[between] == states) & (self.parent[after] == between), after, -1)


def build_trie(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> PhraseTrie:
    """The trie of phrases given by length as (id, prefix id, last word's id), shortest first."""
    trie = PhraseTrie(np.unique(np.concatenate([last for _, _, last in levels])))
    known, states = np.sort(levels[0][0]), None
    states = trie.words.places(known).astype(np.int64)
    for ids, prefixes, last in levels[1:]:
        added = trie.add(states[np.searchsorted(known, prefixes)], trie.words.places(last).astype(np.int64))
        order = np.argsort(ids)
        known, states = ids[order], added[order]
    return trie


def count_longer(batches: Iterator[pa.RecordBatch], trie: PhraseTrie, first_words: np.ndarray, length: int, marks: np.ndarray, whole: bool) -> Iterator[pa.RecordBatch]:
    """How often each phrase of ``length`` words in the trie is followed by each frequent word.

    If the trie is ``whole``, the phrase without its first word must be in it too.
    """
    starts = np.zeros(len(trie.words.keys), bool)
    starts[trie.words.places(first_words)] = True
    for _, _, _, _, ids, follows in piece_words(batches):
        codes, run = trie.words.places(ids).astype(np.int64), np.zeros(len(ids), np.int64)
        at = np.flatnonzero((codes >= 0) & starts[codes])
        states, phrases, accepted = codes[at], ids.copy(), np.zeros(len(ids) + 1, bool)
        for step in range(1, length):
            phrases[: len(ids) - step] = extend(phrases[: len(ids) - step], ids[step:])
            inside = at + step < len(ids)
            at, states = at[inside], states[inside]
            inside = follows[at + step]
            at, states = at[inside], states[inside]
            states = trie.advance(states, codes[at + step])
            at, states = at[states >= 0], states[states >= 0]
        accepted[at] = True
        at = at[at + length < len(ids)]
        after = ids[at + length]
        place = (after % np.uint64(FILTER_BITS)).astype(np.int64)
        wanted = follows[at + length] & ((marks[place >> 3] >> (place & 7)) & 1).astype(bool)
        if whole:
            wanted &= accepted[at + 1]
        at, after = at[wanted], after[wanted]
        _, first, counts = np.unique(extend(phrases[at], after), return_index=True, return_counts=True)
        columns = [phrases[at][first], after[first]]
        yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(counts)], ["prefix", "last", "n"])


def with_ids(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Add the ids of whole phrases and of their rests after the first word.

    Batches hold the prefix, the last word and, as ``inner``, the rest of the prefix.
    """
    for batch in batches:
        prefix, last, inner = (batch.column(c).to_numpy().view(np.uint64) for c in ("prefix", "last", "inner"))
        ids = [extend(prefix, last), last if length == 2 else extend(inner, last)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(i.view(np.int64)) for i in ids)], [*batch.schema.names, "id", "suffix"])


def _word_marks(words: DataFrame) -> np.ndarray:
    """One bit for each hashed word id."""
    place = F.pmod("id", F.lit(FILTER_BITS))
    found = words.groupBy(F.shiftright(place, 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(pmod(id, 8) as int))")).alias("bits")).toArrow()
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks


def _count_next_level(texts: DataFrame, levels: list[DataFrame], least: int) -> DataFrame:
    """Prefix, last word and count of the frequent phrases one word longer than those of the last level."""
    context = texts.sparkSession.sparkContext
    blocks, length = sum(level.count() for level in levels) // TRIE_PHRASES + 1, len(levels)
    marks, found = context.broadcast(_word_marks(levels[0])), []
    for block in range(blocks):
        tables = [level.where(F.pmod("first", F.lit(blocks)) == block).select("id", "prefix", "last").toArrow() for level in levels]
        parts = [tuple(c.to_numpy().view(np.uint64) for c in table.columns) for table in tables]
        trie = context.broadcast((build_trie(parts), parts[0][0]))

        def count(batches: Iterator[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            return count_longer(batches, *trie.value, length, marks.value, blocks == 1)

        found.append(texts.mapInArrow(count, COUNTED))
    return reduce(DataFrame.unionAll, found).groupBy("prefix", "last").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def frequent_phrases(texts: DataFrame, least: int, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """Occurrences of every word, and the phrases of each length that occur ``least`` times or more.

    Each phrase has the counts of its first 1, 2 ... words in ``lefts`` and of what follows
    them in ``rights``.
    """
    spark = texts.sparkSession
    counted = texts.mapInArrow(count_words, "lang string, phrase string, id long, n long")
    counted.groupBy("lang", "phrase", "id").agg(F.sum("n").alias("a")).write.parquet(f"{folder}/words")
    words = spark.read.schema("lang string, phrase string, id long, a long").parquet(f"{folder}/words")
    none = F.array().cast("array<long>")
    same = [F.col("id").alias(c) for c in ("first", "prefix", "suffix", "last")]
    levels = [words.where(F.col("a") >= least).select("lang", "phrase", "id", "a", *same, none.alias("lefts"), none.alias("rights"))]
    while len(levels) < LONGEST:
        shorter = levels[-1]
        length, start = len(levels) + 1, shorter.select(F.col("id").alias("prefix"), F.col("suffix").alias("inner"), "lang", "first", F.col("phrase").alias("begin"), F.array_append("lefts", F.col("a")).alias("lefts"))
        rest = shorter.select(F.col("id").alias("suffix"), F.array_prepend("rights", F.col("a")).alias("rights"))
        end = levels[0].select(F.col("id").alias("last"), F.col("phrase").alias("word"))
        longer = _count_next_level(texts, levels, least).join(start, "prefix").join(end, "last")
        schema = T.StructType([*longer.schema.fields, T.StructField("id", T.LongType()), T.StructField("suffix", T.LongType())])
        longer = longer.mapInArrow(lambda batches, length=length: with_ids(batches, length), schema).join(rest, "suffix")
        longer = longer.withColumn("phrase", F.concat_ws(" ", "begin", "word")).select(shorter.columns)
        longer.write.parquet(f"{folder}/{length}")
        levels.append(spark.read.schema(longer.schema).parquet(f"{folder}/{length}"))
    return words, levels


def collocations(documents: DataFrame, folder: str, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase and ``n`` all words of the language; ``l`` and ``r`` count the two
    parts of the cut with the lowest score, 1000 a n / (l r) rounded down. Phrases occur
    ``least`` times or more, within the pieces between punctuation marks and line breaks, and
    are left out where a longer phrase that holds them occurs as often. Ties go to the more
    frequent phrase, then to the first in byte order.

    A null language counts as ``und``; null and empty texts hold no words; repeated rows count
    each time. An empty table gives no rows. ``folder`` receives the counts.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words, levels = frequent_phrases(texts, least, folder)
    held = [level.select(F.col(part).alias("id"), "a") for level in levels[2:] for part in ("prefix", "suffix")]
    phrases = reduce(DataFrame.unionByName, levels[1:]).join(reduce(DataFrame.unionByName, held).distinct(), ["id", "a"], "left_anti")
    phrases = phrases.join(words.groupBy("lang").agg(F.sum("a").alias("n")), "lang")
    cut = F.expr("""array_min(transform(arrays_zip(lefts, rights), (c, k) -> struct(
        cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)) div (cast(c.lefts as decimal(19, 0)) * cast(c.rights as decimal(18, 0))) as score,
        k, c.lefts as l, c.rights as r)))""")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = phrases.withColumn("cut", cut).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
