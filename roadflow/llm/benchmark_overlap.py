"""Find benchmark items in documents, also when a few characters were changed.

An item with an error budget of k edits is cut into k + 1 pieces: any copy within budget
holds at least one piece unchanged. An Aho-Corasick automaton finds all pieces in one
pass over a text, and Myers' bit-parallel algorithm measures the distance around each hit.
The benchmark is read in blocks of bounded size, each scanned against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.05
LEAST_CHARS = 25  # shorter items must stand in a text unchanged, as whole words
BLOCK_ITEMS = 20_000
COLUMNS = "doc_id long, item_id long, distance int, end_char long"


def closest_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of the pattern to any part of the text, and where that part ends."""
    peq: dict[str, int] = {}
    for i, c in enumerate(pattern):
        peq[c] = peq.get(c, 0) | 1 << i
    every, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, distance = every, 0, len(pattern)
    best = (distance, 0)
    for i, c in enumerate(text):
        equal = peq.get(c, 0)
        down = equal | minus
        diagonal = ((equal & plus) + plus ^ plus) | equal
        rise, fall = minus | ~(diagonal | plus) & every, plus & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & every, fall << 1 & every
        plus, minus = fall | ~(down | rise) & every, rise & down
        if distance < best[0]:
            best = (distance, i + 1)
    return best


def pieces(item: str, budget: int) -> Iterator[tuple[int, str]]:
    """Offset and text of budget + 1 pieces of near equal length."""
    for i in range(budget + 1):
        start, end = len(item) * i // (budget + 1), len(item) * (i + 1) // (budget + 1)
        yield start, item[start:end]


def inside_word(text: str, at: int) -> bool:
    """Whether a word runs on across this place. Chinese and Japanese letters need no space between words."""
    return 0 < at < len(text) and all(c.isalnum() and not "\u3040" <= c <= "\u9fff" for c in text[at - 1 : at + 1])


class ItemFinder:
    """Searches texts for all items of a block."""

    def __init__(self, items: list[tuple[int, str]], error_share: float) -> None:
        self.items = [(item_id, text, int(len(text) * error_share) if len(text) >= LEAST_CHARS else 0) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                places.setdefault(piece, []).append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """(distance, end) of the closest copy within budget, by item number."""
        best: dict[int, tuple[int, int]] = {}
        tried = set()
        for last, (length, places) in self.automaton.iter(text):
            for n, offset in places:
                start = last + 1 - length - offset
                if (n, start) in tried or best.get(n, (1,))[0] == 0:
                    continue
                _, item, budget = self.items[n]
                if len(item) < LEAST_CHARS and (inside_word(text, start) or inside_word(text, last + 1)):
                    continue
                tried.add((n, start))
                if text.startswith(item, start) and start >= 0:
                    best[n] = (0, start + len(item))
                    continue
                low = max(0, start - budget)
                distance, end = closest_match(item, text[low : start + len(item) + budget])
                if distance <= budget and (distance, low + end) < best.get(n, (budget + 1, 0)):
                    best[n] = (distance, low + end)
        return best


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Every (document, item) with a copy of the item in it: doc_id, item_id, distance, end_char.

    Case is ignored. Items may differ by ``error_share`` of their length in edits; those
    under ``LEAST_CHARS`` characters must match exactly and as whole words. Null and blank items are skipped. Null and empty texts match nothing,
    repeated rows match alike, and equal items all match.
    """
    texts = documents.select("doc_id", "text").where("text is not null")
    items = ((r.item_id, r.text.lower().strip()) for r in benchmark.select("item_id", "text").where("text is not null").toLocalIterator())
    usable = (item for item in items if item[1])
    result = documents.sparkSession.createDataFrame([], COLUMNS)
    first = True
    while block := list(islice(usable, block_items)):

        def search(batches, block=block):
            finder = ItemFinder(block, error_share)
            for batch in batches:
                rows = [
                    (doc.as_py(), finder.items[n][0], *found)
                    for doc, text in zip(batch.column(0), batch.column(1))
                    for n, found in sorted(finder.find(text.as_py().lower()).items())
                ]
                columns = list(zip(*rows)) or [()] * 4
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "distance", "end_char"])

        found = texts.mapInArrow(search, COLUMNS)
        result, first = (found if first else result.unionByName(found)), False
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    leaked = benchmark_matches(documents, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return documents.join(leaked, documents["doc_id"] == F.col("_leaked"), "left_anti")
