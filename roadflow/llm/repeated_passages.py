"""Remove every passage of 400 bytes or more that also stands anywhere else.

Each 400-byte window is represented by its least-hashed 256-byte gram, so equal windows
meet under equal grams wherever they stand, and grams that occur once rule their windows
out. Neighbouring windows with one gram form a fragment. Fragments that occur twice as a
whole are settled by counting. Those that agree only in part are laid out as symbols, the
shared gram being a single one, and a suffix array puts equal windows side by side.

A gram with very many different fragments would not fit a task; there the windows
themselves are hashed and counted, which any number of tasks can share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.suffixes import suffix_array
from roadflow.llm.texts import mix, running_sums, segment_hashes, text_chunks

LENGTH = 400
GRAM = 256
CHOICES = LENGTH - GRAM + 1  # grams in a window, and symbols in a window once its gram is one symbol
GROUP_FRAGMENTS = 1000  # more different fragments of one gram are counted window by window
BLOCK_SYMBOLS = 200_000
BROADCAST_ITEMS = 4_000_000  # of 16 bytes; longer tables are joined by shuffle
RUN = "doc long, low int, high int, at int, gram long, whole long"
FRAGMENT = "gram long, doc long, low int, high int, at int, copies long, hot boolean"


def window_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share their gram: text number, first and last start, gram's place, gram and run hash."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    sums, place = running_sums(data), np.arange(len(data) - GRAM + 1)
    grams = segment_hashes(sums, place, place + GRAM)
    least = grams & np.uint64(0xFFFFFFFF00000000) | place.astype(np.uint64)
    width = 1
    while 2 * width <= CHOICES:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = CHOICES - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    owner = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(owner)]
    starts = np.flatnonzero(np.arange(len(owner)) + LENGTH <= bounds[1:][text])
    owner, text = owner[starts], text[starts]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])][: len(starts)]
    low, high = starts[new], starts[np.r_[new[1:], True][: len(starts)]]
    at, text = owner[new], text[new]
    whole = mix(segment_hashes(sums, low, high + LENGTH) + (at - low).astype(np.uint64))
    return text, low - bounds[text], high - bounds[text], at - bounds[text], grams[at], whole


def keyed(documents: DataFrame) -> DataFrame:
    """Texts with a key of their own, which also serves rows without or with a repeated doc_id."""
    return documents.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")


def all_runs(documents: DataFrame) -> DataFrame:
    def find(batches):
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                text, low, high, at, gram, whole = window_runs(data, bounds)
                docs = batch.column(0).slice(row, len(bounds) - 1).to_numpy()[text]
                columns = [docs, low.astype(np.int32), high.astype(np.int32), at.astype(np.int32), gram.view(np.int64), whole.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "low", "high", "at", "gram", "whole"])

    long_texts = keyed(documents).where(F.octet_length("text") >= LENGTH)
    return long_texts.select("doc", "text").mapInArrow(find, RUN)


def with_items(documents: DataFrame, items: DataFrame, how: str) -> DataFrame:
    """Texts joined with the list of items of each: (doc, items); the lists are broadcast if they are few."""
    listed = items.select(F.col("doc").alias("_doc"), "items")
    size = items.agg(F.sum(F.size("items"))).first()[0] or 0
    texts = keyed(documents)
    return texts.join(F.broadcast(listed) if size <= BROADCAST_ITEMS else listed, texts["doc"] == F.col("_doc"), how).drop("_doc")


def fragment_texts(documents: DataFrame, fragments: DataFrame) -> DataFrame:
    """The fragments with the bytes left and right of their gram."""
    item = F.struct("gram", "low", "high", "at", "copies")
    lists = fragments.groupBy("doc").agg(F.collect_list(item).alias("items"))  # a text's own fragments
    cut = with_items(documents, lists, "inner").select("doc", F.col("text").cast("binary").alias("data"), F.explode("items").alias("i")).select("doc", "data", "i.*")
    left = F.substring("data", F.col("low") + 1, F.col("at") - F.col("low"))
    right = F.substring("data", F.col("at") + GRAM + 1, F.col("high") + LENGTH - F.col("at") - GRAM)
    return cut.select("gram", "doc", "low", "copies", left.alias("left"), right.alias("right"))


def repeated_windows(rows: list[tuple]) -> list[tuple[int, int, int]]:
    """(doc, first, last) of window starts that occur twice among fragments (gram, doc, low, copies, left, right)."""
    names = {gram: 256 + i for i, gram in enumerate(dict.fromkeys(r[0] for r in rows))}
    parts, stop = [], 256 + len(names)
    for i, (gram, _, _, _, left, right) in enumerate(rows):
        parts += [np.frombuffer(left, np.uint8), [names[gram]], np.frombuffer(right, np.uint8), [stop + i]]
    symbols = np.concatenate(parts).astype(np.int64)
    ends = np.cumsum([len(r[4]) + len(r[5]) + 2 for r in rows])
    order = np.array(suffix_array(symbols.tolist()))
    owner = np.searchsorted(ends, order, "right")
    full = order + CHOICES < ends[owner]
    hashes = segment_hashes(running_sums(symbols), order, np.minimum(order + CHOICES, len(symbols)))
    same = full[1:] & full[:-1] & (hashes[1:] == hashes[:-1])
    found = np.zeros(len(symbols) + 1, bool)
    found[order[np.r_[same, False] | np.r_[False, same]]] = True
    edges = np.flatnonzero(found[1:] != found[:-1]) + 1
    edges = np.r_[0, edges] if found[0] else edges
    result = []
    for first, end in edges.reshape(-1, 2):
        i = int(np.searchsorted(ends, first, "right"))
        start = rows[i][2] - (ends[i - 1] if i else 0)
        if rows[i][3] == 1:
            result.append((rows[i][1], int(first + start), int(end - 1 + start)))
    return result


def compared_by_suffixes(texts: DataFrame) -> DataFrame:
    """Repeated windows (doc, low, high) of fragments that lie sorted by gram."""

    def answer(rows):
        columns = list(zip(*repeated_windows(rows))) or [()] * 3
        types = [pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc", "low", "high"])

    def compare(batches):
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BLOCK_SYMBOLS and row[0] != rows[-1][0]:
                    yield answer(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4]) + len(row[5]) + 2
        if rows:
            yield answer(rows)

    return texts.repartition("gram").sortWithinPartitions("gram", "doc", "low").mapInArrow(compare, "doc long, low int, high int")


def compared_by_counting(texts: DataFrame, folder: str) -> DataFrame:
    """Repeated windows (doc, low, high) of grams with very many fragments."""
    last = F.length("left") + F.length("right") - CHOICES + 1
    windows = texts.select("gram", "doc", "low", "copies", "left", "right", F.explode(F.sequence(F.lit(0), last)).alias("shift"))
    kept = F.length("left") - F.col("shift")
    window = F.xxhash64(
        "gram", kept,
        F.substring("left", F.col("shift") + 1, kept), F.substring("right", F.lit(1), CHOICES - 1 - kept),
    )
    start = (F.col("low") + F.col("shift")).cast("int")
    windows.select(window.alias("window"), "doc", start.alias("low"), "copies").write.parquet(folder)
    windows = texts.sparkSession.read.schema("window long, doc long, low int, copies long").parquet(folder)
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return windows.where("copies = 1").join(twice, "window").select("doc", "low", F.col("low").alias("high"))


def repeated_starts(documents: DataFrame, folder: str) -> DataFrame:
    """(doc, low, high): runs of window starts whose 400 bytes occur more than once in the table."""
    spark = documents.sparkSession
    runs = all_runs(documents)
    met = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    runs.join(met, "gram").write.parquet(f"{folder}/runs")
    runs = spark.read.schema(RUN).parquet(f"{folder}/runs")

    one = F.min(F.struct("doc", "low", "high", "at")).alias("one")
    runs.groupBy("gram", "whole").agg(F.count("*").alias("copies"), one).write.parquet(f"{folder}/wholes")
    wholes = spark.read.schema("gram long, whole long, copies long, one struct<doc:long,low:int,high:int,at:int>").parquet(f"{folder}/wholes")
    settled = runs.join(wholes.where("copies > 1").select("gram", "whole"), ["gram", "whole"]).select("doc", "low", "high")

    groups = wholes.groupBy("gram").agg(F.count("*").alias("fragments"), F.min("copies").alias("least")).where("fragments > 1 and least = 1")
    open_groups = groups.select("gram", (F.col("fragments") > GROUP_FRAGMENTS).alias("hot"))
    wholes.join(open_groups, "gram").select("gram", "one.*", "copies", "hot").write.parquet(f"{folder}/fragments")
    fragments = spark.read.schema(FRAGMENT).parquet(f"{folder}/fragments")
    few = compared_by_suffixes(fragment_texts(documents, fragments.where("not hot")))
    many = compared_by_counting(fragment_texts(documents, fragments.where("hot")), f"{folder}/windows")
    return settled.union(few).union(many)


def joined_runs(starts: DataFrame) -> DataFrame:
    """(doc, items): each text's runs of window starts, neighbouring and overlapping ones joined."""

    def join(batches):
        for batch in batches:
            lists = []
            for items in batch.column(1):
                low, high = (items.values.field(f).to_numpy() for f in ("low", "high"))
                order = np.argsort(low, kind="stable")
                low, reach = low[order], np.maximum.accumulate(high[order])
                new = np.r_[True, low[1:] > reach[:-1] + 1]
                lists.append([dict(low=a, high=b) for a, b in zip(low[new].tolist(), reach[np.r_[new[1:], True]].tolist())])
            kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, kind)], ["doc", "items"])

    lists = starts.groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("items"))
    return lists.mapInArrow(join, "doc long, items array<struct<low:int,high:int>>")


def without_repeats(documents: DataFrame, folder: str) -> DataFrame:
    """Texts without their repeated passages: doc_id, n_bytes, n_removed, n_spans, kept (binary).

    Every byte that a repeated 400-byte string covers goes, in all places. Texts are taken as
    UTF-8 bytes, so what is kept may start or end within a character. Null texts count as
    empty, and texts under 400 bytes stay whole. ``folder`` receives intermediate tables.
    """
    spark = documents.sparkSession
    starts = repeated_starts(documents, folder)
    joined_runs(starts).write.parquet(f"{folder}/repeats")
    repeats = spark.read.schema("doc long, items array<struct<low:int,high:int>>").parquet(f"{folder}/repeats")

    def remove(batches):
        for batch in batches:
            rows = []
            for value, items in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if items.is_valid:
                    np.add.at(depth, items.values.field("low").to_numpy(), 1)
                    np.add.at(depth, items.values.field("high").to_numpy() + LENGTH, -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int((gone & ~np.r_[False, gone[:-1]]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    joined = with_items(documents, repeats, "left").select("doc_id", "text", "items")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats_report(documents: DataFrame, folder: str) -> DataFrame:
    """Sizes, spans and the SHA-256 of what is kept, per document."""
    kept = without_repeats(documents, folder)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
