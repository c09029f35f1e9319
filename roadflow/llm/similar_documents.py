"""Near-duplicate documents by an exact n-gram Jaccard join with adaptive prefixes.

A document is the set of its five-word shingles. With shingles ordered from rare to
frequent, two similar documents must share some of their first ones. How many first ones a
document offers, and how many must be shared before a pair is verified, depends on the
document: each lengthens its prefix as long as the estimated cost of its candidates falls.

Documents with equal sets are one node. Candidates are first verified against the least
edited document of each shared shingle, and only shingles that still join different
components give further pairs, so a group of copies costs one comparison per copy instead
of one per pair. No link between different components is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.graphs import connected_components
from roadflow.llm.texts import mix, shingles, text_chunks

MOST_LEVELS = 8
VERIFICATION_COST = 20  # of one candidate, in shingle look-ups
FREQUENT_SHARE = 25_000  # a shingle is frequent if one in so many documents has it
BROADCAST_ROWS = 1_000_000  # pairs of 48 bytes; longer tables are joined by shuffle
GROUP_PAIRS = 500
POSTING = "token long, node long, place long"  # place holds the token's position, the set size and the level


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _nodes(text: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First shingle, set size and set hash of each text."""
    n = np.bincount(text, minlength=texts)
    bounds = np.r_[0, np.cumsum(n)]
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
    return bounds[:-1], n, _signed(mix(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64)))


def document_nodes(documents: DataFrame) -> DataFrame:
    """doc_id, n (set size) and node (hash of the set) of every whole text."""

    def measure(batches):
        for batch in batches:
            parts = [(np.zeros(0, np.int64),) * 2]
            for _, data, bounds in text_chunks(batch.column(1)):
                parts.append(_nodes(*shingles(data, bounds), len(bounds) - 1)[1:])
            n, node = (np.concatenate(p) for p in zip(*parts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n.astype(np.int32)), pa.array(node)], ["doc_id", "n", "node"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, n int, node long")


def frequent_shingles(documents: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of frequent shingles, in hash order.

    Only shingles met twice in a batch are counted, which finds the frequent ones and leaves
    the many unique ones unshuffled. The counts order the prefixes and never decide a result.
    At most ``FREQUENT_SHARE`` times the mean set size can be frequent.
    """

    def repeated(batches):
        for batch in batches:
            found = [shingles(data, bounds)[1] for _, data, bounds in text_chunks(batch.column(0))]
            token, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(_signed(token[count > 1])), pa.array(count[count > 1])], ["token", "count"])

    counts = documents.select("text").mapInArrow(repeated, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    frequent = counts.where(F.col("count") >= max(10, total // FREQUENT_SHARE)).toArrow()
    token, count = frequent["token"].to_numpy().view(np.uint64), frequent["count"].to_numpy()
    order = np.argsort(token)
    return token[order], count[order]


def prefix_postings(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The prefix of every node: token, node, and place (position in the order, set size, shared tokens asked for).

    A level of l lengthens the prefix by l - 1 tokens; pairs must then share l of them.
    """
    known, counts = frequent

    def prefixes(text, hashes, texts):
        place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        often = np.where(known[place] == hashes, counts[place], 0) if len(known) else np.zeros(len(hashes), np.int64)
        order = np.lexsort((hashes, often, text))
        first, n, node = _nodes(text, hashes, texts)
        sums = np.r_[0, np.cumsum(often[order])]
        shortest = n - (4 * n + 4) // 5
        levels = np.arange(1, MOST_LEVELS + 1)
        met = sums[first[:, None] + np.minimum(shortest[:, None] + levels, n[:, None])] - sums[first][:, None]
        level = 1 + np.argmin(met * (1 + VERIFICATION_COST / levels), axis=1)
        pos = np.arange(len(hashes)) - first[text]
        return hashes[order], pos, pos < (shortest + level)[text], n, node, level

    def post(batches):
        seen: set[int] = set()  # equal sets are posted once per task
        for batch in batches:
            for _, data, bounds in text_chunks(batch.column(0)):
                text, hashes = shingles(data, bounds)
                token, pos, kept, n, node, level = prefixes(text, hashes, len(bounds) - 1)
                fresh = np.zeros(len(n), bool)
                for i, value in enumerate(node.tolist()):
                    if value not in seen:
                        seen.add(value)
                        fresh[i] = True
                kept &= fresh[text]
                text = text[kept]
                columns = [_signed(token[kept]), node[text], pos[kept] << 32 | n[text] << 4 | level[text]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "node", "place"])

    return documents.select("text").mapInArrow(post, POSTING)


def shared_postings(postings: DataFrame) -> DataFrame:
    """The postings whose token occurs in another one. Most tokens occur once, and these go no further.

    Postings are shuffled this one time, and a task passes over its share in token order.
    """

    def repeated(batches):
        last, met = None, False  # the row held back, and whether the one before it had its token
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([b for b in (last, batch) if b is not None]).combine_chunks()
            token = rows["token"].to_numpy()
            same = token[1:] == token[:-1]
            kept = np.r_[met, same] | np.r_[same, False]
            last, met = rows.slice(len(rows) - 1).to_batches()[0], bool(kept[-1])
            yield from rows.slice(0, len(rows) - 1).filter(pa.array(kept[:-1])).to_batches()
        if met:
            yield last

    return postings.repartition("token").sortWithinPartitions("token").mapInArrow(repeated, POSTING)


def _unpacked(postings: DataFrame, suffix: str = "") -> DataFrame:
    """Split ``place`` into pos, n and level (n and pos have 28 bits each)."""
    place = F.col("place" + suffix)
    return postings.withColumns({
        "pos" + suffix: F.shiftright(place, 32).cast("long"), "n" + suffix: F.shiftright(place, 4).bitwiseAND(0xFFFFFFF), "level" + suffix: place.bitwiseAND(15),
    })


def least_overlap(n: Column, m: Column) -> Column:
    """Common shingles that sets of these sizes need for a Jaccard similarity of 0.8."""
    return F.ceil((n + m) * 4 / F.lit(9.0) - 1e-9)


def candidates(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with enough common prefix tokens, from rows (node, place, node2, place2) that share a token."""
    pairs = _unpacked(_unpacked(pairs), "2")
    overlap = least_overlap(F.col("n"), F.col("n2"))
    asked = F.least("level", "level2", overlap)
    inside = (F.col("pos") < F.col("n") - overlap + asked) & (F.col("pos2") < F.col("n2") - overlap + asked)
    shared = pairs.where(inside & (F.least("n", "n2") >= overlap)).groupBy("node", "node2")
    return shared.agg(F.count("*").alias("shared"), F.first(asked).alias("asked")).where("shared >= asked").select(
        F.col("node").alias("a"), F.col("node2").alias("b")
    )


def verified(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) whose whole sets have a Jaccard similarity of 0.8 or more.

    The texts of all a that share a b travel to it in groups of about ``GROUP_PAIRS``, each with its
    own copy of b's text, so neither a hot document nor its partners ever fill one task.
    """
    spark = documents.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{folder}/pairs")
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / GROUP_PAIRS).alias("groups"))
    dealt = pairs.join(sizes, "b").select("b", F.pmod(F.xxhash64("a"), "groups").alias("part"), F.col("a").alias("node"))
    places = dealt.unionByName(dealt.select("b", "part", F.col("b").alias("node")).distinct())
    trips = places.join(nodes, "node").groupBy("doc_id").agg(F.collect_list(F.struct("b", "part", "node")).alias("trips"))
    trips.write.parquet(f"{folder}/trips")
    trips = spark.read.schema("doc_id long, trips array<struct<b:long,part:long,node:long>>").parquet(f"{folder}/trips")
    trips = trips.withColumnRenamed("doc_id", "_id")
    trips = F.broadcast(trips) if pairs.count() <= BROADCAST_ROWS else trips
    texts = documents.select("doc_id", "text").join(trips, F.col("doc_id") == F.col("_id")).select(F.explode("trips").alias("t"), "text")
    texts = texts.select("t.*", (F.col("t.node") != F.col("t.b")).alias("other"), "text")

    def compare(batches):
        at, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            key = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            found: list[tuple[int, int]] = []
            for row, data, bounds in text_chunks(batch.column(4)):
                text, hashes = shingles(data, bounds)
                ends = np.r_[0, np.cumsum(np.bincount(text, minlength=len(bounds) - 1))]
                for i in range(len(bounds) - 1):
                    mine = hashes[ends[i] : ends[i + 1]]
                    if key[row + i] != at:
                        at, own = key[row + i], mine
                        continue
                    place = np.minimum(np.searchsorted(own, mine), len(own) - 1)
                    common = int((own[place] == mine).sum())
                    if 100 * common >= 80 * (len(own) + len(mine) - common):
                        found.append((batch.column(2)[row + i].as_py(), at[0]))
            columns = list(zip(*found)) or [()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    ordered = texts.repartition("b", "part").sortWithinPartitions("b", "part", "other")
    ordered.mapInArrow(compare, "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.schema("a long, b long").parquet(f"{folder}/links")


def similar_components(documents: DataFrame, folder: str) -> DataFrame:
    """Component of every document under links of Jaccard similarity 0.8 or more.

    Columns: doc_id, n_shingles (set size), component_id (smallest doc_id reachable by links).
    Texts with fewer than five words are one shingle; null texts and texts without words have
    none and are alone. Equal texts are linked. ``folder`` receives intermediate tables.
    """
    spark = documents.sparkSession
    document_nodes(documents).write.parquet(f"{folder}/documents")
    owned = spark.read.schema("doc_id long, n int, node long").parquet(f"{folder}/documents")
    nodes = owned.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    shared_postings(prefix_postings(documents, frequent_shingles(documents, owned.count()))).write.parquet(f"{folder}/postings")
    postings = spark.read.schema(POSTING).parquet(f"{folder}/postings")

    least_edited = F.min(F.struct("place", "node")).alias("p")
    pivots = postings.groupBy("token").agg(least_edited, F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pivots.select("token", F.col("p.node").alias("node2"), F.col("p.place").alias("place2")).write.parquet(f"{folder}/pivots")
    pivots = spark.read.schema("token long, node2 long, place2 long").parquet(f"{folder}/pivots")
    postings.join(pivots, "token").write.parquet(f"{folder}/shared")
    shared = spark.read.schema(f"{POSTING}, node2 long, place2 long").parquet(f"{folder}/shared")
    links = verified(candidates(shared.where("node <> node2")), documents, nodes, f"{folder}/first")

    grouped = connected_components(links, f"{folder}/first/components").toDF("node", "component")
    placed = shared.select("token", "node", "place").join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed.join(mixed.select("token"), "token").select("token", "node", "place", "component").distinct().write.parquet(f"{folder}/mixed")
    placed = _unpacked(spark.read.schema(f"{POSTING}, component long").parquet(f"{folder}/mixed"))
    other = placed.select("token", *(F.col(c).alias(c + "2") for c in ("node", "place", "component", "pos", "n", "level")))
    shorter = (F.col("n") < F.col("n2")) | ((F.col("n") == F.col("n2")) & (F.col("node") < F.col("node2")))
    overlap = least_overlap(F.col("n"), F.col("n2"))
    # The rarest common shingle of a linked pair stands this early in both; of the shorter set, at most a ninth is missing.
    inside = (F.col("pos") <= F.col("n") - overlap) & (F.col("pos2") <= F.col("n2") - overlap)
    early = placed.where("pos <= ceil(n / 9.0)")
    crossing = early.join(other, "token").where(shorter & inside & (F.col("component") != F.col("component2")))
    crossing = crossing.select(F.col("node").alias("a"), F.col("node2").alias("b")).distinct()
    links = links.union(verified(crossing, documents, nodes, f"{folder}/second"))

    grouped = connected_components(links, f"{folder}/components").toDF("node", "component")
    smallest = nodes.join(grouped, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = nodes.join(grouped, "node", "left").join(smallest, "component", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    result = owned.join(named, (owned["node"] == named["node"]) & (owned["n"] > 0), "left")
    return result.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
