"""Personal data in texts: fixed patterns, and terms that give a person away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern.
Each value found is a protected entity. Terms in the same documents may reveal it even
when the value itself is gone: over the whole corpus, a term's pointwise mutual
information with the entity is compared with the entity's own information content, and a
term that discloses more than the threshold share of it is marked as well. Term and entity
must meet in several texts that are no edited copies of each other, so that copies of one
text prove nothing, while a contact block repeated in different texts does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.graphs import connected_components
from roadflow.llm.texts import mix, shingles, text_chunks

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
DISCLOSURE = 0.9  # share of an entity's information that a term may reveal at most
LEAST_GROUPS = 3  # groups of copies
COPY_SHARE = 0.5  # of the word pairs of two texts, from which on one counts as a copy of the other
SKETCH_SIZE = 64
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
UNSPACED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"  # Chinese and Japanese letters, written without spaces
ASCII_WORD = re.compile("[a-z]{3,}")
SPACED_WORD = re.compile(r"[^\W\d_]{3,}")
UNSPACED_LETTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"[^\W\d_{UNSPACED}]{{3,}}|[{UNSPACED}](?=([{UNSPACED}]))")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and start."""
    spans = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def term_places(text: str) -> Iterator[tuple[str, int, int]]:
    """(lower-cased term, start, end) of every word of three letters and more.

    Chinese and Japanese text has no spaces; there, every two adjacent letters are a term.
    """
    for m in WORD.finditer(text):
        end = max(m.end(), m.end(1))
        yield text[m.start() : end].lower(), m.start(), end


def distinct_terms(text: str) -> set[str]:
    """The terms of a text, without their places; words of spaced text are found in one call."""
    if text.isascii():
        return set(ASCII_WORD.findall(text.lower()))
    if UNSPACED_LETTER.search(text):
        return {term for term, _, _ in term_places(text)}
    return {word.lower() for word in set(SPACED_WORD.findall(text))}


def terms_beside(text: str) -> set[str]:
    """The terms of a text outside its personal data."""
    terms, end = set(), 0
    for _, start, stop in [*sorted(personal_spans(text), key=lambda s: s[1]), ("", len(text), len(text))]:
        terms |= distinct_terms(text[end:start])
        end = max(end, stop)
    return terms


@F.arrow_udf(T.ArrayType(T.StringType()))
def _terms(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(distinct_terms(text.as_py() or "")) for text in texts], pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _terms_beside(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(terms_beside(text.as_py())) for text in texts], pa.list_(pa.string()))


def entity_places(documents: DataFrame) -> DataFrame:
    """text_id (hash of the text) and entity, one row per document and entity."""

    def places(batches):
        for batch in batches:
            rows = []
            for text_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py()
                rows += [(text_id, entity) for entity in {f"{kind}:{text[start:end].lower()}" for kind, start, end in personal_spans(text)}]
            ids, entities = list(zip(*rows)) or [()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(entities, pa.string())], ["text_id", "entity"])

    texts = documents.where("text is not null").select(F.xxhash64("text"), "text")
    return texts.mapInArrow(places, "text_id long, entity string")


def text_sketches(texts: DataFrame) -> DataFrame:
    """text_id, and the smallest hashes of its runs of five words (``runs``) and of two (``pairs``) under 64 orders.

    The share of equal entries estimates the Jaccard similarity of two texts. Texts without words are left out.
    """
    seeds = mix(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64))

    def smallest(data, bounds, width):
        text, hashes = shingles(data, bounds, width)
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]][: len(text)])
        rows = [np.minimum.reduceat(mix(hashes ^ seed), first) for seed in seeds] if len(first) else np.zeros((SKETCH_SIZE, 0), np.uint64)
        return text[first], np.array(rows).T.view(np.int64).tolist() if len(first) else []

    def sketch(batches):
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                text, runs = smallest(data, bounds, 5)
                ids, (_, pairs) = batch.column(0).take(pa.array(text + row)), smallest(data, bounds, 2)
                lists = [pa.array(values, pa.list_(pa.int64())) for values in (runs, pairs)]
                yield pa.RecordBatch.from_arrays([ids, *lists], ["text_id", "runs", "pairs"])

    return texts.select("text_id", "text").mapInArrow(sketch, "text_id long, runs array<long>, pairs array<long>")


def grouped_texts(documents: DataFrame, wanted: DataFrame, folder: str) -> DataFrame:
    """text_id, group and text, for the texts whose text_id is wanted; edited copies share a group.

    Each text is compared with the first text of every run of words in its sketch, so a passage
    that many texts share costs one comparison per text.
    """
    spark = documents.sparkSession
    texts = documents.where("text is not null").select(F.xxhash64("text").alias("text_id"), "text")
    texts.join(wanted.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"]).write.parquet(f"{folder}/texts")
    texts = spark.read.schema("text_id long, text string").parquet(f"{folder}/texts")
    text_sketches(texts).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema("text_id long, runs array<long>, pairs array<long>").parquet(f"{folder}/sketches")

    runs = sketches.select(F.col("text_id").alias("a"), F.posexplode("runs").alias("place", "run"))
    first = runs.groupBy("place", "run").agg(F.min("a").alias("b"))
    met = runs.join(first, ["place", "run"]).where("a <> b").select("a", "b").distinct()
    one, other = (sketches.select(F.col("text_id").alias(c), F.col("pairs").alias(f"{c}_pairs")) for c in "ab")
    equal = F.size(F.filter(F.zip_with("a_pairs", "b_pairs", lambda x, y: x == y), lambda same: same))
    copies = met.join(one, "a").join(other, "b").where(equal >= COPY_SHARE * SKETCH_SIZE).select("a", "b")
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.schema("a long, b long").parquet(f"{folder}/copies")
    groups = connected_components(copies, f"{folder}/components").toDF("text_id", "group")
    return texts.join(groups, "text_id", "left").select("text_id", F.coalesce("group", "text_id").alias("group"), "text")


def revealing_terms(documents: DataFrame, folder: str, disclosure: float = DISCLOSURE, least_groups: int = LEAST_GROUPS) -> DataFrame:
    """(doc_id, terms): per document, the terms in it that reveal an entity of the corpus.

    With N documents, of which n_e hold the entity, n_t the term and n_et both, a term reveals
    log2(n_et N / (n_e n_t)) of the entity's log2(N / n_e) bits. Entities of the same documents
    are revealed by the same terms, so each such set of documents is counted once. Sets without
    ``least_groups`` groups of copies are left out before terms are counted.
    """
    spark = documents.sparkSession
    entity_places(documents).write.parquet(f"{folder}/places")
    places = spark.read.schema("text_id long, entity string").parquet(f"{folder}/places")
    total = F.lit(documents.count()).cast("double")

    held = places.groupBy("text_id", "entity").agg(F.count("*").alias("copies"))
    same = F.bit_xor(F.xxhash64("text_id", F.lit(1))).alias("place_set")
    entities = held.groupBy("entity").agg(F.sum("copies").alias("n_e"), F.count("*").alias("texts"), same)
    sets = entities.where((F.col("n_e") < total) & (F.col("texts") >= least_groups)).groupBy("place_set", "n_e").agg(F.min("entity").alias("entity"))
    held.join(sets, "entity").select("text_id", "copies", "place_set", "n_e").write.parquet(f"{folder}/sets")
    sets = spark.read.schema("text_id long, copies long, place_set long, n_e long").parquet(f"{folder}/sets")

    texts = grouped_texts(documents, sets, folder)
    several = sets.join(texts.select("text_id", "group"), "text_id").groupBy("place_set").agg(F.countDistinct("group").alias("groups"))
    sets = sets.join(several.where(F.col("groups") >= least_groups).select("place_set"), "place_set")
    of_text = sets.groupBy("text_id", "copies").agg(F.collect_list(F.struct("place_set", "n_e")).alias("sets"))
    paired = (
        texts.join(of_text, "text_id").select("group", "copies", "sets", F.explode(_terms_beside("text")).alias("term"))
        .select("group", "copies", "term", F.explode("sets").alias("s"))
        .groupBy("s.place_set", "s.n_e", "term", "group").agg(F.sum("copies").alias("copies"))
        .groupBy("place_set", "n_e", "term").agg(F.count("*").alias("groups"), F.sum("copies").alias("n_et"))
    )
    paired.where(F.col("groups") >= least_groups).select("term", "n_et", "n_e").distinct().write.parquet(f"{folder}/close")
    close = spark.read.schema("term string, n_et long, n_e long").parquet(f"{folder}/close")
    if close.isEmpty():
        return spark.createDataFrame([], "doc_id long, terms array<string>")

    named = documents.select(F.col("doc_id").alias("doc_id"), F.explode(_terms("text")).alias("term"))
    counted = named.groupBy("term").agg(F.count("*").alias("n_t"))
    revealed = F.log2(F.col("n_et") * total / (F.col("n_e") * F.col("n_t")))
    close.join(counted, "term").where(revealed >= disclosure * F.log2(total / F.col("n_e"))).select("term").distinct().write.parquet(f"{folder}/revealing")
    revealing = spark.read.schema("term string").parquet(f"{folder}/revealing")
    named.join(revealing, "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms")).write.parquet(f"{folder}/terms")
    return spark.read.schema("doc_id long, terms array<string>").parquet(f"{folder}/terms")


def all_spans(text: str, terms: list[str] | None) -> list[tuple[str, int, int]]:
    """Spans of personal data, then of the given terms."""
    marked = set(terms or ())
    return personal_spans(text) + [(TERM, start, end) for term, start, end in (term_places(text) if marked else ()) if term in marked]


def without_spans(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span replaced by its kind in capitals, such as ``<EMAIL>``."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]]) if parts else text


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array, terms: pa.Array) -> pa.Array:
    rows = (all_spans(text.as_py() or "", marked.as_py()) for text, marked in zip(texts, terms))
    return pa.array([[dict(kind=k, start=s, end=e) for k, s, e in spans] for spans in rows], SPAN_TYPE)


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given spans; null stays null."""
    found = ([(s["kind"], s["start"], s["end"]) for s in row.as_py() or ()] for row in spans)
    return pa.array([without_spans(text.as_py(), row) for text, row in zip(texts, found)], pa.string())


@F.arrow_udf(T.StringType())
def _clean(texts: pa.Array, terms: pa.Array) -> pa.Array:
    pairs = ((text.as_py(), marked.as_py()) for text, marked in zip(texts, terms))
    return pa.array([without_spans(text, all_spans(text or "", marked)) for text, marked in pairs], pa.string())


def _with_terms(documents: DataFrame, folder: str) -> DataFrame:
    terms = revealing_terms(documents, folder).select(F.col("doc_id").alias("_doc"), F.col("terms").alias("_terms"))
    return documents.join(terms, documents["doc_id"] == F.col("_doc"), "left")


def with_personal_spans(documents: DataFrame, folder: str) -> DataFrame:
    """Add ``personal_spans`` (kind, start, end; code points, end exclusive) to the documents.

    ``folder`` receives the corpus statistics. Null and empty texts have no spans; repeated
    rows get the same ones; an empty table stays empty.
    """
    return _with_terms(documents, folder).withColumn("personal_spans", _spans("text", "_terms")).drop("_doc", "_terms")


def without_personal_data(documents: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data and revealing terms in ``text`` replaced by their kind.

    Spans are found and replaced in one function, so that a task needs one Python worker.
    Null and empty texts stay as they are.
    """
    return _with_terms(documents, folder).withColumn("text", _clean("text", "_terms")).drop("_doc", "_terms")


def span_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(documents: DataFrame, folder: str) -> DataFrame:
    """Per document: counts by kind, SHA-256 of the pattern spans and the text of all spans."""
    found = with_personal_spans(documents.select("doc_id", "text"), folder).select("doc_id", "personal_spans")
    spans = F.col("personal_spans")
    counts = [F.size(F.expr(f"filter(personal_spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = span_text(F.filter(spans, lambda s: s["kind"] != TERM))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), span_text(spans).alias("spans"))
