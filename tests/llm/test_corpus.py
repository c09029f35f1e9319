"""Corpus preparation on small tables made up for the tests, against brute force, round trips and held-out labels.

The texts, addresses and numbers are invented.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from roadflow.llm import (
    benchmark_overlap, nearest_vectors, personal_data, piece_encoding, quality, repeated_passages, sharding,
    similar_documents, token_shards, url_filter,
)
from roadflow.llm.graphs import connected_components
from roadflow.llm.suffixes import suffix_array

WORDS = "river stone garden letter window market bridge winter silver orange travel music paper little corner yellow summer".split()


def prose(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS, words)) + "."


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, very long, copied and nearly copied texts, and texts that share a passage."""
    passage, base = prose(1, 90), prose(2, 120)
    edited = base.split()
    edited[60] = "changed"
    return [
        None, None, "", " \n\t", "one", "One  two\nthree", base, base, " ".join(edited), base.upper(), passage, "before " + passage + " after",
        prose(3, 40) + passage + prose(4, 40) + passage, "é" * 500, "aa" * 700, "a" * 900, prose(5, 20_000), "ab" * 20 + "日本" * 150, prose(6, 30),
    ]


CLASHING = ["shard", "slot", "node", "gram", "doc", "terms", "items", "score", "token", "_id"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, *(["x"] * len(CLASHING))) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING))


@pytest.fixture()
def folder(tmp_path):
    return lambda: str(tmp_path / uuid.uuid4().hex)


def by_id(frame, *columns):
    return {r[0]: tuple(r)[1:] for r in frame.select("doc_id", *columns).collect()}


def test_suffix_arrays_equal_sorting():
    random = np.random.default_rng(3)
    for _ in range(500):
        text = random.integers(0, random.integers(1, 4) + 1, random.integers(0, 25)).tolist() * int(random.integers(1, 4))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def expected_without_repeats(texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("group", [1000, 1])
def test_repeated_passages_equal_brute_force(documents, folder, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP_FRAGMENTS", group)  # 1 sends every group to the counting path
    short = documents.where("doc_id <> 16")
    found = by_id(repeated_passages.without_repeats_report(short, folder()), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    texts = [t for i, t in enumerate(odd_texts()) if i != 16]
    assert [found[i] for i in sorted(found)] == list(expected_without_repeats(texts))


def expected_components(texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def test_similar_components_equal_brute_force(spark, folder):
    texts = odd_texts()
    words = prose(9, 200).split()
    for step in range(0, 120, 4):  # a chain: neighbours are similar, its ends are not
        words[step] = f"new{step}"
        texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(similar_documents.similar_components(frame, folder()), "n_shingles", "component_id")
    assert [found[i] for i in sorted(found)] == expected_components(texts)


def test_components_of_a_long_path(spark, folder):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links, folder()).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}


def test_shards_are_even_and_places_gapless(documents, folder):
    many = documents.crossJoin(documents.sparkSession.range(40)).withColumn("doc_id", F.col("doc_id") + F.col("id") * 100).where("doc_id % 100 <> 16")
    rows = sharding.shard_documents(many, folder()).collect()
    sizes, places = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == many.count() and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 2000
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_moves_slots_only_into_the_new_shard(spark):
    sizes = spark.range(512).selectExpr("cast(id as int) as virtual_slot", "100 + id % 7 as slot_size")
    first = sharding.assign_slots(sizes, 4)
    old, new = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, sharding.assign_slots(sizes, 5, first)))
    moved = [s for s in old if old[s] != new[s]]
    assert len(new) == 512 and len(moved) < 512 * 0.23
    assert sum(new[s] == 4 for s in moved) >= len(moved) - 8


def test_pieces_equal_the_library_and_decode_back(documents):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoded = piece_encoding.encode_texts(documents, model_file)
    ids, texts = by_id(encoded, "ids"), by_id(piece_encoding.decode_ids(encoded, model_file), "text")
    for i, text in enumerate(odd_texts()):
        assert ids[i][0] == library.encode(text or "") and texts[i][0] == library.decode(ids[i][0])
    model = piece_encoding.PieceModel(model_file)
    for text in ["   two  spaces ", "x\n\n y", "▁mark", "</s><0x0A>", "12.5% (ok)", "\0", " " * 45]:
        assert model.encode(text).tolist() == library.encode(text)


def test_token_shards_equal_a_plain_permutation(spark, documents, folder):
    ranks, source, target, length = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), folder(), folder(), 64
    documents.repartition(3).write.parquet(source)
    stored = spark.read.parquet(source)
    total = token_shards.write_token_shards(stored, target, ranks, length=length, shard_bytes=20_000)
    rows = sorted(token_shards.read_token_shards(spark, target, length=length).collect())
    assert [r.slot for r in rows] == list(range(total)) and len({r.shard for r in rows}) > 5

    model, tasks = token_shards.Tokenizer(ranks), {}
    for r in stored.where("text <> ''").select(F.spark_partition_id().alias("task"), "text").collect():
        tasks.setdefault(r.task, []).extend([*model.encoding.encode_ordinary(r.text), 50256])
    places = (max(tasks) + 1) << token_shards.TASK_BITS
    expected = []
    for task, ids in tasks.items():
        for i in range(0, len(ids), length):
            place = token_shards.permuted(np.array([(task << token_shards.TASK_BITS) + i // length]), places, 1)[0]
            expected.append((place, (ids[i : i + length] + [token_shards.PADDING] * length)[:length]))
    assert [r.ids for r in rows] == [ids for _, ids in sorted(expected)]
    for before, row in zip(rows, rows[1:]):
        assert row.byte_offset == (before.byte_offset + 2 * length + 1 if row.shard == before.shard else 0)


def test_long_words_are_not_kept():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = piece_encoding.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens, text = token_shards.Tokenizer(ranks), "a short word and " + "日本" * 500 + " " + "x" * 300
    assert tokens.encode(text) == tokens.encode(text) == tokens._ids(text)
    assert pieces.encode(text).tolist() == pieces.encode(text).tolist()
    assert max(map(len, tokens.words)) <= 32 and max(map(len, [*pieces.words, *pieces.inner])) <= 64


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(token_shards.permuted(np.arange(size), size, key=5).tolist()) == list(range(size))


def test_quality_on_held_out_labels(spark, medium, folder, documents):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    scored = quality.score_quality(spark.read.parquet(f"{medium}/documents.parquet"), labels, folder())
    tested = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert tested > 0.95
    odd = quality.score_quality(documents, labels.limit(0), folder()).collect()
    assert len(odd) == len(odd_texts()) and {r.score for r in odd} == {0.5}


def test_benchmark_items_are_found_with_edits(spark):
    item = prose(20, 40)
    edited = item[:50] + "#" + item[60:]
    rows = [(1, "x " + item.upper()), (2, "start " + edited + " end"), (3, prose(21, 60)), (4, None), (5, ""), (6, item[:100])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in benchmark_overlap.benchmark_matches(frame, benchmark).collect()}
    assert found == {(1, 7, 0), (2, 7, 10)}
    assert {r.doc_id for r in benchmark_overlap.without_benchmark(frame, benchmark).collect()} == {3, 4, 5, 6}
    assert benchmark_overlap.benchmark_matches(frame, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_match_as_whole_words(spark):
    texts = ["Ask: what is 7 x 8? Now", "what is 7 x 81", "somewhat is 7 x 8", "what is 7 x 9", "somewhat is 7 x 8, what is 7 x 8", "問題は東京です"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is 7 x 8"), (2, "東京"), (3, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance, r.end_char) for r in benchmark_overlap.benchmark_matches(frame, benchmark).collect()}
    assert found == {(0, 1, 0, 18), (4, 1, 0, 32), (5, 2, 0, 5)}


def test_personal_data_patterns():
    text = "a@b.co_x@y.example.org 10.0.0.256 1.2.3.4, 4111 1111 1111 1111, +49 (30) 1234-567; +1 2 @ a@b"
    assert [(k, text[s:e]) for k, s, e in personal_data.personal_spans(text)] == [
        ("email", "a@b.co"), ("email", "_x@y.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567"),
    ]


def test_revealing_terms_are_marked_and_redacted(spark, folder):
    mail = "jo.doe@example.org"
    rows = [(i, f"{prose(i, 12)} ask Kestrel {mail} {prose(i + 50, 12)}") for i in range(4)]
    rows += [(i, prose(i, 60)) for i in range(10, 60)] + [(90, None), (91, ""), (92, "Kestrel wrote this")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.with_personal_spans(documents, folder())
    texts = by_id(found.withColumn("text", personal_data.redacted("text", "personal_spans")), "text")
    assert "<TERM> <EMAIL>" in texts[0][0] and mail not in texts[0][0]
    assert texts[10] == (rows[4][1],) and texts[90] == (None,) and texts[92] == ("<TERM> wrote this",)
    assert by_id(personal_data.without_personal_data(documents, folder()), "text") == texts


def test_revealing_terms_may_hold_any_letters_and_common_words_stay(spark, folder):
    mail = "jo.doe@example.org"  # made up, as are the names
    rows = [(i, f"{prose(i, 12)} with Gärtner {mail} {prose(i + 50, 12)}") for i in range(4)]
    rows += [(i, f"{prose(i, 30)} with {prose(i + 90, 30)}") for i in range(10, 60)]
    terms = personal_data.revealing_terms(spark.createDataFrame(rows, "doc_id long, text string"), folder())
    assert by_id(terms, "terms") == {i: (["gärtner"],) for i in range(4)}


def test_a_contact_block_repeated_in_different_texts_reveals_but_near_copies_do_not(spark, folder):
    block, copied = "Contact Kestrel info@example.org", prose(7, 80)  # made up, as are the copies and their address
    rows = [(i, f"{prose(i, 40)} {block} {prose(i + 50, 40)}") for i in range(6)]
    edited = [" ".join(w if (n + i) % 12 else "changed" for n, w in enumerate(copied.split())) for i in range(6)]
    rows += [(i + 10, f"{text} Osprey help@example.org {text}") for i, text in enumerate(edited)]
    rows += [(i, prose(i, 60)) for i in range(20, 90)]
    terms = personal_data.revealing_terms(spark.createDataFrame(rows, "doc_id long, text string"), folder())
    assert {i: set(t) for i, (t,) in by_id(terms, "terms").items()} == {i: {"contact", "kestrel"} for i in range(6)}


def test_names_far_from_the_address_and_without_spaces_reveal(spark, folder):
    mail = "jo.doe@example.org"  # made up, as are the names
    rows = [(i, f"Kestrel\t{prose(i, 60)} {mail}\t{prose(i + 50, 60)}") for i in range(4)]
    rows += [(i, f"{'天地人'[i % 3] * 70}张伟{mail}{'上下中'[i % 3] * 70}") for i in range(10, 13)]
    rows += [(i, prose(i, 60)) for i in range(20, 90)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    texts = by_id(personal_data.without_personal_data(documents, folder()), "text")
    assert all(texts[i][0].startswith("<TERM>\t") for i in range(4)) and texts[20] == (prose(20, 60),)
    assert all("<TERM><EMAIL>" in texts[i][0] and "张" not in texts[i][0] for i in range(10, 13))


def test_distinct_terms_are_those_with_places():
    for text in ("", "Near the_Way ab 3way", "Gärten ΟΔΟΣ Near İzmir naïve_x", "near 张伟明 Gärten", "カタカナ ab"):
        assert personal_data.distinct_terms(text) == {term for term, _, _ in personal_data.term_places(text)}


def test_terms_are_whole_words_outside_personal_data():
    text = "a" * 70 + " near " + "jo.doe@example.org" + " by\tthe_Way2 " + "b" * 70 + " 张伟明"  # made up
    assert personal_data.terms_beside(text) == {"a" * 70, "near", "the", "way", "b" * 70, "张伟", "伟明"}


def test_urls_follow_rules_then_the_model(spark):
    cases = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"), "HTTP://Example.NET/fr": ("net/", "block"), "http://x.org/fr/2?q": ("org/fr/", "allow"),
        "http://www.example.com/de/#t": ("example.com/de/", "block"), "http://badexample.com/de/1": (None, "allow"),
        "https://casino-bonus.example.com/en/3": (None, "block"), "https://museum.example.com/en/3": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, None, "", "no url"])], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, url_filter.train_url_model(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows[: len(cases)]] == list(cases.values())
    assert all((r.host, r.path, r.rule) == ("", "", None) for r in rows[len(cases) :])


def test_url_model_on_sites_it_has_not_seen(spark):
    unwanted = """casinoroyale pokerstars-club luckyslots888 bet-on-sports buyviagraonline discountpills paydayloanstoday
    freepornvideos xxxcams adulthookups torrentz warezbb keygens crackedsoftware replicawatches adserver7""".split()
    wanted = """cityhospital oldtownmuseum physicsforum springfieldlibrary mountainhikes localweather bookclub gardeners
    cyclingclub musicschool railwaytimes kitchenrecipes villagebakery chemistrylab theatregroup rivertours""".split()
    # Hosts made up for the test; none of them is in the training table.
    rows = [(i, f"https://{name}.example.com/en/{i}") for i, name in enumerate([*unwanted, *wanted])]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), url_filter.train_url_model(url_filter.labelled_urls(spark)))
    verdicts = [r.verdict for r in judged.orderBy("page_id").collect()]
    assert verdicts[: len(unwanted)].count("block") >= 0.8 * len(unwanted)
    assert verdicts[len(unwanted) :].count("allow") >= 0.9 * len(wanted)


def test_trigrams_of_very_long_urls_take_linear_time(spark):
    texts = ["", "a", "Ünï😀x", "ab\ncd"]
    rows = url_filter.with_trigrams(spark.createDataFrame([(t, "") for t in texts], "host string, path string")).collect()
    for text, row in zip(texts, rows):
        marked = f"<{text}>"
        assert row.grams == [marked[i : i + 3] for i in range(len(marked) - 2)]
    url = "https://museum.example.com/" + "path/" * 200_000
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    started = time.monotonic()
    assert url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), model).count() == 1
    url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), model).collect()
    assert time.monotonic() - started < 20


def test_nearest_vectors_recall(spark, folder):
    vectors = np.random.default_rng(4).normal(size=(1500, 24))
    vectors[100:140] = vectors[100]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found: dict[int, list] = {}
    for r in nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", folder()).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 20)) and all(len(f) == 20 for f in found.values())
    hits = 0
    for q, near in found.items():
        scores = vectors @ vectors[q]
        hits += len({v for _, v, _ in near} & {i for i in np.lexsort((np.arange(1500), -scores)) if i != q and i in np.argsort(-scores)[:21]})
        assert all(abs(s - scores[v]) < 1e-9 for _, v, s in near)
    assert hits >= 0.9 * 20 * len(found)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest_vectors.nearest_vectors(few, "vec_id = 0", folder()).count() == 2


def test_empty_tables(spark, documents, folder, small):
    none = documents.limit(0)
    assert repeated_passages.without_repeats(none, folder()).count() == 0
    assert similar_documents.similar_components(none, folder()).count() == 0
    assert sharding.shard_documents(none, folder()).count() == 0
    assert personal_data.personal_data_report(none, folder()).count() == 0
    assert nearest_vectors.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true", folder()).count() == 0


def test_pipeline_keeps_clean_documents(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    result = corpus_pipeline.run(spark, small)
    assert result.columns == ["doc_id", "ids"] and 0.4 * documents.count() < result.count() < documents.count()


def test_postings_without_a_partner_are_dropped(spark):
    """Tokens that occur once are dropped, also where equal ones fall into different Arrow batches."""
    from roadflow.llm.similar_documents import POSTING, shared_postings

    rows = [(token, node, 0) for token in range(40) for node in range(token % 4)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        kept = shared_postings(spark.createDataFrame(rows, POSTING)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, kept)) == [r for r in rows if r[0] % 4 > 1]
