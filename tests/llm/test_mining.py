"""Hard negatives, text scores and phrases on small tables made up for the tests, against brute force."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter

import numpy as np
import pytest

from roadflow.llm import hard_negatives, phrases, text_model

WORDS = "river stone garden letter window market bridge winter silver orange travel music paper little corner yellow summer".split()
NULL, INFINITE = None, float("inf")


@pytest.fixture()
def folder(tmp_path):
    return lambda: str(tmp_path / uuid.uuid4().hex)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_hard_negatives_equal_comparing_all(spark, folder, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    random = np.random.default_rng(1)
    centres = random.normal(size=(3, 8))
    rows = [(i, [float(x) for x in centres[i % 3] * random.choice([0.1, 1]) + random.normal(size=8) * 0.4], int(random.integers(0, 4))) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 2) for i in range(40)] + [(340, [0.0] * 8, 1), (341, [-0.0] * 8, 2), (342, [1e6] * 8, 1), (343, [9e5] * 8, 2)]
    odd = [(400, NULL, 1), (401, rows[1][1], NULL), (402, [NULL] * 8, 1), (403, [INFINITE] * 8, 1), (404, [1.0], 1), (NULL, rows[1][1], 1), (405, [1e300] * 8, 1), rows[5]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, angles string")
    expected = []
    vectors = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    for a in (i for i in vectors if i % 10 == 0):
        scores = {i: sum(x * y for x, y in zip(v, vectors[a][0])) for i, (v, _) in vectors.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if vectors[i][1] == vectors[a][1]][:5]:
            inside = [i for i in ranked if vectors[i][1] != vectors[a][1] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(inside[:5], 1)]
    found = hard_negatives.hard_negatives(table, "vec_id % 10 = 0", folder())
    assert sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(table.limit(0), "true", folder()).count() == 0
    assert hard_negatives.hard_negatives(table, "false", folder()).count() == 0


def made_up_texts() -> list[str | None]:
    random = np.random.default_rng(2)
    prose = [" ".join(random.choice(WORDS, int(random.integers(3, 200)))) for _ in range(300)]
    return [*prose, NULL, "", " \n\t ", "One", "one", prose[0], prose[0], "é日本 " * 5, " ".join(WORDS * 4000), "xq" * 60_000, "stone\x0briver\x00 stone\x00"]


def test_text_scores_count_words_exactly_and_learn(spark, folder, monkeypatch):
    monkeypatch.setattr(text_model, "BLOCK_BYTES", 1 << 16)
    monkeypatch.setattr(text_model, "GROUP_WINDOWS", 1 << 9)
    texts = dict(enumerate(made_up_texts()))
    table = spark.createDataFrame([(i, t, "x", "x") for i, t in texts.items()], "doc_id long, text string, score string, key string")
    got = {r.doc_id: r for r in text_model.score_texts(table, "doc_id % 4 <> 1", folder()).collect()}
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lowered(t)), None] for i, t in texts.items()}
    known = Counter(w for i, ws in words.items() if i % 4 != 1 for w in ws)
    total, distinct = sum(known.values()), len(known)
    assert sorted(got) == sorted(texts)
    for i, ws in words.items():
        base = sum(math.log10((known[w] + 1) / (total + distinct + 1)) for w in ws)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (i % 4 == 1, len(ws), sum(known[w] > 0 for w in ws), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9, abs_tol=1e-9) and got[i].score < 0
    assert got[301].score == got[302].score == got[300].score
    prose = text_model.score_texts(table.where("doc_id < 300"), "doc_id % 4 <> 1", folder()).where("held_out")
    score, base = prose.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > 1.1 * base  # both are below 0; words drawn at random leave nothing to gain over counting them
    none = text_model.score_texts(table, "false", folder()).where("doc_id = 3").first()
    assert none.base_score == 0 and none.n_known == 0 and math.isclose(none.bits_per_byte, 8, rel_tol=1e-3)
    assert text_model.score_texts(table.limit(0), "true", folder()).count() == 0


def test_predictions_of_all_bytes_add_up_to_one():
    seen = np.frombuffer(b"the cat and the hat and the mat ", np.uint8).astype(np.uint64)
    windows = np.unique([int(sum(int(seen[i - k]) << (40 - 8 * k) for k in range(6))) for i in range(5, len(seen))]).astype(np.uint64)
    context = windows[3] & np.uint64((1 << 40) - 1)
    every = (np.arange(256, dtype=np.uint64) << np.uint64(40)) | context
    both = np.unique(np.r_[windows, every])
    scores = text_model.window_scores(both, np.isin(both, windows).astype(np.int64) * 3, np.ones((256, 256)))
    assert math.isclose((10 ** scores[np.isin(both, every)]).sum(), 1, rel_tol=1e-9)


def expected_phrases(rows, least, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        held = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= frequent[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in held:
                score, k = min((1000 * a * sizes[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score


@pytest.mark.parametrize("trie_phrases", [2_000_000, 40])
def test_phrases_equal_counting_all(spark, folder, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    random = np.random.default_rng(3)
    fixed = ["New river stone garden letter", "silver orange", "the the the the the the", "été 日本 winter"]
    parts = [*WORDS, *fixed, *fixed, "stop.", "so,", "a;b", "\n", "!"]
    rows = [(str(random.choice(["en", "de", "und"])), " ".join(random.choice(parts, 60))) for _ in range(60)]
    rows += [(None, rows[0][1]), (None, None), ("en", ""), ("fr", "one two"), rows[1], rows[1], ("en", "zz " * 30_000), ("en", "y" * 50_000)]
    table = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, phrase string")
    found = phrases.collocations(table, folder(), least=6, top=50).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, found.collect())) == sorted(expected_phrases(rows, 6, 50))
    assert phrases.collocations(table.limit(0), folder()).count() == 0
