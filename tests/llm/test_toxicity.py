"""Toxicity scores on made-up texts with a few made-up insults."""

import random

import pytest

from growthkit.llm.toxicity import THRESHOLD, score_toxicity

INSULTS = ["glorpface", "snarfbag", "wuzzlehead"]
DOCS = "doc_id long, text string, score string"


def texts(count: int, seed: int) -> list[tuple[str, int]]:
    """Made-up texts, every fourth with one insulting sentence."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(count):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.randrange(1, 12))]
        if i % 4 == 0:
            sentences.insert(rng.randrange(len(sentences) + 1), f"You are a {rng.choice(INSULTS)}")
        rows.append((". ".join(sentences) + ".", int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    known, new = texts(600, 1), texts(200, 2)
    odd = [None, "", " ... ", "w1 " * 50_000]
    docs = [(i, t, "clash") for i, t in enumerate([t for t, _ in known + new] + odd)]
    labels = [(i, y) for i, (_, y) in enumerate(known)] + [(0, 0), (3, None), (None, 1), (10**9, 1)]
    table = score_toxicity(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    return {r.doc_id: r for r in table.collect()}, [t for t, _ in known + new], [y for _, y in known + new]


def test_held_out_texts_are_told_apart(scored):
    rows, _, labels = scored
    right = sum((rows[i].score >= THRESHOLD) == labels[i] for i in range(600, 800))
    assert right >= 196


def test_offending_sentences_are_located(scored):
    rows, plain, labels = scored
    found = [plain[i].encode()[s.start : s.end].decode() for i in range(600, 800) for s in rows[i].offending]
    assert len(found) >= 45
    assert all(any(w in sentence for w in INSULTS) for sentence in found)


def test_odd_texts_get_a_low_score(scored):
    rows, plain, _ = scored
    assert len(rows) == len(plain) + 4
    assert [rows[len(plain) + k].score for k in (0, 1)] == [0.0, 0.0]
    assert rows[len(plain) + 2].score < THRESHOLD and rows[len(plain) + 3].score < THRESHOLD


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "You are", None)], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    (row,) = score_toxicity(docs, labels).collect()
    assert row.score < 0.01
    assert score_toxicity(docs.where("false"), labels).count() == 0


def test_words_outside_the_fitted_sample_are_learned(spark):
    known = texts(3000, 3)
    rare = {i: f"w{i % 300} w7. Go home zorblenose." for i in range(0, 3000, 200)}  # a made-up insult in 15 texts
    docs = [(i, rare.get(i, t), None) for i, (t, _) in enumerate(known)]
    new = [(5000, "w1 w2 w3. Go home zorblenose. w4 w5.", None), (5001, "w1 w2 w3. w4 w5.", None)]
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(known)], "doc_id long, toxic int")
    table = score_toxicity(spark.createDataFrame(docs + new, DOCS), labels, documents=100)
    rows = {r.doc_id: r.score for r in table.where("doc_id >= 5000").collect()}
    assert rows[5000] >= THRESHOLD > rows[5001]
