"""Language predictions on short made-up texts."""

import random

from growthkit.llm.languages import UNKNOWN, best_temperature, predict_languages, softmax

import numpy as np

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "rea"],
    "bb": ["sch", "und", "ver", "ß", "gen"],
    "cc": ["ção", "nh", "lh", "os", "ei"],
}
DOCS = "doc_id long, text string, lang string, score string"


def texts(count: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    word = lambda parts: "".join(rng.choices(parts, k=rng.randrange(1, 4)))
    names = sorted(SYLLABLES)
    return [(" ".join(word(SYLLABLES[names[i % 3]]) for _ in range(rng.randrange(3, 60))), names[i % 3]) for i in range(count)]


def test_held_out_texts_and_odd_rows(spark):
    known = [(i, t, y, "clash") for i, (t, y) in enumerate(texts(300, 1))]
    known += [(None, "ka lo", None, None), (1, None, "zz", None), (1, "ka lo mi", "aa", None)]
    new = [(i, t, None, "clash") for i, (t, _) in enumerate(texts(150, 2))]
    odd = [(1000, None, "aa", ""), (1001, "", "aa", ""), (1002, "12, 34!", "aa", ""), (1003, "UND VER " * 30_000, "aa", "")]
    got = predict_languages(spark.createDataFrame(new + odd, DOCS), spark.createDataFrame(known, DOCS)).collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert len(got) == 154
    assert sum(found[i][0] == y for i, (_, y) in enumerate(texts(150, 2))) >= 147
    assert [found[i] for i in (1000, 1001, 1002)] == [(UNKNOWN, 0.0)] * 3
    assert found[1003][0] == "bb"
    assert all(0 <= score <= 1 for _, score in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka", "aa", None)], DOCS)
    (row,) = predict_languages(docs, docs.where("false")).collect()
    assert (row.lang_pred, row.score) == (UNKNOWN, 0.0)
    assert predict_languages(docs.where("false"), docs).count() == 0


def test_temperature_makes_margins_honest():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=p) for p in softmax(margins)])
    assert 0.8 < best_temperature(margins, labels) < 1.25
    assert 4 < best_temperature(5 * margins, labels) < 6.3
