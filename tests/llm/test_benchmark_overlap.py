"""Benchmark passages found by suffix arrays against a scan with every window."""

import random
import re

from growthkit.llm import benchmark_overlap
from growthkit.llm.benchmark_overlap import find_benchmark_passages, with_contamination
from tests.llm.helpers import lower

DOCS = "doc_id long, text string, items string"
ITEMS = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_hits_equal_a_scan_of_all_windows(spark):
    rng = random.Random(4)
    letters = list("abcdé")
    items = [(i, " ".join(rng.choices(letters, k=rng.choice([1, 3, 6, 9, 20])))) for i in range(12)]
    items += [(11, items[0][1]), (None, "x y z"), (90, None), (91, "..."), (92, "")]
    docs = []
    for i in range(60):
        parts = [" ".join(rng.choices(letters, k=rng.randrange(30)))]
        if i % 3 == 0:
            parts.append(rng.choice(items[:12])[1].upper().replace(" ", ", "))
        docs.append((i, " ".join(parts), "clash"))
    docs += [(60, None, "clash"), (61, "", "clash"), (62, "x-y-z", "clash"), (62, "x-y-z", "clash"), (63, "q " * 50_000, "")]

    found = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window=6)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in with_contamination(found).collect())

    want = []
    for doc_id, text, _ in docs:
        own, hit, names = words(text), set(), set()
        for item_id, test in items:
            test = words(test)
            size = min(6, len(test))
            for k in range(len(test) - size + 1 if test else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == test[k : k + size]:
                        hit.update(range(at, at + size))
                        names.add(item_id)
        named = sorted(str(n) for n in names if n is not None)
        want.append((doc_id, len(own), len(hit), named, bool(hit) and 20 * len(hit) >= len(own)))
    assert got == sorted(want)


def longest(own, tests, window):
    """All (item, place in it, start, end) of matches that can't grow, the longest for each item and start."""
    best = {}
    for name, test in tests:
        for k in range(len(test)):
            for at in range(len(own)):
                n = 0
                while k + n < len(test) and at + n < len(own) and test[k + n] == own[at + n]:
                    n += 1
                grows = k and at and test[k - 1] == own[at - 1]
                if n >= min(window, len(test)) and not grows and n > best.get((name, at), (0, 0))[0]:
                    best[name, at] = (n, k)
    return sorted((name, k, at, at + n) for (name, at), (n, k) in best.items())


def test_matches_reach_as_far_as_the_texts_agree(spark, monkeypatch):
    rng = random.Random(8)
    numbered = [f"w{i}" for i in range(20)]
    items = [("a", numbered[:14]), ("b", numbered[5:]), ("c", ["w3", "w4"])]
    items += [(f"r{i}", rng.choices("xyz", k=rng.randrange(1, 15))) for i in range(6)]
    docs = [numbered, numbered[2:9] * 2, *(rng.choices("xyz", k=40) for _ in range(20)), []]
    table = spark.createDataFrame([(i, " ".join(d), "") for i, d in enumerate(docs)], DOCS)
    tests = spark.createDataFrame([(name, " ".join(t)) for name, t in items], "item_id string, text string")

    found = {r.doc_id: r for r in find_benchmark_passages(table, tests, window=4).collect()}
    assert [tuple(m) for m in found[0].matches] == [("a", 0, 0, 14), ("c", 0, 3, 5), ("b", 0, 5, 20)]
    for i, own in enumerate(docs):
        assert sorted(tuple(m) for m in found[i].matches) == longest(own, items, 4)

    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", 60)  # several passes
    again = {r.doc_id: r for r in find_benchmark_passages(table, tests, window=4).collect()}
    assert again == found


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "")], DOCS), spark.createDataFrame([], ITEMS)
    (row,) = find_benchmark_passages(docs, items).collect()
    assert (row.n_words, row.hits, row["items"]) == (1, [], [])
    assert find_benchmark_passages(docs.where("false"), items).count() == 0
