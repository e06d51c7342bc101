"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from growthkit.llm.components import components
from growthkit.llm.shingle_join import near_duplicate_groups
from tests.llm.helpers import shingles, smallest_reachable

SCHEMA = "doc_id long, text string, component_id string"


def edited_copies(seed: int) -> list[tuple]:
    """Made-up texts: families of edited copies, exact copies, fragments and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(6):
        base = rng.choices(words, k=rng.choice([8, 40, 90, 150]))
        rows.append(base)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(copy[: len(copy) - rng.choice([0, 0, 1, 4])])
    texts = [" ".join(r) for r in rows] + ["one two", "One  TWO", "one", "", None, " \n", "la " * 40_000]
    ids = rng.sample(range(-50, 10_000), len(texts))
    return [(i, t, "clash") for i, t in zip(ids, texts)]


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 3, 90), (2, 5, 80), (3, 3, 60)])
def test_groups_equal_all_pairs(spark, seed, n, percent):
    rows = edited_copies(seed)
    sets = {i: shingles(t, n) for i, t, _ in rows}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert links
    least = smallest_reachable(list(sets), links)
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), n, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), least[i]) for i, s in sets.items()}


def test_null_ids_and_empty_tables(spark):
    rows = [(None, "a b c d", None), (None, "a b c d", None), (5, "a b c d", None), (5, "a b c d", None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (5, 5), (5, 5)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA), 3, 90).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(i, 7) for i in range(300, 330)]
    links = spark.createDataFrame([*chain, *star, (9, 9)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(300, 330)]}
