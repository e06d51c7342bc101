import numpy as np
import pytest

from growthkit.llm import vector_search
from growthkit.llm.vector_search import SortedLists, embedding_neighbours_job, top_k

SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors, queries, k):
    out = []
    for q, query in queries.items():
        scores = [(-sum(a * b for a, b in zip(query, v, strict=True)), i) for i, v in vectors.items() if i != q and len(v) == len(query)]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(0)
    vectors = {i: [int(x) for x in rng.integers(-3, 4, 6)] for i in range(700)}
    vectors |= {700 + i: [9, 0, 0, 0, 0, 0] for i in range(50)} | {800: [1, 2], 801: [3, 1], 802: [2**40, -(2**40)], 803: [2**20, 5]}
    queries = {i: v for i, v in vectors.items() if i % 20 == 0 or i > 800}
    odd = [(None, [1] * 6), (900, None), (901, []), (902, [1, None, 1, 1, 1, 1])]
    df = spark.createDataFrame([*vectors.items(), *vectors.items(), *odd], SCHEMA).selectExpr("*", "1 AS score", "2 AS block")
    asked = spark.createDataFrame([*queries.items(), *odd], SCHEMA)
    got = sorted(tuple(r) for r in top_k(df, asked, 5).collect())
    assert got == brute_force(vectors, queries, 5)
    assert top_k(df.where("false"), asked, 5).collect() == []


def test_search_stops_when_no_other_vector_can_be_better():
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 1000, (5000, 8))
    lists = SortedLists(np.arange(5000), vectors)
    query = np.array([1000, 5, 0, 0, 0, 0, 0, 1])
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    lists.as_doubles = lists.as_doubles.view(Counted)
    best = lists.search(-1, query, 5, None)
    scores = vectors @ query
    assert best == sorted(((int(s), i) for i, s in enumerate(scores)), key=lambda b: (-b[0], b[1]))[:5]
    assert sum(scored) < 1000


@pytest.mark.parametrize("largest", [3, 2**29])
def test_queries_that_read_together_find_what_each_finds_alone(largest):
    """Many equal scores, queries with and without a known score, and numbers that doubles can't hold."""
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (300, 4))
    vectors[7] = largest
    lists = SortedLists(rng.permutation(300), vectors)
    ids, queries = lists.ids[:20], lists.vectors[:20]
    known = [None if i % 2 else 5 for i in range(20)]
    products = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            products.append(len(self))
            return np.asarray(self) @ other

    lists.as_doubles = lists.as_doubles.view(Counted)
    least = np.array([-np.inf if x is None else x for x in known], object)
    query, found, scores, raised = lists.search_together(ids, queries, 5, least)
    if largest == 3:
        assert sum(products) <= 300
    for i in range(20):
        every = sorted((-sum(a * b for a, b in zip(queries[i].tolist(), v, strict=True)), j) for j, v in zip(lists.ids.tolist(), lists.vectors.tolist(), strict=True) if j != ids[i])
        want = [(-s, j) for s, j in every if known[i] is None or -s >= known[i]][:5]
        assert [(int(s), int(j)) for s, j in zip(scores[query == i], found[query == i], strict=True)] == want
        assert lists.search(ids[i], queries[i], 5, known[i]) == want
        assert raised[i] == (want[-1][0] if len(want) == 5 else known[i])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_neighbours_of_embeddings(spark, which):
    from tests.conftest import data_dir

    rows = spark.read.parquet(f"{data_dir(which)}/embeddings.parquet").collect()
    whole = [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    vectors = {r.vec_id: [int(np.floor(256 * x)) for x in r.embedding] for r in whole}
    queries = {i: v for i, v in vectors.items() if i % 50 == 0}
    df = embedding_neighbours_job(spark, data_dir(which))
    assert df.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, df.collect())) == brute_force(vectors, queries, 5)
