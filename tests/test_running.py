"""Running totals, numbering, quantiles and published tables on made-up rows."""

import random
import statistics

import pytest

from growthkit.operators.published import publish, read_published, superseded
from growthkit.operators.running import exact_quantiles, number_rows, running_totals


def _expected(rows):
    seen, out = {}, []
    for key, order, weight in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0)):
        out.append((key, order, weight, seen.get(key, 0)))
        seen[key] = seen.get(key, 0) + weight
    return out


@pytest.mark.parametrize("keys", [["a"], ["a"] * 50 + ["b", None], ["a", "b", "c", "d", None]])
def test_running_totals_cross_partitions(spark, keys):
    rng = random.Random(1)
    orders = [None, *range(2999)]
    rng.shuffle(orders)
    rows = [(rng.choice(keys), order, rng.randrange(4)) for order in orders]
    df = spark.createDataFrame(rows, "k string, o long, w int").repartition(5)
    got = running_totals(df, ["k"], ["o"], "w", "before").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _expected(rows)))


def test_one_sequence_over_the_whole_table(spark):
    df = spark.range(1000).selectExpr("1000 - id AS o")
    assert [r.n for r in number_rows(df, [], ["o"], "n").orderBy("o").collect()] == list(range(1, 1001))
    assert number_rows(df.where("o < 0"), [], ["o"], "n").collect() == []


def test_exact_quantiles(spark):
    rng = random.Random(2)
    groups = {"odd": [rng.gauss(0, 9) for _ in range(501)], "even": [rng.gauss(5, 2) for _ in range(400)],
              "repeated": [1.0] * 300 + [2.0] * 100, "single": [7.0], None: [3.0, 4.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("odd", None), ("even", float("nan")), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r.q for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], "q").collect()}
    want = {g: statistics.quantiles(v, n=4, method="inclusive") if len(v) > 1 else v * 3 for g, v in groups.items()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g])
    everything = [v for _, v in rows if v is not None and v == v]
    assert exact_quantiles(df, [], "v", [0.5], "q").first().q == pytest.approx([statistics.median(everything)])
    assert exact_quantiles(df.where("false"), [], "v", [0.5], "q").collect() == []


def test_publishing_replaces_the_content_as_a_whole(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "n long, part string")
    assert read_published(spark, path, first.schema).count() == 0 and superseded(spark, path) == []
    earlier = publish(first, path, ["part"])
    later = publish(first.where("n = 2").selectExpr("n + 1 AS n", "part"), path, ["part"])
    assert sorted(map(tuple, earlier.collect())) == [(1, "a"), (2, "b")]
    assert [tuple(r) for r in later.collect()] == [(3, "b")]
    assert [tuple(r) for r in read_published(spark, path, first.schema).collect()] == [(3, "b")]
    assert publish(first.where("false"), path, ["part"]).collect() == []
    old = superseded(spark, path)
    assert len(old) == 2 and spark.read.parquet(old[0]).count() == 2


def test_unfinished_versions_are_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.range(3)
    publish(df, path)
    df.union(df).write.parquet(f"{path}/versions/000000002-unfinished")  # a run that stopped before it was done
    assert read_published(spark, path, df.schema).count() == 3
