"""Shards of made-up documents: nothing lost, groups together, sizes level."""

import random
import zlib

import pytest

from growthkit.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard string"


def rows_of(spark, docs, shards):
    return shard_documents(spark.createDataFrame(docs, SCHEMA), shards).toPandas()


def check_laws(got, docs):
    size = lambda t: len((t or "").encode()) + 1
    assert sorted(zip(got.text_crc32, got["size"])) == sorted((zlib.crc32((t or "").encode()), size(t)) for _, t, _ in docs)
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))


def test_level_shards_with_whole_groups(spark):
    rng = random.Random(3)
    docs = [(i, "x" * rng.randrange(1, 400) + f" é{i}", None) for i in range(3000)]
    docs += [(10_000 + i, f"copied {i % 20} " * 9, None) for i in range(400)]
    got = rows_of(spark, docs, 4)
    check_laws(got, docs)
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 4 and sums.max() < 1.01 * sums.min()
    copies = got[got.doc_id >= 10_000]
    assert (copies.groupby("text_crc32")["shard"].nunique() == 1).all()


def test_a_group_of_half_of_all_rows_is_split(spark):
    docs = [(i, "the same text", None) for i in range(2000)] + [(5000 + i, f"another {i:05}", None) for i in range(2000)]
    got = rows_of(spark, docs, 4)
    check_laws(got, docs)
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 4 and sums.max() < 1.1 * sums.min()


@pytest.mark.parametrize("docs", [[], [(1, None, None)], [(None, "", "x"), (None, None, "x"), (7, "a", None), (7, "a", None)]])
def test_odd_and_empty_tables(spark, docs):
    got = rows_of(spark, docs, 3)
    assert len(got) == len(docs)
    check_laws(got, docs)
