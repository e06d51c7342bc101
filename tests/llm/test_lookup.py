"""The size of the blocks that documents are dealt into."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from growthkit.llm.lookup import (
    KEY_BITS, pack, pack_figures, pack_texts, to_keys, unpack, unpack_figures, unpack_texts, with_corpus_figures,
)
from growthkit.llm.words import mix


def test_blocks_stay_small_whatever_the_number_of_partitions(spark):
    docs = spark.range(600).select("id", F.repeat(F.lit("x"), 100_000).alias("text"))
    items = lambda table: (np.array([1], np.uint64), np.array([len(table)]), None)
    use = lambda table, _, known: pa.table({"bytes": [table["text"].nbytes], "all": [int(known[0])]})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        blocks = with_corpus_figures(docs, items, use, "bytes long, all long").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(b.bytes for b in blocks) >= 60_000_000
    assert max(b.bytes for b in blocks) < 8_000_000
    assert {b["all"] for b in blocks} == {600}


def test_blocks_that_ask_few_ranges_get_their_figures(spark):
    docs = spark.range(64).select("id", F.repeat(F.lit("x"), 10).alias("text"))
    items = lambda table: (to_keys(mix(table["id"].to_numpy().astype(np.uint64))), np.ones(len(table), np.int64), None)
    use = lambda table, _, known: pa.table({"id": table["id"], "known": known})
    got = with_corpus_figures(docs.union(docs), items, use, "id long, known long").collect()
    assert sorted(map(tuple, got)) == sorted([(i, 2) for i in range(64)] * 2)


def test_packed_keys_and_figures_come_back():
    rng = np.random.default_rng(0)
    keys = np.sort(to_keys(rng.integers(0, 2**63, 5000).astype(np.uint64)))
    figures = np.append(rng.integers(-5, 9, 4000), [2**62, -(2**62)])
    assert (unpack(pack(keys)) == keys).all() and (unpack_figures(pack_figures(figures)) == figures).all()
    assert len(unpack(pack(keys[:0]))) == 0


def test_packed_keys_take_hardly_more_than_their_information():
    keys = np.sort(to_keys(mix(np.arange(1_000_000, dtype=np.uint64))))
    parts = np.array_split(keys, 150)
    least = (np.log2(2**KEY_BITS / len(keys)) + np.log2(np.e)) / 8
    assert sum(len(pack(part)) for part in parts) < 1.04 * least * len(keys)


def test_packed_texts_come_back_and_are_smaller():
    texts = ["the same words again and again, " * 40, None, "", "Größe 東京"]
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3, 4], "text": texts, "lang": ["en", None, "de", "ja"]})
    packed = pa.Table.from_batches(pack_texts(iter([batch, batch.slice(1, 2)])))
    assert packed["text"].type == pa.binary() and len(packed["text"][0].as_py()) < len(texts[0]) / 10
    assert unpack_texts(packed).to_pylist() == batch.to_pylist() + batch.to_pylist()[1:3]
