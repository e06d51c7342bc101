"""Finding documents whose sets of word n-grams are nearly equal.

Two sets of a given Jaccard similarity must share one of their few rarest
n-grams, so only those are joined.  The steps:

1. Count in how many documents each n-gram stands and order every set by that,
   rarest first.  N-grams of a single document can match nothing and are only
   counted.
2. Give equal sets one representative.
3. Join representatives on n-grams of their prefixes.  Lengths, the places of
   the shared n-gram and a parity sketch of the sets rule out most pairs before
   the exact overlap of a pair is computed, once.
4. In a group sharing an n-gram, first compare all with the member that has the
   fewest rarer n-grams (in a family of edited copies, the original).  Then only
   members that did not join its component are compared with the others, so a
   family of many thousands doesn't meet pair by pair, yet no link between
   components is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.components import components
from growthkit.llm.lookup import to_keys, with_corpus_figures
from growthkit.llm.storage import saved
from growthkit.llm.words import Words, follow, mix, ngram_hashes, split_words
from growthkit.sources.tables import read_table

SKETCH_WORDS = 4
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]

SETS = (
    "doc_id long, n_shingles long, print_a long, print_b long, "
    + ", ".join(f"{s} long" for s in SKETCH)
    + ", rare array<struct<gram: long, place: int>>, common array<long>"
)


def _sets(table: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text and the row of the text they stand in, sorted by row."""
    words = split_words(table["text"])
    grams, starts = ngram_hashes(words, n)
    rows = np.searchsorted(words.first, starts, "right") - 1
    few, whole = _short(words, n)
    grams, rows = np.concatenate([grams, whole]), np.concatenate([rows, few])
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], rows[new]


def _short(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts of fewer than n words, but not none, with a hash of their whole sequence."""
    length = np.diff(words.first)
    few = np.flatnonzero((length > 0) & (length < n))
    hashes = words.hashes[words.first[few]]
    for k in range(1, n - 1):
        longer = length[few] > k
        hashes[longer] = follow(hashes[longer], words.hashes[words.first[few[longer]] + k])
    return few, mix(hashes + length[few].astype(np.uint64))


def _rare_first(n: int, percent: int):
    """Functions that list the n-grams of a block and use the number of documents of each n-gram."""

    def items(table: pa.Table) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        grams, rows = _sets(table, n)
        return to_keys(grams), np.ones(len(grams), np.int64), (grams, rows)

    def use(table: pa.Table, sets: tuple[np.ndarray, np.ndarray], documents: np.ndarray) -> pa.Table:
        grams, rows = sets
        size = np.bincount(rows, minlength=len(table)).astype(np.int64)
        first = np.cumsum(size) - size
        filled = np.flatnonzero(size)

        def per_text(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            out = np.zeros(len(table), np.uint64)
            if len(filled):
                out[filled] = ufunc.reduceat(values, first[filled])
            return out.view(np.int64)

        columns = {
            "doc_id": table["doc_id"],
            "n_shingles": pa.array(size),
            "print_a": pa.array(per_text(np.add, grams)),
            "print_b": pa.array(per_text(np.bitwise_xor, mix(grams))),
        }
        cell = grams & np.uint64(64 * SKETCH_WORDS - 1)
        bit = np.uint64(1) << (cell & np.uint64(63))
        for i, name in enumerate(SKETCH):
            columns[name] = pa.array(per_text(np.bitwise_xor, np.where(cell >> np.uint64(6) == i, bit, np.uint64(0))))

        order = np.lexsort((grams, documents, rows))
        ranked, shared = grams[order], documents[order] > 1
        place = np.arange(len(order)) - first[rows]
        prefix = size - (size * percent + 99) // 100 + 1
        rare = shared & (place < prefix[rows])
        matched = np.bincount(rows[rare], minlength=len(table)) > 0
        common = shared & matched[rows]
        columns["rare"] = _lists(
            pa.StructArray.from_arrays(
                [pa.array(ranked[rare].view(np.int64)), pa.array(place[rare].astype(np.int32))], ["gram", "place"]
            ),
            rows[rare], len(table),
        )
        columns["common"] = _lists(pa.array(ranked[common].view(np.int64)), rows[common], len(table))
        return pa.table(columns)

    return items, use


def _lists(values: pa.Array, rows: np.ndarray, count: int) -> pa.Array:
    ends = np.searchsorted(rows, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def _may_link(percent: int) -> Column:
    """Whether sizes, places of the shared n-gram and sketches of x and y allow a link."""
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    overlap = F.floor(((x + y) * percent + 99 + percent) / (100 + percent))
    rest = F.least(x - F.col("x.place"), y - F.col("y.place"))  # as if no rarer n-gram is shared
    differing = sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SKETCH), F.lit(0))
    return (
        (F.least(x, y) * 100 >= F.greatest(x, y) * percent)
        & (rest >= overlap)
        & (differing <= x + y - 2 * overlap)
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose similarity reaches ``percent``."""
    side = sets.select("doc_id", "n_shingles", "common")
    a, b = side.toDF("a", "a_size", "a_common"), side.toDF("b", "b_size", "b_common")
    both = F.size(F.array_intersect("a_common", "b_common"))
    union = F.col("a_size") + F.col("b_size") - both
    return pairs.distinct().join(a, "a").join(b, "b").where(both * 100 >= union * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    A text's set holds its distinct runs of ``n`` lower-cased (A-Z) words, or
    the whole sequence if it has fewer.  Texts link when their sets' common part
    is at least ``percent`` hundredths of their union; component_id is the
    smallest doc_id reachable by links.  Texts that are null or have no word
    link with nothing.  doc_id should be unique: rows that repeat one are taken
    as one node; a null doc_id stays alone with a null component_id.
    """
    items, use = _rare_first(n, percent)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sets = saved(with_corpus_figures(texts, items, use, SETS), "sets")

    same = ["n_shingles", "print_a", "print_b"]
    full = sets.where("n_shingles > 0 and doc_id is not null")
    first = full.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = saved(full.select("doc_id", *same).join(first, same).select("doc_id", "first_id"), "members")

    single = sets.where(F.size("rare") > 0).join(
        members.where("doc_id = first_id").select("doc_id").distinct(), "doc_id", "left_semi"
    )
    entries = saved(
        single.select("doc_id", "n_shingles", *SKETCH, F.explode("rare").alias("r")).select(
            "r.gram", "r.place", "doc_id", "n_shingles", *SKETCH
        ),
        "entries",
    )
    fields = ["place", "doc_id", "n_shingles", *SKETCH]
    hubs = entries.groupBy("gram").agg(F.min(F.struct(*fields)).alias("y"), F.count("*").alias("n")).where("n > 1")
    entry = entries.select("gram", F.struct(*fields).alias("x"))
    pair = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]
    near_hub = entry.join(hubs, "gram").where("x.doc_id <> y.doc_id").where(_may_link(percent)).select(*pair)
    links = saved(_verified(near_hub, sets, percent), "near")
    found = components(links)

    # Members outside their hub's component may still link with any other member.
    placed = (
        entry.withColumn("doc_id", F.col("x.doc_id"))
        .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("gram", "x", F.coalesce("component", "doc_id").alias("component"))
    )
    placed = saved(placed, "placed")
    home = placed.groupBy("gram").agg(F.min(F.struct("x", "component")).alias("h"), F.count("*").alias("n"))
    outside = (
        placed.join(home.where("n > 2"), "gram")
        .where("component <> h.component")
        .select("gram", F.col("x").alias("y"), F.col("component").alias("other"))
    )
    across = placed.join(outside, "gram").where("component <> other").where(_may_link(percent)).select(*pair)
    more = saved(_verified(across.join(links, ["a", "b"], "left_anti"), sets, percent), "near")
    joined = components(links.union(more)) if not more.isEmpty() else found

    least = members.join(joined.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "doc_id", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        sets.select("doc_id", "n_shingles")
        .join(least.groupBy("doc_id").agg(F.min("component_id").alias("component_id")), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def document_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by equal or nearly equal sets of three-word runs."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), n=3, percent=90)
