"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks, and each block keeps one list for every
dimension, sorted by that component.  A query reads all lists from their good
ends at the same pace, and computes the whole score of every vector that turns
up.  Any vector not yet met scores at most the sum of what the lists show at that
depth, so the search of a block stops once this bound is below the k-th best
score so far, which earlier blocks have raised.  Some queries read the lists
together, so that the scores of what turns up come from one matrix product.

The bound falls fast when few dimensions decide a query.  For vectors spread
evenly in all directions it hardly does, and most of a block is read; the answer
is exact either way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.llm.storage import saved
from growthkit.sources.tables import read_table

#: Vectors in a block, and queries that are sent together, about.
BLOCK, QUERIES = 4096, 512
#: Queries that read the lists together.
TOGETHER = 32
#: Doubles hold all whole numbers below this.
EXACT = 2**53


class SortedLists:
    """The vectors of a block with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable").T
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.as_doubles = self.vectors.astype(np.float64)

    def search(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> list[tuple[int, int]]:
        """The best k (score, id) by score and then smaller id, leaving out scores below ``least`` and the query itself."""
        known = np.array([-np.inf if least is None else least], object)
        _, ids, scores, _ = self.search_together(np.array([query_id]), query[None, :], k, known)
        return [(int(s), int(i)) for s, i in zip(scores, ids, strict=True)]

    def search_together(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What ``search`` finds for each of several queries, which read the lists together.

        A vector that turns up for one query is scored for all that still read,
        in one matrix product.  Returns the query's position, id and score of each
        vector found, best first for each query, and ``least`` as raised by them.
        """
        vectors, number = self.as_doubles, np.float64
        if self.largest * int(np.abs(queries).max(initial=0)) * queries.shape[1] >= EXACT:
            vectors, number = self.vectors.astype(object), object
        queries, least = queries.astype(number), least.astype(number)
        size, dimensions = len(self.ids), np.arange(queries.shape[1])
        falling = self.rising[:, ::-1]
        scores = np.full((size, len(queries)), -np.inf, number)
        best = np.full((k, len(queries)), -np.inf, number)
        met, reading = np.zeros(size, bool), np.arange(len(queries))
        depth, step = 0, k
        while depth < size and len(reading):
            end = min(depth + step, size)
            asked = queries[reading]
            here = np.zeros(size, bool)
            here[falling[(asked >= 0).any(axis=0), depth:end]] = True
            here[self.rising[(asked < 0).any(axis=0), depth:end]] = True
            new = np.flatnonzero(here & ~met)
            met |= here
            found = vectors[new] @ asked.T
            found[self.ids[new][:, None] == query_ids[reading]] = -np.inf
            scores[np.ix_(new, reading)] = found
            best[:, reading] = np.partition(np.vstack([best[:, reading], found]), -k, axis=0)[-k:]
            least[reading] = np.maximum(least[reading], best[:, reading].min(axis=0))
            high = self.vectors[falling[:, end - 1], dimensions].astype(number)
            low = self.vectors[self.rising[:, end - 1], dimensions].astype(number)
            bound = np.maximum(asked, 0) @ high + np.minimum(asked, 0) @ low
            reading = reading[bound >= least[reading]]
            depth, step = end, 2 * step
        place, query = np.nonzero((scores >= least) & (scores > -np.inf))
        order = np.argsort(-scores[place, query], kind="stable")
        order = order[np.argsort(query[order], kind="stable")]
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        place, query = place[order[rank < k]], query[order[rank < k]]
        return query, self.ids[place], scores[place, query], least


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """One row for each block of about ``size`` vectors that have equally many components."""
    count = max(1, -(-vectors.count() // size))

    def packed(table: pa.Table) -> pa.Table:
        values = table["vector"].combine_chunks().flatten().to_numpy()
        ids = table["vec_id"].to_numpy()
        return pa.table({"length": table["length"][:1], "ids": [ids.tobytes()], "vectors": [values.tobytes()]})

    dealt = vectors.withColumn("length", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    blocks = dealt.groupBy("length", "block").applyInArrow(packed, "length int, ids binary, vectors binary")
    return saved(blocks, name)


def _unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(vectors, np.int64).reshape(len(found), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product with each query: query_id, rank, vec_id, score.

    Both tables have vec_id and vector, an array of whole numbers; other columns
    are ignored.  A query does not find the vector with its own id.  Ties go to
    the smaller vec_id, and queries with fewer than k others find all.  NULL ids,
    NULL or empty vectors, and vectors with a NULL component take no part, and
    only vectors with equally many components meet.  Of rows with the same id the
    one with the smallest components counts.

    Every block of queries meets every block of vectors once; what is sent on is
    at most k rows for each query and block.
    """

    def whole(df: DataFrame) -> DataFrame:
        kept = df.where("vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
        ids = kept.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>").alias("vector"))
        return ids.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    lists = _blocks(whole(vectors), BLOCK, "vectors")
    asked = _blocks(whole(queries), QUERIES, "queries").toDF("asked_length", "asked_ids", "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kth = (None, None), {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] != row["asked_length"]:
                    continue
                if block[0] != row["ids"]:
                    block = row["ids"], SortedLists(*_unpacked(row["ids"], row["vectors"]))
                asked_ids, asked = _unpacked(row["asked_ids"], row["asked"])
                # The few queries with large numbers, which take longer, stay among themselves.
                order = np.argsort(np.abs(asked).max(axis=1), kind="stable")
                for some in np.split(order, range(TOGETHER, len(order), TOGETHER)):
                    ids = asked_ids[some]
                    least = np.array([kth.get(i, -np.inf) for i in ids.tolist()], object)
                    query, found, scores, least = block[1].search_together(ids, asked[some], k, least)
                    kth.update(zip(ids.tolist(), least.tolist(), strict=True))
                    yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": found, "score": scores.astype(np.int64)})

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = lists.repartition(parts).crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding, by whole 256ths of its components."""
    rows = read_table(spark, base_dir, "embeddings")
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select("vec_id", F.when(F.expr(finite), scaled).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
