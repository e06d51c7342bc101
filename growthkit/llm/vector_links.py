"""Linking nearly parallel vectors with an inverted, product-quantised index.

Vectors are listed under the coarse centroids near them and stored there as
codes: the residual is cut into subspaces, each rounded to the nearest of a few
codewords.  Inside a list, distances are estimated by adding up table entries
for the codes, and the exact cosine is computed for those pairs that the
estimate can't rule out.  Both decisions use bounds, not guesses, so the index
loses no link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.components import components
from growthkit.llm.storage import saved
from growthkit.sources.tables import read_table

#: Vectors that centroids and codewords are fitted on.
TRAINING_VECTORS = 20_000
#: Vectors for each coarse centroid, while the training vectors suffice for so many.
LIST_SIZE, MAX_LISTS = 1024, 1024
SUBSPACES, CODEWORDS = 8, 64
#: A task compares two blocks of a list, of about this many vectors each; larger lists take more tasks.
BLOCK = 2048


def _means(points: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(steps):
        nearest = _distances(points, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, p, len(centres)) for p in points.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


class Index:
    """Coarse centroids and the codewords of each subspace, for unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, radius: float):
        self.radius = radius
        self.centroids = _means(sample, lists)
        rest = sample - self.centroids[_distances(sample, self.centroids).argmin(axis=1)]
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.words = [_means(rest[:, c], min(CODEWORDS, len(rest))) for c in self.cuts]
        self.between = np.sqrt(_distances(self.centroids, self.centroids))

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, list) for the lists that a vector stands in, in order of both.

        The point halfway between two linked vectors is at most half the radius
        from either.  Both stand in the list of the centroid nearest to it: all
        centroids that can be nearest to a point so close are taken.
        """
        far = _distances(vectors, self.centroids)
        home = far.argmin(axis=1)
        excess = far - far[np.arange(len(far)), home][:, None]
        return np.nonzero(excess <= self.radius * self.between[home] + 1e-9)

    def candidates(self, queries: np.ndarray, members: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, member) of one list whose estimated distance, less the error of the code, is within the radius."""
        asked, rest = queries - self.centroids[cell], members - self.centroids[cell]
        total, error = np.zeros((len(queries), len(members))), np.zeros(len(members))
        for cut, words in zip(self.cuts, self.words, strict=True):
            code = _distances(rest[:, cut], words).argmin(axis=1)
            error += ((rest[:, cut] - words[code]) ** 2).sum(axis=1)
            total += _distances(asked[:, cut], words)[:, code]
        return np.nonzero(np.sqrt(total) <= self.radius + np.sqrt(error) + 1e-6)


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of some links, and for each one the smallest id it is connected with."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(ids))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return ids, ids[root]
        root = least


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _listed(index: Index):
    """Function that gives one row for each list that a vector stands in, with the numbers of all its lists."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK):
                batch = whole.slice(start, BLOCK)
                vector, cell = index.lists(_matrix(batch["unit"]))
                cuts = np.searchsorted(vector, np.arange(len(batch) + 1)).astype(np.int32)
                cells = pa.array(cell.astype(np.int32))
                part = pa.table([*batch.columns, pa.ListArray.from_arrays(pa.array(cuts), cells)], [*batch.schema.names, "cells"])
                yield from part.take(pa.array(vector)).append_column("cell", cells).to_batches()

    return rows


def _earlier(table: pa.Table, cell: int) -> np.ndarray:
    """The lists before ``cell`` that each row's vector stands in, as bits of a few integers."""
    cells = table["cells"].combine_chunks()
    row = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    at = cells.flatten().to_numpy()
    row, at = row[at < cell], at[at < cell]
    bits = np.zeros((len(cells), cell // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (row, at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
    return bits


def _compared(index: Index, cosine: float):
    """Function that links the vectors of two blocks of a list, or of one block with itself.

    Two vectors that share several lists are linked in the first of them.
    Returns how many vectors each one links with, and a chain of links that
    connects all that are connected.
    """

    def compare(table: pa.Table) -> pa.Table:
        cell, low, high = (table[c][0].as_py() for c in ("cell", "low", "high"))
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        unit = _matrix(table["unit"])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        q, m = index.candidates(unit[left], unit[right], cell)
        q, m = left[q], right[m]
        if low == high:
            q, m = q[q < m], m[q < m]
        earlier = _earlier(table, cell)
        linked = np.ones(len(q), bool)
        for bits in earlier.T:
            linked &= (bits[q] & bits[m]) == 0
        q, m = q[linked], m[linked]
        exact = np.concatenate([np.empty(0), *(np.einsum("ij,ij->i", unit[x], unit[y]) for x, y in zip(
            np.array_split(q, len(q) // 100_000 + 1), np.array_split(m, len(m) // 100_000 + 1), strict=True))])
        q, m = q[exact >= cosine], m[exact >= cosine]
        found, root = _roots(ids[q], ids[m])
        counts = (np.bincount(q, copies[m], len(ids)) + np.bincount(m, copies[q], len(ids))).astype(np.int64)
        some = np.flatnonzero(counts)
        return pa.table(
            {
                "id": np.concatenate([ids[some], found]),
                "links": np.concatenate([counts[some], np.zeros(len(found), np.int64)]),
                "root": np.concatenate([ids[some], root]),
            }
        )

    return compare


def near_vector_groups(
    vectors: DataFrame, cosine: float = 0.98, list_size: int = LIST_SIZE, block: int = BLOCK
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors of equal, non-null label link if their cosine is at least
    ``cosine``.  ``n_links`` counts a vector's links, ``component_id`` is the
    smallest vec_id reachable by them, and ``kept`` marks the vectors that are
    their own.  Null or zero vectors, and those with null, infinite or undefined
    components, link with nothing.  All other vectors must have one length.
    vec_id should be unique.  ``list_size`` (vectors for each centroid) and
    ``block`` (vectors compared at once) change the cost, not the result.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("x")
    )
    fit = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    longest = F.aggregate("x", F.lit(0.0), lambda m, v: F.greatest(m, F.abs(v)))
    usable = rows.where("vec_id is not null and label is not null and x is not null").where(fit).where(longest > 0)
    # Scaling by the largest component first keeps squares within range.
    usable = usable.withColumn("top", longest).withColumn("x", F.transform("x", lambda v: v / F.col("top")))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    usable = usable.withColumn("norm", norm).select(
        "vec_id", "label", F.transform("x", lambda v: v / F.col("norm")).alias("unit")
    )
    usable = saved(usable, "units")
    distinct = usable.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = saved(distinct, "vectors")

    total = distinct.count()
    none = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not total:
        return none.withColumn("kept", F.lit(True))
    share = int(1_000_000 * min(1.0, TRAINING_VECTORS / total)) + 1
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("unit").toArrow()
    sample = sample if len(sample) else distinct.select("unit").limit(1).toArrow()
    lists = min(max(total // list_size, 1), MAX_LISTS, len(sample))
    index = Index(_matrix(sample["unit"]), lists, math.sqrt(2 - 2 * cosine))

    kinds = f"id long, label {distinct.schema['label'].dataType.simpleString()}, copies long, unit array<double>, cells array<int>, cell int"
    listed = distinct.select("id", "label", "copies", "unit").mapInArrow(_listed(index), kinds)
    place = ["label", "cell"]
    sizes = listed.groupBy(*place).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    blocks = (
        listed.join(sizes, place)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("id", "copies", "unit", "cells", "block", *place, "low", "high")
    )
    found = saved(
        blocks.groupBy(*place, "low", "high").applyInArrow(_compared(index, cosine), "id long, links long, root long"), "found"
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).distinct()
    groups = (
        distinct.join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            "label",
            "unit",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = usable.join(groups, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    rest = none.join(usable.select("vec_id"), "vec_id", "left_anti")
    return linked.union(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly parallel embeddings within each label."""
    return near_vector_groups(read_table(spark, base_dir, "embeddings"))
