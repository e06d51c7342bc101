"""First row per key and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_by`` value.

    Written as ``min(struct(order_by, ...))`` per key rather than a window:
    the aggregate combines partially on the map side, so a key that holds a
    large share of the rows is reduced before the shuffle instead of being
    buffered in one task.  ``order_by`` must be unique within a key for the
    choice to be deterministic (file order is such a column).
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c != order_by and c not in keys]
    packed = F.min(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_first")
    picked = df.groupBy(*keys).agg(packed)
    return picked.select(
        *[F.col(k) for k in keys],
        *[F.col(f"_first.{c}").alias(c) for c in [order_by, *others]],
    ).select(*df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a distributed partial top-k).

    ``orderBy`` followed by ``limit`` plans as TakeOrderedAndProject: each
    task keeps only its own best ``k`` rows, so no full sort is shuffled.
    Include a unique tie-breaker in ``order`` for a deterministic answer.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def ranked_top_k(
    df: DataFrame,
    measure: Column,
    tie_breaker: Sequence[Column],
    k: int,
    nulls_last: bool = True,
) -> DataFrame:
    """Top ``k`` rows by ``measure`` descending with rank, dense rank and row number.

    Ranks are computed after the top-k cut: within a prefix of the sorted
    order a row's rank (one plus the number of rows with a larger measure) is
    the same as over the whole table, so the window runs over ``k`` rows only
    instead of sending every row to one partition.  ``rnk`` and ``dense_rnk``
    order by the measure alone; ``row_num`` also uses the tie-breaker.
    """
    m = measure.desc_nulls_last() if nulls_last else measure.desc_nulls_first()
    head = top_k(df.withColumn("_m", measure), [m, *tie_breaker], k)
    by_measure = Window.orderBy(
        F.col("_m").desc_nulls_last() if nulls_last else F.col("_m").desc_nulls_first()
    )
    by_row = Window.orderBy(
        F.col("_m").desc_nulls_last() if nulls_last else F.col("_m").desc_nulls_first(),
        *tie_breaker,
    )
    return head.select(
        "*",
        F.rank().over(by_measure).alias("rnk"),
        F.dense_rank().over(by_measure).alias("dense_rnk"),
        F.row_number().over(by_row).alias("row_num"),
    ).drop("_m")


# Smallest 64-bit integer: the chunk of rows whose order value is NULL, so
# that they sort before every real chunk, as NULLs sort first.
_NULL_CHUNK = -(2**63)


def number_in_order(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tie_cols: Sequence[str],
    out: str,
    chunk_width: int,
) -> DataFrame:
    """Number the rows of each key 1, 2, ... by ``ts_col`` then ``tie_cols``.

    A window partitioned by the key alone sorts every row of a key in one
    task, so one key holding a large share of the rows stalls the job.
    Here each key's rows are cut into chunks of ``chunk_width`` units of
    ``ts_col`` (NULLs first, as one chunk).  Rows are numbered inside their
    (key, chunk) and shifted by the row count of the key's earlier chunks.
    The chunk counts and offsets have one row per (key, chunk).  All steps are
    native expressions, and ``df`` is computed twice: once for the numbers and
    once for the counts.  :func:`growthkit.operators.running.number_rows` reads
    it once.  Keys must not be NULL; ``ts_col`` must be integral (epoch units).
    The result equals ``row_number()`` over
    ``partitionBy(keys).orderBy(ts_col, *tie_cols)``.
    """
    if chunk_width < 1:
        raise ValueError("chunk_width must be at least 1")
    keys = list(keys)
    chunk = F.coalesce(F.floor(F.col(ts_col) / F.lit(chunk_width)).cast("long"), F.lit(_NULL_CHUNK))
    part = [*keys, "_chunk"]
    order = [F.col(ts_col).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_cols]]
    local = df.withColumn("_chunk", chunk).withColumn(
        "_local", F.row_number().over(Window.partitionBy(*part).orderBy(*order))
    )
    counts = local.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, part).select(
        *df.columns, (F.col("_local") + F.col("_offset")).cast("int").alias(out)
    )
