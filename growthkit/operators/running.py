"""Running totals, numbering and exact quantiles over tables of any size.

A window without a key, or with one key that holds a large share of the rows,
sorts all those rows in one task.  Here rows are partitioned by ranges of
(key, order), each task totals its own sorted range, and what earlier ranges of
the same key add up to is carried over afterwards.  The carries are one row per
partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit.session import checkpoint_dir

#: ``monotonically_increasing_id`` keeps the partition's number above these bits.
_ROW_BITS = 33


def _key_changes(batch: pa.RecordBatch, keys: Sequence[str], last: list | None) -> np.ndarray:
    """Whether each row's key differs from that of the row before; ``last`` is the key before the batch."""
    changed = np.zeros(batch.num_rows, bool)
    for i, key in enumerate(keys):
        values = batch.column(key)
        here, before = values[1:], values[:-1]
        same = pc.fill_null(pc.equal(here, before), False).to_numpy(zero_copy_only=False)
        both_null = pc.and_(here.is_null(), before.is_null()).to_numpy(zero_copy_only=False)
        changed[1:] |= ~(same | both_null)
        changed[0] |= last is None or values[0].as_py() != last[i]
    return changed


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the earlier rows of the same key.

    Rows are ordered by the columns ``order``, NULLs first; NULL keys are one
    key, and with no ``keys`` the whole table is one sequence.  ``weight`` is a
    whole number and never NULL.  Rows that are equal in keys and order follow
    each other in any order, and lie in one task.  The rows are read once and
    shuffled once; the result of that shuffle is checkpointed, so that the
    ranges stay the same if an executor is lost.
    """
    keys, order = list(keys), list(order)
    checkpoint_dir(df.sparkSession)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.LongType())])

    def within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, so_far = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            weights = batch.column(weight).to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.cumsum(weights) - weights
            changed = _key_changes(batch, keys, last)
            start = np.concatenate([[-so_far], before[changed]])[np.cumsum(changed)]
            totals = before - start
            so_far = int(totals[-1] + weights[-1])
            last = [batch.column(key)[-1].as_py() for key in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64())], names=schema.fieldNames())

    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    totals = ranged.mapInArrow(within_partition, schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()

    part = F.shiftright("_row", _ROW_BITS)
    key = F.struct(F.lit(0).alias("_"), *keys)
    ends = totals.groupBy(part.alias("_part")).agg(
        F.min_by(key, "_row").alias("first"),
        F.max_by(F.struct(key.alias("key"), (F.col(out) + F.col(weight)).alias("total")), "_row").alias("last"),
    )
    # One row per partition of the shuffle: these windows and the broadcast are small whatever the data.
    same_key = Window.partitionBy("last.key").orderBy("_part")
    ends = ends.withColumn("until", F.struct("last.key", F.sum("last.total").over(same_key).alias("total")))
    ends = ends.withColumn("before", F.lag("until").over(Window.orderBy("_part")))
    carried = ends.where(F.col("before.key").eqNullSafe(F.col("first"))).select(
        "_part", F.col("first").alias("_key"), F.col("before.total").alias("_carry")
    )
    joined = totals.join(F.broadcast(carried), (part == F.col("_part")) & key.eqNullSafe(F.col("_key")), "left")
    return joined.select(*df.columns, (F.col(out) + F.coalesce("_carry", F.lit(0))).alias(out))


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order``, as ``row_number`` does, however large a key is."""
    counted = running_totals(df.withColumn("_one", F.lit(1)), keys, order, "_one", "_before")
    return counted.select(*df.columns, (F.col("_before") + 1).cast("int").alias(out))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float], out: str) -> DataFrame:
    """Exact interpolated quantiles of ``value`` for each key, as an array ``out`` in the order of ``shares``.

    The quantile of share p lies at position ``p * (n - 1)`` of the sorted
    values.  NULL and NaN values are left out, and keys without others have no
    row; with no ``keys`` the whole table is one group.  Equal values are counted
    first and the positions found from running totals of the counts, so no task
    holds the values of a whole key.
    """
    if not keys:
        return exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, shares, out).select(out)
    keys = list(keys)
    x = F.col(value).cast("double")
    counts = (
        df.select(*keys, x.alias("_value"))
        .where(F.col("_value").isNotNull() & ~F.isnan("_value"))
        .groupBy(*keys, "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    placed = running_totals(counts, keys, ["_value"], "_n", "_before")
    sizes = placed.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg((F.sum("_n") - 1).alias("_last"))
    placed = placed.join(sizes, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])

    def at(position):
        here = (F.col("_before") <= position) & (position < F.col("_before") + F.col("_n"))
        return F.max(F.when(here, F.col("_value")))

    found = []
    for i, share in enumerate(shares):
        position = F.col("_last") * F.lit(float(share))
        found += [at(F.floor(position)).alias(f"_low{i}"), at(F.ceil(position)).alias(f"_high{i}")]
        found.append(F.max(position - F.floor(position)).alias(f"_part{i}"))
    between = [F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * F.col(f"_part{i}") for i in range(len(shares))]
    return placed.groupBy(*keys).agg(*found).select(*keys, F.array(*between).alias(out))
