"""Saved tables partitioned by a day column, updated one whole day at a time.

A recomputed day replaces that day's partition with Spark's dynamic partition
overwrite: only partitions present in the new rows are touched, the write is
committed atomically per job, and rerunning with the same rows leaves the same
table.  A NULL partition value is stored in Spark's default partition and read
back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` to ``path``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def empty_partitions(
    df: DataFrame, path: str, partition_col: str, delivered: DataFrame, schema: T.StructType | str
) -> None:
    """Empty the saved partitions that were ``delivered`` but have no row in ``df``.

    ``delivered`` has one column of partition values and ``schema`` is that of
    the saved table, which may have no rows yet.  Only partition values pass
    through the Spark driver; each partition is overwritten with no rows.
    """
    spark = df.sparkSession
    saved = spark.read.schema(schema).parquet(path)
    value = F.col(partition_col).cast("string")
    days = saved.select(value.alias("day")).distinct()
    for other, how in ((delivered.toDF(partition_col), "left_semi"), (df, "left_anti")):
        named = other.select(value.alias("other")).distinct()
        days = days.join(named, F.col("day").eqNullSafe(F.col("other")), how)
    nothing = saved.drop(partition_col).where("false")
    for row in days.collect():
        folder = "__HIVE_DEFAULT_PARTITION__" if row.day is None else row.day
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={folder}")


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType | str, columns: list[str] | None = None
) -> DataFrame:
    """Read a partitioned table with its declared schema (partition types kept).

    ``schema`` is a StructType or a DDL string and must include the partition
    column; ``columns`` gives the output order.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or df.columns))
