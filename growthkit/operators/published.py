"""Saved tables that change from one whole version to the next.

A table is a folder with two parts: ``versions`` holds the data of each
version in a folder of its own, and ``current`` an empty file for each version
that was finished, named by its number.  Publishing writes all data first and
then creates that one file, which storage does in a single step.  Readers take
the highest number, so they see the old rows or the new ones and never a mix,
and rows returned earlier stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _folder(spark: SparkSession, path: str):
    """The storage that holds ``path``, and the path as that storage names it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _finished(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished versions, oldest first."""
    storage, folder = _folder(spark, f"{path}/current")
    return sorted(f.getPath().getName() for f in storage.listStatus(folder)) if storage.exists(folder) else []


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make the rows of ``df`` the content of the table at ``path`` and return them as saved.

    The returned rows stay those of this version when others follow.  Of two
    runs that publish at the same time, one version is current afterwards, as a
    whole.
    """
    spark = df.sparkSession
    earlier = _finished(spark, path)
    number = int(earlier[-1].split("-")[0]) + 1 if earlier else 1
    version = f"{number:09d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/versions/{version}")
    storage, mark = _folder(spark, f"{path}/current/{version}")
    if not storage.createNewFile(mark):
        raise FileExistsError(f"{path}/current/{version}")
    return _read(spark, path, version, df.schema)


def _read(spark: SparkSession, path: str, version: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/versions/{version}").select(*schema.fieldNames())


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of the table at ``path``; no rows if nothing was published yet."""
    finished = _finished(spark, path)
    return _read(spark, path, finished[-1], schema) if finished else spark.createDataFrame([], schema)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of all versions but the current one, oldest first.

    Nothing is deleted here, because results returned earlier may still read
    them; a retention job can remove them once no such result is in use.
    """
    return [f"{path}/versions/{version}" for version in _finished(spark, path)[:-1]]
