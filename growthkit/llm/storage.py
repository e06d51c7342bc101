"""Intermediate tables in storage that the Spark driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from growthkit.session import checkpoint_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet below the checkpoint folder and reads it back.

    What follows no longer depends on the executors that computed ``df``: its
    rows survive the loss of any of them, and each use reads the files instead
    of running the plan again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
