"""Session settings and storage locations shared by the jobs.

Jobs that save tables need a location every executor can reach.  It comes from
the session: ``growthkit.output.dir`` when the caller sets it, otherwise the
Spark SQL warehouse directory.  Checkpoints go to the directory named by
``spark.checkpoint.dir``; a directory below the output root is used only when
that setting is absent, as in local tests.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "growthkit.output.dir"


def use_utc(spark: SparkSession) -> None:
    """Evaluate timestamps in UTC.

    Web event times are epoch microseconds and application times carry no
    zone; both are interpreted in UTC so that day and week boundaries do not
    depend on where the session runs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs save their tables."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_dir(spark: SparkSession, base_dir: str, table: str) -> str:
    """Location of a saved table derived from the input folder ``base_dir``.

    Tables built from different input folders never overwrite each other: the
    folder name carries the input's base name and a short digest of its path.
    """
    norm = os.path.normpath(str(base_dir))
    tag = f"{os.path.basename(norm) or 'input'}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"
    return f"{output_root(spark)}/growthkit/{tag}/{table}"


def fresh_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """A new, unique folder for one run of a job (never reused)."""
    return dataset_dir(spark, base_dir, f"runs/{name}-{uuid.uuid4().hex[:12]}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, set below the output root if absent."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    path = f"{output_root(spark)}/growthkit/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path
