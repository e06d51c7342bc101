"""Web events stored as day shards.

The export holds one shard per site-local day, named by its ``YYYYMMDD``
suffix.  In Spark the family of shards is a Parquet table partitioned by the
text column ``event_date``: a filter on a range of suffixes prunes whole
directories, and reloading a range replaces exactly those days.  The suffix is
declared as a string so that partition discovery never turns it into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.operators.upsert import empty_partitions
from growthkit.sources.tables import SCHEMAS, read_table


def shard_range(df: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose shard suffix lies in ``[start, end]``, compared as text."""
    if start is not None:
        df = df.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("event_date") <= F.lit(end))
    return df


def read_web_shards(
    spark: SparkSession, table_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Read a shard-partitioned web events table; the range prunes directories."""
    df = spark.read.schema(SCHEMAS["web_events"]).parquet(table_dir)
    return shard_range(df, start, end).select(*SCHEMAS["web_events"].fieldNames())


def write_web_shards(df: DataFrame, table_dir: str) -> None:
    """Write events partitioned by shard day, replacing only the days present.

    Rows are brought together by day first, in pieces of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``: a large day is cut into
    several files, each written by a task of its own, and small days get one
    file each, unless they are dealt to the same partition as a large one.  The
    number of files thus follows the data, not tasks times days.
    """
    (
        df.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(table_dir)
    )


def load_web_events(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Load the shards in ``[start, end]`` of the raw export into ``table_dir``.

    Each day of the range is replaced as a whole, and emptied if the export has
    no rows for it any more, so a rerun or a restarted load
    leaves the same table, and loading disjoint ranges gives their union.
    Returns the loaded range as read back from the table.
    """
    events = shard_range(read_table(spark, source_dir, "web_events"), start, end)
    write_web_shards(events, table_dir)
    saved = shard_range(spark.read.schema(SCHEMAS["web_events"]).parquet(table_dir), start, end)
    empty_partitions(
        events, table_dir, "event_date", saved.select("event_date").distinct(), SCHEMAS["web_events"]
    )
    return read_web_shards(spark, table_dir, start, end)
