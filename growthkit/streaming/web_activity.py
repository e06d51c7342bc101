"""Daily web activity kept current while event shards arrive.

A streaming query watches the day-partitioned event folder and reads every file
once.  Besides the day's counts, the output folder keeps the visitors already
seen on each day, so a micro-batch only has to find out which of its visitors
are new there: it reads its own rows and the visitors of the days it touches,
not the events of those days.

Each batch writes folders named by its number: first the visitors that are new,
then what the batch adds to each day.  A batch that is repeated after a failure
replaces its own folders and looks only at those of earlier batches, so together
with the checkpointed source offsets a restart neither loses nor double counts
rows.  A late row in an old shard counts like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from growthkit.plans.web import DAILY_COLUMNS, PURCHASE
from growthkit.sources.tables import SCHEMAS

VISITORS_SCHEMA = "user_pseudo_id string, batch long, event_date string"
ADDED_SCHEMA = "event_date string, unique_users long, events_count long, purchase_events_count long, batch long"


def _add_batch(table_dir: str):
    visitors_dir, added_dir = f"{table_dir}/visitors", f"{table_dir}/added"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.groupBy("event_date", "user_pseudo_id").agg(
            F.count(F.lit(1)).alias("events_count"),
            F.count_if(F.col("event_name") == F.lit(PURCHASE)).alias("purchase_events_count"),
        ).persist()
        days = [row.event_date for row in seen.select("event_date").distinct().collect()]  # one row per day
        visitors = seen.where(F.col("user_pseudo_id").isNotNull()).select("event_date", "user_pseudo_id")
        if batch_id > 0:
            known = spark.read.schema(VISITORS_SCHEMA).parquet(visitors_dir)
            touched = F.col("event_date").isin([d for d in days if d is not None])
            if None in days:
                touched = F.col("event_date").isNull() | touched
            known = known.where((F.col("batch") < batch_id) & touched).alias("known")
            same = [F.col(f"now.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("event_date", "user_pseudo_id")]
            visitors = visitors.alias("now").join(known, same, "left_anti")
        of_batch = f"{visitors_dir}/batch={batch_id}"
        visitors.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(of_batch)

        new = spark.read.schema("user_pseudo_id string, event_date string").parquet(of_batch)
        none = F.lit(0).cast("long")
        parts = seen.select("event_date", none.alias("unique_users"), "events_count", "purchase_events_count").union(
            new.select("event_date", F.lit(1).cast("long"), none, none)
        )
        added = parts.groupBy("event_date").agg(*[F.sum(c).alias(c) for c in DAILY_COLUMNS[1:]])
        added.coalesce(1).write.mode("overwrite").parquet(f"{added_dir}/batch={batch_id}")
        seen.unpersist()

    return write


def start_daily_activity_stream(
    spark: SparkSession,
    shards_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start the streaming query; the caller awaits or stops it.

    ``available_now=True`` processes what is present and stops, the mode for
    scheduled runs; otherwise the query keeps running and picks up new shard
    files as they land.  ``table_dir`` and ``checkpoint_dir`` belong together:
    a new checkpoint folder needs a new table folder.
    """
    arrived = (
        spark.readStream.schema(SCHEMAS["web_events"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(shards_dir)
        .select("event_date", "user_pseudo_id", "event_name")
    )
    writer = arrived.writeStream.foreachBatch(_add_batch(table_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_daily_activity_stream(
    spark: SparkSession, shards_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1000
) -> None:
    """Process every shard file present now, then stop (a scheduled run)."""
    query = start_daily_activity_stream(
        spark, shards_dir, table_dir, checkpoint_dir, available_now=True,
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_streamed_daily_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily table maintained by the stream, one row per shard day."""
    added = spark.read.schema(ADDED_SCHEMA).parquet(f"{table_dir}/added")
    return added.groupBy("event_date").agg(*[F.sum(c).alias(c) for c in DAILY_COLUMNS[1:]]).orderBy("event_date")
