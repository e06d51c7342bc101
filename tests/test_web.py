import pytest
from pyspark.sql import functions as F
from growthkit.sources.tables import SCHEMAS
from growthkit.streaming import web_activity


def _web_rows(spark, rows):
    schema = SCHEMAS["web_events"]
    full = [(d, ts, name, user, [("ga_session_id", (None, sid, None))] if sid is not None else [], [], [], None, None)
            for d, ts, name, user, sid in rows]
    return spark.createDataFrame(full, schema)


def test_a_repeated_batch_replaces_its_own_part(spark, tmp_path):
    write = web_activity._add_batch(str(tmp_path))
    first = [("20210101", 1, "purchase", "u1", 1), (None, 2, "page_view", "u1", 1), ("20210102", 3, "page_view", None, 2)]
    second = [("20210101", 4, "page_view", "u1", 1), ("20210101", 5, "page_view", "u2", 1), (None, 6, "purchase", "u1", 1)]
    for number, rows in [(0, first), (0, first), (1, second), (1, second)]:
        write(_web_rows(spark, rows), number)
    got = [tuple(r) for r in web_activity.read_streamed_daily_activity(spark, str(tmp_path)).collect()]
    assert got == [(None, 1, 2, 1), ("20210101", 2, 3, 1), ("20210102", 0, 1, 0)]


def test_files_of_a_day_follow_its_size(spark, tmp_path):
    from growthkit.sources.shards import write_web_shards

    # Made-up events: one day with nearly all rows and nine small ones, spread over 20 tasks.
    name = F.concat(F.lit("e"), F.sha2(F.col("id").cast("string"), 512))
    rows = spark.range(0, 40_000, 1, 20).select(
        F.when(F.col("id") % 100 < 9, (F.col("id") % 100 + 20210102).cast("string")).otherwise("20210101").alias("event_date"),
        F.col("id").alias("event_timestamp"), name.alias("event_name"),
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    try:
        write_web_shards(rows, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {day.name: len(list(day.glob("*.parquet"))) for day in tmp_path.glob("event_date=*")}
    assert len(files) == 10
    assert files.pop("event_date=20210101") > 3
    # A small day dealt to the same partition as the large one is cut with it; every other one has one file.
    assert sorted(files.values())[:7] == [1] * 7


def test_loading_days_without_rows_gives_none(spark, tmp_path):
    from growthkit.sources.shards import load_web_events

    _web_rows(spark, [("20210101", 1, "a", "u", 1)]).write.parquet(str(tmp_path / "in" / "web_events.parquet"))
    loaded = load_web_events(spark, str(tmp_path / "in"), str(tmp_path / "out"), "20220101", "20220102")
    assert loaded.collect() == []


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_chunked_numbering_equals_row_number(spark, width):
    from pyspark.sql import Window

    from growthkit.operators import number_in_order

    import random

    rnd = random.Random(width)
    hot = [("hot", 1, rnd.randint(0, 500), rnd.choice("abc")) for _ in range(2000)]
    rest = [(f"u{i % 17}", i % 3, rnd.choice([None, rnd.randint(0, 50)]), rnd.choice("ab")) for i in range(300)]
    df = spark.createDataFrame(hot + rest, "u string, s long, ts long, name string").repartition(8)
    got = number_in_order(df, ["u", "s"], "ts", ["name"], "n", width)
    w = Window.partitionBy("u", "s").orderBy(F.col("ts").asc_nulls_first(), F.col("name").asc_nulls_first())
    want = df.withColumn("n", F.row_number().over(w))
    # Rows equal in every column may swap numbers, so compare numbers per full row value.
    key = lambda r: (r.u, r.s, -1 if r.ts is None else r.ts, r.name, r.n)
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
