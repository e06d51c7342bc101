"""Dataset profiling: preview, shape and types, summary statistics, counts.

Every profile is computed in a fixed number of passes over the table whatever
its column count: numeric columns are stacked into one long column, as are text
and boolean ones, and grouped by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit.operators.running import exact_quantiles


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` values, in that order."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column in schema order: type, table shape and missing count.

    A float NaN counts as missing.
    """
    fields = df.schema.fields
    missing = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        test = c.isNull() | F.isnan(c) if _is_float(f.dataType) else c.isNull()
        missing.append(F.count_if(test).alias(f"m{i}"))
    row = df.agg(F.count(F.lit(1)).alias("n_rows"), *missing)
    cells = [
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col(f"m{i}").alias("n_missing"),
        )
        for i, f in enumerate(fields)
    ]
    return (
        row.select("n_rows", F.inline(F.array(*cells)))
        .select(
            "pos",
            "column_name",
            "dtype",
            F.col("n_rows").cast("long").alias("n_rows"),
            F.lit(len(fields)).cast("int").alias("n_cols"),
            F.col("n_missing").cast("long").alias("n_missing"),
        )
        .orderBy("pos")
        .drop("pos")
    )


_DESCRIBE_SCHEMA = (
    "column_name string, count bigint, unique bigint, top string, freq bigint, "
    "mean double, std double, min double, p25 double, p50 double, p75 double, max double"
)


def describe(df: DataFrame) -> DataFrame:
    """Summary statistics for every column, one row per column in schema order.

    Numeric columns get count, mean, sample std, min, max and exact
    interpolated quartiles; text and boolean columns get count, the number of
    distinct values, the most frequent value (ties to the smallest) and its
    count.  Fields that do not apply are NULL; other types only get a count.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    pos = {f.name: i for i, f in enumerate(fields)}
    nums = [f for f in fields if isinstance(f.dataType, T.NumericType)]
    texts = [f for f in fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    others = [f for f in fields if f not in nums and f not in texts]
    parts: list[DataFrame] = []

    if nums:
        cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("double").alias("x")) for f in nums]
        values = df.select(F.inline(F.array(*cells)))
        x = F.when(~F.isnan("x"), F.col("x"))
        stats = values.groupBy("column_name").agg(
            F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max"),
        )
        quartiles = exact_quantiles(values, ["column_name"], "x", [0.25, 0.5, 0.75], "q")
        names = spark.createDataFrame([(f.name,) for f in nums], "column_name string")
        parts.append(
            names.join(stats, "column_name", "left").join(quartiles, "column_name", "left").select(
                "column_name",
                F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                F.lit(None).cast("long").alias("unique"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("long").alias("freq"),
                "mean",
                "std",
                "min",
                F.col("q")[0].alias("p25"),
                F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"),
                "max",
            )
        )

    if texts:
        long = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.col(f"`{f.name}`").cast("string").alias("value"),
                        )
                        for f in texts
                    ]
                )
            ).alias("kv")
        ).select("kv.column_name", "kv.value")
        counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("n")
        )
        best = F.min(F.struct((-F.col("n")).alias("rank"), "value"))  # the most frequent, ties to the smallest
        per_col = counts.groupBy("column_name").agg(
            F.sum("n").alias("count"),
            F.count(F.lit(1)).alias("unique"),
            F.max("n").alias("freq"),
            best["value"].alias("top"),
        )
        names = spark.createDataFrame([(f.name,) for f in texts], "column_name string")
        text_rows = (
            names.join(per_col, "column_name", "left")
            .select(
                "column_name",
                F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
                "top",
                F.col("freq").cast("long").alias("freq"),
                *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
            )
        )
        parts.append(text_rows)

    if others:
        row = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"o{i}") for i, f in enumerate(others)])
        cells = [
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"o{i}").cast("long").alias("count"))
            for i, f in enumerate(others)
        ]
        parts.append(
            row.select(F.inline(F.array(*cells))).select(
                "column_name",
                "count",
                F.lit(None).cast("long").alias("unique"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("long").alias("freq"),
                *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
            )
        )

    if not parts:
        return spark.createDataFrame([], _DESCRIBE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = F.create_map(*[x for name, i in pos.items() for x in (F.lit(name), F.lit(i))])
    return out.orderBy(order[F.col("column_name")]).select(*[c.split()[0] for c in _DESCRIBE_SCHEMA.split(", ")])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count of each non-missing value of ``col``, most frequent first."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(col).asc())
    )
