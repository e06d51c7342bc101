"""Distribution statistics as tables: histograms, box plots, correlation, fits.

Each chart of an exploratory notebook becomes the table it would draw, built
with aggregates that combine partially on the map side.  Global bounds (such
as a histogram's range) are scalar subqueries, computed once and used by
every task without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.operators.running import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the non-missing values of ``value``.

    Bins span the minimum to the maximum (a constant column is widened by 0.5
    each way); bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)`` and the last bin
    also holds the maximum.  Empty bins are kept with frequency 0.  The bin of a
    value is first estimated from its position and then corrected against the
    bin edges, so values on an edge land exactly where the interval rule says.
    No rows when there is no value.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    x = F.col(value).cast("double")
    vals = df.select(x.alias("x")).where(_finite(F.col("x")))
    mn, mx = F.col("mn"), F.col("mx")
    # One struct-valued scalar subquery holds both bounds, so every reference
    # below reuses the same single aggregate.
    b = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).select(
        F.struct(
            F.when(mn == mx, mn - 0.5).otherwise(mn).alias("lo"),
            F.when(mn == mx, mx + 0.5).otherwise(mx).alias("hi"),
        )
    ).scalar()
    bounds = {"lo": b.getField("lo"), "hi": b.getField("hi")}

    def with_width(df_: DataFrame) -> DataFrame:
        return df_.withColumns(bounds).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(i: Column) -> Column:
        return F.when(i == bins, F.col("hi")).otherwise(F.col("lo") + i.cast("double") * F.col("w"))

    est = F.least(
        F.floor((F.col("x") - F.col("lo")) * (F.lit(float(bins)) / (F.col("hi") - F.col("lo")))),
        F.lit(bins - 1),
    ).cast("int")
    placed = with_width(vals).withColumn("b", est)
    placed = placed.withColumn("b", F.when(F.col("x") < edge(F.col("b")), F.col("b") - 1).otherwise(F.col("b")))
    placed = placed.withColumn(
        "b",
        F.when(
            (F.col("x") >= edge(F.col("b") + 1)) & (F.col("b") != bins - 1), F.col("b") + 1
        ).otherwise(F.col("b")),
    )
    counts = placed.groupBy("b").agg(F.count(F.lit(1)).alias("frequency"))
    spark = df.sparkSession
    grid = (
        with_width(spark.range(bins))
        .where(F.col("lo").isNotNull())
        .select(
            F.col("id").cast("int").alias("bin"),
            edge(F.col("id")).alias("lower"),
            edge(F.col("id") + 1).alias("upper"),
        )
    )
    return (
        grid.join(counts, grid["bin"] == counts["b"], "left")
        .select(
            "bin",
            "lower",
            "upper",
            F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
        )
        .orderBy("bin")
    )


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Box-plot statistics of ``value`` per group ``by``; missing values ignored.

    ``q1``, ``median`` and ``q3`` are exact quantiles interpolated at position
    ``p*(n-1)``; whiskers end at the most extreme values within 1.5 inter-
    quartile ranges of the box.  A group of any size is spread over many tasks.
    """
    vals = df.select(F.col(by), F.col(value).cast("double").alias("_v")).where(_finite(F.col("_v")))
    q = exact_quantiles(vals, [by], "_v", QUARTILES, "_q").select(
        F.col(by).alias("_g"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    joined = vals.join(q, vals[by].eqNullSafe(q["_g"]))
    return joined.groupBy("_g", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_high"),
    ).select(
        F.col("_g").alias(by), "n", "q1", "median", "q3", "whisker_low", "whisker_high"
    )


def box_outliers(df: DataFrame, value: str, by: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` lies beyond its group's whiskers."""
    stats = box_stats(df, value, by).select(
        F.col(by).alias("_g"), "whisker_low", "whisker_high"
    )
    v = F.col(value).cast("double")
    kept = df.where(_finite(v)).join(stats, df[by].eqNullSafe(stats["_g"]))
    return kept.where((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).select(*df.columns)


def approx_quartiles(
    df: DataFrame, value: str, by: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles per group for very large groups.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``n / accuracy``) and merges sketches across tasks, so memory does not grow
    with the group.  ``n`` is exact.  Each quartile is an input value.
    """
    vals = df.select(F.col(by), F.col(value).cast("double").alias("_v")).where(_finite(F.col("_v")))
    return vals.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("_v"), list(QUARTILES), accuracy).alias("_q"),
    ).select(
        by,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _sql_text(c: str) -> str:
    return "'" + c.replace("\\", "\\\\").replace("'", "\\'") + "'"


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols``, diagonal included.

    Each pair uses the rows where both values are present (NaN counts as
    missing); r is NULL with fewer than two such rows or a constant side.
    Every row is restacked into one ``(col_a, col_b, x, y)`` row per unordered
    pair and grouped by pair, so each group carries only four aggregates
    (``regr_count``, ``regr_sxx``, ``regr_syy``, ``regr_sxy``).  Those centred
    sums are numerically stable, combine on the map side and leave one small
    row per pair and task for the shuffle.  The pair count grows with the
    square of the column count, so pass the columns of interest.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    clean = df.select(
        *[
            F.when(_finite(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
            for c in cols
        ]
    )
    cells = ", ".join(f"{_sql_text(a)}, {_sql_text(b)}, {_sql_name(a)}, {_sql_name(b)}" for a, b in pairs)
    long = clean.selectExpr(f"stack({len(pairs)}, {cells}) AS (col_a, col_b, x, y)")
    x, y = F.col("x"), F.col("y")
    moments = long.groupBy("col_a", "col_b").agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    )
    names = ", ".join(f"{_sql_text(a)}, {_sql_text(b)}" for a, b in pairs)
    grid = df.sparkSession.range(1).selectExpr(f"stack({len(pairs)}, {names}) AS (col_a, col_b)")
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(
        ok,
        F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(
            F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
        ),
    )
    # The pair table has one row per pair of ``cols``: its size is fixed by
    # the column list, never by the data, so it is broadcast.
    upper = grid.join(F.broadcast(moments), ["col_a", "col_b"], "left").select("col_a", "col_b", r.alias("r"))
    return upper.selectExpr(
        "inline(CASE WHEN col_a = col_b THEN array(named_struct('col_a', col_a, 'col_b', col_b, 'r', r)) "
        "ELSE array(named_struct('col_a', col_a, 'col_b', col_b, 'r', r), "
        "named_struct('col_a', col_b, 'col_b', col_a, 'r', r)) END)"
    )


def correlation_extremes(matrix: DataFrame) -> DataFrame:
    """The most positive ('max') and most negative ('min') pair of distinct columns.

    Pairs are taken once (``col_a < col_b``); ties go to the smaller pair.
    """
    pairs = matrix.where((F.col("col_a") < F.col("col_b")) & F.col("r").isNotNull())
    hi = pairs.orderBy(F.col("r").desc(), "col_a", "col_b").limit(1).select(F.lit("max").alias("kind"), "*")
    lo = pairs.orderBy(F.col("r").asc(), "col_a", "col_b").limit(1).select(F.lit("min").alias("kind"), "*")
    return hi.unionByName(lo)


def correlation_with(matrix: DataFrame, target: str) -> DataFrame:
    """Every column's r with ``target`` (itself included), descending, NULL last."""
    return (
        matrix.where(F.col("col_b") == F.lit(target))
        .select(F.col("col_a").alias("column_name"), "r")
        .orderBy(F.col("r").desc_nulls_last(), "column_name")
    )


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` as one row.

    ``n`` counts rows with both values; slope, intercept and ``r2`` are NULL
    when ``n < 2`` or ``x`` is constant.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    ok = (F.regr_count(yc, xc) >= 2) & (F.regr_sxx(yc, xc) > 0)
    return df.agg(
        F.regr_count(yc, xc).alias("n"),
        F.when(ok, F.regr_slope(yc, xc)).alias("slope"),
        F.when(ok, F.regr_intercept(yc, xc)).alias("intercept"),
        F.when(ok, F.regr_r2(yc, xc)).alias("r2"),
    )
