"""Profiling a passenger-style table and outcome rates by segment.

The input is any table with one row per person and the columns ``row_id``,
``survived`` (0/1), ``alive`` ('yes'/'no'), ``class``, ``age``, ``sibsp``,
``parch``, ``alone``, ``deck`` and ``embark_town``.  Percentages are rounded to
one place with halves to even, the rounding of the notebooks these reports
replace.  Every breakdown is one grouping pass, also the one over four segment
dimensions at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.numeric import round_half_even
from growthkit.operators.running import exact_quantiles

UNKNOWN = "Unknown"
CLASSES = ("First", "Second", "Third")
# Age bands: each edge opens the next band; 'unknown' for a missing age.
AGE_EDGES = (14, 35, 60)
AGE_LABELS = ("0-13", "14-34", "35-59", "60+")
AGE_UNKNOWN = "unknown"
# Relatives counts above the cap share one label.
RELATIVES_CAP = 5
ABOVE_CAP_LABEL = "above 5"


def _alive_flag() -> Column:
    return F.when(F.col("alive") == "yes", F.lit(1.0)).when(F.col("alive") == "no", F.lit(0.0))


def with_relatives(passengers: DataFrame) -> DataFrame:
    """Add ``relatives = sibsp + parch`` and drop sibsp, parch and alone."""
    return passengers.withColumn("relatives", (F.col("sibsp") + F.col("parch")).cast("int")).drop(
        "sibsp", "parch", "alone"
    )


def consistency_check(passengers: DataFrame) -> DataFrame:
    """Passengers marked alone who nevertheless have relatives."""
    rel = (F.col("sibsp") + F.col("parch")).cast("int")
    return passengers.where(F.col("alone") & (rel > 0)).select("row_id", "sibsp", "parch", "alone", rel.alias("relatives"))


def capped_label(count: Column, cap: int = RELATIVES_CAP, above_label: str = ABOVE_CAP_LABEL) -> Column:
    """A count as text up to ``cap``, one label above it."""
    return F.when(count <= cap, count.cast("string")).when(count > cap, F.lit(above_label))


def capped_category(rel: DataFrame, col: str = "relatives", cap: int = RELATIVES_CAP,
                    above_label: str = ABOVE_CAP_LABEL) -> DataFrame:
    """Relatives count as text up to ``cap``, one label above it."""
    return rel.select("row_id", col, capped_label(F.col(col), cap, above_label).alias("relatives_category"))


def _filled(passengers: DataFrame, col: str) -> Column:
    """``col`` with its exact interpolated median in place of missing values.

    The median is a scalar subquery: Spark computes it once and uses the
    value in every task, with no join.
    """
    median = exact_quantiles(passengers.select(col), [], col, [0.5], "q").select(F.col("q")[0]).scalar()
    return F.coalesce(F.col(col).cast("double"), median)


def median_impute(passengers: DataFrame, col: str = "age") -> DataFrame:
    """Fill missing values of ``col`` with its exact interpolated median."""
    return passengers.select(
        "row_id",
        _filled(passengers, col).alias("age_filled"),
        F.col(col).isNull().alias("was_missing"),
    )


def band_label(x: Column, edges: Sequence[float] = AGE_EDGES, labels: Sequence[str] = AGE_LABELS,
               unknown: str = AGE_UNKNOWN) -> Column:
    """Band of a value: below the first edge, between edges, or above the last."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    band = F.when(x.isNull(), F.lit(unknown))
    for edge, label in zip(edges, labels):
        band = band.when(x < edge, F.lit(label))
    return band.otherwise(F.lit(labels[-1]))


def age_bands(filled: DataFrame, col: str = "age_filled", edges: Sequence[float] = AGE_EDGES,
              labels: Sequence[str] = AGE_LABELS, unknown: str = AGE_UNKNOWN) -> DataFrame:
    """Band label per row."""
    return filled.select("row_id", col, band_label(F.col(col), edges, labels, unknown).alias("age_category"))


def _with_band(passengers: DataFrame) -> DataFrame:
    filled = passengers.withColumn("age_filled", _filled(passengers, "age"))
    return filled.withColumn("age_category", band_label(F.col("age_filled")))


def _mortality_pct() -> Column:
    """Percentage of a group's rows that are deaths (alive 'no')."""
    dead = F.count_if(F.col("alive") == "no")
    return round_half_even(dead / F.count(F.lit(1)) * 100, 1).alias("mortality_pct")


def mortality_by(df: DataFrame, col: str) -> DataFrame:
    """Rows, deaths (alive 'no') and mortality percentage per value of ``col``."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("alive") == "no").alias("dead"), _mortality_pct())
        .orderBy(F.col("mortality_pct").desc(), F.col(col).asc())
    )


def survival_by_relatives(rel: DataFrame) -> DataFrame:
    """Size, survivors and survival percentage per relatives count."""
    return (
        rel.groupBy("relatives")
        .agg(
            F.count(F.lit(1)).alias("passengers"),
            F.coalesce(F.sum("survived"), F.lit(0)).cast("long").alias("survived"),
            round_half_even(F.avg(F.col("survived").cast("double")) * 100, 1).alias("survived_rate"),
        )
        .orderBy("relatives")
    )


def share_by_town(rel: DataFrame, above: int = RELATIVES_CAP) -> DataFrame:
    """Per embarkation town (missing as 'Unknown'): share with more than ``above`` relatives."""
    town = F.coalesce(F.col("embark_town"), F.lit(UNKNOWN)).alias("embark_town")
    return (
        rel.groupBy(town)
        .agg(
            F.count(F.lit(1)).alias("total_passengers"),
            F.count_if(F.col("relatives") > above).alias("above5_passengers"),
        )
        .withColumn(
            "above5_percent",
            round_half_even(F.col("above5_passengers") * 100.0 / F.col("total_passengers"), 0).cast("long"),
        )
    )


def overall_mortality(passengers: DataFrame) -> DataFrame:
    """Overall mortality percentage over rows whose outcome is known."""
    return passengers.agg(round_half_even((1 - F.avg(_alive_flag())) * 100, 1).alias("mortality_pct"))


def by_age(passengers: DataFrame) -> DataFrame:
    """Mortality per age band; a missing age counts as the median."""
    return mortality_by(_with_band(passengers), "age_category")


def by_class(passengers: DataFrame) -> DataFrame:
    return mortality_by(passengers.where(F.col("class").isNotNull()), "class")


def by_deck(passengers: DataFrame) -> DataFrame:
    return mortality_by(passengers.withColumn("deck", F.coalesce(F.col("deck"), F.lit(UNKNOWN))), "deck")


def by_relatives(passengers: DataFrame) -> DataFrame:
    """Mortality per number of relatives, large numbers together."""
    relatives = (F.col("sibsp") + F.col("parch")).cast("int")
    return mortality_by(passengers.withColumn("relatives_category", capped_label(relatives)), "relatives_category")


def mortality_pivot(df: DataFrame, row_col: str, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Mortality matrix: one row per ``row_col`` value, one column per class.

    Listing the classes up front keeps the pivot to a single pass (Spark does
    not need to discover the distinct classes first).  Empty cells are NULL.
    """
    cell = round_half_even((1 - F.avg(_alive_flag())) * 100, 1)
    return df.groupBy(row_col).pivot("class", list(classes)).agg(cell)


def pivot_age_class(passengers: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    return mortality_pivot(_with_band(passengers), "age_category", classes)


def pivot_deck_class(passengers: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    return mortality_pivot(passengers.withColumn("deck", F.coalesce(F.col("deck"), F.lit(UNKNOWN))), "deck", classes)


def _segment_rows(passengers: DataFrame) -> DataFrame:
    """One row per passenger and dimension: alive, dimension, segment.

    The dimensions are those of :func:`by_age`, :func:`by_class`, :func:`by_deck`
    and :func:`by_relatives`, so all of them are counted in one pass over the table.
    """
    relatives = (F.col("sibsp") + F.col("parch")).cast("int")
    segments = {
        "age_category": band_label(_filled(passengers, "age")),
        "class": F.col("class"),
        "deck": F.coalesce(F.col("deck"), F.lit(UNKNOWN)),
        "relatives_category": capped_label(relatives),
    }
    cells = [F.struct(F.lit(d).alias("dimension"), s.alias("segment")) for d, s in segments.items()]
    rows = passengers.select("alive", F.inline(F.array(*cells)))
    return rows.where("dimension <> 'class' OR segment IS NOT NULL")


def worst_segments(passengers: DataFrame) -> DataFrame:
    """The segment with the highest mortality per dimension, ties to the smallest text."""
    counts = _segment_rows(passengers).groupBy("dimension", "segment").agg(_mortality_pct())
    worst = F.min(F.struct((-F.col("mortality_pct")).alias("neg"), "segment")).alias("w")
    return counts.groupBy("dimension").agg(worst).select(
        "dimension", "w.segment", (-F.col("w.neg")).alias("mortality_pct")
    )


def factor_strength(passengers: DataFrame) -> DataFrame:
    """How strongly each dimension is related to mortality, strongest first.

    Compares the deaths in each segment with those expected if all segments had
    the same mortality (chi-square), and scales the result to a number from 0
    (unrelated) to 1 (the segment decides), Cramer's V.  Both are NULL if all
    passengers had the same outcome.  Passengers of unknown outcome are left out.
    """
    counts = _segment_rows(passengers).groupBy("dimension", "segment").agg(
        F.count_if(F.col("alive") == "yes").alias("yes"), F.count_if(F.col("alive") == "no").alias("no")
    )
    counts = counts.withColumn("n", F.col("yes") + F.col("no")).where("n > 0")
    # One row per segment is left, so these windows are small whatever the data.
    dimension = Window.partitionBy("dimension")
    everyone = F.sum("n").over(dimension)
    cells = counts.select("dimension", "segment", everyone.alias("all"), *[
        (F.col("n") * F.sum(outcome).over(dimension) / everyone).alias(f"expected_{outcome}") for outcome in ("yes", "no")
    ], "yes", "no")
    surprise = sum(
        F.try_divide((F.col(o) - F.col(f"expected_{o}")) ** 2, F.col(f"expected_{o}")) for o in ("yes", "no")
    )
    return (
        cells.groupBy("dimension")
        .agg(F.count(F.lit(1)).alias("segments"), F.sum(surprise).alias("chi_square"), F.max("all").alias("all"))
        .select("dimension", "segments", "chi_square", F.sqrt(F.col("chi_square") / F.col("all")).alias("cramers_v"))
        .orderBy(F.col("cramers_v").desc(), "dimension")
    )
