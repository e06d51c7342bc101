"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a long, b long), component being its smallest member.

    Each pass hangs all larger neighbours of an id onto its smallest one, then
    all smaller ones likewise.  The graph turns into one star per component in a
    number of passes that grows with the logarithm of its size.  Only minima are
    grouped, so an id with very many links costs no task more than others.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(nearest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        after = saved(hung.where("u <> v").distinct(), "links")
        if _same(edges, after):
            return after.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                after.select("v", "v").distinct()
            )
        edges = after


def _same(left: DataFrame, right: DataFrame) -> bool:
    digest = [F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))]
    return left.agg(*digest).first() == right.agg(*digest).first()
