"""Products bought together, for cross-selling.

A basket is an online order or a store receipt.  A pair can only be in many
baskets if both its products are, so rare products leave before any pair is
formed.  What remains of a basket is paired in cells: a small basket is one
cell, and the products of a large one are dealt into buckets, with a cell for
every two buckets, so that a basket of thousands of products is paired by many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.session import checkpoint_dir
from growthkit.sources.tables import read_table

#: Products of a basket in one bucket, about; a cell pairs the products of two buckets at most.
BUCKET_PRODUCTS = 100


def basket_products(order_items: DataFrame, store_order_lines: DataFrame) -> DataFrame:
    """The distinct products of every basket of both channels."""
    online = order_items.select(F.lit("online").alias("channel"), "order_id", "product_id")
    store = store_order_lines.select(F.lit("offline").alias("channel"), F.col("store_order_id").alias("order_id"), "product_id")
    return online.unionByName(store).distinct()


def _together(lines: DataFrame, bucket_products: int) -> DataFrame:
    """(product_a, product_b, baskets) for all products that meet in a basket."""
    basket = ["channel", "order_id"]
    large = lines.groupBy(*basket).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket_products)
    buckets = F.coalesce(F.ceil(F.col("n") / bucket_products), F.lit(1)).cast("int")
    dealt = lines.join(large, basket, "left").select(*basket, "product_id", buckets.alias("buckets"))
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("product_id"), "buckets").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))
    cells = dealt.select(*basket, "product_id", "bucket", other.alias("other")).select(
        *basket, "product_id", "bucket", F.least("bucket", "other").alias("low"), F.greatest("bucket", "other").alias("high")
    )
    left, right = cells.withColumnRenamed("product_id", "product_a"), cells.withColumnRenamed("product_id", "product_b")
    right = right.withColumnRenamed("bucket", "bucket_b")
    pairs = left.join(right, [*basket, "low", "high"]).where(
        # A cell of two buckets pairs across them only; each bucket has a cell of its own.
        (F.col("product_a") < F.col("product_b")) & ((F.col("low") == F.col("high")) | (F.col("bucket") != F.col("bucket_b")))
    )
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def product_pairs(
    order_items: DataFrame, store_order_lines: DataFrame, min_baskets: int = 5, bucket_products: int = BUCKET_PRODUCTS
) -> DataFrame:
    """Pairs of products that meet in at least ``min_baskets`` baskets, with confidence and lift.

    ``confidence_ab`` is the share of the baskets with ``product_a`` that also
    hold ``product_b``.  ``lift`` compares the baskets with both to what chance
    would give.  Quantities, payments and repeated lines play no part.
    """
    checkpoint_dir(order_items.sparkSession)
    lines = basket_products(order_items, store_order_lines).checkpoint()
    baskets = lines.select("channel", "order_id").distinct().select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    pairs = _together(lines.join(counts.select("product_id"), "product_id", "left_semi"), bucket_products)
    of_a, of_b = counts.toDF("product_a", "n_a"), counts.toDF("product_b", "n_b")
    both = F.col("baskets").cast("double")
    return pairs.where(F.col("baskets") >= min_baskets).join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a",
        "product_b",
        "baskets",
        (both / F.col("n_a")).alias("confidence_ab"),
        (both / F.col("n_b")).alias("confidence_ba"),
        (both * baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def product_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_pairs(read_table(spark, base_dir, "order_items"), read_table(spark, base_dir, "store_order_lines"))


PRODUCT_PAIRS_SQL = """
WITH basket AS (
  SELECT DISTINCT 'o' || order_id AS b, product_id AS p FROM order_items
  UNION ALL
  SELECT DISTINCT 's' || store_order_id, product_id FROM store_order_lines
), held AS (SELECT p, COUNT(*) AS n FROM basket GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, COUNT(*)::BIGINT AS baskets,
       COUNT(*) / ANY_VALUE(hx.n)::DOUBLE AS confidence_ab, COUNT(*) / ANY_VALUE(hy.n)::DOUBLE AS confidence_ba,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT b) FROM basket) / (ANY_VALUE(hx.n)::DOUBLE * ANY_VALUE(hy.n)) AS lift
FROM basket x JOIN basket y ON x.b = y.b AND x.p < y.p JOIN held hx ON hx.p = x.p JOIN held hy ON hy.p = y.p
GROUP BY x.p, y.p HAVING COUNT(*) >= 5
"""
