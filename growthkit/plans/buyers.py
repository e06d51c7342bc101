"""Known buyers of both channels: their scores, and who moves between channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.operators.running import running_totals
from growthkit.plans.omni import OFFLINE, ONLINE, PAID_STATUS, TOTAL_TYPE
from growthkit.session import checkpoint_dir
from growthkit.sources.tables import read_table

#: Scores run from 1 (the worst fifth of the buyers) to this.
SCORES = 5


def buyer_totals(
    online_orders: DataFrame,
    order_items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    store_order_lines: DataFrame,
    paid_status: str = PAID_STATUS,
) -> DataFrame:
    """Latest order, number of orders and money spent of every known buyer.

    Online orders count once paid, and once however many paid rows they have.
    A store line belongs to the user and date that it carries.  Lines without
    quantity or catalog price add no money.  Lines are summed per order first,
    so a buyer with very many orders is combined on the map side.
    """
    price = products.select("product_id", "product_price")
    value = F.sum(F.col("quantity") * F.col("product_price")).alias("spent")
    paid = payments.where(F.col("payment_status") == F.lit(paid_status)).select("order_id")
    online = (
        online_orders.where(F.col("user_id").isNotNull())
        .select("order_id", "user_id", "order_date")
        .join(paid, "order_id", "left_semi")
        .join(order_items.join(price, "product_id").groupBy("order_id").agg(value), "order_id", "left")
        .select("user_id", "order_date", "spent")
    )
    store = (
        store_order_lines.where(F.col("user_id").isNotNull())
        .join(price, "product_id", "left")
        .groupBy("user_id", "store_order_id")
        .agg(F.max("order_date").alias("order_date"), value)
        .select("user_id", "order_date", "spent")
    )
    return online.unionByName(store).groupBy("user_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders_count"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(TOTAL_TYPE).alias("total_spent"),
    )


def rfm_scores(totals: DataFrame) -> DataFrame:
    """Score buyers by recency, frequency and money: 1 + floor(5 x share of buyers who are strictly worse).

    Equal values score equally.  Buyers are counted per distinct value, and
    running totals of the counts give the number who are worse.  Each score then
    starts at one value, so buyers are scored by comparison with four values for
    each measure, without a window over all of them or a join.
    """
    checkpoint_dir(totals.sparkSession)
    totals = totals.checkpoint()
    measures = {
        "r": F.unix_date("last_order_date").cast(TOTAL_TYPE),
        "f": F.col("orders_count").cast(TOTAL_TYPE),
        "m": F.col("total_spent"),
    }
    cells = [F.struct(F.lit(m).alias("measure"), value.alias("value")) for m, value in measures.items()]
    counts = totals.select(F.inline(F.array(*cells))).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    worse = running_totals(counts, ["measure"], ["value"], "n", "worse")
    buyers = totals.select(F.struct(F.count(F.lit(1)).alias("n"), F.max("last_order_date").alias("latest"))).scalar()
    score = 1 + F.floor(F.col("worse") * SCORES / buyers.getField("n"))
    starts = worse.withColumn("score", score).agg(
        *[
            F.min(F.when((F.col("measure") == m) & (F.col("score") >= s), F.col("value"))).alias(f"{m}{s}")
            for m in measures
            for s in range(2, SCORES + 1)
        ]
    )
    starts = starts.select(F.struct("*")).scalar()

    def scored(measure: str):
        reached = [F.when(measures[measure] >= starts.getField(f"{measure}{s}"), 1).otherwise(0) for s in range(2, SCORES + 1)]
        return (1 + sum(reached[1:], reached[0])).cast("int").alias(f"{measure}_score")

    return totals.select(
        "user_id",
        "last_order_date",
        F.datediff(buyers.getField("latest"), "last_order_date").alias("recency_days"),
        "orders_count",
        "total_spent",
        *[scored(m) for m in measures],
    )


def channel_switchers(online_orders: DataFrame, store_order_lines: DataFrame) -> DataFrame:
    """Known users who started in one channel and later bought in the other, per month of that first purchase there.

    Payment plays no part.  Users who started in both channels on one day are
    left out, because their first channel is unknown.
    """
    orders = online_orders.select("user_id", F.col("order_date").alias("online_date"), F.lit(None).cast("date").alias("store_date"))
    lines = store_order_lines.select("user_id", F.lit(None).cast("date"), F.col("order_date"))
    firsts = orders.union(lines).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("online_date").alias("online"), F.min("store_date").alias("store")
    )
    moved = firsts.where(F.col("online") != F.col("store")).select(
        F.trunc(F.greatest("online", "store"), "month").alias("month"),
        F.when(F.col("online") < F.col("store"), ONLINE).otherwise(OFFLINE).alias("from_channel"),
    )
    return moved.groupBy("month", "from_channel").agg(F.count(F.lit(1)).alias("switchers")).orderBy("month", "from_channel")


def rfm_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ["online_orders", "order_items", "payments", "products", "store_order_lines"]
    return rfm_scores(buyer_totals(*[read_table(spark, base_dir, n) for n in names]))


def channel_switchers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_switchers(read_table(spark, base_dir, "online_orders"), read_table(spark, base_dir, "store_order_lines"))


RFM_SCORES_SQL = """
WITH orders AS (
  SELECT o.user_id, o.order_date AS d,
         (SELECT SUM(i.quantity * p.product_price) FROM order_items i JOIN products p USING (product_id)
          WHERE i.order_id = o.order_id) AS spent
  FROM online_orders o
  WHERE o.user_id IS NOT NULL AND o.order_id IN (SELECT order_id FROM payments WHERE payment_status = 'Оплачено')
  UNION ALL
  SELECT s.user_id, MAX(s.order_date), SUM(s.quantity * p.product_price)
  FROM store_order_lines s LEFT JOIN products p USING (product_id)
  WHERE s.user_id IS NOT NULL GROUP BY s.user_id, s.store_order_id
), u AS (
  SELECT user_id, MAX(d) AS last_order_date, COUNT(*)::BIGINT AS orders_count,
         COALESCE(SUM(spent), 0)::DECIMAL(38,2) AS total_spent
  FROM orders GROUP BY user_id
)
SELECT user_id, last_order_date, (MAX(last_order_date) OVER () - last_order_date)::INT AS recency_days,
       orders_count, total_spent,
       (1 + 5 * (RANK() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER ())::INT AS r_score,
       (1 + 5 * (RANK() OVER (ORDER BY orders_count) - 1) // COUNT(*) OVER ())::INT AS f_score,
       (1 + 5 * (RANK() OVER (ORDER BY total_spent) - 1) // COUNT(*) OVER ())::INT AS m_score
FROM u
"""

CHANNEL_SWITCHERS_SQL = """
WITH o AS (SELECT user_id, MIN(order_date) AS d FROM online_orders GROUP BY user_id),
     s AS (SELECT user_id, MIN(order_date) AS d FROM store_order_lines GROUP BY user_id)
SELECT date_trunc('month', GREATEST(o.d, s.d))::DATE AS month,
       CASE WHEN o.d < s.d THEN 'online' ELSE 'offline' END AS from_channel, COUNT(*)::BIGINT AS switchers
FROM o JOIN s ON o.user_id = s.user_id WHERE o.d <> s.d GROUP BY 1, 2 ORDER BY 1, 2
"""
