"""Checks of the shop's tables before reporting: rows that joins would silently drop or double."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.operators.published import publish
from growthkit.plans.omni import PAID_STATUS
from growthkit.session import dataset_dir
from growthkit.sources.tables import read_table

#: Every check with the table whose rows it looks at.
CHECKS = {
    "unknown_user": "online_orders",
    "order_without_lines": "online_orders",
    "order_without_payment": "online_orders",
    "order_paid_twice": "online_orders",
    "delivered_before_shipped": "online_orders",
    "line_without_order": "order_items",
    "line_without_product": "order_items",
    "payment_without_order": "payments",
}


def failing_orders(
    online_orders: DataFrame,
    order_items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    shop_users: DataFrame,
    paid_status: str = PAID_STATUS,
) -> DataFrame:
    """Order ids that fail a check, with the number of rows that do: order_id, check_name, failed_rows.

    The three tables are counted per order id and brought together by one
    grouping, so an order with very many lines is combined on the map side
    and no join repeats rows.  Only users and products need joins of their own.
    """
    users = shop_users.select("user_id", F.lit(True).alias("known")).distinct()
    catalog = products.select("product_id", F.lit(True).alias("known")).distinct()
    one = F.lit(1)
    orders = online_orders.join(users, "user_id", "left").select(
        "order_id",
        one.alias("orders"),
        (F.col("user_id").isNotNull() & F.col("known").isNull()).cast("int").alias("unknown_user"),
        F.coalesce(F.col("delivery_date") < F.col("shipment_date"), F.lit(False)).cast("int").alias("delivered_before_shipped"),
    )
    lines = order_items.join(catalog, "product_id", "left").select(
        "order_id", one.alias("lines"), F.col("known").isNull().cast("int").alias("line_without_product")
    )
    paid = F.coalesce(F.col("payment_status") == F.lit(paid_status), F.lit(False)).cast("int")
    paid_rows = payments.select("order_id", one.alias("payments"), paid.alias("paid"))

    rows = orders.unionByName(lines, True).unionByName(paid_rows, True)
    counts = [c for c in rows.columns if c != "order_id"]
    per_order = rows.groupBy("order_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    failed = {
        "unknown_user": F.col("unknown_user"),
        "order_without_lines": F.when(F.col("lines") == 0, F.col("orders")),
        "order_without_payment": F.when(F.col("payments") == 0, F.col("orders")),
        "order_paid_twice": F.when(F.col("paid") >= 2, F.col("orders")),
        "delivered_before_shipped": F.col("delivered_before_shipped"),
        "line_without_order": F.when(F.col("orders") == 0, F.col("lines")),
        "line_without_product": F.col("line_without_product"),
        "payment_without_order": F.when(F.col("orders") == 0, F.col("payments")),
    }
    cells = [F.struct(F.lit(name).alias("check_name"), n.alias("failed_rows")) for name, n in failed.items()]
    return per_order.select("order_id", F.inline(F.array(*cells))).where(F.col("failed_rows") > 0)


def check_summary(failing: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check, also where nothing fails: rows of the checked table, and those that fail."""
    spark = failing.sparkSession
    sizes = [
        tables[name].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
        for name in dict.fromkeys(CHECKS.values())
    ]
    rows = sizes[0].union(sizes[1]).union(sizes[2])
    failed = failing.groupBy("check_name").agg(F.sum("failed_rows").alias("n_failed"))
    checks = spark.createDataFrame(list(CHECKS.items()), "check_name string, table string")
    return (
        checks.join(rows, "table")
        .join(failed, "check_name", "left")
        .select("check_name", "n_rows", F.coalesce("n_failed", F.lit(0)).alias("n_failed"))
    )


def order_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the failing orders as the quarantine table, then count them per check."""
    names = ["online_orders", "order_items", "payments", "products", "shop_users"]
    tables = {n: read_table(spark, base_dir, n) for n in names}
    quarantine = publish(failing_orders(**tables), dataset_dir(spark, base_dir, "shop_order_quarantine"))
    return check_summary(quarantine, tables)


ORDER_CHECKS_SQL = """
WITH o AS (
  SELECT 'unknown_user' AS check_name, user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users) AS bad FROM online_orders
  UNION ALL SELECT 'order_without_lines', order_id NOT IN (SELECT order_id FROM order_items) FROM online_orders
  UNION ALL SELECT 'order_without_payment', order_id NOT IN (SELECT order_id FROM payments) FROM online_orders
  UNION ALL SELECT 'order_paid_twice', order_id IN (
      SELECT order_id FROM payments WHERE payment_status = 'Оплачено' GROUP BY order_id HAVING COUNT(*) > 1) FROM online_orders
  UNION ALL SELECT 'delivered_before_shipped', delivery_date < shipment_date FROM online_orders
  UNION ALL SELECT 'line_without_order', order_id NOT IN (SELECT order_id FROM online_orders) FROM order_items
  UNION ALL SELECT 'line_without_product', product_id NOT IN (SELECT product_id FROM products) FROM order_items
  UNION ALL SELECT 'payment_without_order', order_id NOT IN (SELECT order_id FROM online_orders) FROM payments
)
SELECT check_name, COUNT(*)::BIGINT AS n_rows, COUNT(*) FILTER (WHERE bad)::BIGINT AS n_failed FROM o GROUP BY check_name
"""
