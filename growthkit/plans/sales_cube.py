"""Sales by month, channel and category with every subtotal, as a dashboard reads them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions.dates import month_start
from growthkit.operators.published import publish
from growthkit.plans.omni import OFFLINE, ONLINE, PAID_STATUS, TOTAL_TYPE
from growthkit.session import dataset_dir
from growthkit.sources.tables import read_table

DIMENSIONS = ["month", "channel", "category"]


def sold_lines(
    online_orders: DataFrame,
    order_items: DataFrame,
    payments: DataFrame,
    store_order_lines: DataFrame,
    paid_status: str = PAID_STATUS,
) -> DataFrame:
    """Product lines of paid online orders and of store receipts.

    A line counts once however many paid rows its order has.  Store lines keep
    the user and date that they carry themselves.
    """
    paid = payments.where(F.col("payment_status") == F.lit(paid_status)).select("order_id")
    orders = online_orders.select("order_id", "user_id", "order_date").join(paid, "order_id", "left_semi")
    online = order_items.join(orders, "order_id").select(
        F.lit(ONLINE).alias("channel"), "order_id", "user_id", "order_date", "product_id", "quantity"
    )
    store = store_order_lines.select(
        F.lit(OFFLINE).alias("channel"),
        F.col("store_order_id").alias("order_id"),
        "user_id",
        "order_date",
        "product_id",
        "quantity",
    )
    return online.unionByName(store)


def _marked(rows: DataFrame, who: list[str]) -> DataFrame:
    """Adds ``first_0`` to ``first_7``: for each subtotal, 1 in one row of each ``who`` there and 0 in its others.

    ``rows`` has one row for each ``who`` and combination of dimensions.  The
    number in the name is the subtotal's ``grouping_id``.  Rows are sorted once
    for each dimension that can come first, which serves all subtotals.
    """
    rows = rows.withColumn("first_0", F.lit(1))
    for start in range(len(DIMENSIONS)):
        order = DIMENSIONS[start:] + DIMENSIONS[:start]
        sorted_rows = Window.partitionBy(*who).orderBy(*order)
        first, marks = F.row_number().over(sorted_rows) == 1, {}
        for kept, dimension in enumerate(order):
            level = sum(4 >> DIMENSIONS.index(d) for d in order[kept:])
            marks[f"first_{level}"] = first.cast("int")
            first = first | ~F.lag(dimension).over(sorted_rows).eqNullSafe(F.col(dimension))
        rows = rows.withColumns(marks)
    return rows


def sales_cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, buyers, units and revenue for every combination of month, channel and category and every subtotal.

    NULL in a dimension stands for all its values.  Lines of products that are
    not in the catalog are left out.  An order is told by its channel and id; a
    buyer is one person in both channels.

    Orders and buyers don't add up over the dimensions.  So lines are first summed
    per order and category; then each order and each buyer gets one row for every
    combination it stands in, and for each subtotal one of these rows is marked to
    count.  The marks do add up, so no row is repeated for the subtotals.  However
    many lines an order or a buyer has, only its combinations meet in one task.
    """
    catalog = products.select("product_id", F.col("product_category").alias("category"), "product_price")
    per_order = (
        lines.join(catalog, "product_id")
        .groupBy(month_start(F.col("order_date")).alias("month"), "channel", "category", "order_id", "user_id")
        .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("product_price")).alias("revenue"))
    )
    is_order = F.col("is_order")
    combinations = (
        per_order.withColumn("is_order", F.explode(F.array(F.lit(True), F.lit(False))))
        .where(is_order | F.col("user_id").isNotNull())
        .withColumn("id", F.when(is_order, F.col("order_id")).otherwise(F.col("user_id")))
        .groupBy("is_order", "id", *DIMENSIONS)
        .agg(F.sum(F.when(is_order, F.col("units"))).alias("units"), F.sum(F.when(is_order, F.col("revenue"))).alias("revenue"))
    )
    marks = [f"first_{level}" for level in range(8)]
    marked = _marked(combinations.withColumn("within", F.when(is_order, F.col("channel"))), ["is_order", "within", "id"])
    summed = marked.groupBy("is_order", *DIMENSIONS).agg(*[F.sum(c).alias(c) for c in [*marks, "units", "revenue"]])

    def counted(these: Column) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(these, F.col(c))), F.lit(0)) for c in marks])

    cube = summed.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"),
        counted(is_order).alias("orders"),
        counted(~is_order).alias("buyers"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL_TYPE).alias("revenue"),
    )
    at_level = [F.col(c)[F.col("level")].alias(c) for c in ("orders", "buyers")]
    return cube.select(*DIMENSIONS, *at_level, "units", "revenue").where(F.col("orders") > 0)


def sales_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the sales table; returns the saved rows."""
    names = ["online_orders", "order_items", "payments", "store_order_lines"]
    lines = sold_lines(*[read_table(spark, base_dir, n) for n in names])
    return publish(sales_cube(lines, read_table(spark, base_dir, "products")), dataset_dir(spark, base_dir, "omni_sales_cube"))


SALES_CUBE_SQL = """
WITH l AS (
  SELECT 'online' AS channel, o.order_id, o.user_id, o.order_date, i.product_id, i.quantity
  FROM order_items i JOIN online_orders o ON o.order_id = i.order_id
  WHERE EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id AND p.payment_status = 'Оплачено')
  UNION ALL
  SELECT 'offline', store_order_id, user_id, order_date, product_id, quantity FROM store_order_lines
), s AS (
  SELECT date_trunc('month', order_date)::DATE AS month, channel, product_category AS category,
         channel || order_id AS sale, user_id, quantity, quantity * product_price AS money
  FROM l JOIN products USING (product_id)
)
SELECT month, channel, category, COUNT(DISTINCT sale)::BIGINT AS orders, COUNT(DISTINCT user_id)::BIGINT AS buyers,
       COALESCE(SUM(quantity), 0)::BIGINT AS units, COALESCE(SUM(money), 0)::DECIMAL(38,2) AS revenue
FROM s GROUP BY CUBE (month, channel, category) HAVING COUNT(*) > 0
"""
