"""The shop's delivery backlog at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.sources.tables import read_table


def open_orders_daily(online_orders: DataFrame) -> DataFrame:
    """Orders placed on each day, and all orders so far by their state at its end.

    An order awaits shipment, is in transit from its shipment date on, and is
    delivered from its delivery date on, even without a shipment date.  Missing
    dates have not happened yet, and nothing happens to an order before it is
    placed.  Days without orders are included.

    Each order adds one where it enters a state and takes one away where it
    leaves it.  These changes are summed per day on the map side, so the running
    totals see one row per calendar day, however many orders there are.
    """
    placed = F.col("order_date")
    shipped = F.when(F.col("shipment_date").isNotNull(), F.greatest("shipment_date", placed))
    delivered = F.when(F.col("delivery_date").isNotNull(), F.greatest("delivery_date", placed))
    in_transit = shipped.isNotNull() & (delivered.isNull() | (shipped < delivered))

    def change(day, placed=0, transit=0, delivered=0):
        return F.struct(
            day.alias("day"), F.lit(placed).alias("placed"), F.lit(transit).alias("transit"), F.lit(delivered).alias("delivered")
        )

    changes = F.array(
        change(placed, placed=1),
        change(F.when(in_transit, shipped), transit=1),
        change(F.when(in_transit, delivered), transit=-1),
        change(delivered, delivered=1),
    )
    orders = online_orders.where(placed.isNotNull())
    daily = orders.select(F.inline(changes)).where(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("placed", "transit", "delivered")]
    )
    calendar = orders.agg(F.min(placed).alias("first"), F.max(placed).alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    days = calendar.join(daily, "day", "left").na.fill(0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.sum(c).over(so_far) for c in ("placed", "transit", "delivered")}
    return days.select(
        "day",
        "placed",
        (totals["placed"] - totals["transit"] - totals["delivered"]).alias("awaiting_shipment"),
        totals["transit"].alias("in_transit"),
        totals["delivered"].alias("delivered"),
    )


def open_orders_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_orders_daily(read_table(spark, base_dir, "online_orders"))


OPEN_ORDERS_DAILY_SQL = """
WITH days AS (
  SELECT unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY))::DATE AS day FROM online_orders
)
SELECT day, COUNT(*) FILTER (WHERE order_date = day)::BIGINT AS placed,
       COUNT(*) FILTER (WHERE COALESCE(shipment_date > day, TRUE) AND COALESCE(delivery_date > day, TRUE))::BIGINT AS awaiting_shipment,
       COUNT(*) FILTER (WHERE shipment_date <= day AND COALESCE(delivery_date > day, TRUE))::BIGINT AS in_transit,
       COUNT(*) FILTER (WHERE delivery_date <= day)::BIGINT AS delivered
FROM days JOIN online_orders ON order_date <= day GROUP BY day
"""
