"""Web sessions as a table, and how far sessions get with each item.

A session is a visitor's ``ga_session_id``, whichever shard days it spans.
Events without one belong to no session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.arrays import first_param, param_int
from growthkit.functions.dates import epoch_micros_to_ts
from growthkit.operators.published import publish
from growthkit.plans.web import PURCHASE, SESSION_KEY
from growthkit.session import dataset_dir
from growthkit.sources.tables import read_table

SESSION = ["user_pseudo_id", "ga_session_id"]
#: Event that counts for each step of an item's funnel.
ITEM_STEPS = {"view_sessions": "view_item", "cart_sessions": "add_to_cart", "purchase_sessions": PURCHASE}


def build_sessions(events: DataFrame) -> DataFrame:
    """One row per session: when it ran, its events, purchases, engagement and landing page.

    Rows equal in every column count once.  They are recognised by a digest of
    the whole row, so the shuffle carries 32 characters instead of the nested
    columns.  The landing page is that of the earliest event that names one.
    """
    params = F.col("event_params")
    rows = events.select(
        "user_pseudo_id",
        param_int(params, SESSION_KEY).alias("ga_session_id"),
        "event_timestamp",
        (F.col("event_name") == PURCHASE).alias("purchase"),
        F.coalesce(param_int(params, "engagement_time_msec"), F.lit(0)).alias("engagement"),
        first_param(params, "page_location")["string_value"].alias("page"),
        F.md5(F.to_json(F.struct(*events.columns)).cast("binary")).alias("row"),
    ).where(F.col("ga_session_id").isNotNull())
    page = F.when(F.col("page").isNotNull(), F.struct("event_timestamp", "page"))
    return rows.distinct().groupBy(*SESSION).agg(
        epoch_micros_to_ts(F.min("event_timestamp")).alias("session_start"),
        epoch_micros_to_ts(F.max("event_timestamp")).alias("session_end"),
        F.count(F.lit(1)).alias("events_count"),
        F.count_if("purchase").alias("purchases"),
        F.sum("engagement").alias("engagement_msec"),
        F.min(page)["page"].alias("landing_page"),
    )


def item_funnel(events: DataFrame) -> DataFrame:
    """Sessions that viewed, added to the cart and bought each item.

    Every step is counted by itself, so a purchase counts without a view.
    Sessions are reduced to one row per item first, on the map side, so neither
    a long session nor a popular item is a hot spot.
    """
    rows = events.where(F.col("event_name").isin(*ITEM_STEPS.values())).select(
        "user_pseudo_id",
        param_int(F.col("event_params"), SESSION_KEY).alias("ga_session_id"),
        "event_name",
        F.explode(F.array_distinct("items.item_id")).alias("item_id"),
    )
    reached = rows.where(F.col("ga_session_id").isNotNull() & F.col("item_id").isNotNull()).groupBy("item_id", *SESSION).agg(
        *[F.bool_or(F.col("event_name") == name).alias(step) for step, name in ITEM_STEPS.items()]
    )
    return reached.groupBy("item_id").agg(*[F.count_if(step).alias(step) for step in ITEM_STEPS])


def sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the session table; returns the saved rows."""
    sessions = build_sessions(read_table(spark, base_dir, "web_events"))
    return publish(sessions, dataset_dir(spark, base_dir, "web_sessions"))


def item_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_funnel(read_table(spark, base_dir, "web_events"))


_PARAM_SQL = "(list_filter(event_params, lambda p: p.key = '{key}'))[1].value.{slot}"

WEB_SESSIONS_SQL = f"""
WITH e AS (
  SELECT *, {_PARAM_SQL.format(key='ga_session_id', slot='int_value')} AS ga_session_id,
         {_PARAM_SQL.format(key='engagement_time_msec', slot='int_value')} AS engaged,
         {_PARAM_SQL.format(key='page_location', slot='string_value')} AS page
  FROM (SELECT DISTINCT * FROM web_events) d
)
SELECT user_pseudo_id, ga_session_id, make_timestamp(MIN(event_timestamp)) AS session_start,
       make_timestamp(MAX(event_timestamp)) AS session_end, COUNT(*)::BIGINT AS events_count,
       COUNT(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchases,
       COALESCE(SUM(engaged), 0)::BIGINT AS engagement_msec,
       FIRST(page ORDER BY event_timestamp, page) FILTER (WHERE page IS NOT NULL) AS landing_page
FROM e WHERE ga_session_id IS NOT NULL GROUP BY 1, 2
"""

WEB_ITEM_FUNNEL_SQL = f"""
WITH e AS (
  SELECT event_name, user_pseudo_id || ' ' || {_PARAM_SQL.format(key='ga_session_id', slot='int_value')} AS visit,
         unnest(items).item_id AS item_id
  FROM web_events WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
)
SELECT item_id, COUNT(DISTINCT visit) FILTER (WHERE event_name = 'view_item')::BIGINT AS view_sessions,
       COUNT(DISTINCT visit) FILTER (WHERE event_name = 'add_to_cart')::BIGINT AS cart_sessions,
       COUNT(DISTINCT visit) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchase_sessions
FROM e WHERE item_id IS NOT NULL AND visit IS NOT NULL GROUP BY item_id
"""
