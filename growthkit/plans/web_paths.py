"""Where web visitors come from and how they move: purchase attribution and page transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions.arrays import first_param, param_int
from growthkit.operators.running import number_rows
from growthkit.plans.sessions import SESSION
from growthkit.plans.web import PURCHASE, SESSION_KEY
from growthkit.session import checkpoint_dir
from growthkit.sources.tables import read_table

PAGE_VIEW = "page_view"
#: A purchase is credited to a touch at most this many days old.
LOOKBACK_DAYS = 30
_HOUR = 3600 * 1_000_000
_DAY = 24 * _HOUR


def url_host(url: Column) -> Column:
    """Lower-case host of a URL: what follows the first '://'; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def _row_digest(events: DataFrame) -> Column:
    """Tells rows apart by all their columns, in 32 characters instead of the nested values."""
    return F.md5(F.to_json(F.struct(*events.columns)).cast("binary")).alias("row")


def purchase_attribution(events: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Purchases, buyers and revenue for each outside site that last sent the visitor.

    A touch is an event that came from another host than its own page's.  A
    purchase belongs to the visitor's latest touch up to its own time, the
    smallest host if several came at once, and to NULL if there is none within
    ``lookback_days``.  Rows equal in every column count once.

    The latest touch is searched within each hour of a visitor first, then among
    the visitor's hours.  No task sorts all events of a visitor, so one that
    holds a large share of the table is spread over many.  Touches and purchases
    are checkpointed, so the nested events are read once for both searches.
    """
    checkpoint_dir(events.sparkSession)
    params = F.col("event_params")
    referrer = url_host(first_param(params, "page_referrer")["string_value"])
    outside = (referrer != "") & (referrer != url_host(first_param(params, "page_location")["string_value"]))
    value = F.aggregate(
        F.coalesce("items", F.array()), F.lit(0.0), lambda total, i: total + F.coalesce(i["price"] * i["quantity"], F.lit(0.0))
    )
    bought = F.col("event_name") == PURCHASE
    rows = events.select(
        "user_pseudo_id",
        "event_timestamp",
        F.when(outside, referrer).alias("host"),
        bought.cast("int").alias("purchases"),
        F.when(bought, value).otherwise(0.0).alias("revenue"),
        _row_digest(events),
    ).where((F.col("purchases") > 0) | F.col("host").isNotNull())
    moments = (
        rows.distinct()
        .groupBy("user_pseudo_id", "event_timestamp")
        .agg(F.min("host").alias("host"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
        .withColumn("hour", F.floor(F.col("event_timestamp") / _HOUR))
        .withColumn("touch", F.when(F.col("host").isNotNull(), F.struct("event_timestamp", "host")))
        .checkpoint()
    )
    in_hour = Window.partitionBy("user_pseudo_id", "hour").orderBy("event_timestamp")
    earlier_hours = Window.partitionBy("user_pseudo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("user_pseudo_id", "hour").agg(F.max("touch").alias("latest"))
    hours = hours.select("user_pseudo_id", "hour", F.last("latest", ignorenulls=True).over(earlier_hours).alias("earlier"))
    sales = moments.withColumn("touch", F.last("touch", ignorenulls=True).over(in_hour)).where(F.col("purchases") > 0)

    touch = F.coalesce("touch", "earlier")
    recent = F.col("event_timestamp") - touch["event_timestamp"] <= lookback_days * _DAY
    credited = sales.join(hours, ["user_pseudo_id", "hour"]).withColumn("referrer_host", F.when(recent, touch["host"]))
    per_buyer = credited.groupBy("referrer_host", "user_pseudo_id").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    return per_buyer.groupBy("referrer_host").agg(
        F.sum("purchases").alias("purchases"),
        F.count("user_pseudo_id").alias("buyers"),
        F.sum("revenue").alias("revenue"),
    )


def page_paths(events: DataFrame) -> DataFrame:
    """How often each page directly follows another within a session, and its share of what follows.

    ``from_page`` is NULL where a session enters, ``to_page`` where it leaves.
    Pages are compared without query text and fragment.  Views at the same time
    are taken in the order of their pages; rows equal in every column count once.

    Views are numbered by ranges of session and time.  Each one then states the
    step that leads to it and the step that leaves it, and grouping by step pairs
    them without a window over a session.
    """
    params = F.col("event_params")
    views = (
        events.where(F.col("event_name") == PAGE_VIEW)
        .select(
            "user_pseudo_id",
            param_int(params, SESSION_KEY).alias("ga_session_id"),
            "event_timestamp",
            F.regexp_extract(first_param(params, "page_location")["string_value"], "^[^?#]*", 0).alias("page"),
            _row_digest(events),
        )
        .where(F.col("ga_session_id").isNotNull() & F.col("page").isNotNull())
        .distinct()
        .drop("row")
    )
    numbered = number_rows(views, SESSION, ["event_timestamp", "page"], "step")
    nothing = F.lit(None).cast("string")
    ends = F.array(
        F.struct(F.col("step").alias("step"), nothing.alias("from_page"), F.col("page").alias("to_page")),
        F.struct((F.col("step") + 1).alias("step"), F.col("page").alias("from_page"), nothing.alias("to_page")),
    )
    steps = numbered.select(*SESSION, F.inline(ends)).groupBy(*SESSION, "step").agg(
        F.max("from_page").alias("from_page"), F.max("to_page").alias("to_page")
    )
    pairs = steps.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))
    left = pairs.groupBy(F.col("from_page").alias("page")).agg(F.sum("transitions").alias("all"))
    return pairs.join(left, F.col("from_page").eqNullSafe(F.col("page"))).select(
        "from_page", "to_page", "transitions", (F.col("transitions") / F.col("all")).alias("share")
    )


def purchase_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_attribution(read_table(spark, base_dir, "web_events"))


def page_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_paths(read_table(spark, base_dir, "web_events"))


_TEXT_SQL = "(list_filter(event_params, lambda p: p.key = '{key}'))[1].value.{slot}"
_HOST_SQL = "lower(regexp_extract(COALESCE({url}, ''), '://([^/?#]*)', 1))"

PURCHASE_ATTRIBUTION_SQL = f"""
WITH e AS (
  SELECT row_number() OVER () AS id, user_pseudo_id AS u, event_timestamp AS ts, event_name, items,
         {_HOST_SQL.format(url=_TEXT_SQL.format(key='page_referrer', slot='string_value'))} AS ref,
         {_HOST_SQL.format(url=_TEXT_SQL.format(key='page_location', slot='string_value'))} AS own
  FROM (SELECT DISTINCT * FROM web_events) d
), p AS (
  SELECT id, u, ts, COALESCE(list_sum(list_transform(items, lambda i: i.price * i.quantity)), 0) AS money
  FROM e WHERE event_name = 'purchase'
), credit AS (
  SELECT p.id, p.u, p.money, arg_min(t.ref, (-t.ts, t.ref)) AS referrer_host
  FROM p LEFT JOIN (SELECT * FROM e WHERE ref <> '' AND ref <> own) t
    ON t.u = p.u AND t.ts BETWEEN p.ts - 30 * 86400000000 AND p.ts
  GROUP BY ALL
)
SELECT referrer_host, COUNT(*)::BIGINT AS purchases, COUNT(DISTINCT u)::BIGINT AS buyers, SUM(money)::DOUBLE AS revenue
FROM credit GROUP BY referrer_host
"""

PAGE_PATHS_SQL = f"""
WITH v AS (
  SELECT user_pseudo_id AS u, {_TEXT_SQL.format(key='ga_session_id', slot='int_value')} AS s, event_timestamp AS ts,
         regexp_extract({_TEXT_SQL.format(key='page_location', slot='string_value')}, '^[^?#]*') AS page
  FROM (SELECT DISTINCT * FROM web_events) d WHERE event_name = 'page_view'
), k AS (SELECT * FROM v WHERE s IS NOT NULL AND page IS NOT NULL
), t AS (
  SELECT lag(page) OVER w AS from_page, page AS to_page FROM k WINDOW w AS (PARTITION BY u, s ORDER BY ts, page)
  UNION ALL
  SELECT arg_max(page, (ts, page)), NULL FROM k GROUP BY u, s
)
SELECT from_page, to_page, COUNT(*)::BIGINT AS transitions,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_page) AS share
FROM t GROUP BY from_page, to_page
"""
