"""Ad results over weeks and months, by campaign id and by tracking campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions.dates import month_start, week_monday
from growthkit.functions.numeric import round_ratio_half_up
from growthkit.sources.tables import read_table

MONEY_TYPE = "decimal(38,2)"
UTM_CAMPAIGN = "utm_campaign"


def _romi(value: Column, spend: Column) -> Column:
    """Return on spend in percent, exact to two places; NULL without spend."""
    return F.when(spend > 0, round_ratio_half_up(value.cast("decimal(38,0)") * 100, spend, 2)).cast(MONEY_TYPE)


def weekly_romi(fb: DataFrame) -> DataFrame:
    """ROMI per campaign and Monday-based week, with the change from the week before.

    The change is NULL if the campaign has no row for that week, or no ROMI in
    one of the two.
    """
    weeks = (
        fb.where(F.col("ad_date").isNotNull())
        .groupBy("campaign_id", week_monday(F.col("ad_date")).alias("week_start"))
        .agg(F.sum("spend").alias("total_spend"), F.sum("value").alias("total_value"))
        .withColumn("romi", _romi(F.col("total_value"), F.col("total_spend")))
    )
    by_week = Window.partitionBy("campaign_id").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    change = F.when(follows, F.col("romi") - F.lag("romi").over(by_week)).cast(MONEY_TYPE)
    return weeks.withColumn("romi_change", change)


def utm_campaign(url_parameters: Column) -> Column:
    """The decoded value of the first ``utm_campaign`` part of a tracking query string.

    A value that is no percent-encoded UTF-8 stays as it is.  A missing part, an
    empty value and the text NULL give NULL.
    """
    part = F.get(F.filter(F.split(url_parameters, "&"), lambda x: F.substring_index(x, "=", 1) == UTM_CAMPAIGN), 0)
    value = F.substring(part, len(UTM_CAMPAIGN) + 2, 2**31 - 1)
    decoded = F.try_url_decode(value)
    # Bytes that are no UTF-8 decode to U+FFFD, which a value may also hold by itself.
    broken = decoded.contains("�") & ~value.contains("�") & ~F.upper(value).contains("%EF%BF%BD")
    text = F.when(decoded.isNull() | broken, value).otherwise(decoded)
    return F.when(~text.isin("", "NULL"), text)


def utm_monthly(fb: DataFrame, google: DataFrame) -> DataFrame:
    """Monthly results of both networks together per tracking campaign; NULL month and campaign are groups."""
    measures = ["spend", "impressions", "clicks", "leads", "value"]
    rows = fb.select("ad_date", "url_parameters", *measures).unionByName(google.select("ad_date", "url_parameters", *measures))
    totals = rows.groupBy(
        month_start(F.col("ad_date")).alias("month"), utm_campaign(F.col("url_parameters")).alias(UTM_CAMPAIGN)
    ).agg(*[F.sum(m).alias(f"total_{m}") for m in measures])
    return totals.withColumn("romi", _romi(F.col("total_value"), F.col("total_spend")))


def weekly_romi_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_romi(read_table(spark, base_dir, "fb_ads_daily"))


def utm_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return utm_monthly(read_table(spark, base_dir, "fb_ads_daily"), read_table(spark, base_dir, "google_ads_daily"))


WEEKLY_ROMI_SQL = """
WITH w AS (
  SELECT campaign_id, date_trunc('week', ad_date)::DATE AS week_start, SUM(spend)::BIGINT AS total_spend,
         SUM(value)::BIGINT AS total_value,
         CASE WHEN SUM(spend) > 0
              THEN ((20000 * SUM(value) + SUM(spend)) // (2 * SUM(spend)))::DECIMAL(38,0) / 100 END::DECIMAL(38,2) AS romi
  FROM fb_ads_daily WHERE ad_date IS NOT NULL GROUP BY 1, 2
)
SELECT w.*, (w.romi - b.romi)::DECIMAL(38,2) AS romi_change
FROM w LEFT JOIN w b ON b.campaign_id = w.campaign_id AND b.week_start = w.week_start - 7
"""
