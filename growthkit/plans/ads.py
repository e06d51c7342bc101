"""Advertising KPIs from daily Facebook and Google exports.

Measures are integers in the exports.  Ratios are offered in two forms: the
historical daily-campaign KPIs, whose formulas divide spend twice for ROMI,
omit the factor 1000 for CPM and invert CTR, all with truncating integer
division (kept so that old dashboards reconcile), and the standard formulas
with real division.  Percentages rounded to two places are computed exactly
from the integers, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.numeric import int_div, round_ratio_half_up, safe_ratio
from growthkit.operators.published import publish
from growthkit.operators.upsert import read_partitioned, replace_partitions, empty_partitions
from growthkit.session import dataset_dir
from growthkit.sources.tables import read_table

FACEBOOK, GOOGLE = "Facebook", "Google"
FACEBOOK_ADS, GOOGLE_ADS = "Facebook Ads", "Google Ads"
MEASURES = ["spend", "impressions", "reach", "clicks", "leads", "value"]

PERFORMANCE_SCHEMA = (
    "media_source string, campaign_name string, adset_name string, total_spend bigint, "
    "total_impressions bigint, total_clicks bigint, total_value bigint, ad_date date"
)
PERFORMANCE_COLUMNS = [
    "ad_date", "media_source", "campaign_name", "adset_name",
    "total_spend", "total_impressions", "total_clicks", "total_value",
]


def _wide(c: str):
    return F.col(c).cast("decimal(38,0)")


def cost_per_click(fb: DataFrame) -> DataFrame:
    """Spend per click (truncating) for rows with clicks, newest first, NULL date first."""
    return (
        fb.where(F.col("clicks") > 0)
        .select("ad_date", "spend", "clicks", int_div(F.col("spend"), F.col("clicks")).alias("rate"))
        .orderBy(F.col("ad_date").desc_nulls_first())
    )


def row_romi(fb: DataFrame) -> DataFrame:
    """ROMI in percent, ``100 * value / spend`` to 2 places, for rows with spend."""
    return fb.where(F.col("spend") > 0).select(
        "ad_date",
        "campaign_id",
        "value",
        "spend",
        round_ratio_half_up(_wide("value") * 100, F.col("spend"), 2).alias("romi"),
    )


def campaign_kpis(fb: DataFrame, formulas: str = "as_written") -> DataFrame:
    """Daily KPIs per campaign over rows with positive spend and clicks.

    ``formulas='as_written'`` reproduces the historical report: ROMI is
    ``100 * value / spend / spend`` (spend divided twice), CPM is
    ``spend div impressions`` (no factor 1000) and CTR is
    ``impressions div clicks`` (inverted), with truncating division.
    ``formulas='standard'`` gives ``100 * value / spend``, ``spend / clicks``,
    ``1000 * spend / impressions`` and ``100 * clicks / impressions``.  Zero
    impressions give NULL in both.
    """
    sums = (
        fb.where((F.col("spend") > 0) & (F.col("clicks") > 0))
        .groupBy("ad_date", "campaign_id")
        .agg(
            F.sum("clicks").alias("total_clicks"),
            F.sum("impressions").alias("total_impressions"),
            F.sum("value").alias("total_value"),
            F.sum("spend").alias("total_spend"),
        )
    )
    s, c, i = F.col("total_spend"), F.col("total_clicks"), F.col("total_impressions")
    if formulas == "as_written":
        ratios = [
            round_ratio_half_up(_wide("total_value") * 100, _wide("total_spend") * _wide("total_spend"), 2).alias("romi"),
            int_div(s, c).alias("cpc"),
            int_div(s, i).alias("cpm"),
            int_div(i, c).alias("ctr"),
        ]
    elif formulas == "standard":
        ratios = [
            round_ratio_half_up(_wide("total_value") * 100, s, 2).alias("romi"),
            safe_ratio(s, c).alias("cpc"),
            safe_ratio(s * 1000, i).alias("cpm"),
            safe_ratio(c * 100, i).alias("ctr"),
        ]
    else:
        raise ValueError("formulas must be 'as_written' or 'standard'")
    return sums.select(
        "ad_date", "campaign_id", "total_clicks", "total_impressions", "total_value", "total_spend", *ratios
    )


def leads_by_source(fb: DataFrame, google: DataFrame) -> DataFrame:
    """Daily sums per network; Facebook rows count only when they have leads."""
    cols = ["ad_date", *MEASURES]
    rows = (
        fb.where(F.col("leads") > 0).select(*cols, F.lit(FACEBOOK).alias("media_source"))
        .unionByName(google.select(*cols, F.lit(GOOGLE).alias("media_source")))
        .where(F.col("ad_date").isNotNull())
    )
    return (
        rows.groupBy("ad_date", "media_source")
        .agg(*[F.sum(m).alias(f"total_{m}") for m in MEASURES])
        .orderBy("ad_date", "media_source")
    )


def _performance_rows(fb: DataFrame, google: DataFrame) -> DataFrame:
    keep = ["ad_date", "campaign_name", "adset_name", "spend", "impressions", "clicks", "value"]
    return fb.select(*keep, F.lit(FACEBOOK_ADS).alias("media_source")).unionByName(
        google.select(*keep[:2], F.lit(None).cast("string").alias("adset_name"), *keep[3:],
                      F.lit(GOOGLE_ADS).alias("media_source"))
    )


def _performance(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ad_date", "media_source", "campaign_name", "adset_name").agg(
        F.sum("spend").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("value").alias("total_value"),
    )


def channel_performance(fb: DataFrame, google: DataFrame) -> DataFrame:
    """Sums per day, network, campaign and ad set (Google has no ad set)."""
    return _performance(_performance_rows(fb, google)).orderBy("ad_date", "media_source", "campaign_name")


def upsert_channel_performance(
    fb: DataFrame, google: DataFrame, table_path: str, dates: DataFrame
) -> None:
    """Recompute the delivered days and replace them in the saved table.

    ``dates`` is a one-column DataFrame of ``ad_date`` values (NULL allowed)
    being delivered; each delivered day is replaced as a whole by the rows
    computed from every input row of that day, other days stay untouched, and
    a rerun leaves the same table.  A delivered day that has no input rows
    is empty afterwards.
    """
    wanted = dates.select(F.col(dates.columns[0]).alias("_d")).distinct()
    rows = _performance_rows(fb, google)
    picked = rows.join(wanted, rows["ad_date"].eqNullSafe(wanted["_d"]), "left_semi")
    fresh = _performance(picked)
    replace_partitions(fresh, table_path, "ad_date")
    empty_partitions(picked, table_path, "ad_date", wanted, PERFORMANCE_SCHEMA)


def campaign_daily_report(fb: DataFrame) -> DataFrame:
    """Daily per-campaign report with cost and return ratios (real division).

    One row per (ad_date, campaign_name), NULLs forming groups; the ratios
    are NULL when their divisor is 0.  The trend and statistics reports read
    this table.
    """
    sums = fb.groupBy("ad_date", "campaign_name").agg(
        F.sum("spend").cast("double").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("value").cast("double").alias("total_value"),
    )
    s, i, c, v = (F.col(x) for x in ("total_spend", "total_impressions", "total_clicks", "total_value"))
    return sums.select(
        "ad_date", "campaign_name", "total_spend", "total_impressions", "total_clicks", "total_value",
        safe_ratio(s, c).alias("cpc"),
        safe_ratio(s * 1000, i).alias("cpm"),
        safe_ratio(c, i).alias("ctr"),
        safe_ratio(v, s).alias("romi"),
    )


# ---------------------------------------------------------------- jobs


def _fb(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fb_ads_daily")


def _google(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "google_ads_daily")


def cost_per_click_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost_per_click(_fb(spark, base_dir))


def row_romi_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_romi(_fb(spark, base_dir))


def campaign_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_kpis(_fb(spark, base_dir), "as_written")


def campaign_kpis_standard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_kpis(_fb(spark, base_dir), "standard")


def leads_by_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return leads_by_source(_fb(spark, base_dir), _google(spark, base_dir))


def channel_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_performance(_fb(spark, base_dir), _google(spark, base_dir))


def channel_performance_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver the exports in two waves into the saved performance table.

    The first wave delivers the days before the middle of the date range and
    the second delivers every day (NULL included), re-delivering the first
    wave's days; the table after the run is returned.
    """
    fb, google = _fb(spark, base_dir), _google(spark, base_dir)
    path = dataset_dir(spark, base_dir, "ads_channel_performance")
    days = fb.select("ad_date").unionByName(google.select("ad_date")).distinct()
    mid = days.agg(F.min("ad_date").alias("lo"), F.max("ad_date").alias("hi")).select(
        F.date_add(F.col("lo"), (F.datediff(F.col("hi"), F.col("lo")) / 2).cast("int")).alias("mid")
    )
    first_wave = days.where(F.col("ad_date") < mid.scalar())
    upsert_channel_performance(fb, google, path, first_wave)
    upsert_channel_performance(fb, google, path, days)
    return read_partitioned(spark, path, PERFORMANCE_SCHEMA, PERFORMANCE_COLUMNS)


def campaign_daily_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the daily campaign report; returns the saved rows."""
    path = dataset_dir(spark, base_dir, "ads_campaign_daily_report")
    return publish(campaign_daily_report(_fb(spark, base_dir)), path)


# ---------------------------------------------------------------- SQL stating each result

# ``100 * num / den`` rounded to 2 places, halves away from zero, in exact
# integer arithmetic (num and den non-negative here).
_ROUND2 = "((2 * 10000 * ({n})::HUGEINT + ({d})::HUGEINT) // (2 * ({d})::HUGEINT))::DECIMAL(38,0) / 100"

ADS_COST_PER_CLICK_SQL = """
SELECT ad_date, spend, clicks, (spend // clicks)::BIGINT AS rate
FROM fb_ads_daily WHERE clicks > 0 ORDER BY ad_date DESC NULLS FIRST
"""

ADS_ROW_ROMI_SQL = f"""
SELECT ad_date, campaign_id, value, spend,
       ({_ROUND2.format(n='value', d='spend')})::DECIMAL(38,2) AS romi
FROM fb_ads_daily WHERE spend > 0
"""

_KPI_SUMS = """
SELECT ad_date, campaign_id, SUM(clicks)::BIGINT AS total_clicks, SUM(impressions)::BIGINT AS total_impressions,
       SUM(value)::BIGINT AS total_value, SUM(spend)::BIGINT AS total_spend
FROM fb_ads_daily WHERE spend > 0 AND clicks > 0 GROUP BY ad_date, campaign_id
"""

ADS_CAMPAIGN_KPIS_SQL = f"""
SELECT *, ({_ROUND2.format(n='total_value', d='total_spend::HUGEINT * total_spend')})::DECIMAL(38,2) AS romi,
       (total_spend // total_clicks)::BIGINT AS cpc,
       CASE WHEN total_impressions <> 0 THEN (total_spend // total_impressions)::BIGINT END AS cpm,
       (total_impressions // total_clicks)::BIGINT AS ctr
FROM ({_KPI_SUMS}) s
"""

ADS_CAMPAIGN_KPIS_STANDARD_SQL = f"""
SELECT *, ({_ROUND2.format(n='total_value', d='total_spend')})::DECIMAL(38,2) AS romi,
       total_spend::DOUBLE / total_clicks AS cpc,
       CASE WHEN total_impressions <> 0 THEN 1000 * total_spend::DOUBLE / total_impressions END AS cpm,
       CASE WHEN total_impressions <> 0 THEN 100 * total_clicks::DOUBLE / total_impressions END AS ctr
FROM ({_KPI_SUMS}) s
"""

ADS_CAMPAIGN_DAILY_REPORT_SQL = """
SELECT ad_date, campaign_name, SUM(spend)::DOUBLE AS total_spend, SUM(impressions)::BIGINT AS total_impressions,
       SUM(clicks)::BIGINT AS total_clicks, SUM(value)::DOUBLE AS total_value,
       CASE WHEN SUM(clicks) <> 0 THEN SUM(spend)::DOUBLE / SUM(clicks) END AS cpc,
       CASE WHEN SUM(impressions) <> 0 THEN 1000 * SUM(spend)::DOUBLE / SUM(impressions) END AS cpm,
       CASE WHEN SUM(impressions) <> 0 THEN SUM(clicks)::DOUBLE / SUM(impressions) END AS ctr,
       CASE WHEN SUM(spend) <> 0 THEN SUM(value)::DOUBLE / SUM(spend) END AS romi
FROM fb_ads_daily GROUP BY ad_date, campaign_name
"""
