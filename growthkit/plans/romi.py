"""Return on marketing investment: trends and distribution statistics.

Everything here reads the daily campaign report (one row per day and
campaign).  ROMI is ``total_value / total_spend`` as a plain ratio, NULL
unless spend is positive.  Sums over groups treat missing values as 0 and
groups never form on a missing campaign or date, matching how an analyst's
notebook summarises the same report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.numeric import safe_ratio
from growthkit.operators.rolling import trailing_mean
from growthkit.operators.stats import (
    approx_quartiles,
    box_outliers,
    box_stats,
    correlation_extremes,
    correlation_matrix,
    correlation_with,
    histogram,
    linear_fit,
)
from growthkit.plans.ads import ADS_CAMPAIGN_DAILY_REPORT_SQL as _REPORT
from growthkit.plans.ads import campaign_daily_report
from growthkit.sources.tables import read_table

YEAR_START, YEAR_END = dt.date(2021, 1, 1), dt.date(2022, 1, 1)
REPORT_NUMERIC = [
    "total_spend", "total_impressions", "total_clicks", "total_value", "cpc", "cpm", "ctr", "romi",
]


def _romi(value: str, spend: str):
    return safe_ratio(F.col(value), F.col(spend), positive_only=True)


def per_row(report: DataFrame) -> DataFrame:
    """Recomputed ROMI beside the report's own, one row per report row."""
    return report.select(
        "ad_date", "campaign_name", "total_spend", "total_value", "romi",
        _romi("total_value", "total_spend").alias("romi_calc"),
    )


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c)


def daily_rolling(
    report: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END, window: int = 7
) -> DataFrame:
    """Daily totals in ``[start, end)`` with trailing ``window``-row means.

    The means run over rows (days present), not calendar days, skip missing
    values and average the daily ratios.
    """
    days = (
        report.where((F.col("ad_date") >= F.lit(start)) & (F.col("ad_date") < F.lit(end)))
        .groupBy("ad_date")
        .agg(_sum0("total_spend"), _sum0("total_value"))
        .withColumn("romi_daily", _romi("total_value", "total_spend"))
    )
    days = trailing_mean(days, "ad_date", "total_spend", window, "spend_rm")
    days = trailing_mean(days, "ad_date", "romi_daily", window, "romi_rm")
    return days.orderBy("ad_date")


def by_campaign(report: DataFrame) -> DataFrame:
    """Campaign totals over all dates and their ROMI, highest spend first."""
    return (
        report.where(F.col("campaign_name").isNotNull())
        .groupBy("campaign_name")
        .agg(_sum0("total_spend"), _sum0("total_value"))
        .withColumn("romi_total", _romi("total_value", "total_spend"))
        .orderBy(F.col("total_spend").desc())
    )


def campaign_daily(report: DataFrame) -> DataFrame:
    """ROMI per campaign and day over all dates."""
    return (
        report.where(F.col("campaign_name").isNotNull() & F.col("ad_date").isNotNull())
        .groupBy("campaign_name", "ad_date")
        .agg(_sum0("total_spend"), _sum0("total_value"))
        .withColumn("romi_daily", _romi("total_value", "total_spend"))
    )


def romi_box(report: DataFrame) -> DataFrame:
    """Box-plot statistics of daily ROMI per campaign."""
    return box_stats(campaign_daily(report), "romi_daily", "campaign_name")


def romi_box_approx(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of daily ROMI per campaign for very large reports."""
    return approx_quartiles(campaign_daily(report), "romi_daily", "campaign_name", accuracy)


def romi_box_outliers(report: DataFrame) -> DataFrame:
    """Daily campaign ROMI values beyond their campaign's whiskers."""
    daily = campaign_daily(report).where(F.col("romi_daily").isNotNull())
    return box_outliers(daily, "romi_daily", "campaign_name")


def romi_histogram(report: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of per-row ROMI."""
    return histogram(per_row(report), "romi_calc", bins)


def report_correlations(report: DataFrame) -> DataFrame:
    """Pearson r between every pair of the report's numeric columns."""
    return correlation_matrix(report, REPORT_NUMERIC)


def value_on_spend(report: DataFrame) -> DataFrame:
    """Least-squares line of total value on total spend over rows with spend."""
    rows = report.where((F.col("total_spend") > 0) & F.col("total_value").isNotNull())
    return linear_fit(rows, "total_spend", "total_value")


# ---------------------------------------------------------------- jobs


def _report(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_daily_report(read_table(spark, base_dir, "fb_ads_daily"))


def per_row_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_row(_report(spark, base_dir))


def daily_rolling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_rolling(_report(spark, base_dir))


def by_campaign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_campaign(_report(spark, base_dir))


def campaign_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_daily(_report(spark, base_dir))


def box_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return romi_box(_report(spark, base_dir))


def box_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return romi_box_approx(_report(spark, base_dir))


def box_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return romi_box_outliers(_report(spark, base_dir))


def histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return romi_histogram(_report(spark, base_dir))


def corr_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_correlations(_report(spark, base_dir))


def corr_extremes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation_extremes(report_correlations(_report(spark, base_dir)))


def corr_with_target_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation_with(report_correlations(_report(spark, base_dir)), "total_value")


def linear_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_on_spend(_report(spark, base_dir))


# ---------------------------------------------------------------- SQL stating each result

ROMI_PER_ROW_SQL = f"""
SELECT ad_date, campaign_name, total_spend, total_value, romi,
       CASE WHEN total_spend > 0 THEN total_value / total_spend END AS romi_calc
FROM ({_REPORT}) r
"""

ROMI_DAILY_ROLLING_SQL = f"""
WITH d AS (
  SELECT ad_date, COALESCE(SUM(total_spend), 0)::DOUBLE AS total_spend,
         COALESCE(SUM(total_value), 0)::DOUBLE AS total_value
  FROM ({_REPORT}) r
  WHERE ad_date >= DATE '2021-01-01' AND ad_date < DATE '2022-01-01'
  GROUP BY ad_date
), d2 AS (
  SELECT *, CASE WHEN total_spend > 0 THEN total_value / total_spend END AS romi_daily FROM d
)
SELECT *, AVG(total_spend) OVER w AS spend_rm, AVG(romi_daily) OVER w AS romi_rm
FROM d2 WINDOW w AS (ORDER BY ad_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY ad_date
"""

ROMI_BY_CAMPAIGN_SQL = f"""
SELECT campaign_name, COALESCE(SUM(total_spend), 0)::DOUBLE AS total_spend,
       COALESCE(SUM(total_value), 0)::DOUBLE AS total_value,
       CASE WHEN SUM(total_spend) > 0 THEN SUM(total_value) / SUM(total_spend) END AS romi_total
FROM ({_REPORT}) r WHERE campaign_name IS NOT NULL
GROUP BY campaign_name ORDER BY total_spend DESC
"""

ROMI_CAMPAIGN_DAILY_SQL = f"""
SELECT campaign_name, ad_date, COALESCE(SUM(total_spend), 0)::DOUBLE AS total_spend,
       COALESCE(SUM(total_value), 0)::DOUBLE AS total_value,
       CASE WHEN COALESCE(SUM(total_spend), 0) > 0 THEN COALESCE(SUM(total_value), 0) / SUM(total_spend) END AS romi_daily
FROM ({_REPORT}) r WHERE campaign_name IS NOT NULL AND ad_date IS NOT NULL
GROUP BY campaign_name, ad_date
"""

STATS_BOX_SQL = f"""
WITH v AS (SELECT campaign_name, romi_daily AS x FROM ({ROMI_CAMPAIGN_DAILY_SQL}) c WHERE romi_daily IS NOT NULL),
q AS (
  SELECT campaign_name, COUNT(*)::BIGINT AS n,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY campaign_name
)
SELECT q.campaign_name, n, q1, median, q3,
       MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM v JOIN q ON v.campaign_name = q.campaign_name
GROUP BY q.campaign_name, n, q1, median, q3
"""

STATS_BOX_OUTLIERS_SQL = f"""
SELECT c.campaign_name, c.ad_date, c.total_spend, c.total_value, c.romi_daily
FROM ({ROMI_CAMPAIGN_DAILY_SQL}) c JOIN ({STATS_BOX_SQL}) b ON c.campaign_name = b.campaign_name
WHERE c.romi_daily IS NOT NULL AND (c.romi_daily < b.whisker_low OR c.romi_daily > b.whisker_high)
"""

STATS_HISTOGRAM_SQL = f"""
WITH v AS (SELECT romi_calc AS x FROM ({ROMI_PER_ROW_SQL}) p WHERE romi_calc IS NOT NULL AND NOT isnan(romi_calc)),
b0 AS (SELECT MIN(x) AS mn, MAX(x) AS mx FROM v),
b AS (
  SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
  FROM b0 WHERE mn IS NOT NULL
),
e AS (SELECT lo, hi, (hi - lo) / 50.0 AS w FROM b),
est AS (
  SELECT x, lo, hi, w, LEAST(FLOOR((x - lo) * (50.0 / (hi - lo))), 49)::INT AS b FROM v, e
),
fix1 AS (SELECT x, lo, hi, w, CASE WHEN x < lo + b * w THEN b - 1 ELSE b END AS b FROM est),
fix2 AS (
  SELECT CASE WHEN b <> 49 AND x >= (CASE WHEN b + 1 = 50 THEN hi ELSE lo + (b + 1) * w END) THEN b + 1 ELSE b END AS b
  FROM fix1
),
c AS (SELECT b, COUNT(*) AS n FROM fix2 GROUP BY b)
SELECT g.bin::INT AS bin, e.lo + g.bin * e.w AS lower,
       CASE WHEN g.bin = 49 THEN e.hi ELSE e.lo + (g.bin + 1) * e.w END AS upper,
       COALESCE(c.n, 0)::BIGINT AS frequency
FROM range(50) g(bin) CROSS JOIN e LEFT JOIN c ON c.b = g.bin
ORDER BY bin
"""


def _corr_sql() -> str:
    cols = REPORT_NUMERIC
    cells = []
    for a in cols:
        for b in cols:
            if a == b:
                r = (f"CASE WHEN regr_count({a}, {a}) >= 2 AND regr_sxx({a}, {a}) > 0 THEN 1.0 END")
            else:
                r = (
                    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
                )
            cells.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r}::DOUBLE AS r FROM rep")
    return f"WITH rep AS ({_REPORT})\n" + "\nUNION ALL\n".join(cells)


STATS_CORR_MATRIX_SQL = _corr_sql()

STATS_CORR_EXTREMES_SQL = f"""
WITH m AS ({STATS_CORR_MATRIX_SQL}), p AS (SELECT * FROM m WHERE col_a < col_b AND r IS NOT NULL)
(SELECT 'max' AS kind, col_a, col_b, r FROM p ORDER BY r DESC, col_a, col_b LIMIT 1)
UNION ALL
(SELECT 'min', col_a, col_b, r FROM p ORDER BY r ASC, col_a, col_b LIMIT 1)
"""

STATS_CORR_WITH_TARGET_SQL = f"""
SELECT col_a AS column_name, r FROM ({STATS_CORR_MATRIX_SQL}) m WHERE col_b = 'total_value'
ORDER BY r DESC NULLS LAST
"""

STATS_LINEAR_FIT_SQL = f"""
SELECT regr_count(total_value, total_spend)::BIGINT AS n,
       CASE WHEN regr_count(total_value, total_spend) >= 2 AND regr_sxx(total_value, total_spend) > 0
            THEN regr_slope(total_value, total_spend) END AS slope,
       CASE WHEN regr_count(total_value, total_spend) >= 2 AND regr_sxx(total_value, total_spend) > 0
            THEN regr_intercept(total_value, total_spend) END AS intercept,
       CASE WHEN regr_count(total_value, total_spend) >= 2 AND regr_sxx(total_value, total_spend) > 0
            THEN regr_r2(total_value, total_spend) END AS r2
FROM ({_REPORT}) r WHERE total_spend > 0 AND total_value IS NOT NULL
"""
