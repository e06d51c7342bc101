import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthkit.operators import stats
from growthkit.plans import ads, romi
from tests.conftest import assert_matches_sql, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (ads.cost_per_click_job, ads.ADS_COST_PER_CLICK_SQL),
    (ads.row_romi_job, ads.ADS_ROW_ROMI_SQL),
    (ads.campaign_kpis_job, ads.ADS_CAMPAIGN_KPIS_SQL),
    (ads.campaign_kpis_standard_job, ads.ADS_CAMPAIGN_KPIS_STANDARD_SQL),
    (ads.campaign_daily_report_job, ads.ADS_CAMPAIGN_DAILY_REPORT_SQL),
    (romi.per_row_job, romi.ROMI_PER_ROW_SQL),
    (romi.daily_rolling_job, romi.ROMI_DAILY_ROLLING_SQL),
    (romi.by_campaign_job, romi.ROMI_BY_CAMPAIGN_SQL),
    (romi.campaign_daily_job, romi.ROMI_CAMPAIGN_DAILY_SQL),
    (romi.box_job, romi.STATS_BOX_SQL),
    (romi.box_outliers_job, romi.STATS_BOX_OUTLIERS_SQL),
    (romi.histogram_job, romi.STATS_HISTOGRAM_SQL),
    (romi.corr_matrix_job, romi.STATS_CORR_MATRIX_SQL),
    (romi.corr_extremes_job, romi.STATS_CORR_EXTREMES_SQL),
    (romi.corr_with_target_job, romi.STATS_CORR_WITH_TARGET_SQL),
    (romi.linear_fit_job, romi.STATS_LINEAR_FIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, which):
    base = data_dir(which)
    assert_matches_sql(job(spark, base), base, sql, places=6)


def _fb(spark, rows):
    cols = ("ad_date date, campaign_id long, campaign_name string, adset_id long, adset_name string, "
            "spend long, impressions long, reach long, clicks long, leads long, value long, url_parameters string")
    return spark.createDataFrame(rows, cols)


def test_kpi_example_both_formula_sets(spark):
    d = dt.date(2021, 3, 1)
    fb = _fb(spark, [(d, 1, "c", 1, "a", 200, 1000, 900, 30, 0, 300, None)])
    faulty = ads.campaign_kpis(fb, "as_written").first()
    assert (faulty.romi, faulty.cpc, faulty.cpm, faulty.ctr) == (decimal.Decimal("0.75"), 6, 0, 33)
    std = ads.campaign_kpis(fb, "standard").first()
    assert std.romi == decimal.Decimal("150.00")
    assert round(std.cpc, 2) == 6.67 and std.cpm == 200.0 and std.ctr == 3.0


def test_row_romi_rounds_halves_away_from_zero(spark):
    d = dt.date(2021, 3, 1)
    fb = _fb(spark, [(d, 1, "c", 1, "a", 800, 1, 1, 1, 0, 1, None), (d, 1, "c", 1, "a", 8, 1, 1, 1, 0, 1, None),
                     (d, 1, "c", 1, "a", 0, 1, 1, 1, 0, 1, None)])
    got = sorted(r.romi for r in ads.row_romi(fb).collect())
    assert got == [decimal.Decimal("0.13"), decimal.Decimal("12.50")]


def test_cost_per_click_truncates_and_puts_null_dates_first(spark):
    fb = _fb(spark, [(dt.date(2021, 1, 1), 1, "c", 1, "a", 7, 1, 1, 2, 0, 0, None),
                     (None, 1, "c", 1, "a", 9, 1, 1, 2, 0, 0, None),
                     (dt.date(2021, 1, 2), 1, "c", 1, "a", 1, 1, 1, 0, 0, 0, None)])
    got = [(r.ad_date, r.rate) for r in ads.cost_per_click(fb).collect()]
    assert got == [(None, 4), (dt.date(2021, 1, 1), 3)]


def test_trailing_mean_skips_nulls(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "d int, v double")
    from growthkit.operators import trailing_mean

    got = [r.rm for r in trailing_mean(df, "d", "v", 7, "rm").orderBy("d").collect()]
    assert got == [1.0, 1.0, 2.0]


def test_histogram_edges_match_numpy(spark):
    values = [0.0, 0.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = [r.frequency for r in stats.histogram(df, "x", 5).collect()]
    assert got == [2, 0, 0, 0, 1]
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=500), np.linspace(-1, 1, 11)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = [r.frequency for r in stats.histogram(df, "x", 13).collect()]
    assert got == list(np.histogram(vals, bins=13)[0])
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = stats.histogram(const, "x", 2).collect()
    assert [(r.lower, r.upper, r.frequency) for r in rows] == [(1.5, 2.0, 0), (2.0, 2.5, 2)]


def test_histogram_without_values_has_no_bins(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert stats.histogram(df, "x", 4).collect() == []
    assert stats.histogram(df.where("false"), "x", 4).collect() == []


def test_box_stats_example(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 100)] + [("a", None)], "g string, v double")
    r = stats.box_stats(df, "v", "g").first()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high) == (5, 2.0, 3.0, 4.0, 1.0, 4.0)
    out = stats.box_outliers(df, "v", "g").collect()
    assert [o.v for o in out] == [100.0]


def test_approx_quartiles_exact_for_small_groups(spark):
    rng = np.random.default_rng(3)
    rows = [("g%d" % (i % 4), float(x)) for i, x in enumerate(rng.normal(size=300))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in stats.approx_quartiles(df, "v", "g").collect()}
    for g in got:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        for p, q in zip((0.25, 0.5, 0.75), (got[g].q1, got[g].median, got[g].q3)):
            assert q == vals[int(np.ceil(p * n)) - 1]
        assert got[g].n == n


def test_correlation_example_and_symmetry(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, None, 5.0), (4.0, 4.0, 5.0)],
                               "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert round(m[("a", "b")], 6) == 0.928571 and m[("a", "b")] == m[("b", "a")]
    assert m[("a", "a")] == 1.0 and m[("c", "c")] is None and m[("a", "c")] is None


def test_correlation_matches_numpy_with_odd_names_and_nan(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=300)
    y = 0.5 * x + rng.normal(size=300)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(float("nan"), 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "`total spend` double, `it's` double")
    m = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["total spend", "it's"]).collect()}
    assert len(m) == 4
    assert abs(m[("total spend", "it's")] - np.corrcoef(x, y)[0, 1]) < 1e-12
    assert m[("it's", "total spend")] == m[("total spend", "it's")]


def test_correlation_of_empty_table_keeps_every_pair(spark):
    df = spark.createDataFrame([], "a double, b double")
    got = sorted((r.col_a, r.col_b, r.r) for r in stats.correlation_matrix(df, ["a", "b"]).collect())
    assert got == [("a", "a", None), ("a", "b", None), ("b", "a", None), ("b", "b", None)]


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(1, 100, 200)
    y = 3 * x + 7 + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    r = stats.linear_fit(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert r.n == 200 and abs(r.slope - slope) < 1e-9 and abs(r.intercept - intercept) < 1e-7
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    r = stats.linear_fit(one, "x", "y").first()
    assert r.n == 1 and r.slope is None and r.r2 is None


def test_upsert_is_idempotent_and_replaces_whole_days(spark, tmp_path):
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    fb = _fb(spark, [(d1, 1, "c", 1, "a", 5, 1, 1, 1, 0, 1, None), (d2, 1, "c", 1, "a", 7, 1, 1, 1, 0, 1, None),
                     (None, 1, "c", 1, "a", 9, 1, 1, 1, 0, 1, None)])
    google = spark.createDataFrame([(d2, "g", 3, 1, 1, 1, 0, 1, None)],
                                   "ad_date date, campaign_name string, spend long, impressions long, reach long, "
                                   "clicks long, leads long, value long, url_parameters string")
    path = str(tmp_path / "perf")
    dates = spark.createDataFrame([(d1,), (d2,), (None,)], "ad_date date")
    from growthkit.operators import read_partitioned

    def table():
        return sorted(rows_of_spark(read_partitioned(spark, path, ads.PERFORMANCE_SCHEMA, ads.PERFORMANCE_COLUMNS)),
                      key=str)

    ads.upsert_channel_performance(fb, google, path, dates)
    first = table()
    ads.upsert_channel_performance(fb, google, path, dates)
    assert table() == first
    assert first == sorted(rows_of_spark(ads.channel_performance(fb, google)), key=str)
    changed = fb.withColumn("spend", F.col("spend") * 10)
    ads.upsert_channel_performance(changed, google, path, spark.createDataFrame([(d1,)], "ad_date date"))
    spends = {(r[0], r[1]): r[4] for r in table()}
    assert spends[(d1, "Facebook Ads")] == 50 and spends[(d2, "Facebook Ads")] == 7 and spends[(None, "Facebook Ads")] == 9


@pytest.fixture
def two_networks(spark):
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 3)
    fb = _fb(spark, [(d1, 1, "c", 1, "a", 5, 10, 1, 1, 0, 2, None), (d1, 1, "c", 1, "a", 5, 10, 1, 1, 0, 2, None),
                     (d1, 1, "c", 2, None, 1, 1, 1, 1, 0, 1, None), (None, 2, "e", 3, "b", 7, 8, 9, 6, 5, 4, None)])
    google = spark.createDataFrame([(d1, "c", 3, 4, 9, 2, 0, 6, None), (d2, None, 1, 1, 1, 1, 0, 1, None)],
                                   "ad_date date, campaign_name string, spend long, impressions long, reach long, "
                                   "clicks long, leads long, value long, url_parameters string")
    want = {(d1, "Facebook Ads", "c", "a", 10, 20, 2, 4), (d1, "Facebook Ads", "c", None, 1, 1, 1, 1),
            (None, "Facebook Ads", "e", "b", 7, 8, 6, 4), (d1, "Google Ads", "c", None, 3, 4, 2, 6),
            (d2, "Google Ads", None, None, 1, 1, 1, 1)}
    return fb, google, want


def test_performance_of_both_networks(two_networks):
    fb, google, want = two_networks
    got = rows_of_spark(ads.channel_performance(fb, google))
    assert len(got) == 5 and set(got) == want


def test_performance_delivered_in_two_waves(spark, two_networks, tmp_path):
    fb, google, want = two_networks
    fb.write.parquet(str(tmp_path / "in" / "fb_ads_daily.parquet"))
    google.write.parquet(str(tmp_path / "in" / "google_ads_daily.parquet"))
    got = rows_of_spark(ads.channel_performance_upsert_job(spark, str(tmp_path / "in")))
    assert len(got) == 5 and set(got) == want


def test_a_first_delivery_without_rows_leaves_an_empty_table(spark, two_networks, tmp_path):
    fb, google, _ = two_networks
    path = str(tmp_path / "perf")
    dates = spark.createDataFrame([(dt.date(2022, 1, 1),)], "ad_date date")
    ads.upsert_channel_performance(fb, google, path, dates)
    assert spark.read.schema(ads.PERFORMANCE_SCHEMA).parquet(path).collect() == []
