"""Reports on buyers, baskets, sessions, sign-ups and ad trends: worked cases and whole tables."""

import datetime as dt
import itertools
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from growthkit.functions.numeric import erfc
from growthkit.plans import ads_trends, baskets, buyers, sessions, signup_value
from tests.conftest import assert_matches_sql, data_dir, rows_of_spark, table

D = dt.date
CASES = [
    (baskets.product_pairs_job, baskets.PRODUCT_PAIRS_SQL),
    (buyers.rfm_scores_job, buyers.RFM_SCORES_SQL),
    (buyers.channel_switchers_job, buyers.CHANNEL_SWITCHERS_SQL),
    (sessions.sessions_job, sessions.WEB_SESSIONS_SQL),
    (sessions.item_funnel_job, sessions.WEB_ITEM_FUNNEL_SQL),
    (ads_trends.weekly_romi_job, ads_trends.WEEKLY_ROMI_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, which):
    assert_matches_sql(job(spark, data_dir(which)), data_dir(which), sql)


def _lines(spark, online, store=()):
    items = [{"order_id": o, "product_id": p, "quantity": 1} for o, p in online]
    receipts = [{"store_order_id": o, "product_id": p, "quantity": 0} for o, p in store]
    return table(spark, "order_items", items), table(spark, "store_order_lines", receipts)


def test_product_pairs_example(spark):
    # Ten baskets: 4 hold product 1, 5 hold product 2, 3 hold both; equal ids in both channels are two baskets.
    online = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 2), (5, 3)]
    store = [(1, 1), (1, 2), (1, 1), (2, 2), (3, 4), (4, 5), (5, 6)]
    got = rows_of_spark(baskets.product_pairs(*_lines(spark, online, store), min_baskets=3))
    assert got == [(1, 2, 3, 0.75, 0.6, 1.5)]


def test_pairs_of_a_very_large_basket(spark):
    # A made-up order of 700 products beside small ones, cut into many cells.
    online = [(0, p) for p in range(700)] + [(o, (o * k) % 700) for o in range(1, 400) for k in (1, 2, 5)]
    held = {}
    for order, product in online:
        held.setdefault(order, set()).add(product)
    want = Counter(pair for products in held.values() for pair in itertools.combinations(sorted(products), 2))
    got = baskets.product_pairs(*_lines(spark, online), min_baskets=2, bucket_products=40).collect()
    assert {(r.product_a, r.product_b): r.baskets for r in got} == {pair: n for pair, n in want.items() if n >= 2}


def test_rfm_example(spark):
    rows = [(1, D(2025, 1, 1), 1, "5.00"), (2, D(2025, 1, 1), 1, "5.00"), (3, D(2025, 1, 1), 2, "0.00"), (4, D(2025, 1, 31), 3, "9.00")]
    totals = spark.createDataFrame(
        [(u, d, n, Decimal(m)) for u, d, n, m in rows],
        "user_id long, last_order_date date, orders_count long, total_spent decimal(38,2)",
    )
    got = sorted(map(tuple, buyers.rfm_scores(totals).select("user_id", "recency_days", "r_score", "f_score", "m_score").collect()))
    assert got == [(1, 30, 1, 1, 2), (2, 30, 1, 1, 2), (3, 30, 1, 3, 1), (4, 0, 4, 4, 4)]
    assert buyers.rfm_scores(totals.where("false")).collect() == []


def test_switchers_count_in_the_month_of_their_first_purchase_in_the_other_channel(spark):
    online = [(1, D(2025, 1, 5)), (1, D(2025, 4, 9)), (2, D(2025, 2, 1)), (3, D(2025, 2, 9)), (None, D(2025, 1, 1))]
    store = [(1, D(2025, 2, 3)), (1, D(2025, 2, 3)), (2, D(2025, 2, 1)), (3, D(2025, 1, 9)), (None, D(2025, 2, 2))]
    got = buyers.channel_switchers(
        table(spark, "online_orders", [{"order_id": i, "user_id": u, "order_date": d} for i, (u, d) in enumerate(online)]),
        table(spark, "store_order_lines", [{"store_order_id": i, "user_id": u, "order_date": d} for i, (u, d) in enumerate(store)]),
    )
    assert rows_of_spark(got) == [(D(2025, 2, 1), "offline", 1), (D(2025, 2, 1), "online", 1)]


def _event(name, time, session=1, day="20210131", page=None, engaged=None, items=(), visitor="u"):
    """A made-up web event."""
    params = [("ga_session_id", (None, session, None)), ("page_location", (page, None, None)), ("engagement_time_msec", (None, engaged, None))]
    return {"event_date": day, "event_timestamp": time, "event_name": name, "user_pseudo_id": visitor,
            "event_params": params, "user_properties": [], "items": [(i, None, None, None, None) for i in items]}


def test_sessions_example(spark):
    rows = [_event("a", 5_000_000, engaged=3), _event("a", 5_000_000, engaged=3), _event("a", 5_000_000, engaged=3, items=["x"]),
            _event("purchase", 9_000_000, page="/z", day="20210201"), _event("b", 9_000_000, page="/y", day="20210201"),
            _event("Purchase", 1_000_000), _event("a", 1, session=None), _event("a", 2_000_000, session=2)]
    events = table(spark, "web_events", rows)
    second = lambda s: dt.datetime(1970, 1, 1, 0, 0, s)
    want = [("u", 1, second(1), second(9), 5, 1, 6, "/y"), ("u", 2, second(2), second(2), 1, 0, 0, None)]
    assert sorted(rows_of_spark(sessions.build_sessions(events))) == want
    assert sorted(rows_of_spark(sessions.build_sessions(events.union(events)))) == want


def test_session_table_is_replaced_and_earlier_results_stay(spark, tmp_path):
    source = str(tmp_path / "shop")
    table(spark, "web_events", [_event("a", 1), _event("a", 1, session=2)]).write.parquet(f"{source}/web_events.parquet")
    first = sessions.sessions_job(spark, source)
    table(spark, "web_events", [_event("b", 7, session=3)]).write.mode("overwrite").parquet(f"{source}/web_events.parquet")
    spark.catalog.refreshByPath(source)
    second = sessions.sessions_job(spark, source)
    assert sorted(r.ga_session_id for r in first.collect()) == [1, 2]
    assert [r.ga_session_id for r in second.collect()] == [3]


def test_item_funnel_example(spark):
    rows = [_event("view_item", 1, items=["x", "x", None]), _event("view_item", 2, day="20210201", items=["x"]),
            _event("view_item", 3, session=2, items=["x"]), _event("purchase", 4, items=["x", "y"]),
            _event("add_to_cart", 5, session=None, items=["y"]), _event("page_view", 6, items=["z"])]
    assert sorted(rows_of_spark(sessions.item_funnel(table(spark, "web_events", rows)))) == [("x", 2, 0, 1), ("y", 0, 0, 1)]


def test_erfc(spark):
    values = [0.0, 1e-12, 1e-3, 0.3, 0.499999, 0.5, 0.9, 1.0, 2.5, 4.0, 6.2, 6.283, 6.29, 10.0, 20.0, 26.0]
    got = spark.createDataFrame([(v,) for v in values], "x double").select("x", erfc(F.col("x")).alias("p"))
    for r in got.collect():
        assert r.p == pytest.approx(math.erfc(r.x), rel=1e-12)


def _signups(spark, rows):
    return spark.createDataFrame(rows, "user_id long, promo_signup_flag int, signup_date date")


def _activity(spark, rows):
    return spark.createDataFrame(rows, "event_id long, user_id long, event_type string, revenue decimal(18,2), event_date date")


def test_conversion_test_example(spark):
    day = D(2025, 1, 10)
    users = [(u, 1, day) for u in range(40)] + [(u, 0, day) for u in range(40, 90)] + [(90, None, day), (91, 1, None)]
    late = [(200, 39, "purchase", None, D(2025, 2, 10)), (201, 38, "purchase", None, D(2025, 1, 9)), (202, 37, "Purchase", None, day)]
    bought = [(u, u, "purchase", None, D(2025, 2, 9) if u % 2 else day) for u in [*range(12), *range(40, 47), 90, 91]]
    events = _activity(spark, bought + bought + late)
    r = signup_value.conversion_test(_signups(spark, users), events).first()
    p1, p0, p = 12 / 40, 7 / 50, 19 / 90
    z = (p1 - p0) / math.sqrt(p * (1 - p) * (1 / 40 + 1 / 50))
    half = 1.96 * math.sqrt(p1 * (1 - p1) / 40 + p0 * (1 - p0) / 50)
    want = (40, 12, p1, 50, 7, p0, p1 - p0, z, math.erfc(z / math.sqrt(2)), p1 - p0 - half, p1 - p0 + half)
    assert tuple(r) == pytest.approx(want, rel=1e-12)
    only_promo = signup_value.conversion_test(_signups(spark, users[:40]), events).first()
    assert tuple(only_promo) == (40, 12, 0.3, 0, 0, *[None] * 6)
    nobody = signup_value.conversion_test(_signups(spark, users), events.where("false")).first()
    assert (nobody.rate_diff, nobody.z, nobody.p_value, nobody.ci_low) == (0.0, None, None, 0.0)


def test_lifetime_value_example(spark):
    users = _signups(spark, [(1, 1, D(2025, 1, 31)), (2, 1, D(2025, 1, 1)), (3, None, D(2025, 3, 1)), (4, 0, D(2025, 4, 1)), (5, 0, None)])
    ten = (1, 1, "purchase", Decimal(10), D(2025, 1, 31))
    events = [ten, ten, (2, 2, "purchase", Decimal(30), D(2025, 3, 1)), (3, 2, "login", None, D(2025, 3, 9)),
              (4, 2, "test_event", Decimal(99), D(2025, 6, 1)), (5, 1, None, Decimal(99), D(2025, 2, 1)),
              (6, 3, "purchase", Decimal(99), D(2025, 2, 1)), (7, 5, "purchase", Decimal(99), D(2025, 6, 1))]
    got = rows_of_spark(signup_value.lifetime_value(users, _activity(spark, events)).orderBy("cohort_month", "month_offset"))
    jan, mar = D(2025, 1, 1), D(2025, 3, 1)
    assert got == [(1, jan, 0, 2, 10.0, 10.0, 5.0), (1, jan, 1, 2, 0.0, 10.0, 5.0), (1, jan, 2, 2, 30.0, 40.0, 20.0),
                   (None, mar, 0, 1, 0.0, 0.0, 0.0)]
    assert signup_value.lifetime_value(users, _activity(spark, [])).collect() == []


def _ads(spark, name, rows):
    zero = dict.fromkeys(("impressions", "reach", "clicks", "leads"), 0)
    return table(spark, name, [zero | row for row in rows])


def test_weekly_romi_example(spark):
    weeks = [(D(2021, 3, 1), 2, 3), (D(2021, 3, 10), 5, 5), (D(2021, 3, 14), 0, 1), (D(2021, 3, 22), 10, 13), (D(2021, 3, 29), 0, 1), (None, 9, 9)]
    fb = _ads(spark, "fb_ads_daily", [{"campaign_id": 1, "adset_id": 1, "ad_date": d, "spend": s, "value": v} for d, s, v in weeks])
    got = [(r.week_start, r.romi, r.romi_change) for r in ads_trends.weekly_romi(fb).orderBy("week_start").collect()]
    assert got == [(D(2021, 3, 1), Decimal("150.00"), None), (D(2021, 3, 8), Decimal("120.00"), Decimal("-30.00")),
                   (D(2021, 3, 22), Decimal("130.00"), None), (D(2021, 3, 29), None, None)]


def test_utm_campaign_values(spark):
    cases = {
        "a=1&utm_campaign=%D0%BA%D0%B8%D1%97%D0%B2&utm_campaign=x": "київ", "utm_campaign=spring+sale%21": "spring sale!",
        "utm_campaign=50%": "50%", "utm_campaign=%FF": "%FF", "utm_campaign=": None, "utm_campaign=NULL": None, "utm_campaign=null": "null",
        "xutm_campaign=a": None, "utm_campaign=a=b": "a=b", "UTM_campaign=a": None, "": None, None: None, "utm_campaign": None,
    }
    df = spark.createDataFrame([(c,) for c in cases], "u string")
    assert {r.u: r.c for r in df.select("u", ads_trends.utm_campaign(df.u).alias("c")).collect()} == cases


def test_utm_monthly_joins_networks(spark):
    fb = _ads(spark, "fb_ads_daily", [{"campaign_id": 1, "adset_id": 1, "ad_date": D(2021, 3, 1), "spend": 3, "value": 1, "url_parameters": "utm_campaign=a"}] * 2)
    google = _ads(spark, "google_ads_daily", [{"ad_date": D(2021, 3, 31), "spend": 1, "value": 5, "url_parameters": "utm_campaign=a"}, {"spend": 0, "value": 5}])
    got = {(r.month, r.utm_campaign): (r.total_spend, r.total_value, r.romi) for r in ads_trends.utm_monthly(fb, google).collect()}
    assert got == {(D(2021, 3, 1), "a"): (7, 7, Decimal("100.00")), (None, None): (0, 5, None)}


def test_utm_monthly_keeps_all_spend(spark):
    base = data_dir("sf0.01")
    from growthkit.sources.tables import read_table

    spend = sum(r.s for n in ("fb_ads_daily", "google_ads_daily") for r in read_table(spark, base, n).selectExpr("sum(spend) s").collect())
    assert ads_trends.utm_monthly_job(spark, base).selectExpr("sum(total_spend) s").first().s == spend
