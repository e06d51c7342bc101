"""Sales cube, order checks, delivery backlog, repeat purchases, attribution and page paths."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from growthkit.plans import backlog, order_checks, outcomes, propensity, sales_cube, web_paths
from growthkit.sources.tables import read_table
from tests.conftest import assert_matches_sql, assert_same_rows, data_dir, rows_of_spark, table

D = dt.date
CASES = [
    (sales_cube.sales_cube_job, sales_cube.SALES_CUBE_SQL),
    (order_checks.order_checks_job, order_checks.ORDER_CHECKS_SQL),
    (backlog.open_orders_daily_job, backlog.OPEN_ORDERS_DAILY_SQL),
    (web_paths.purchase_attribution_job, web_paths.PURCHASE_ATTRIBUTION_SQL),
    (web_paths.page_paths_job, web_paths.PAGE_PATHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, which):
    assert_matches_sql(job(spark, data_dir(which)), data_dir(which), sql)


def test_sales_cube_counts_orders_and_buyers_once_in_each_subtotal(spark):
    """Orders over several months, equal ids in both channels, NULL in every column, and no repeated rows before lines are summed."""
    months = [D(2025, 1, 5), D(2025, 2, 5), None]
    lines = [("online" if i % 3 else "offline", i % 7 or None, i % 5 or None, months[i * i % 11 % 3], i % 4, i % 6 or None) for i in range(60)]
    lines += lines[:9]
    goods = {0: ("Tea", Decimal("1.50")), 1: ("Tea", None), 2: (None, Decimal("2.00"))}
    products = table(spark, "products", [{"product_id": p, "product_category": c, "product_price": m} for p, (c, m) in goods.items()])
    columns = "channel string, order_id long, user_id long, order_date date, product_id long, quantity int"
    cube = sales_cube.sales_cube(spark.createDataFrame(lines, columns), products)

    want = []
    for kept in itertools.product([True, False], repeat=3):
        groups = {}
        for channel, order, user, day, product, quantity in lines:
            if product in goods:
                category, price = goods[product]
                key = tuple(v if k else None for v, k in zip((day and day.replace(day=1), channel, category), kept))
                orders, buyers, money = groups.setdefault(key, (set(), set(), []))
                orders.add((channel, order))
                buyers.update({user} - {None})
                money.append((quantity or 0, (quantity or 0) * (price or 0)))
        want += [(*key, len(o), len(b), sum(q for q, _ in m), float(sum(r for _, r in m))) for key, (o, b, m) in groups.items()]
    assert_same_rows(rows_of_spark(cube), want)
    assert cube._jdf.queryExecution().optimizedPlan().toString().count("Expand ") == 1


def test_backlog_example(spark):
    rows = [
        (D(2025, 5, 1), D(2025, 5, 3), D(2025, 5, 5)),
        (D(2025, 5, 2), None, D(2025, 5, 3)),
        (D(2025, 5, 2), D(2025, 5, 1), None),
        (D(2025, 5, 2), D(2025, 5, 6), D(2025, 5, 4)),
        (D(2025, 5, 6), None, None),
    ]
    orders = [{"order_id": i, "order_date": o, "shipment_date": s, "delivery_date": d} for i, (o, s, d) in enumerate(rows)]
    got = backlog.open_orders_daily(table(spark, "online_orders", orders)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 0, 0), (3, 3, 1, 0), (0, 1, 2, 1), (0, 0, 2, 2), (0, 0, 1, 3), (1, 1, 1, 3)]
    assert backlog.open_orders_daily(table(spark, "online_orders", [])).collect() == []


def _event(user, ts, name="view", page=None, referrer=None, price=None, session=1):
    texts = {"page_location": page, "page_referrer": referrer}
    params = [(k, (v, None, None)) for k, v in texts.items() if v is not None] + [("ga_session_id", (None, session, None))]
    items = [("i", None, None, price, 2), ("j", None, None, None, 1)] if price else None
    return {"event_date": "20250101", "event_timestamp": ts, "event_name": name, "user_pseudo_id": user, "event_params": params, "items": items}


def test_purchases_are_credited_to_the_latest_outside_site(spark):
    hour, day, own = 3600 * 10**6, 24 * 3600 * 10**6, "https://shop.test/a"
    events = [
        _event("u", 0, page=own, referrer="https://Old.test/x"),
        _event("u", 5, page=own, referrer="https://b.test?q"),
        _event("u", 5, page=own, referrer="http://a.test#top"),
        _event("u", 6, page=own, referrer="https://SHOP.test/b"),
        _event("u", 7, "purchase", page=own, price=2.0),
        _event("u", 7, "purchase", page=own, price=2.0),
        _event("u", 5 + 30 * day, "purchase", page=own),
        _event("u", 6 + 30 * day, "purchase", page=own),
        _event("v", 3 * hour, "purchase", referrer="https://c.test", price=1.0),
        _event("w", 1, "purchase", page=own, referrer="no address"),
    ]
    got = web_paths.purchase_attribution(table(spark, "web_events", events))
    assert {tuple(r) for r in got.collect()} == {("a.test", 2, 1, 4.0), (None, 2, 2, 0.0), ("c.test", 1, 1, 2.0)}


def test_page_paths_example(spark):
    pages = [(1, "a"), (2, "b?x=1"), (3, "b#end"), (3, "b#end"), (4, None)]
    events = [_event("u", ts, "page_view", page) for ts, page in pages]
    events += [_event("u", 9, "page_view", "z", session=None), _event("u", 9, "scroll", "z")]
    got = web_paths.page_paths(table(spark, "web_events", events))
    assert {tuple(r) for r in got.collect()} == {(None, "a", 1, 1.0), ("a", "b", 1, 1.0), ("b", "b", 1, 0.5), ("b", None, 1, 0.5)}


def test_factor_strength_example(spark):
    schema = "alive string, class string, age double, sibsp int, parch int, deck string"
    rows = [("no", "First", 20.0, 0, 0, None)] * 10 + [("yes", "Third", 20.0, 0, 0, None)] * 10
    got = rows_of_spark(outcomes.factor_strength(spark.createDataFrame(rows, schema)))
    assert got == [("class", 2, 20.0, 1.0), ("age_category", 1, 0.0, 0.0), ("deck", 1, 0.0, 0.0), ("relatives_category", 1, 0.0, 0.0)]
    alike = outcomes.factor_strength(spark.createDataFrame(rows[:10], schema)).collect()
    assert [(r.segments, r.chi_square, r.cramers_v) for r in alike] == [(1, None, None)] * 4


def _right_order(rows, value):
    """Share of (buyer, other) pairs in which the buyer has the higher value; ties count half."""
    yes, no = [[value(r) for r in rows if r.bought is b] for b in (True, False)]
    return sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))


def test_repeat_purchase_scores_rank_buyers_and_match_their_share(spark, sf001):
    rows = propensity.purchase_propensity_job(spark, sf001).collect()
    model = propensity.saved_model(spark, sf001)
    orders = propensity.known_orders(read_table(spark, sf001, "online_orders"), read_table(spark, sf001, "store_order_lines"))
    cutoff = model.first()["cutoff"]
    counts = dict(map(tuple, orders.where(orders.order_date <= cutoff).groupBy("user_id").count().collect()))
    assert counts.keys() == {r.user_id for r in rows} and len(counts) == len(rows)
    assert _right_order(rows, lambda r: r.score) >= _right_order(rows, lambda r: counts[r.user_id]) - 0.02
    assert abs(sum(r.score - r.bought for r in rows) / len(rows)) <= 0.08
    again = {r.user_id: r.score for r in propensity.score(orders, model, cutoff).collect()}
    assert again == {r.user_id: r.score for r in rows}


def test_later_orders_change_no_score(spark, sf001):
    orders = propensity.known_orders(read_table(spark, sf001, "online_orders"), read_table(spark, sf001, "store_order_lines"))
    cutoff = D(2025, 3, 1)
    known, past = [
        {r.user_id: r.score for r in propensity.score(o, propensity.train(o, cutoff), cutoff).collect()}
        for o in (orders, orders.where(orders.order_date <= cutoff))
    ]
    assert known == past


def test_scores_without_history(spark):
    none = spark.createDataFrame([], "user_id long, order_date date")
    one = spark.createDataFrame([(1, D(2025, 1, 1))], none.schema)
    cutoff = D(2025, 2, 1)
    assert propensity.score(none, propensity.train(none, cutoff), cutoff).collect() == []
    assert rows_of_spark(propensity.score(one, propensity.train(one, cutoff), cutoff)) == [(1, 0.5, False)]
