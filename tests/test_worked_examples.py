"""Reports on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from growthkit.plans import ads
from growthkit.sources.csv_files import read_csv_typed
from growthkit.sources.shards import load_web_events, read_web_shards
from growthkit.sources.tables import SCHEMAS
from tests.conftest import rows_of_spark

D = dt.date


def table(spark, name, rows):
    """Rows of a shop table from dicts; columns left out are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


@pytest.fixture(scope="module")
def users(spark):
    rows = [
        {"user_id": 1, "user_city": "Kyiv", "user_age": 24, "loyalty_status": "Gold", "user_email": "a@x.test"},
        {"user_id": 2, "user_city": "Kyiv", "user_age": 25, "loyalty_status": "Silver", "user_email": "b@X.test"},
        {"user_id": 3, "user_city": "Kyiv", "user_age": 44, "loyalty_status": "None", "user_email": "c@sub.x.test"},
        {"user_id": 4, "user_city": "Lviv", "user_age": None, "loyalty_status": "Gold", "user_email": None},
        {"user_id": 5, "user_city": "Lviv", "user_age": 45, "loyalty_status": None, "user_email": "e@x.test"},
        {"user_id": 6, "user_city": "Odesa", "user_age": 70, "loyalty_status": "Gold", "user_email": "f@x.test"},
    ]
    return table(spark, "shop_users", rows)


def event(name, visitor, time, session, day="20210131", items=()):
    """A made-up web event."""
    return {
        "event_date": day, "event_timestamp": time, "event_name": name, "user_pseudo_id": visitor,
        "event_params": [("ga_session_id", (None, session, None))], "user_properties": [],
        "items": [("i", "n", "c", price, quantity) for price, quantity in items],
    }


def test_leads_by_source(spark):
    day = D(2021, 5, 1)
    fb = table(spark, "fb_ads_daily", [
        {"ad_date": day, "spend": 5, "leads": 1, "value": 2, "clicks": 3, "impressions": 4, "reach": 5},
        {"ad_date": day, "spend": 100, "leads": 0, "value": 100, "clicks": 100, "impressions": 100, "reach": 100},
    ])
    google = table(spark, "google_ads_daily", [{"ad_date": day, "spend": 7, "leads": 0, "value": 1, "clicks": 1, "impressions": 1, "reach": 1}])
    got = {r.media_source: r.total_spend for r in ads.leads_by_source(fb, google).collect()}
    assert got == {ads.FACEBOOK: 5, ads.GOOGLE: 7}


def test_days_that_left_the_export_leave_the_table(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "table")
    days = ["20210101", "20210102", "20210103"]
    table(spark, "web_events", [event("a", "u", 1, 1, day=d) for d in days]).write.parquet(f"{source}/web_events.parquet")
    load_web_events(spark, source, target)
    later = str(tmp_path / "later")
    table(spark, "web_events", [event("b", "u", 1, 1, day="20210101")]).write.parquet(f"{later}/web_events.parquet")
    for _ in range(2):
        loaded = load_web_events(spark, later, target, "20210101", "20210102")
        assert [(r.event_date, r.event_name) for r in loaded.collect()] == [("20210101", "b")]
    left = sorted((r.event_date, r.event_name) for r in read_web_shards(spark, target).collect())
    assert left == [("20210101", "b"), ("20210103", "a")]


def test_csv_lines_that_do_not_fit_keep_their_text(spark, tmp_path):
    from pyspark.sql import types as T

    lines = ["id,name,x", '1," IT ",NaN', "2,short", "3,a,1.5,long", 'four,"say ""hi""",2', "5,NA,"]
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("x", T.DoubleType())])
    good = read_csv_typed(spark, str(tmp_path / "in.csv"), schema, str(tmp_path / "bad"))
    rows = rows_of_spark(good.orderBy("id"))
    assert rows == [(1, " IT ", "nan"), (5, None, None)]
    assert good.count() == 2
    assert [r.id for r in good.select("id").orderBy("id").collect()] == [1, 5]
    bad = {r.raw_line: r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {"2,short": "malformed line", "3,a,1.5,long": "malformed line", 'four,"say ""hi""",2': "id"}
